"""Key expressions for restoring leading zeros and hashing composite keys into surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    rlike,
    trim,
    when,
)

KEY_WIDTH = 6
NULL_TOKEN = "<null>"

# Unicode whitespace and the four ASCII separator control characters.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_EXPORT_ARTIFACT_PATTERN = rf"^{_WHITESPACE_PATTERN}+|(\.0)?{_WHITESPACE_PATTERN}*\z"


def clean_key(column: Column | str, width: int = KEY_WIDTH) -> Column:
    """Build the models' join key: trim spaces, then zero-pad or truncate to exactly `width`."""
    return lpad(trim(column), width, "0")


def normalize_key(column: Column | str, width: int = KEY_WIDTH) -> Column:
    """Normalize a key for profiling: strip outer whitespace and a trailing '.0', then zero-pad without truncating.

    This is more lenient than `clean_key`, so profiling can report matches that the models' joins miss.
    """
    stripped = regexp_replace(column, _EXPORT_ARTIFACT_PATTERN, "")
    padded = lpad(stripped, greatest(length(stripped), lit(width)), "0")
    # Fast path: most keys only need padding, and detecting them is much cheaper than full normalization.
    is_clean = rlike(column, lit(rf"^\w{{1,{width}}}\z"))
    return when(is_clean, lpad(column, width, "0")).otherwise(padded)


def concat_key_columns(*columns: str, null_token: str = NULL_TOKEN) -> Column:
    """Concatenate the columns with '-', replacing nulls with `null_token` to preserve their position."""
    parts = [coalesce(col(name).cast("string"), lit(null_token)) for name in columns]
    return concat_ws("-", *parts)


def surrogate_key(*columns: str, null_token: str = NULL_TOKEN) -> Column:
    """Return the MD5 hex digest of the columns as concatenated by `concat_key_columns`."""
    return md5(concat_key_columns(*columns, null_token=null_token))
