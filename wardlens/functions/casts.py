"""Safe casts for raw strings. Unparseable values become null rather than zero or an error.

Each cast is guarded by a regex. This rejects formats that only the JVM parses as numbers ("1d", "NaN")
and avoids the cost of a caught exception for each of the many "Not Available" values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    raise_error,
    substring_index,
    trim,
    when,
)

# For strings limited to these characters, Spark's casts accept exactly the valid decimal numbers.
NUMERIC_CHARS_PATTERN = r"^[0-9.eE+\- ]+\z"
DIGITS_PATTERN = r"^\d+\z"
ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
US_DATE_PATTERN = r"^\d\d?/\d\d?/\d{4}\z"


def _as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def _may_be_numeric(text: Column) -> Column:
    """Pre-filter more cheaply than a regex can: spaces, signs and digits sort before all letters."""
    return text < "A"


def trim_text(column: Column | str) -> Column:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are kept, and a blank becomes '', not null."""
    return trim(column)


def try_double(column: Column | str) -> Column:
    """Parse a decimal string with optional sign, fraction and exponent as a double; null on overflow."""
    text = _as_column(column)
    value = text.try_cast("double")
    return when(
        _may_be_numeric(text)
        & text.rlike(NUMERIC_CHARS_PATTERN)
        & (F.abs(value) < float("inf")),
        value,
    )


def try_long(column: Column | str) -> Column:
    """Parse a decimal string as a 64-bit integer, rounding half away from zero; null on overflow."""
    text = _as_column(column)
    # Short-circuit tiny values: rounding "1e-999999999" as a decimal would first expand all of its digits.
    is_near_zero = F.abs(text.try_cast("double")) < 0.1
    rounded = when(is_near_zero, 0).otherwise(
        text.try_cast("decimal(38,0)").try_cast("bigint")
    )
    value = when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint")).when(
        text.rlike(NUMERIC_CHARS_PATTERN), rounded
    )
    return when(_may_be_numeric(text), value)


def try_date(column: Column | str) -> Column:
    """Parse a yyyy-MM-dd or month/day/year date; null for other formats and invalid dates."""
    text = trim_text(column)
    month = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    day = substring_index(substring_index(text, "/", 2), "/", -1)
    iso_text = concat_ws("-", year, month, day)
    return (
        when(text.rlike(US_DATE_PATTERN), iso_text)
        .when(text.rlike(ISO_DATE_PATTERN), text)
        .try_cast("date")
    )


def snapshot_date(column: Column | str) -> Column:
    """Parse a yyyy-MM-dd snapshot label. An invalid label fails the job, since it would misdate a whole snapshot."""
    label = _as_column(column)
    error_message = format_string("Snapshot label '%s' is not a yyyy-MM-dd date", label)
    return coalesce(
        when(label.rlike(ISO_DATE_PATTERN), label.try_cast("date")),
        raise_error(error_message),
    )
