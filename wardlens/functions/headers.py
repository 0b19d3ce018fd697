"""Normalize file headers into column names that need no quoting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    btrim,
    concat_ws,
    get,
    lit,
    regexp_replace,
    sequence,
    size,
    transform,
    upper,
    when,
)


def normalize_header(field: Column, digit_prefix: str = "") -> Column:
    """Convert a header field to upper snake case, e.g. 'City/Town' to 'CITY_TOWN'."""
    name = upper(btrim(regexp_replace(field, r"[^\p{L}\p{N}]+", "_"), lit("_")))
    if digit_prefix:
        name = regexp_replace(name, r"^(?=\p{Nd})", digit_prefix)
    return regexp_replace(name, r"^\z", "UNNAMED")


def dedupe_headers(names: Column) -> Column:
    """Make names unique from left to right by giving each duplicate the smallest unused suffix (_1, _2, ...)."""

    def append_unique(seen: Column, name: Column) -> Column:
        candidates = transform(
            sequence(lit(1), size(seen)), lambda n: concat_ws("_", name, n)
        )
        first_unused = get(array_except(candidates, seen), 0)
        return array_append(
            seen, when(array_contains(seen, name), first_unused).otherwise(name)
        )

    return aggregate(names, array().cast("array<string>"), append_unique)


def column_names(header: Column | str, digit_prefix: str = "") -> Column:
    """Convert an array of header fields to normalized, unique column names."""
    return dedupe_headers(
        transform(header, lambda field: normalize_header(field, digit_prefix))
    )
