"""Joins between a large, potentially skewed table and a lookup table with few rows per key."""

import zlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lead


def lookup_join(
    base: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Equi-join on `keys` and an optional SQL `condition`, so that adaptive query execution can split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream operator relies
    on its partitioning. A lookup that was just aggregated by `keys`, or a second join on them, would therefore
    send the hot key to a single task. Adding a hash of the keys to the join condition, seeded differently for each
    lookup, gives every join its own partitioning. No join hint is set, so Spark broadcasts the lookup only if it
    is below the broadcast threshold. Keys of different types are cast to their common type.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    base_types, lookup_types = (
        {name.lower(): dtype for name, dtype in df.dtypes} for df in (base, lookup)
    )

    def widen_type(column: str, column_type: str, other_type: str) -> str:
        return (
            f"`{column}`"
            if column_type == other_type
            else f"coalesce(`{column}`, CAST(NULL AS {other_type}))"
        )

    base_keys = [
        widen_type(key, base_types[key.lower()], lookup_types[key.lower()])
        for key in keys
    ]
    lookup_keys = [
        widen_type(aliases[key], lookup_types[key.lower()], base_types[key.lower()])
        for key in keys
    ]
    seed = zlib.crc32(",".join(lookup.columns).encode())
    predicates = [
        f"xxhash64({seed}, {', '.join(base_keys)}) = xxhash64({seed}, {', '.join(lookup_keys)})",
        *[
            f"{left} = {right}"
            for left, right in zip(base_keys, lookup_keys, strict=True)
        ],
        f"({condition})",
    ]
    joined = base.join(
        lookup.withColumnsRenamed(aliases), expr(" AND ".join(predicates)), how
    )
    return joined.drop(*aliases.values())


def left_join_lookups(
    base: DataFrame, lookups: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join each lookup to `base` on `keys`. A lookup's columns are null for unmatched rows."""
    return reduce(
        lambda acc, lookup: lookup_join(acc, lookup, keys, "left"), lookups, base
    )


def as_of_join(
    base: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str
) -> DataFrame:
    """Left join each row to the latest version of its key whose `valid_from` is on or before `at`.

    `versions` must have one row per key and `valid_from`, so each row has at most one join candidate per snapshot.
    """
    periods = versions.withColumn(
        "_until", lead(valid_from).over(Window.partitionBy(key).orderBy(valid_from))
    )
    range_condition = (
        f"`{valid_from}` <= `{at}` AND (_until IS NULL OR `{at}` < _until)"
    )
    return lookup_join(base, periods, [key], "left", range_condition).drop("_until")
