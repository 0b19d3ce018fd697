"""Column expressions and DataFrame helpers shared by several operators. All of them run in the JVM."""

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    floor,
    forall,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SWAP_ROUNDS = 64


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def range_partition(df: DataFrame, fraction: Column) -> DataFrame:
    """Range-partition by a value uniformly distributed from 0 to 1, avoiding an extra sampling pass."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        num_partitions,
        least(floor(fraction * num_partitions), lit(num_partitions - 1)).cast("int"),
    )


def text_or_empty(text: str) -> Column:
    """Return the text column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(text).cast("string"), lit("")))


def word_count(text: str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("bigint")


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and contains no null, infinite or NaN elements."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if `body` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def scan_array(
    values: Column,
    step: Callable[[Column, Column], Column],
    start: Column | None = None,
) -> Column:
    """Compute a prefix scan of an array: `start` (default 0), followed by the accumulator after each `step`.

    Appending to an array copies it, so results are accumulated in chunks of about sqrt(n) elements.
    """

    def append_state(acc: Column, value: Column) -> Column:
        return concat(acc, array(step(element_at(acc, -1), value)))

    def scan_in_chunks(items: Column) -> Column:
        chunk_size = ceil(sqrt(F.size(items) + 1)).cast("int")

        def append_chunk(acc: Column, chunk_start: Column) -> Column:
            chunk = aggregate(
                F.slice(items, chunk_start, chunk_size),
                array(element_at(acc, -1)),
                append_state,
            )
            return concat(acc, F.slice(chunk, 2, chunk_size))

        initial = lit(0).cast("bigint") if start is None else start
        return aggregate(
            sequence(lit(1), F.size(items) + 1, chunk_size),
            array(initial),
            append_chunk,
        )

    return let(values, scan_in_chunks)


def deterministic_uniform(*keys: Column | str) -> Column:
    """Return a pseudo-random value in (0, 1) that depends only on the keys, so it is stable across retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudo-random permutation of [0, `size`) seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table regardless of size.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = pmod(shiftrightunsigned(xxhash64(key, round_num), 1) - position, size)
        return when(
            xxhash64(key, round_num, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(SWAP_ROUNDS)), index.cast("bigint"), swap_or_not
    )
