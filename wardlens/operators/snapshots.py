"""Operators for tables of appended full snapshots, each identified by a label that sorts chronologically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    size,
    struct,
)

MAX_LABELS = 100_000


def latest_label(df: DataFrame, label: str, partitions: Sequence[str] = ()) -> Column:
    """Return the table's latest label as an expression that Spark can use to prune partitions and row groups.

    By default this is a scalar subquery over all rows. If given, `partitions` must list every partition value in
    chronological order. They are probed newest first, and the first non-empty one is returned as a literal.
    """
    for partition_value in reversed(partitions):
        candidate = lit(partition_value).cast(df.schema[label].dataType)
        if not df.filter(col(label) == candidate).isEmpty():
            return candidate
    return df.agg(F.max(label)).scalar()


def filter_latest_snapshot(
    df: DataFrame, label: str, partitions: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of the table's latest snapshot, rather than the latest row per key."""
    return df.filter(col(label) == latest_label(df, label, partitions))


def get_first_seen_dates(df: DataFrame, key: str, date: str) -> DataFrame:
    """Return each key's earliest date across all snapshots as `first_seen_date`."""
    return df.groupBy(key).agg(F.min(date).alias("first_seen_date"))


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the greatest row when ordered by `columns`, with nulls sorting lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def list_labels(df: DataFrame, label: str) -> list:
    """Return the table's sorted distinct labels. Raise `ValueError` if there are more than `MAX_LABELS`."""
    rows = (
        df.select(label)
        .dropna()
        .distinct()
        .orderBy(label)
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(rows) > MAX_LABELS:
        raise ValueError(
            f"'{label}' has over {MAX_LABELS} values, so it does not label snapshots"
        )
    return [row[0] for row in rows]


def build_timeline(df: DataFrame, label: str) -> Column:
    """Return the table's sorted distinct labels as an array literal."""
    return lit(list_labels(df, label)).cast(
        f"array<{df.schema[label].dataType.simpleString()}>"
    )


def shift_label(timeline: Column, label: str, offset: int) -> Column:
    """Return the label `offset` snapshots later (earlier if negative), or null if that is out of bounds.

    `timeline` must contain the current label.
    """
    return get(
        timeline, (array_position(timeline, col(label)) - 1 + offset).cast("int")
    )


def _collect_labels_by_key(df: DataFrame, key: str, label: str) -> DataFrame:
    """Collect each key's distinct labels as `seen`. Even a hot key has at most one entry per snapshot."""
    return df.groupBy(key).agg(collect_set(label).alias("seen"))


def key_churn(df: DataFrame, key: str, label: str) -> DataFrame:
    """Count each snapshot's distinct `keys`, and its `new_keys` and `dropped_keys` since the previous snapshot.

    Null keys are not counted. Changes are null for the first snapshot, and a single snapshot yields no rows.
    """
    timeline = build_timeline(df, label)
    presence_df = (
        _collect_labels_by_key(df, key, label)
        .filter(size(timeline) > 1)
        .withColumn(label, explode(timeline))
        .select(
            label,
            col(key).isNotNull().cast("bigint").alias("counted"),
            array_contains("seen", col(label)).cast("int").alias("now"),
            array_contains("seen", shift_label(timeline, label, -1))
            .cast("int")
            .alias("before"),
        )
    )
    return presence_df.groupBy(label).agg(
        expr("sum(counted * now) AS keys"),
        expr("sum(counted * now * (1 - before)) AS new_keys"),
        expr("sum(counted * (1 - now) * before) AS dropped_keys"),
    )


def key_stability(df: DataFrame, key: str, label: str) -> DataFrame:
    """Count the keys present in all snapshots (`in_every`) and in at least one (`in_any`).

    A single snapshot yields no rows.
    """
    num_snapshots = len(list_labels(df, label))
    return (
        _collect_labels_by_key(df.dropna(subset=[key]), key, label)
        .agg(
            lit(num_snapshots).cast("bigint").alias("snapshots"),
            count_if(size("seen") == num_snapshots).alias("in_every"),
            count("*").alias("in_any"),
        )
        .withColumn("entered_or_exited", expr("in_any - in_every"))
        .filter("snapshots > 1")
    )


def latest_key_overlap(
    left: DataFrame, right: DataFrame, key: str, left_label: str, right_label: str
) -> DataFrame:
    """Compare the distinct keys of each table's latest snapshot, in one shuffle and without a join.

    Returns one row with both labels, `left_keys`, `right_keys`, `matched`, `match_pct` (of the left keys),
    `left_only` and `right_only`, or no rows if either table is empty.
    """
    left_keys = filter_latest_snapshot(left, left_label).select(
        key, lit(True).alias("is_left")
    )
    right_keys = filter_latest_snapshot(right, right_label).select(
        key, lit(False).alias("is_left")
    )
    return (
        left_keys.union(right_keys)
        .filter(isnotnull(key))
        .groupBy(key)
        .agg(
            bool_or("is_left").alias("on_left"),
            bool_or(~col("is_left")).alias("on_right"),
        )
        .agg(
            count_if("on_left").alias("left_keys"),
            count_if("on_right").alias("right_keys"),
            expr("count_if(on_left AND on_right) AS matched"),
        )
        .select(
            latest_label(left, left_label).alias("left_label"),
            latest_label(right, right_label).alias("right_label"),
            "*",
        )
        .dropna(subset=["left_label", "right_label"])
        .selectExpr(
            "*",
            "coalesce(try_divide(100D * matched, left_keys), 0) AS match_pct",
            "left_keys - matched AS left_only",
            "right_keys - matched AS right_only",
        )
    )
