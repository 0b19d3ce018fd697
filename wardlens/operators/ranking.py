"""Exact ranks, buckets and quantiles that avoid processing a whole table or group in a single task.

An ordered window processes each group in a single task. These operators range-partition the rows instead, so a
large group spans many tasks. Each task counts within its own partition, and the sizes of the preceding
partitions are then added as offsets. Range boundaries come from a sample, so the partitioned data is
checkpointed before it is read twice.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from wardlens.operators.joins import lookup_join
from wardlens.runtime import materialize, checkpoint_df


def _asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in columns]


def sort_report(df: DataFrame, *columns: str) -> DataFrame:
    """Sort a report ascending, with nulls last."""
    return df.orderBy(_asc_nulls_last(columns))


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    Rows are sorted ascending with nulls last. Ties on all `order_by` columns are broken arbitrarily.
    """
    sort_cols = _asc_nulls_last([*group_by, *order_by])
    # Use the input partition ID as the last range key, so that even identical rows spread across partitions.
    partitioned_df = df.withColumn("_range", spark_partition_id()).repartitionByRange(
        *sort_cols, "_range"
    )
    sorted_df = checkpoint_df(
        partitioned_df.sortWithinPartitions(sort_cols).withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )

    # Collect one row per partition. Row IDs are consecutive within a partition, so one offset maps them to positions.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_row_id
        total_rows += row_count
    position = expr(
        f"_row + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    numbered_df = sorted_df.withColumn("position", position).drop("_range", "_row")
    if not group_by:
        return numbered_df.withColumn("group_size", lit(total_rows).cast("bigint"))

    # Struct equality is null-safe on fields, so a struct join key preserves groups with null keys.
    numbered_df = numbered_df.withColumn("_group", struct(*group_by))
    group_stats_df = numbered_df.groupBy("_group").agg(
        F.min("position").alias("_start"), count("*").alias("group_size")
    )
    return (
        lookup_join(numbered_df, materialize(group_stats_df), ["_group"])
        .withColumn("position", expr("position - _start + 1"))
        .drop("_group", "_start")
    )


def assign_quantile_buckets(
    df: DataFrame,
    order_by: Sequence[str],
    num_buckets: int,
    output_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Split each group into `num_buckets` ordered buckets of near-equal size, larger buckets first, like `ntile`."""
    if num_buckets < 1:
        raise ValueError(f"Need at least one bucket, not {num_buckets}")
    base_size = f"(group_size DIV {num_buckets})"
    remainder = f"(group_size % {num_buckets})"
    bucket = expr(
        f"""1 + CASE WHEN position <= {remainder} * ({base_size} + 1) THEN (position - 1) DIV ({base_size} + 1)
                     ELSE (position - 1 - {remainder}) DIV {base_size} END"""
    )
    return add_row_numbers(df, order_by, group_by).select(
        *df.columns, bucket.alias(output_col)
    )


def _range_partition_values(
    df: DataFrame, group_by: Sequence[str], value: str, weight: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct values tagged with their `_slice`, and the cumulative weight preceding each slice.

    A slice is the part of a group that falls in one range partition.
    """
    weights_df = df.groupBy(*group_by, value).agg(
        (F.sum(weight) if weight else count("*")).alias("weight_at")
    )
    partitioned_df = weights_df.repartitionByRange(*_asc_nulls_last([*group_by, value]))
    values_df = checkpoint_df(
        partitioned_df.select(
            struct(spark_partition_id().alias("_range"), *group_by).alias("_slice"),
            value,
            "weight_at",
        )
    )

    group_window = Window.partitionBy(*[f"_slice.{name}" for name in group_by])
    slices_df = (
        values_df.groupBy("_slice")
        .agg(F.sum("weight_at").alias("_weight"))
        .withColumn(
            "_earlier",
            F.sum("_weight").over(group_window.orderBy("_slice._range"))
            - col("_weight"),
        )
        .withColumn("group_weight", F.sum("_weight").over(group_window))
    )
    return values_df, slices_df


def _accumulate_weights(
    values_df: DataFrame, slices_df: DataFrame, value: str
) -> DataFrame:
    running_total = col("_earlier") + F.sum("weight_at").over(
        Window.partitionBy("_slice").orderBy(_asc_nulls_last([value]))
    )
    return (
        values_df.join(slices_df, "_slice")
        .select(
            "_slice.*",
            value,
            "weight_at",
            running_total.alias("weight_through"),
            "group_weight",
        )
        .drop("_range")
    )


def cumulative_weights(
    df: DataFrame, group_by: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Compute the cumulative distribution of `value` in each group, with one row per distinct value.

    `weight_at` is the total weight of the rows with that value, `weight_through` is the cumulative weight up to
    and including it, and `group_weight` is the group total. If `weight` is omitted, every row has weight 1.
    """
    return _accumulate_weights(
        *_range_partition_values(df, group_by, value, weight), value
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    quantiles: Mapping[str, Fraction],
    weight: str | None = None,
) -> DataFrame:
    """Compute each named quantile per group: the smallest value whose cumulative weight fraction reaches it.

    Weights must be positive. Quantiles are compared as exact fractions, without interpolation. Nulls are ignored.
    """

    def build_predicate(weight_expr: str, operator: str, quantile: Fraction) -> str:
        return f"({weight_expr}) * {quantile.denominator}BD {operator} group_weight * {quantile.numerator}BD"

    values_df, slices_df = _range_partition_values(
        df.filter(isnotnull(value)), group_by, value, weight
    )
    # Only the slices that contain a requested quantile need to be sorted.
    contains_quantile = " OR ".join(
        f"{build_predicate('_earlier', '<=', quantile)} AND {build_predicate('_earlier + _weight', '>=', quantile)}"
        for quantile in quantiles.values()
    )
    quantile_aggs = [
        F.min(
            when(expr(build_predicate("weight_through", ">=", quantile)), col(value))
        ).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        _accumulate_weights(
            values_df, materialize(slices_df.filter(contains_quantile)), value
        )
        .groupBy(*group_by)
        .agg(*quantile_aggs)
    )
