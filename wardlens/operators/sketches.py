"""Approximate aggregates using mergeable sketches. Tasks shuffle a fixed-size sketch per group, not raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from wardlens.functions.quoting import identifier, sql_literal
from wardlens.operators.snapshots import build_timeline

# 2^14 registers or samples give a standard error of about 0.8%.
SKETCH_BITS = 14
RANK_ACCURACY = 10_000
MAX_TRACKED_ITEMS = 10_000
ALL_LABELS = "ALL"


def build_hll_sketches(df: DataFrame, label: str) -> DataFrame:
    """Build a HyperLogLog `sketch` and an exact non-null count (`filled_count`) per `label` and `column_name`."""

    def build_sketch_sql(name: str) -> str:
        quoted_name = identifier(name)
        # Hash the values first, because the sketch would skip empty strings.
        sketch = f"hll_sketch_agg(nvl2({quoted_name}, xxhash64({quoted_name}), NULL), {SKETCH_BITS})"
        return f"struct({sql_literal(name)} AS column_name, count({quoted_name}) AS filled_count, {sketch} AS sketch)"

    sketch_exprs = ", ".join(
        build_sketch_sql(name) for name in df.columns if name != label
    )
    return (
        df.groupBy(col(label).alias("label"))
        .agg(expr(f"array({sketch_exprs}) AS sketches"))
        .select("label", inline("sketches"))
    )


def estimate_distinct_counts(sketches_df: DataFrame, table: str) -> DataFrame:
    """Estimate each column's distinct count per label, and across all labels under the label 'ALL'.

    `sketches_df` is the union of the `build_hll_sketches` results for each table.
    """
    group_by = [table, "column_name"]
    return (
        sketches_df.groupingSets([[*group_by, "label"], group_by], *group_by, "label")
        .agg(
            grouping("label").alias("merged"),
            F.sum("filled_count").alias("filled_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
        .withColumn(
            "label", when(col("merged") == 1, ALL_LABELS).otherwise(col("label"))
        )
        .drop("merged")
    )


def approx_quantiles(
    df: DataFrame, group_by: str, value: str, quantiles: Sequence[float]
) -> DataFrame:
    """Return the exact `value_count` and an `estimate` within 0.01% of the true rank, per group and `quantile`."""
    return (
        df.filter(isnotnull(value))
        .groupBy(group_by)
        .agg(
            count("*").alias("value_count"),
            percentile_approx(value, list(quantiles), RANK_ACCURACY).alias("estimate"),
            lit(list(quantiles)).alias("quantile"),
        )
        .select(group_by, "value_count", inline(arrays_zip("quantile", "estimate")))
    )


def approx_key_overlap(
    left: DataFrame, right: DataFrame, key: str, left_label: str, right_label: str
) -> DataFrame:
    """Estimate `left_keys`, `right_keys` and `matched` for each pair of snapshots using theta sketches."""

    def build_theta_sketches(df: DataFrame, label: str, output_col: str) -> DataFrame:
        non_null_df = df.filter(isnotnull(key))
        return non_null_df.groupBy(label).agg(
            theta_sketch_agg(xxhash64(key), SKETCH_BITS).alias(output_col)
        )

    pairs_df = (
        build_theta_sketches(left, left_label, "left_sketch")
        .withColumn(right_label, explode(build_timeline(right, right_label)))
        .join(build_theta_sketches(right, right_label, "right_sketch"), right_label)
    )
    key_counts = [
        theta_sketch_estimate(f"{side}_sketch").alias(f"{side}_keys")
        for side in ("left", "right")
    ]
    overlap_count = theta_sketch_estimate(
        theta_intersection("left_sketch", "right_sketch")
    )
    return pairs_df.select(
        left_label,
        right_label,
        *key_counts,
        least(overlap_count, *key_counts).alias("matched"),
    )


def find_heavy_hitters(
    df: DataFrame, group_by: str, key: str, min_share: float
) -> DataFrame:
    """Find keys that account for roughly `min_share` or more of their group's rows.

    Returns `group_rows` and `approx_rows`, which a frequent-items sketch estimates to within 0.04% of `group_rows`.
    """
    num_candidates = 2 * int(1 / min_share) + 1
    return (
        df.groupBy(group_by)
        .agg(
            count("*").alias("group_rows"),
            expr(
                f"approx_top_k(`{key}`, {num_candidates}, {max(MAX_TRACKED_ITEMS, num_candidates)}) AS top"
            ),
        )
        .select(group_by, "group_rows", inline("top").alias(key, "approx_rows"))
        .filter(col("approx_rows") >= min_share * col("group_rows"))
    )
