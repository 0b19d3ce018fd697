"""Data quality audits of the raw tables: null rates, schema drift, cast failures and join key coverage."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from wardlens.functions.keys import clean_key, normalize_key
from wardlens.operators import profile, sketches, snapshots
from wardlens.operators.checks import count_values
from wardlens.operators.conform import union_with_source_column
from wardlens.plans.staging import RAW_COLUMN_TYPES
from wardlens.sources.raw import RawTable

RawFrames = Mapping[RawTable, DataFrame]

# A charge provider match rate below this suggests malformed join keys rather than different hospitals.
LOW_MATCH_THRESHOLD_PERCENT = 80

_COVERAGE_COLUMN_RENAMES = {
    "left_label": "release_year",
    "right_label": "vintage",
    "left_keys": "charge_providers",
    "right_keys": "roster_providers",
    "left_only": "charge_only",
    "right_only": "roster_only",
}


def _union_table_metrics(
    raw_dfs: RawFrames, metric_fn: Callable[[DataFrame, RawTable], DataFrame]
) -> DataFrame:
    return union_with_source_column(
        {table.name: metric_fn(df, table) for table, df in raw_dfs.items()},
        "table_name",
    )


def null_profile(raw_dfs: RawFrames) -> DataFrame:
    """Compute the null rate of every column per snapshot."""
    return _union_table_metrics(
        raw_dfs, lambda df, table: profile.null_profile(df, table.label)
    )


def column_drift(raw_dfs: RawFrames) -> DataFrame:
    """Find columns populated in only some snapshots, which indicates renamed, added or removed fields."""
    non_null_counts_df = _union_table_metrics(
        raw_dfs, lambda df, table: profile.count_non_null_values(df, table.label)
    )
    return profile.detect_column_drift(non_null_counts_df, "table_name")


def approx_distinct_profile(raw_dfs: RawFrames) -> DataFrame:
    """Estimate the distinct count of every column, per snapshot and overall."""
    sketches_df = _union_table_metrics(
        raw_dfs, lambda df, table: sketches.build_hll_sketches(df, table.label)
    )
    return sketches.estimate_distinct_counts(sketches_df, "table_name")


def cast_failures(raw_dfs: RawFrames) -> DataFrame:
    """Count the raw values that staging casts to null, so values like '1,234' stand out from suppression markers."""

    def find_table_cast_failures(df: DataFrame, table: RawTable) -> DataFrame:
        column_types = {
            name: data_type
            for name, data_type in RAW_COLUMN_TYPES.items()
            if name in table.schema.names
        }
        return profile.find_cast_failures(df, column_types)

    return count_values(
        _union_table_metrics(raw_dfs, find_table_cast_failures),
        "table_name",
        "column_name",
        "raw_value",
    )


def key_disagreements(raw_dfs: RawFrames) -> DataFrame:
    """Find raw keys that the models and the profiler normalize differently."""
    return (
        _union_table_metrics(
            raw_dfs, lambda df, table: df.selectExpr(f"{table.key} AS raw_key")
        )
        .withColumns(
            {"model_key": clean_key("raw_key"), "profile_key": normalize_key("raw_key")}
        )
        .filter("model_key != profile_key")
        .groupBy("table_name", "raw_key", "model_key", "profile_key")
        .agg(count("*").alias("row_count"))
    )


def select_provider_keys(df: DataFrame, table: RawTable) -> DataFrame:
    """Select a raw table's snapshot label and normalized `provider_key` as input for the key comparisons below."""
    return df.select(table.label, normalize_key(table.key).alias("provider_key"))


def roster_churn(roster_keys_df: DataFrame) -> DataFrame:
    """Count the providers in each vintage, and those added or dropped since the previous vintage."""
    churn_df = snapshots.key_churn(roster_keys_df, "provider_key", "vintage")
    return churn_df.toDF(
        "vintage", "providers", "new_providers", "dropped_providers"
    ).orderBy("vintage")


def roster_stability(roster_keys_df: DataFrame) -> DataFrame:
    """Count the providers present in all vintages, in at least one, and in only some."""
    return snapshots.key_stability(
        roster_keys_df, "provider_key", "vintage"
    ).withColumnRenamed("snapshots", "vintages")


def join_coverage(
    charge_keys_df: DataFrame,
    roster_keys_df: DataFrame,
    threshold: float = LOW_MATCH_THRESHOLD_PERCENT,
) -> DataFrame:
    """Match the latest charge year's providers to the latest roster, flagging a match rate below `threshold`."""
    overlap_df = snapshots.latest_key_overlap(
        charge_keys_df, roster_keys_df, "provider_key", "release_year", "vintage"
    )
    return overlap_df.withColumnsRenamed(_COVERAGE_COLUMN_RENAMES).withColumn(
        "low_match_warning", col("match_pct") < threshold
    )


def approx_join_coverage(
    charge_keys_df: DataFrame, roster_keys_df: DataFrame
) -> DataFrame:
    """Estimate the join key overlap between every charge year and every roster vintage."""
    overlap_df = sketches.approx_key_overlap(
        charge_keys_df, roster_keys_df, "provider_key", "release_year", "vintage"
    )
    return overlap_df.withColumnsRenamed(_COVERAGE_COLUMN_RENAMES)
