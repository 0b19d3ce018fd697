"""Reconcile raw and staged row counts, recording a reason for every row that staging drops."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, isnull, lit, row_number, when

from wardlens.functions.casts import trim_text
from wardlens.operators.conform import is_positive_count, union_with_source_column
from wardlens.sources.raw import CHARGES, FOOTNOTES, RawTable
from wardlens.sources.storage import write_tables

DROP_REASONS = ("null_key", "null_measure", "bad_discharges", "merged_repeats")


def with_drop_reason(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Add `drop_reason`: the first reason that staging drops the row, or null if the row is kept."""
    null_key, null_measure, bad_discharges, merged_repeats = DROP_REASONS
    reason = when(isnull(table.key), null_key)
    if table.measure:
        reason = reason.when(isnull(table.measure), null_measure)
    if table == CHARGES:
        reason = reason.when(~is_positive_count("tot_dschrgs"), bad_discharges)
    if table == FOOTNOTES:
        # The lookup table has a few dozen rows per vintage regardless of provider count, so a window is safe.
        dedup_window = Window.partitionBy(
            table.label, *map(trim_text, table.columns)
        ).orderBy(*table.columns)
        reason = reason.when(row_number().over(dedup_window) > 1, merged_repeats)
    existing_columns = {name.lower() for name in raw_df.columns}
    missing_columns = {
        name: lit(None).cast("string")
        for name in table.columns
        if name not in existing_columns
    }
    return (
        raw_df.withColumns(missing_columns)
        .withColumn("drop_reason", reason)
        .drop(*missing_columns)
    )


def reconcile_staging(
    spark: SparkSession, raw_dfs: Mapping[RawTable, DataFrame], out_dir: str
) -> DataFrame:
    """Write each table's dropped rows unchanged to `<table>_dropped`, and return row counts per label and reason."""
    flagged_dfs = {table: with_drop_reason(df, table) for table, df in raw_dfs.items()}
    dropped_dfs = {
        f"{table.name}_dropped": df.filter("drop_reason IS NOT NULL")
        for table, df in flagged_dfs.items()
    }
    write_tables(spark, dropped_dfs, out_dir)

    reason_dfs = {
        table.name: df.selectExpr(f"{table.label} AS label", "drop_reason")
        for table, df in flagged_dfs.items()
    }
    return (
        union_with_source_column(reason_dfs, "table_name")
        .groupBy("table_name", "label")
        .agg(
            count("*").alias("raw_rows"),
            *[
                count_if(col("drop_reason") == reason).alias(reason)
                for reason in DROP_REASONS
            ],
            count_if(isnull("drop_reason")).alias("staged_rows"),
        )
    )
