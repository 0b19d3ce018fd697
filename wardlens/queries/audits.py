"""Data quality audits of the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.analyses import audits
from wardlens.jobs.reconcile import reconcile_staging
from wardlens.runtime import new_scratch_path
from wardlens.sources.raw import (
    CHARGES,
    PROVIDER_TABLES,
    ROSTER,
    RawTable,
    read_all_raw_tables,
    read_raw,
)


def _read_provider_tables(spark: SparkSession, data_dir: str) -> audits.RawFrames:
    return {table: read_raw(spark, data_dir, table) for table in PROVIDER_TABLES}


def _keys(spark: SparkSession, data_dir: str, table: RawTable) -> DataFrame:
    return audits.select_provider_keys(read_raw(spark, data_dir, table), table)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate of every raw column per snapshot, flagging the columns with the highest rates."""
    return audits.null_profile(read_all_raw_tables(spark, data_dir))


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw columns that are populated in only some snapshots."""
    return audits.column_drift(read_all_raw_tables(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of every raw column, per snapshot and overall."""
    return audits.approx_distinct_profile(read_all_raw_tables(spark, data_dir))


def staging_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw rows dropped by staging and return their counts per table, snapshot and reason."""
    return reconcile_staging(
        spark,
        read_all_raw_tables(spark, data_dir),
        out_dir or new_scratch_path(spark, "dropped"),
    )


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw strings that the safe casts convert to null, with their occurrence counts."""
    return audits.cast_failures(_read_provider_tables(spark, data_dir))


def key_normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw provider keys that the models and the profiler normalize differently."""
    return audits.key_disagreements(_read_provider_tables(spark, data_dir))


def roster_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the providers per vintage, and those added or removed since the previous vintage."""
    return audits.roster_churn(_keys(spark, data_dir, ROSTER))


def roster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the providers present in every vintage, in any vintage, and in only some vintages."""
    return audits.roster_stability(_keys(spark, data_dir, ROSTER))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the providers in the latest charge year that match the latest roster."""
    return audits.join_coverage(
        _keys(spark, data_dir, CHARGES), _keys(spark, data_dir, ROSTER)
    )


def approx_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the join key overlap between each charge year and each roster vintage."""
    return audits.approx_join_coverage(
        _keys(spark, data_dir, CHARGES), _keys(spark, data_dir, ROSTER)
    )
