"""Streaming queries that process all available data and stop. Reruns with the same `out_dir` are incremental."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.queries.files import SNAPSHOT_FILES
from wardlens.runtime import new_scratch_path
from wardlens.sources.storage import table_path
from wardlens.streaming import aggregates, facts, ingest, providers


def stream_snapshot_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new snapshot files to the raw tables and return a per-file ingestion audit."""
    raw_dir = out_dir or new_scratch_path(spark, "raw")
    ingest.start_snapshot_ingest(
        spark, table_path(data_dir, SNAPSHOT_FILES), raw_dir
    ).awaitTermination()
    return ingest.audit_ingested_files(spark, raw_dir)


def stream_fct_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append facts built from new measure rows and return the fact table."""
    out_dir = out_dir or new_scratch_path(spark, "stream")
    facts.start_fact_stream(spark, data_dir, out_dir).awaitTermination()
    return facts.read_facts(spark, out_dir)


def stream_dim_provider(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new roster rows into the provider dimension and return it."""
    out_dir = out_dir or new_scratch_path(spark, "stream")
    providers.start_dimension_stream(spark, data_dir, out_dir).awaitTermination()
    return providers.dimension_table(spark, out_dir).read()


def stream_provider_costs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the cost aggregates per provider and year with new charge rows, and return them."""
    out_dir = out_dir or new_scratch_path(spark, "stream")
    aggregates.PROVIDER_COSTS.start(spark, data_dir, out_dir).awaitTermination()
    return aggregates.PROVIDER_COSTS.table(spark, out_dir).read()


def stream_survey_pivot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the key survey metrics per provider and vintage with new patient survey rows, and return them."""
    out_dir = out_dir or new_scratch_path(spark, "stream")
    aggregates.SURVEY_PIVOT.start(spark, data_dir, out_dir).awaitTermination()
    return aggregates.SURVEY_PIVOT.table(spark, out_dir).read()
