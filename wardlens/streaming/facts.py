"""Append to the quality fact table as rows arrive in the four measure tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlens.plans.warehouse import MODELS, Warehouse, infer_model_schema
from wardlens.sources.raw import MEASURE_TABLES, RawTable, read_raw
from wardlens.sources.storage import read_table, table_path
from wardlens.streaming.base import DEFAULT_STREAM_OPTIONS, Pace, read_raw_stream, start

FACT_MODEL = MODELS["fct_quality"]


def start_fact_stream(
    spark: SparkSession, raw_dir: str, out_dir: str, pace: Pace = DEFAULT_STREAM_OPTIONS
) -> StreamingQuery:
    """Run the fact model over the streaming measure tables and a static snapshot of the footnotes taken at startup.

    The model is stateless, and Spark's file sink commits each micro-batch exactly once.
    """

    def read_source(table: RawTable) -> DataFrame:
        is_streaming = table in MEASURE_TABLES
        return (
            read_raw_stream(spark, raw_dir, table, pace)
            if is_streaming
            else read_raw(spark, raw_dir, table)
        )

    writer = (
        Warehouse(read_source)[FACT_MODEL.name]
        .writeStream.format("parquet")
        .partitionBy(*FACT_MODEL.partition_by)
        .option("path", table_path(out_dir, FACT_MODEL.name))
    )
    return start(writer, out_dir, FACT_MODEL.name, pace)


def read_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the fact rows from all committed micro-batches."""
    return read_table(
        spark,
        table_path(out_dir, FACT_MODEL.name),
        infer_model_schema(spark, FACT_MODEL.name),
    )
