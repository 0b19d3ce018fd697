"""Shared streaming helpers for reading Parquet tables incrementally and starting checkpointed queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wardlens.sources.raw import RawTable
from wardlens.sources.storage import is_file, table_path


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    Without an `interval` such as '5 minutes', the stream processes all available data and stops. Each micro-batch
    reads about `bytes_per_batch`, so a backlog is committed incrementally rather than all at the end.
    """

    interval: str | None = None
    bytes_per_batch: int = 256 << 30


DEFAULT_STREAM_OPTIONS = Pace()


def create_file_stream_reader(
    spark: SparkSession, stream_options: Pace
) -> DataStreamReader:
    """Create a file stream reader. Spark's default `maxFileAge` would skip files over a week older than the newest."""
    return spark.readStream.options(
        maxBytesPerTrigger=stream_options.bytes_per_batch, maxFileAge="36500d"
    )


def read_stream(
    spark: SparkSession, path: str, schema: StructType, stream_options: Pace
) -> DataFrame:
    """Read a Parquet table as a stream that picks up files as they are added."""
    if is_file(spark, path):
        # The file source accepts directories and glob patterns, but not the path of a single file.
        parent_dir, separator, name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{name}}}"
    return (
        create_file_stream_reader(spark, stream_options)
        .schema(schema)
        .parquet(path)
        .selectExpr(*schema.names)
    )


def read_raw_stream(
    spark: SparkSession, raw_dir: str, table: RawTable, stream_options: Pace
) -> DataFrame:
    """Read a raw table as a stream."""
    return read_stream(
        spark, table_path(raw_dir, table.name), table.schema, stream_options
    )


def start(
    writer: DataStreamWriter, out_dir: str, name: str, stream_options: Pace
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in its output directory."""
    trigger = (
        {"processingTime": stream_options.interval}
        if stream_options.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{out_dir}/progress/{name}")
        .trigger(**trigger)
        .start()
    )
