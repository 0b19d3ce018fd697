"""Incrementally append snapshot files to the raw tables as they arrive.

Each micro-batch writes its own `_batch` partition of each table, subpartitioned by vintage, and a retried batch
rewrites only the incomplete partitions. Records carry their source `_file_id`, and a manifest table lists every
ingested file, including header-only files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlens.jobs.load import classify_snapshot_files, union_vintages
from wardlens.operators.conform import union_by_name
from wardlens.operators.joins import lookup_join
from wardlens.runtime import (
    create_local_df,
    checkpoint_df,
    map_concurrently,
    ensure_parallelism,
)
from wardlens.sources.deliveries import (
    CSV_TREE_OPTIONS,
    FILE_TABLE_SCHEMA,
    filter_csv_files,
    decode_files,
    files_to_splits,
    is_file_table,
    open_delivery,
    subdivide_large_splits,
    binary_scan_to_file_table,
)
from wardlens.sources.large_files import materialize_by_file_type
from wardlens.sources.raw import SNAPSHOT_TABLES
from wardlens.sources.storage import exists, read_table, table_path, write_table
from wardlens.streaming.base import (
    DEFAULT_STREAM_OPTIONS,
    Pace,
    create_file_stream_reader,
    read_stream,
    start,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
INGESTED_FILES_TABLE = "ingested_files"
INGESTED_FILES_SCHEMA = "file_id bigint, table_name string, vintage string"
NULL_VINTAGE_PARTITION = "VINTAGE=__HIVE_DEFAULT_PARTITION__"


def _read_file_stream(spark: SparkSession, location: str, pace: Pace) -> DataFrame:
    if is_file_table(location):
        return filter_csv_files(read_stream(spark, location, FILE_TABLE_SCHEMA, pace))
    reader = (
        create_file_stream_reader(spark, pace)
        .format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**CSV_TREE_OPTIONS)
    )
    return binary_scan_to_file_table(reader.load(location), location).select(
        "file_id", "arrived_at"
    )


def _stage_file_chunks(files: DataFrame, location: str) -> DataFrame:
    """Return the file splits of a micro-batch, staged so that each table scans only its own splits."""
    if is_file_table(location):
        return materialize_by_file_type(
            subdivide_large_splits(
                files_to_splits(decode_files(ensure_parallelism(files, "file_id")))
            )
        )
    # A directory stream only lists new files. Read them as the batch load does, splitting large files across tasks.
    new_files = checkpoint_df(files)
    min_arrival, max_arrival = (
        column[0].as_py()
        for column in new_files.agg(F.min("arrived_at"), F.max("arrived_at"))
        .toArrow()
        .columns
    )
    splits = open_delivery(
        files.sparkSession, location, arrived=(min_arrival, max_arrival)
    )
    # Spark's streaming source skips zero-byte files. They have a null arrival time; keep them so they are detected.
    flagged_splits = lookup_join(
        splits, new_files.selectExpr("file_id", "true AS is_new"), ["file_id"], "left"
    )
    return flagged_splits.filter("is_new OR arrived_at IS NULL")


def start_snapshot_ingest(
    spark: SparkSession,
    location: str,
    raw_dir: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Stream new files from a delivery into the raw tables, preserving columns added by later files.

    A file that the batch load would reject fails the query before its micro-batch writes anything. Fix the file and
    restart the stream.
    """

    def append_batch(files: DataFrame, batch_id: int) -> None:
        splits = _stage_file_chunks(files, location).withColumn(
            "_file_id", col("file_id")
        )
        manifest = (
            classify_snapshot_files(splits)
            .filter("is_first")
            .select("file_id", "table_name", "vintage")
        )
        tables = {
            **union_vintages(splits, keep=["_file_id"]),
            INGESTED_FILES_TABLE: manifest,
        }

        def write_batch_partition(table_name: str) -> None:
            path = f"{table_path(raw_dir, table_name)}/_batch={batch_id}"
            if not exists(spark, f"{path}/_SUCCESS"):
                write_table(
                    tables[table_name],
                    path,
                    [] if table_name == INGESTED_FILES_TABLE else ["VINTAGE"],
                    NULL_VINTAGE_PARTITION,
                )

        map_concurrently(files.sparkSession, write_batch_partition, tables)

    files = _read_file_stream(spark, location, pace)
    return start(
        files.writeStream.foreachBatch(append_batch), raw_dir, "snapshot_ingest", pace
    )


def audit_ingested_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the stored row count, non-null field count and total character count for each ingested file."""

    def compute_row_metrics(path: str) -> DataFrame:
        records = spark.read.parquet(path, mergeSchema=True)
        fields = [
            f"`{name}`"
            for name in records.columns
            if name not in ("VINTAGE", "_batch", "_file_id")
        ]
        return records.selectExpr(
            "_file_id AS file_id",
            "1 AS row_count",
            f"{' + '.join(f'nvl2({field}, 1L, 0L)' for field in fields) or 0} AS filled_count",
            f"{' + '.join(f'coalesce(length({field}), 0L)' for field in fields) or 0} AS char_count",
        )

    schema = StructType.fromDDL(INGESTED_FILES_SCHEMA)
    manifest_path = table_path(raw_dir, INGESTED_FILES_TABLE)
    manifest = (
        read_table(spark, manifest_path, schema)
        if exists(spark, manifest_path)
        else create_local_df(spark, [], schema)
    )
    paths = [
        path
        for table in SNAPSHOT_TABLES
        if exists(spark, path := table_path(raw_dir, table.name))
    ]
    count_columns = ("row_count", "filled_count", "char_count")
    zero_counts = manifest.selectExpr(
        "file_id", *[f"0 AS {name}" for name in count_columns]
    )
    totals = (
        union_by_name(
            [zero_counts, *map_concurrently(spark, compute_row_metrics, paths).values()]
        )
        .groupBy("file_id")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
    return manifest.join(totals, "file_id")
