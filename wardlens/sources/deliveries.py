"""Read delivered CSV files, handling large files and encoding detection.

A delivery is either a directory tree or a Parquet table with one row per file (`file_id`, `file_name`, `arrived_at`,
`file_bytes`, and `vintage` for snapshots). In a directory tree, the top-level subdirectory name is the vintage.

Both are read as a DataFrame of *splits*. Each split has its file's `file_id`, `file_path`, `file_name`, `vintage`
and `arrived_at`, the file's `header` record, and a `body` of complete records as decoded text. A normal-sized file
is a single split. A larger file is read in blocks and yields multiple splits, with `is_first` set on the first.
"""

import datetime
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from wardlens.functions import csv_text
from wardlens.runtime import checkpoint_df, ensure_parallelism
from wardlens.sources.large_files import FILE_COLUMNS, chunks_to_splits, read_chunks
from wardlens.sources.storage import qualify_path, read_table

FILE_TABLE_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("vintage", StringType())
    .add("file_name", StringType())
    .add("arrived_at", TimestampType())
    .add("file_bytes", BinaryType())
)

# Maximum size in bytes of a file read whole by a single task. Configurable per session; does not affect results.
WHOLE_FILE_BYTES_KEY = "spark.wardlens.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 << 20

CSV_TREE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}

TimeRange = tuple[datetime.datetime, datetime.datetime]


def is_file_table(location: str) -> bool:
    """Return whether the delivery is a Parquet file table rather than a directory tree."""
    return location.rstrip("/").endswith(".parquet")


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return a delivery's CSV files as a file table. Zero-byte files in a directory tree are excluded."""
    if is_file_table(location):
        return filter_csv_files(read_table(spark, location, FILE_TABLE_SCHEMA))
    return binary_scan_to_file_table(_scan_directory(spark, location), location)


def open_texts(spark: SparkSession, location: str) -> DataFrame:
    """Read each CSV file in a delivery as one or more rows of decoded `text`, with its `encoding` and `length`."""
    whole_files, chunks = _read_delivery(spark, location)
    return (
        whole_files
        if chunks is None
        else whole_files.unionByName(chunks.select(whole_files.columns))
    )


def open_delivery(
    spark: SparkSession, location: str, arrived: TimeRange | None = None
) -> DataFrame:
    """Read the CSV files in a directory tree or file table as splits, optionally filtered by arrival time range."""
    whole_files, chunks = _read_delivery(spark, location, arrived)
    return (
        files_to_splits(whole_files)
        if chunks is None
        else files_to_splits(whole_files).unionByName(chunks_to_splits(chunks))
    )


def filter_csv_files(file_table: DataFrame) -> DataFrame:
    """Filter a file table to CSV files and add the `file_path` each would have in a directory tree."""
    path = expr("concat_ws('/', vintage, file_id, file_name)")
    return file_table.filter("endswith(file_name, '.csv')").withColumn(
        "file_path", path
    )


def binary_scan_to_file_table(binary_scan: DataFrame, root: str) -> DataFrame:
    """Convert a `binaryFile` scan of a directory tree to a file table."""
    files = binary_scan.selectExpr(
        "_metadata.file_path AS url",
        "modificationTime AS arrived_at",
        "length",
        "content AS file_bytes",
    )
    return files.withColumns(_path_metadata_columns(binary_scan.sparkSession, root))


def decode_files(files: DataFrame) -> DataFrame:
    """Replace each file's `file_bytes` with its `length`, detected `encoding` and decoded `text`."""
    content = col("file_bytes")
    return files.withColumn("encoding", csv_text.detect_encoding(content)).select(
        *FILE_COLUMNS,
        length(content).cast("bigint").alias("length"),
        "encoding",
        csv_text.decode_text(content, col("encoding")).alias("text"),
    )


def files_to_splits(decoded_files: DataFrame) -> DataFrame:
    """Convert each decoded file to a single split."""
    return decoded_files.select(
        *FILE_COLUMNS,
        csv_text.first_record("text").alias("header"),
        csv_text.drop_first_record("text").alias("body"),
        lit(True).alias("is_first"),
    )


def subdivide_large_splits(splits: DataFrame) -> DataFrame:
    """Subdivide oversized file table splits at record boundaries, so they can be read in parallel once stored."""
    is_oversized = octet_length("body") > _get_whole_file_bytes(splits.sparkSession)
    bodies = when(is_oversized, csv_text.split_record_chunks("body")).otherwise(
        array("body")
    )
    return splits.select("*", posexplode_outer(bodies)).selectExpr(
        *FILE_COLUMNS,
        "header",
        "coalesce(col, '') AS body",
        "is_first AND coalesce(pos, 0) = 0 AS is_first",
    )


def _get_whole_file_bytes(spark: SparkSession) -> int:
    # A file containing only a byte order mark has no lines, so it must be read whole.
    return max(
        int(spark.conf.get(WHOLE_FILE_BYTES_KEY, str(DEFAULT_WHOLE_FILE_BYTES))),
        len(csv_text.BYTE_ORDER_MARK),
    )


def _scan_directory(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.format("binaryFile").options(**CSV_TREE_OPTIONS).load(root)


def _read_delivery(
    spark: SparkSession, location: str, arrived: TimeRange | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the files decoded whole and the chunks of the larger files (None if no file needs chunking)."""

    def in_arrival_range(column: str) -> Column:
        return col(column).between(*arrived) if arrived else lit(True)

    if is_file_table(location):
        return (
            decode_files(
                ensure_parallelism(
                    list_files(spark, location).filter(in_arrival_range("arrived_at")),
                    "file_id",
                )
            ),
            None,
        )

    scan = _scan_directory(spark, location)
    max_bytes = _get_whole_file_bytes(spark)
    metadata_columns = _path_metadata_columns(spark, location)
    files = binary_scan_to_file_table(scan, location)
    scanned_count, large_count = files.agg(
        count("*"),
        count_if(in_arrival_range("arrived_at") & (col("length") > max_bytes)),
    ).first()
    whole_files = files.filter(
        in_arrival_range("arrived_at") & (col("length") <= max_bytes)
    )
    if scanned_count < len(scan._jdf.inputFiles()):
        whole_files = whole_files.unionByName(
            _list_empty_files(scan).withColumns(metadata_columns)
        )
    if not large_count:
        return decode_files(whole_files), None
    lines = spark.read.options(**CSV_TREE_OPTIONS).text(location, lineSep="\n")
    lines = lines.filter(
        in_arrival_range("_metadata.file_modification_time")
        & (col("_metadata.file_size") > max_bytes)
    )
    return decode_files(whole_files), read_chunks(lines, metadata_columns)


def _path_metadata_columns(spark: SparkSession, root: str) -> dict[str, Column]:
    """Derive metadata columns from a file's `url` relative to `root`. Filters on them prune files before reading."""
    depth = len(re.findall("[^/]+", qualify_path(spark, root)))
    relative_url = regexp_replace("url", rf"^([^/]+/+){{{depth}}}", "")
    path = url_decode(replace(relative_url, lit("+"), lit("%2B")))
    return {
        "file_id": xxhash64(path),
        "file_path": path,
        "file_name": substring_index(path, "/", -1),
        "vintage": when(path.contains("/"), substring_index(path, "/", 1)),
    }


def _list_empty_files(scan: DataFrame) -> DataFrame:
    """Return zero-byte files, which Spark lists but omits from scans. They often indicate a failed upload."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    # The file listing is already in the JVM, so avoid copying it to Python.
    urls = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        urls, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    without_scheme = regexp_replace("url", "^[^/]+/+", "").alias("location")
    listed_files = (
        DataFrame(dataset.toDF(), spark).toDF("url").select("url", without_scheme)
    )
    scanned_files = scan.selectExpr("_metadata.file_path AS url").select(without_scheme)
    return checkpoint_df(
        listed_files.join(scanned_files, "location", "anti")
    ).selectExpr(
        "url", "timestamp(NULL) AS arrived_at", "0L AS length", "X'' AS file_bytes"
    )
