"""Parquet table I/O on any file system that Spark supports. Table `t` is stored at `<directory>/t.parquet`."""

import datetime
import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.functions.quoting import identifier
from wardlens.runtime import create_local_df, map_concurrently

log = logging.getLogger(__name__)

BACKUP_DIR = "_replaced"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def _move(spark: SparkSession, source: str, target: str) -> None:
    (file_system, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"Could not move {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the partition values of `column` as they appear in the table's directory names.

    Returns an empty list unless all of the table's data is in top-level partitions of `column`.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    values = []
    for status in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    ):
        name, is_partition, value = status.getPath().getName().partition("=")
        if is_partition and name.lower() == column.lower():
            values.append(value)
        elif is_partition or not name.startswith(("_", ".")):
            return []
    return values


def table_path(directory: str, name: str) -> str:
    """Return the path of a table within a directory."""
    return f"{str(directory).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its declared columns, order and types.

    Spark would otherwise move partition columns last and infer a partition value such as '2024' as a number.
    """
    df = spark.read.schema(schema).parquet(path)
    if df.columns == schema.names:
        return df
    return df.selectExpr(*map(identifier, schema.names))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    empty_partition: str = "",
) -> DataFrame:
    """Create or overwrite a table, and return a DataFrame that reads it back.

    Data is written to a staging directory and swapped in once complete, so a failed write leaves the existing table
    intact. The previous table is moved to `_replaced`, where it remains for rollback or cleanup by a retention policy.
    """
    spark = df.sparkSession
    parent_dir, _, name = qualify_path(spark, path).rpartition("/")
    write_id = (
        f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    )
    staging_path = f"{parent_dir}/_staged-{write_id}"
    df.write.option("partitionOverwriteMode", "static").parquet(
        staging_path, partitionBy=list(partition_by) or None
    )
    if partition_by and not any(
        "=" in entry for entry in list_names(spark, staging_path)
    ):
        # An empty partitioned write produces no data files, so write one to preserve the schema.
        create_local_df(spark, [], df.schema).write.parquet(
            f"{staging_path}/{empty_partition}", "append"
        )
    if exists(spark, path):
        _move(spark, path, f"{parent_dir}/{BACKUP_DIR}/{write_id}-{name}")
    _move(spark, staging_path, path)
    spark.catalog.refreshByPath(path)
    log.info("Wrote %s", path)
    return read_table(spark, path, df.schema)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], directory: str
) -> dict[str, DataFrame]:
    """Create or overwrite independent tables concurrently, and return DataFrames that read them back."""
    return map_concurrently(
        spark,
        lambda name: write_table(tables[name], table_path(directory, name)),
        tables,
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `df`. They are swapped in after all tasks succeed."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_by)
    )
