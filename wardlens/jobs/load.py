"""Load delivered CSV files into the raw tables, with every column as a string.

All files are validated before anything is written. Values are not trimmed, cast or deduplicated.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    lit,
    raise_error,
    regexp_substr,
    when,
)

from wardlens.runtime import run_concurrently, create_local_df, map_concurrently
from wardlens.sources.deliveries import open_delivery
from wardlens.sources.raw import CHARGES, RAW_TABLES, SNAPSHOT_TABLES, RawTable
from wardlens.sources.stacking import union_csv_files, validate_and_infer_columns
from wardlens.sources.storage import table_path, write_table

log = logging.getLogger(__name__)

# Prefix for snapshot column names that would start with a digit. Not applied to charge files.
SNAPSHOT_DIGIT_PREFIX = "C_"
RELEASE_YEAR_PATTERN = r"20\d\d"


def classify_snapshot_files(chunks_df: DataFrame) -> DataFrame:
    """Filter to the snapshot files that map to a raw table and add its `table_name`."""
    map_entries = ", ".join(
        f"'{table.file_name}', '{table.name}'" for table in SNAPSHOT_TABLES
    )
    is_known_file = col("file_name").isin(
        [table.file_name for table in SNAPSHOT_TABLES]
    )
    return chunks_df.filter(is_known_file & isnotnull("vintage")).withColumn(
        "table_name", expr(f"map({map_entries})[file_name]")
    )


def release_year() -> Column:
    """Extract the first year in a charge file's name as a string. Fails the job if the name has no year."""
    error_message = format_string("%s has no year in its name", "file_path")
    return coalesce(
        regexp_substr("file_name", lit(RELEASE_YEAR_PATTERN)),
        raise_error(error_message),
    )


def union_vintages(
    chunks_df: DataFrame, keep: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Union the snapshot files of each raw table that has any, adding `VINTAGE` and the metadata columns in `keep`."""
    classified_df = classify_snapshot_files(chunks_df).withColumnRenamed(
        "vintage", "VINTAGE"
    )
    columns_by_table = validate_and_infer_columns(
        classified_df, col("table_name"), SNAPSHOT_DIGIT_PREFIX
    )

    def union_table_files(table_name: str) -> DataFrame:
        table_chunks_df = classified_df.filter(
            col("file_name") == RAW_TABLES[table_name].file_name
        )
        return union_csv_files(
            table_chunks_df,
            columns_by_table[table_name],
            ["VINTAGE", *keep],
            SNAPSHOT_DIGIT_PREFIX,
        )

    return map_concurrently(chunks_df.sparkSession, union_table_files, columns_by_table)


def union_release_years(chunks_df: DataFrame) -> dict[str, DataFrame]:
    """Union the charge files into the raw charges table, adding `RELEASE_YEAR`. Returns `{}` if there are no files."""
    with_year_df = chunks_df.withColumn("RELEASE_YEAR", release_year())
    columns_by_table = validate_and_infer_columns(
        with_year_df, when(col("RELEASE_YEAR") != "", CHARGES.name)
    )
    return {
        name: union_csv_files(with_year_df, columns, ["RELEASE_YEAR"])
        for name, columns in columns_by_table.items()
    }


def write_raw_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], raw_dir: str
) -> dict[str, DataFrame]:
    """Create or overwrite raw tables, partitioned by their label column, and return the stored tables."""

    def write(name: str) -> DataFrame:
        return write_table(
            tables[name], table_path(raw_dir, name), [RAW_TABLES[name].label.upper()]
        )

    return map_concurrently(spark, write, tables)


def _load(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    expected_tables: Iterable[RawTable],
    raw_dir: str,
) -> dict[str, DataFrame]:
    if missing_tables := [
        table.name for table in expected_tables if table.name not in tables
    ]:
        log.warning("No files were delivered for %s", ", ".join(missing_tables))
    return write_raw_tables(spark, tables, raw_dir)


def load_snapshots(
    spark: SparkSession, location: str, raw_dir: str
) -> dict[str, DataFrame]:
    """Load a delivery of snapshot files, skipping tables that have no files."""
    return _load(
        spark, union_vintages(open_delivery(spark, location)), SNAPSHOT_TABLES, raw_dir
    )


def load_charges(
    spark: SparkSession, location: str, raw_dir: str
) -> dict[str, DataFrame]:
    """Load a delivery of yearly charge files."""
    return _load(
        spark, union_release_years(open_delivery(spark, location)), [CHARGES], raw_dir
    )


def load_raw_tables(
    snapshot_chunks_df: DataFrame, charge_chunks_df: DataFrame, raw_dir: str
) -> dict[str, DataFrame]:
    """Load both opened deliveries. If either fails validation, no stored table is modified."""
    spark = snapshot_chunks_df.sparkSession
    snapshot_tables, charge_tables = run_concurrently(
        spark,
        lambda: union_vintages(snapshot_chunks_df),
        lambda: union_release_years(charge_chunks_df),
    )
    return _load(spark, snapshot_tables | charge_tables, RAW_TABLES.values(), raw_dir)


def audit_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each loaded table, plus a 'TOTAL' row with the overall row count."""
    row_counts = map_concurrently(spark, lambda name: tables[name].count(), tables)
    rows = [
        (name, count, len(tables[name].columns)) for name, count in row_counts.items()
    ]
    total_row = ("TOTAL", sum(row_counts.values()), None)
    return create_local_df(
        spark,
        [*rows, total_row],
        "table_name string, row_count bigint, column_count bigint",
    )
