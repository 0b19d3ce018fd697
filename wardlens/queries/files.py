"""Queries on the source CSV files stored in the file tables `snapshot_files` and `charge_files`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.analyses import files
from wardlens.jobs import load
from wardlens.jobs.end_to_end import run_end_to_end
from wardlens.jobs.profile import profile_deliveries
from wardlens.operators.conform import union_with_source_column
from wardlens.operators.profile import profile_text_volume
from wardlens.runtime import new_scratch_path
from wardlens.sources.deliveries import list_files, open_delivery, open_texts
from wardlens.sources.raw import (
    CHARGES,
    ROSTER,
    select_declared_columns,
    create_empty_raw,
)
from wardlens.sources.storage import table_path

SNAPSHOT_FILES = "snapshot_files"
CHARGE_FILES = "charge_files"


def get_file_table_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the snapshot and charge file tables."""
    return table_path(data_dir, SNAPSHOT_FILES), table_path(data_dir, CHARGE_FILES)


def _pieces(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return open_delivery(spark, table_path(data_dir, source))


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing file types and the number of late-arriving ones per vintage."""
    return files.delivery_completeness(
        list_files(spark, table_path(data_dir, SNAPSHOT_FILES))
    )


def file_encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's encoding, detected from the whole file, with its byte and character counts."""
    reports = {
        source: files.encoding_report(open_texts(spark, table_path(data_dir, source)))
        for source in (SNAPSHOT_FILES, CHARGE_FILES)
    }
    return union_with_source_column(reports, "source").drop("file_path")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every header field of every CSV file to its normalized column name."""
    prefixes = {SNAPSHOT_FILES: load.SNAPSHOT_DIGIT_PREFIX, CHARGE_FILES: ""}
    header_maps = {
        source: files.header_map(_pieces(spark, data_dir, source), prefix)
        for source, prefix in prefixes.items()
    }
    return union_with_source_column(header_maps, "source").drop("file_path")


def stack_roster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all roster files, aligning renamed and reordered columns by name."""
    roster_chunks_df = _pieces(spark, data_dir, SNAPSHOT_FILES).filter(
        col("file_name") == ROSTER.file_name
    )
    return select_declared_columns(
        load.union_vintages(roster_chunks_df).get(
            ROSTER.name, create_empty_raw(spark, ROSTER)
        ),
        ROSTER,
    )


def extract_provider_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider keys per vintage and file type, regardless of which header the key column uses."""
    return files.provider_key_sets(_pieces(spark, data_dir, SNAPSHOT_FILES))


def profile_snapshot_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the profiling job and return its per-file profile."""
    outputs = profile_deliveries(
        spark,
        *get_file_table_paths(data_dir),
        out_dir or new_scratch_path(spark, "profile")
    )
    return outputs["file_profile"].drop("file_path")


def load_snapshot_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the snapshot files and return row, value and character counts per table, vintage and column."""
    loaded_tables = load.load_snapshots(
        spark,
        table_path(data_dir, SNAPSHOT_FILES),
        out_dir or new_scratch_path(spark, "raw"),
    )
    tables = loaded_tables or {ROSTER.name: create_empty_raw(spark, ROSTER)}
    return union_with_source_column(
        {name: profile_text_volume(df, "vintage") for name, df in tables.items()},
        "table_name",
    )


def load_charge_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the charge files and return the loaded records with the columns that the models read."""
    loaded_tables = load.load_charges(
        spark,
        table_path(data_dir, CHARGE_FILES),
        out_dir or new_scratch_path(spark, "raw"),
    )
    return select_declared_columns(
        loaded_tables.get(CHARGES.name, create_empty_raw(spark, CHARGES)), CHARGES
    )


def load_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all files and return each raw table's row and column counts, with a grand total."""
    deliveries = [open_delivery(spark, path) for path in get_file_table_paths(data_dir)]
    return load.audit_tables(
        spark,
        load.load_raw_tables(*deliveries, out_dir or new_scratch_path(spark, "raw")),
    )


def files_to_findings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline (load, build, check, analyse) and return the cost vs. quality findings."""
    result = run_end_to_end(
        spark,
        *get_file_table_paths(data_dir),
        out_dir or new_scratch_path(spark, "warehouse")
    )
    return result.findings["cost_vs_quality_findings"].orderBy("charge_quartile")
