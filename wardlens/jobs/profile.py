"""Profile deliveries before they are loaded."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from wardlens.analyses import audits, files
from wardlens.jobs.load import release_year
from wardlens.operators.snapshots import filter_latest_snapshot, list_labels
from wardlens.runtime import run_concurrently, create_local_df, checkpoint_df
from wardlens.sources.deliveries import open_delivery
from wardlens.sources.storage import exists, table_path, write_table, write_tables

log = logging.getLogger(__name__)

FILE_PROFILE_TABLE = "file_profile"
CHURN, STABILITY, COVERAGE = SIDE_OUTPUTS = (
    "roster_churn",
    "roster_stability",
    "join_coverage",
)


def profile_deliveries(
    spark: SparkSession, snapshots_path: str, charges_path: str | None, out_dir: str
) -> dict[str, DataFrame]:
    """Write `file_profile` and each side output whose input is available, and return them keyed by name.

    `roster_churn` and `roster_stability` require roster files from two vintages; `join_coverage` requires a roster
    and charge files. Skipped side outputs are truncated so that no rows remain from an earlier run.
    """
    snapshot_chunks_df = open_delivery(spark, snapshots_path).filter(
        isnotnull("vintage")
    )
    charge_chunks_df = (
        open_delivery(spark, charges_path)
        if charges_path is not None and exists(spark, charges_path)
        else None
    )
    profile_df, side_outputs = run_concurrently(
        spark,
        lambda: write_table(
            files.profile_files(snapshot_chunks_df),
            table_path(out_dir, FILE_PROFILE_TABLE),
        ),
        lambda: write_tables(
            spark,
            _compare_keys(
                snapshot_chunks_df.filter(files.is_roster()), charge_chunks_df
            ),
            out_dir,
        ),
    )

    for name in SIDE_OUTPUTS:
        if name not in side_outputs:
            log.info("Skipped %s, whose input is missing", name)
            _truncate_if_exists(spark, table_path(out_dir, name))
    if (
        COVERAGE in side_outputs
        and (coverage := side_outputs[COVERAGE].first()).low_match_warning
    ):
        log.warning(
            "Only %.1f%% of the billing providers are on the roster; check their keys",
            coverage.match_pct,
        )
    return {FILE_PROFILE_TABLE: profile_df, **side_outputs}


def _compare_keys(
    roster_chunks_df: DataFrame, charge_chunks_df: DataFrame | None
) -> dict[str, DataFrame]:
    scan_tasks = [lambda: _get_distinct_keys(roster_chunks_df, "vintage")]
    if charge_chunks_df is not None:
        latest_chunks_df = filter_latest_snapshot(
            charge_chunks_df.withColumn("release_year", release_year()), "release_year"
        )
        scan_tasks.append(lambda: _get_distinct_keys(latest_chunks_df, "release_year"))
    roster_keys_df, *charge_key_dfs = run_concurrently(
        roster_chunks_df.sparkSession, *scan_tasks
    )

    outputs = {}
    vintages = list_labels(roster_keys_df, "vintage")
    if len(vintages) > 1:
        outputs |= {
            CHURN: audits.roster_churn(roster_keys_df),
            STABILITY: audits.roster_stability(roster_keys_df),
        }
    if vintages and charge_key_dfs and not charge_key_dfs[0].isEmpty():
        outputs[COVERAGE] = audits.join_coverage(charge_key_dfs[0], roster_keys_df)
    return outputs


def _get_distinct_keys(chunks_df: DataFrame, label_col: str) -> DataFrame:
    return checkpoint_df(files.extract_provider_keys(chunks_df, label_col).distinct())


def _truncate_if_exists(spark: SparkSession, path: str) -> None:
    if exists(spark, f"{path}/_SUCCESS"):
        write_table(create_local_df(spark, [], spark.read.parquet(path).schema), path)
