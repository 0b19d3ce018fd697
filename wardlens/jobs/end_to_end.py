"""Run the full pipeline, from delivered CSV files to the findings.

The output directory contains `raw/` (the raw tables), `models/` (the marts and the check report) and `findings/`.
Every run is a full refresh, so late or corrected files only require a rerun.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.analyses import findings
from wardlens.jobs.build import CheckRun, build_models, check_models
from wardlens.jobs.load import load_raw_tables, write_raw_tables
from wardlens.operators.checks import Check
from wardlens.plans.rules import CHECKS
from wardlens.plans.warehouse import Warehouse
from wardlens.runtime import run_concurrently
from wardlens.sources.deliveries import open_delivery
from wardlens.sources.raw import RAW_TABLES, create_empty_raw
from wardlens.sources.storage import write_tables


@dataclass(frozen=True)
class PipelineResult:
    """Outputs of a full run: the published models, the check results, and the analyses keyed by name."""

    warehouse: Warehouse
    checks: CheckRun
    findings: dict[str, DataFrame]


def load_and_build(
    spark: SparkSession,
    snapshots_path: str,
    charges_path: str,
    out_dir: str,
    arrived_before: datetime.datetime | None = None,
) -> Warehouse:
    """Load both deliveries and build all models, optionally using only files that arrived before a cutoff."""
    deliveries = [
        open_delivery(spark, location) for location in (snapshots_path, charges_path)
    ]
    if arrived_before is not None:
        deliveries = [
            chunks_df.filter(col("arrived_at") < arrived_before)
            for chunks_df in deliveries
        ]
    raw_dir = f"{out_dir}/raw"
    loaded_tables = load_raw_tables(*deliveries, raw_dir)
    # Write an empty table where no files were delivered, so stale data from an earlier run is not reused.
    empty_tables = {
        name: create_empty_raw(spark, table)
        for name, table in RAW_TABLES.items()
        if name not in loaded_tables
    }
    write_raw_tables(spark, empty_tables, raw_dir)
    return build_models(spark, raw_dir, f"{out_dir}/models")


def write_findings(
    spark: SparkSession, warehouse: Warehouse, out_dir: str
) -> dict[str, DataFrame]:
    """Write the three main analyses."""
    mart_df = warehouse["mart_cost_vs_quality"]
    analyses = {
        "cost_vs_quality_findings": findings.cost_vs_quality_findings(mart_df),
        "safety_net_quality_gap": findings.safety_net_quality_gap(mart_df),
        "patient_experience_breakdown": findings.patient_experience_breakdown(
            mart_df, warehouse["stg_hcahps"]
        ),
    }
    return write_tables(spark, analyses, out_dir)


def run_end_to_end(
    spark: SparkSession,
    snapshots_path: str,
    charges_path: str,
    out_dir: str,
    arrived_before: datetime.datetime | None = None,
    checks: Sequence[Check] = CHECKS,
) -> PipelineResult:
    """Run the load, build, check and analysis steps. Failed checks are recorded but do not block any output."""
    warehouse = load_and_build(
        spark, snapshots_path, charges_path, out_dir, arrived_before
    )
    check_run, analyses = run_concurrently(
        spark,
        lambda: check_models(spark, warehouse, f"{out_dir}/models", checks),
        lambda: write_findings(spark, warehouse, f"{out_dir}/findings"),
    )
    return PipelineResult(warehouse, check_run, analyses)
