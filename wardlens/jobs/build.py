"""Publish the models as temp views and stored tables, and run data quality checks on them."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from wardlens.operators.checks import (
    ERROR,
    WARN,
    Check,
    CheckResult,
    union_violations,
    build_quality_report,
    run_checks,
    get_overall_status,
)
from wardlens.plans.rules import CHECKS
from wardlens.plans.warehouse import MODELS, Warehouse
from wardlens.runtime import run_concurrently, create_local_df, map_concurrently
from wardlens.sources.raw import RAW_TABLES
from wardlens.sources.storage import read_table, table_path, write_table

log = logging.getLogger(__name__)

SKIPPED = "skipped"
REPORT_TABLE = "check_report"
VIOLATIONS_TABLE = "check_violations"


def plan_build_steps() -> list[list[str]]:
    """Group the models, in declaration order, into steps of mutually independent models from the same layer."""
    steps: list[list[str]] = []
    for name, model in MODELS.items():
        if not steps or any(
            other in model.inputs or MODELS[other].layer != model.layer
            for other in steps[-1]
        ):
            steps.append([])
        steps[-1].append(name)
    return steps


def materialize_model(warehouse: Warehouse, name: str, out_dir: str) -> DataFrame:
    """Create or overwrite a model's table. Models that are planned afterwards read from the stored table."""
    warehouse[name] = write_table(
        warehouse[name], table_path(out_dir, name), MODELS[name].partition_by
    )
    if MODELS[name].partition_by:
        warehouse.note_partitions(name, out_dir, MODELS[name].partition_by[0])
    return warehouse[name]


def publish_models(
    spark: SparkSession, warehouse: Warehouse, names: Sequence[str], out_dir: str
) -> None:
    """Publish independent models concurrently: materialize the marts and register every model as a temp view."""

    def publish_model(name: str) -> None:
        if MODELS[name].materialization == "table":
            materialize_model(warehouse, name, out_dir)
        warehouse[name].createOrReplaceTempView(name)

    map_concurrently(spark, publish_model, names)


def _open_for_build(spark: SparkSession, raw_dir: str) -> Warehouse:
    """Open the warehouse and validate vintage labels before anything is published.

    Views are planned concurrently with any scan that the validation needs.
    """
    warehouse = Warehouse.open(spark, raw_dir)
    map_concurrently(
        spark,
        lambda table: warehouse.note_partitions(table.name, raw_dir, table.label),
        RAW_TABLES.values(),
    )
    views = [name for name, model in MODELS.items() if model.materialization == "view"]
    run_concurrently(
        spark,
        warehouse.require_valid_vintages,
        lambda: map_concurrently(spark, warehouse.get, views),
    )
    return warehouse


def build_models(spark: SparkSession, raw_dir: str, out_dir: str) -> Warehouse:
    """Build and publish all models from the raw tables. No checks run, but an invalid label fails the build."""
    warehouse = _open_for_build(spark, raw_dir)
    for step in plan_build_steps():
        publish_models(spark, warehouse, step, out_dir)
    return warehouse


def register_built_models(spark: SparkSession, raw_dir: str, out_dir: str) -> Warehouse:
    """Register the models from an earlier build as temp views in this session, without rebuilding them."""
    warehouse = Warehouse.open(spark, raw_dir)
    for name, model in MODELS.items():
        path = table_path(out_dir, name)
        if model.partition_by:
            warehouse[name] = read_table(spark, path, warehouse[name].schema)
        elif model.materialization == "table":
            warehouse[name] = spark.read.parquet(path)
        warehouse[name].createOrReplaceTempView(name)
    return warehouse


def describe_models(spark: SparkSession) -> DataFrame:
    """Return the row, column and distinct provider counts of each model published in the session."""

    def describe_model(name: str) -> tuple:
        model, df = MODELS[name], spark.table(name)
        distinct_providers = (
            count_distinct("provider_ccn")
            if "provider_ccn" in df.columns
            else lit(None)
        )
        row_count, provider_count = df.agg(count("*"), distinct_providers).collect()[0]
        return (
            name,
            model.layer,
            model.materialization,
            row_count,
            len(df.columns),
            provider_count,
        )

    return create_local_df(
        spark,
        map_concurrently(spark, describe_model, MODELS).values(),
        """model string, layer string, materialization string,
           row_count bigint, column_count bigint, provider_count bigint""",
    )


@dataclass(frozen=True)
class CheckRun:
    """The results of a set of checks and their stored report."""

    results: Sequence[CheckResult]
    report: DataFrame

    @property
    def failed(self) -> bool:
        """Whether any check of severity 'error' failed. Warnings do not count."""
        return get_overall_status(self.results) == ERROR


def _write_check_report(
    spark: SparkSession, results: Sequence[CheckResult], out_dir: str
) -> CheckRun:
    for check, _, failures in results:
        if failures:
            level = logging.ERROR if check.severity == ERROR else logging.WARNING
            log.log(
                level,
                "%s on %s (%s) failed %d times",
                check.check_type,
                check.model,
                check.column_name,
                failures,
            )
    log.info("Verdict of %d checks: %s", len(results), get_overall_status(results))
    report = build_quality_report(spark, results).coalesce(1)
    return CheckRun(results, write_table(report, table_path(out_dir, REPORT_TABLE)))


def check_models(
    spark: SparkSession,
    warehouse: Warehouse,
    out_dir: str,
    checks: Sequence[Check] = CHECKS,
) -> CheckRun:
    """Run the checks on all models and write their report."""
    return _write_check_report(spark, run_checks(spark, warehouse, checks), out_dir)


def write_violations(
    spark: SparkSession, warehouse: Warehouse, check_run: CheckRun, out_dir: str
) -> DataFrame:
    """Write the violating rows and values for every failed check."""
    return write_table(
        union_violations(spark, warehouse, check_run.results),
        table_path(out_dir, VIOLATIONS_TABLE),
    )


@dataclass(frozen=True)
class GatedBuild:
    """The result of a gated build: one `summary` row per model, and the checks that ran."""

    warehouse: Warehouse
    summary: DataFrame
    checks: CheckRun


def build_gated(
    spark: SparkSession, raw_dir: str, out_dir: str, checks: Sequence[Check] = CHECKS
) -> GatedBuild:
    """Build and check step by step, skipping everything downstream of a model that fails an error-level check.

    A skipped model's table from an earlier build is left unchanged.
    """
    warehouse = _open_for_build(spark, raw_dir)
    results_by_model: dict[str, list[CheckResult]] = {}

    def is_valid_input(name: str) -> bool:
        return name not in MODELS or (
            name in results_by_model
            and get_overall_status(results_by_model[name]) != ERROR
        )

    for step in plan_build_steps():
        ready_models = [
            name for name in step if all(map(is_valid_input, MODELS[name].inputs))
        ]
        publish_models(spark, warehouse, ready_models, out_dir)
        results_by_model.update({name: [] for name in ready_models})
        runnable_checks = [
            check
            for check in checks
            if check.model in ready_models and check.needs <= results_by_model.keys()
        ]
        for result in run_checks(spark, warehouse, runnable_checks):
            results_by_model[result.check.model].append(result)

    def summarize_model(name: str) -> tuple:
        if name not in results_by_model:
            return name, SKIPPED, None, 0, 0, 0
        results = results_by_model[name]
        status_counts = Counter(result.status for result in results)
        row_count = results[0].rows_checked if results else warehouse[name].count()
        return (
            name,
            get_overall_status(results),
            row_count,
            len(results),
            status_counts[WARN],
            status_counts[ERROR],
        )

    summary = create_local_df(
        spark,
        map(summarize_model, MODELS),
        """model string, status string, row_count bigint,
           checks_run bigint, checks_warned bigint, checks_errored bigint""",
    )
    results = [result for results in results_by_model.values() for result in results]
    return GatedBuild(warehouse, summary, _write_check_report(spark, results, out_dir))
