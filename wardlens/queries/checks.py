"""Data quality check queries: the summary report and the detailed results for each check type."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from wardlens.jobs.build import check_models
from wardlens.operators import checks
from wardlens.operators.conform import union_with_source_column, union_by_name
from wardlens.operators.profile import summarize_duplicate_keys
from wardlens.plans.intermediate import MEASURE_KEY_PARTS, measure_key
from wardlens.plans.rules import GRAINS, REQUIRED_COLUMNS, CheckType, get_checks_by_type
from wardlens.plans.warehouse import Warehouse
from wardlens.runtime import (
    run_concurrently,
    create_local_df,
    checkpoint_df,
    new_scratch_path,
)
from wardlens.sources.raw import SURVEY


def _open_without_quality_metrics(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open the warehouse without the mart's quality metrics, which add no rows and are not read by any check."""
    warehouse = Warehouse.open(spark, data_dir)
    warehouse["mart_cost_vs_quality"] = warehouse.provider_mart()
    return warehouse


def _open_with_materialized_marts(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open the warehouse with each mart materialized once and pruned to the columns that its checks read."""
    warehouse = Warehouse.open(spark, data_dir)

    def materialize_providers() -> None:
        # Checkpoint the roster: the dimension reads it three times, and its own checks read it again.
        for name in ("stg_provider", "dim_provider"):
            warehouse[name] = checkpoint_df(warehouse[name])
        warehouse["mart_cost_vs_quality"] = warehouse.provider_mart()

    def materialize_facts() -> None:
        # Checkpoint the surrogate key's source columns, which are much smaller than the hash, and recompute it.
        checkpoint_cols = {
            *REQUIRED_COLUMNS["fct_quality"],
            *MEASURE_KEY_PARTS,
            "vintage_date",
        } - {"quality_measure_key"}
        warehouse["fct_quality"] = checkpoint_df(
            warehouse["fct_quality"].select(sorted(checkpoint_cols))
        ).select("*", measure_key())

    run_concurrently(
        spark,
        materialize_providers,
        materialize_facts,
        lambda: warehouse.require_valid_vintages([SURVEY]),
    )
    return warehouse


def _union_check_details(
    data_checks: Iterable[CheckType], get_details: Callable[[CheckType], DataFrame]
) -> DataFrame:
    return union_by_name(
        get_details(check).select(
            lit(check.model).alias("model"),
            lit(check.column_name).alias("column_name"),
            "*",
        )
        for check in data_checks
    )


def data_test_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all 33 checks, write the report, and return each check's failure count and status."""
    return check_models(
        spark,
        _open_with_materialized_marts(spark, data_dir),
        out_dir or new_scratch_path(spark, "checks"),
    ).report


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checked and failed rows per not-null check. Failed rows are in the temp view `null_<model>_<column>`."""
    warehouse = Warehouse.open(spark, data_dir)
    not_null_checks = get_checks_by_type(checks.NotNull)
    for check in not_null_checks:
        check.violations(warehouse).createOrReplaceTempView(
            f"null_{check.model}_{check.column}"
        )
    rows = [
        (check.model, check.column, rows_checked, failures)
        for check, rows_checked, failures in checks.run_checks(
            spark, warehouse, not_null_checks
        )
    ]
    return create_local_df(
        spark,
        rows,
        "model string, column_name string, rows_checked bigint, failures bigint",
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate values in columns that should be unique."""
    warehouse = _open_without_quality_metrics(spark, data_dir)
    return _union_check_details(
        get_checks_by_type(checks.Unique),
        lambda check: check.violations(warehouse).withColumnRenamed(
            check.column, "value"
        ),
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate composite keys that violate a staging model's grain."""
    warehouse = Warehouse.open(spark, data_dir)
    duplicates_by_model = {
        check.model: check.violations(warehouse)
        for check in get_checks_by_type(checks.UniqueCombination)
    }
    return union_with_source_column(duplicates_by_model, "model").select(
        "model", "provider_ccn", "measure_id", "footnote_code", "vintage", "occurrences"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each non-null value in columns with an accepted-values check, and flag whether it is accepted."""
    warehouse = _open_without_quality_metrics(spark, data_dir)

    def get_value_counts(check: checks.AcceptedValues) -> DataFrame:
        counts_df = checks.count_values(
            warehouse[check.model].filter(isnotnull(check.column)), check.column
        )
        value = col(check.column).cast("string")
        return counts_df.select(
            value.alias("value"), "occurrences", check.accepts().alias("accepted")
        )

    return _union_check_details(
        get_checks_by_type(checks.AcceptedValues), get_value_counts
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star ratings and payment-to-charge ratios that are out of range."""
    warehouse = Warehouse.open(spark, data_dir)

    def get_out_of_range_rows(check: checks.AcceptedRange) -> DataFrame:
        violations_df = check.violations(warehouse)
        snapshot_col = (
            "vintage" if "vintage" in violations_df.columns else "release_year"
        )
        return violations_df.selectExpr(
            f"'{check.severity}' AS severity",
            "provider_ccn",
            f"string({snapshot_col}) AS label",
            f"double({check.column}) AS value",
        )

    return _union_check_details(
        get_checks_by_type(checks.AcceptedRange), get_out_of_range_rows
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality facts whose provider is missing from the current dimension."""
    (check,) = get_checks_by_type(checks.Relationship)
    orphans_df = check.violations(Warehouse.open(spark, data_dir))
    return orphans_df.select(
        "quality_measure_key", "provider_ccn", "measure_domain", "measure_id", "vintage"
    )


def refiling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each staging model's duplicate keys, split into exact duplicates and conflicting records."""
    warehouse = Warehouse.open(spark, data_dir)
    duplicates_by_model = {
        model: summarize_duplicate_keys(warehouse[model], keys, snapshot_col)
        for model, (*keys, snapshot_col) in GRAINS.items()
    }
    return union_with_source_column(duplicates_by_model, "model")
