"""Queries for the warehouse models and the jobs that build them."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs import build
from wardlens.plans.warehouse import Warehouse
from wardlens.runtime import new_scratch_path


def _materialize_model(
    spark: SparkSession, data_dir: str, model_name: str, out_dir: str | None
) -> DataFrame:
    return build.materialize_model(
        Warehouse.open(spark, data_dir),
        model_name,
        out_dir or new_scratch_path(spark, "models"),
    )


def stg_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed roster, per provider and vintage."""
    return Warehouse.open(spark, data_dir)["stg_provider"]


def stg_complications_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed mortality and complication rates. Suppressed scores are null."""
    return Warehouse.open(spark, data_dir)["stg_complications_deaths"]


def stg_unplanned_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed readmission and return visit rates, with the number of returning patients."""
    return Warehouse.open(spark, data_dir)["stg_unplanned_visits"]


def stg_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed infection ratios in the common measure schema."""
    return Warehouse.open(spark, data_dir)["stg_infections"]


def stg_spending_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed spending ratios in the common measure schema."""
    return Warehouse.open(spark, data_dir)["stg_spending_per_patient"]


def stg_hcahps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed patient survey results, with a separate footnote for each value."""
    return Warehouse.open(spark, data_dir)["stg_hcahps"]


def stg_footnotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the footnote lookup table, versioned by vintage."""
    return Warehouse.open(spark, data_dir)["stg_footnotes"]


def stg_inpatient_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed charges per provider, diagnosis group (DRG) and year, excluding rows without discharges."""
    return Warehouse.open(spark, data_dir)["stg_inpatient_charges"]


def int_quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the four measure sources, with a surrogate key and a suppression flag."""
    return Warehouse.open(spark, data_dir)["int_quality_measures"]


def int_provider_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discharge-weighted charges and payments per provider and year."""
    return Warehouse.open(spark, data_dir)["int_provider_costs"]


def provider_outcome_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's latest readmission rate, mortality rate and spending ratio."""
    return Warehouse.open(spark, data_dir).outcomes()


def patient_experience_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's four key metrics from the latest patient survey."""
    return Warehouse.open(spark, data_dir).experience()


def dim_provider(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize and return the dimension table of current providers."""
    return _materialize_model(spark, data_dir, "dim_provider", out_dir)


def fct_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize and return the quality fact table for all vintages, including footnote text."""
    return _materialize_model(spark, data_dir, "fct_quality", out_dir)


def mart_cost_vs_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize and return the provider mart of charges, quartiles and quality metrics."""
    return _materialize_model(spark, data_dir, "mart_cost_vs_quality", out_dir)


def build_all_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all 13 models and return the size of each."""
    build.build_models(spark, data_dir, out_dir or new_scratch_path(spark, "models"))
    return build.describe_models(spark)


def build_with_test_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the models whose inputs pass their checks and return each model's build status."""
    return build.build_gated(
        spark, data_dir, out_dir or new_scratch_path(spark, "models")
    ).summary
