"""Cost vs. quality queries across the charge quartiles of the provider mart."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.analyses import charges, findings, inference
from wardlens.operators.snapshots import filter_latest_snapshot
from wardlens.plans.warehouse import Warehouse


def _build_provider_mart(
    spark: SparkSession, data_dir: str, **metric_flags: bool
) -> DataFrame:
    return Warehouse.open(spark, data_dir).provider_mart(**metric_flags)


def cost_vs_quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main findings: star ratings, readmission, mortality and spending by charge quartile."""
    return findings.cost_vs_quality_findings(
        _build_provider_mart(spark, data_dir, outcomes=True)
    )


def findings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost vs. quality findings for every charge year."""
    warehouse = Warehouse.open(spark, data_dir)
    return findings.findings_by_release_year(
        warehouse["int_provider_costs"], warehouse["dim_provider"], warehouse.outcomes()
    )


def case_mix_adjusted_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost vs. quality findings with hospitals ranked by case-mix-adjusted charges."""
    warehouse = Warehouse.open(spark, data_dir)
    charge_index_df = charges.case_mix_charge_index(
        filter_latest_snapshot(warehouse["stg_inpatient_charges"], "release_year")
    )
    return findings.case_mix_adjusted_findings(
        warehouse.provider_mart(outcomes=True), charge_index_df
    )


def payment_by_charge_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charges and payments per discharge for each charge quartile."""
    warehouse = Warehouse.open(spark, data_dir)
    return findings.payment_by_charge_quartile(
        warehouse.provider_mart(), warehouse["int_provider_costs"]
    )


def safety_net_quality_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the star ratings of safety-net and other hospitals within each charge quartile."""
    return findings.safety_net_quality_gap(_build_provider_mart(spark, data_dir))


def safety_net_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean star ratings, with the safety-net flag as rows and the charge quartiles as columns."""
    return findings.safety_net_crosstab(_build_provider_mart(spark, data_dir))


def patient_experience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the patient experience gap between the lowest- and highest-charge hospitals by survey topic."""
    warehouse = Warehouse.open(spark, data_dir)
    return findings.patient_experience_breakdown(
        warehouse.provider_mart(), warehouse["stg_hcahps"]
    )


def experience_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient experience star ratings and recommendation rates per charge quartile."""
    return findings.experience_by_quartile(
        _build_provider_mart(spark, data_dir, experience=True)
    )


def regional_cost_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cost and quality by state and safety-net status, with subtotals and a national total."""
    return findings.regional_rollup(
        _build_provider_mart(spark, data_dir, outcomes=True)
    )


def quartile_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in charges and in each quality metric from the lowest to the highest charge quartile."""
    return findings.quartile_change(
        _build_provider_mart(spark, data_dir, outcomes=True, experience=True)
    )


def cost_quality_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between charges and each quality metric."""
    return inference.cost_quality_correlation(
        _build_provider_mart(spark, data_dir, outcomes=True, experience=True)
    )


def outcome_charge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each quality metric on charges, controlling for hospital size and safety-net status."""
    return inference.outcome_charge_regression(
        _build_provider_mart(spark, data_dir, outcomes=True, experience=True)
    )


def quartile_gap_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the quality gaps between the highest and lowest charge quartiles."""
    return inference.quartile_gap_bootstrap(
        _build_provider_mart(spark, data_dir, outcomes=True, experience=True)
    )
