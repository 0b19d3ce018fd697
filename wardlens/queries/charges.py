"""Queries on hospital inpatient charges."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.analyses import charges
from wardlens.plans.warehouse import Warehouse
from wardlens.queries.models import int_provider_costs, stg_inpatient_charges


def weighting_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unweighted mean of hospital averages with the weighted mean for each diagnosis group (DRG)."""
    return charges.weighting_distortion(stg_inpatient_charges(spark, data_dir))


def charge_row_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket all charge rows into exact, equal-count quartiles."""
    return charges.charge_row_quartiles(stg_inpatient_charges(spark, data_dir))


def charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charges that are outliers within their DRG, such as values with a misplaced decimal point."""
    return charges.charge_outliers(stg_inpatient_charges(spark, data_dir))


def drg_price_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure charge variation within each DRG using discharge-weighted percentiles."""
    return charges.drg_price_variation(stg_inpatient_charges(spark, data_dir))


def top_drgs_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three DRGs that contribute most to each provider's weighted charge."""
    return charges.top_drgs_per_provider(stg_inpatient_charges(spark, data_dir))


def case_mix_charge_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's charges with the expected charges for its case mix at national prices."""
    return charges.case_mix_charge_index(stg_inpatient_charges(spark, data_dir))


def charge_growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each provider's year-over-year growth in mean charge into price and case mix effects."""
    return charges.charge_growth_decomposition(stg_inpatient_charges(spark, data_dir))


def charge_quartile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year provider transitions between charge quartiles."""
    return charges.charge_quartile_migration(int_provider_costs(spark, data_dir))


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartile boundaries of the providers' weighted charges per year."""
    return charges.approx_charge_quantiles(int_provider_costs(spark, data_dir))


def payment_exceeds_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider-years where payments exceed charges."""
    warehouse = Warehouse.open(spark, data_dir)
    return charges.payment_exceeds_charge(
        warehouse["int_provider_costs"], warehouse["dim_provider"]
    )
