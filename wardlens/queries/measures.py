"""Queries on quality measures, the patient survey and their footnotes over time."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.analyses import measures
from wardlens.operators.profile import detect_definition_drift
from wardlens.queries.models import int_quality_measures, stg_footnotes, stg_hcahps


def lookup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the footnote codes with more than one definition, and when each definition applied."""
    return detect_definition_drift(
        stg_footnotes(spark, data_dir), "footnote_code", "footnote_text", "vintage"
    )


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of survey measures per provider in each vintage."""
    return measures.measure_drift(stg_hcahps(spark, data_dir))


def measure_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each measure was introduced, retired or renamed."""
    return measures.measure_lifecycle(
        int_quality_measures(spark, data_dir), stg_hcahps(spark, data_dir)
    )


def measure_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's score on each measure, with its previous score."""
    return measures.measure_score_trend(int_quality_measures(spark, data_dir))


def measure_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's national percentile rank per measure and vintage, with the national median."""
    return measures.measure_percentile_ranks(int_quality_measures(spark, data_dir))


def stale_measurement_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores whose measurement period is older than most others for the same measure and vintage."""
    return measures.stale_measurement_periods(int_quality_measures(spark, data_dir))


def suppression_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the suppressed scores per footnote reason."""
    return measures.suppression_by_reason(
        int_quality_measures(spark, data_dir), stg_footnotes(spark, data_dir)
    )


def survey_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate national patient survey results per measure and vintage."""
    return measures.survey_score_rollup(stg_hcahps(spark, data_dir))


def approx_heavy_survey_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: providers with a disproportionate share of a vintage's patient survey rows."""
    return measures.heavy_survey_keys(stg_hcahps(spark, data_dir))
