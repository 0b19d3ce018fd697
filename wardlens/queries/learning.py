"""Machine learning queries."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.learning import exits, peers, ratings, suppressed
from wardlens.plans.warehouse import Warehouse
from wardlens.queries.models import int_provider_costs, stg_inpatient_charges


def _get_imputation_inputs(warehouse: Warehouse) -> list[DataFrame]:
    return [
        warehouse[model]
        for model in ("stg_provider", "int_quality_measures", "stg_hcahps")
    ]


def provider_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's price effect jointly with the diagnosis group (DRG) effects."""
    return peers.provider_price_effects(stg_inpatient_charges(spark, data_dir))


def similar_case_mix_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's five nearest neighbors by case mix."""
    return peers.similar_case_mix_peers(stg_inpatient_charges(spark, data_dir))


def provider_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into five peer groups by size, service breadth, charge level and payment level."""
    return peers.provider_peer_clusters(int_provider_costs(spark, data_dir))


def star_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a star rating for every current hospital, including unrated ones."""
    return ratings.predict_star_ratings(
        *_get_imputation_inputs(Warehouse.open(spark, data_dir))
    )


def provider_exit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's probability of leaving the roster by the latest snapshot, with the actual outcome."""
    return exits.predict_exits(*_get_imputation_inputs(Warehouse.open(spark, data_dir)))


def suppressed_score_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute every suppressed score from the provider's other measures and years."""
    return suppressed.estimate_suppressed_scores(
        *_get_imputation_inputs(Warehouse.open(spark, data_dir))
    )


def suppression_bias_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmission and mortality per charge quartile, with and without imputing suppressed scores."""
    warehouse = Warehouse.open(spark, data_dir)
    estimates_df = suppressed.estimate_suppressed_scores(
        *_get_imputation_inputs(warehouse)
    )
    return suppressed.suppression_bias_by_quartile(
        warehouse.provider_mart(), warehouse["fct_quality"], estimates_df
    )
