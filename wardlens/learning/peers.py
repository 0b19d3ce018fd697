"""Compare charges across similar providers: case-mix-adjusted price indices, nearest neighbours and peer clusters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ln

from wardlens.analyses.charges import filter_valid_charges
from wardlens.operators.clustering import cluster_points, standardize
from wardlens.operators.conform import drop_null_keys
from wardlens.operators.effects import fit_two_way_fixed_effects
from wardlens.operators.neighbours import nearest_neighbours
from wardlens.operators.snapshots import filter_latest_snapshot

CLUSTER_FEATURES = {
    "size_z": "total_discharges",
    "breadth_z": "drg_count",
    "charge_z": "weighted_avg_charge",
    "payment_z": "weighted_avg_medicare_payment",
}


def provider_price_effects(charges_df: DataFrame) -> DataFrame:
    """Estimate each provider's price index in the latest year, using provider and DRG fixed effects.

    A `price_index` of 1.2 means that the provider bills 20% more than the average provider for the same care.
    """
    log_charges_df = filter_valid_charges(
        filter_latest_snapshot(charges_df, "release_year")
    ).withColumn("log_charge", ln("avg_submitted_charge"))
    return fit_two_way_fixed_effects(
        log_charges_df, "provider_ccn", "drg_code", "log_charge", "discharges"
    ).selectExpr(
        "unit AS provider_ccn",
        "items AS drg_count",
        "weight AS total_discharges",
        "exp(effect) AS price_index",
    )


def similar_case_mix_peers(charges_df: DataFrame, num_peers: int = 5) -> DataFrame:
    """Find each provider's nearest neighbours by cosine similarity of discharges per DRG in the latest year."""
    latest_charges_df = drop_null_keys(
        filter_latest_snapshot(charges_df, "release_year"), "drg_code"
    )
    peers_df = nearest_neighbours(
        latest_charges_df, "provider_ccn", "drg_code", "discharges", num_peers
    )
    return peers_df.toDF("provider_ccn", "peer_ccn", "peer_rank", "similarity")


def provider_peer_clusters(costs_df: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster providers on latest-year log discharges, DRG count, charge and payment, numbered by ascending charge."""
    log_features_df = (
        filter_latest_snapshot(costs_df, "release_year")
        .filter(
            " AND ".join(
                f"{source_col} > 0" for source_col in CLUSTER_FEATURES.values()
            )
        )
        .select(
            "provider_ccn",
            *[
                ln(source_col).alias(name)
                for name, source_col in CLUSTER_FEATURES.items()
            ],
        )
    )
    feature_cols = list(CLUSTER_FEATURES)
    return cluster_points(
        standardize(log_features_df, feature_cols),
        "provider_ccn",
        feature_cols,
        num_clusters,
        number_by="charge_z",
    )
