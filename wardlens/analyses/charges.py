"""Hospital charge analyses on staged charges and provider costs: price variation, outliers, growth and case mix."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
    when,
)

from wardlens.functions.arithmetic import total_per_weight, weighted_total
from wardlens.operators.conform import drop_null_keys
from wardlens.operators.joins import lookup_join
from wardlens.operators.ranking import exact_quantiles, assign_quantile_buckets
from wardlens.operators.sketches import approx_quantiles
from wardlens.operators.snapshots import (
    filter_latest_snapshot,
    shift_label,
    build_timeline,
)
from wardlens.plans.marts import QUARTILES
from wardlens.runtime import materialize, checkpoint_df

DRG_YEAR_KEYS = ["release_year", "drg_code"]
PROVIDER_YEAR_KEYS = ["provider_ccn", "release_year"]


def filter_valid_charges(charges_df: DataFrame) -> DataFrame:
    """Keep rows usable for price comparisons: those with a DRG code, a release year and a positive charge."""
    return drop_null_keys(charges_df, *DRG_YEAR_KEYS).filter("avg_submitted_charge > 0")


def weighting_distortion(charges_df: DataFrame) -> DataFrame:
    """Compute how far the unweighted mean of hospital averages deviates from the weighted mean for each DRG."""
    distortion_expr = "try_divide(100 * (unweighted_avg_charge - weighted_avg_charge), weighted_avg_charge)"
    return (
        charges_df.groupBy("drg_code")
        .agg(
            count("*").alias("row_count"),
            F.sum("discharges").alias("total_discharges"),
            total_per_weight("avg_submitted_charge", "discharges").alias(
                "weighted_avg_charge"
            ),
            avg("avg_submitted_charge").alias("unweighted_avg_charge"),
        )
        .withColumn("distortion_pct", F.round(expr(distortion_expr), 2))
    )


def charge_row_quartiles(charges_df: DataFrame) -> DataFrame:
    """Assign each charge row an exact quartile `bucket`, ranked across all rows and years."""
    tiebreaker_cols = ["provider_ccn", "drg_code", "release_year", "discharges"]
    selected_df = charges_df.select(*tiebreaker_cols, "avg_submitted_charge")
    return assign_quantile_buckets(
        selected_df,
        ["avg_submitted_charge", *tiebreaker_cols],
        len(QUARTILES),
        "bucket",
    )


def charge_outliers(charges_df: DataFrame, iqr_multiplier: float = 3) -> DataFrame:
    """Find charges more than `iqr_multiplier` interquartile ranges outside the quartiles of their DRG and year."""
    valid_df = drop_null_keys(charges_df, *DRG_YEAR_KEYS).select(
        "provider_ccn", "drg_code", "release_year", "discharges", "avg_submitted_charge"
    )
    quantiles = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}
    quartiles_df = exact_quantiles(
        valid_df, DRG_YEAR_KEYS, "avg_submitted_charge", quantiles
    )
    charge, lower, upper = map(col, ["avg_submitted_charge", *quantiles])
    margin = iqr_multiplier * (upper - lower)
    return (
        lookup_join(
            valid_df, materialize(quartiles_df.filter(upper > lower)), DRG_YEAR_KEYS
        )
        .withColumn(
            "side",
            when(charge > upper + margin, "high").when(charge < lower - margin, "low"),
        )
        .filter("side IS NOT NULL")
    )


def drg_price_variation(charges_df: DataFrame) -> DataFrame:
    """Compute exact discharge-weighted charge percentiles for each DRG and year."""
    valid_df = filter_valid_charges(charges_df)
    quantiles = {
        f"p{percentile}_charge": Fraction(percentile, 100)
        for percentile in (10, 50, 90)
    }
    return (
        valid_df.groupBy(DRG_YEAR_KEYS)
        .agg(
            count_distinct("provider_ccn").alias("providers"),
            F.sum("discharges").alias("total_discharges"),
        )
        .join(
            exact_quantiles(
                valid_df,
                DRG_YEAR_KEYS,
                "avg_submitted_charge",
                quantiles,
                weight="discharges",
            ),
            DRG_YEAR_KEYS,
        )
        .withColumn("p90_to_p10", expr("p90_charge / p10_charge"))
    )


def top_drgs_per_provider(charges_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each provider's `top_n` DRGs by discharges in the latest year."""
    provider_drg_df = (
        drop_null_keys(filter_latest_snapshot(charges_df, "release_year"), "drg_code")
        .groupBy("provider_ccn", "drg_code")
        .agg(
            F.sum("discharges").alias("volume"),
            total_per_weight("avg_submitted_charge", "discharges").alias(
                "weighted_avg_charge"
            ),
        )
    )
    # The aggregation leaves one row per provider and DRG, so window partitions stay small even for skewed providers.
    provider_window = Window.partitionBy("provider_ccn")
    return provider_drg_df.select(
        "provider_ccn",
        row_number()
        .over(provider_window.orderBy(desc("volume"), "drg_code"))
        .cast("bigint")
        .alias("drg_rank"),
        "drg_code",
        col("volume").alias("discharges"),
        (col("volume") / F.sum("volume").over(provider_window)).alias(
            "discharge_share"
        ),
        "weighted_avg_charge",
    ).filter(col("drg_rank") <= top_n)


def case_mix_charge_index(charges_df: DataFrame) -> DataFrame:
    """Compare each provider's observed charges with the expected charges for its case mix at national prices."""
    valid_df = filter_valid_charges(charges_df)
    total_billed = weighted_total("avg_submitted_charge", "discharges")
    national_df = materialize(
        valid_df.groupBy(DRG_YEAR_KEYS).agg(
            F.sum("discharges").alias("volume"), total_billed.alias("billed")
        )
    )
    prices_df = national_df.selectExpr(
        *DRG_YEAR_KEYS, "billed / volume AS national_price"
    )
    yearly_means_df = national_df.groupBy("release_year").agg(
        expr("sum(billed) / sum(volume) AS national_mean")
    )
    provider_totals_df = (
        lookup_join(valid_df, prices_df, DRG_YEAR_KEYS)
        .groupBy(PROVIDER_YEAR_KEYS)
        .agg(
            F.sum("discharges").alias("total_discharges"),
            total_billed.alias("observed_charges"),
            weighted_total("national_price", "discharges").alias("expected_charges"),
        )
    )
    return lookup_join(
        provider_totals_df, yearly_means_df, ["release_year"]
    ).selectExpr(
        *provider_totals_df.columns,
        "observed_charges / expected_charges AS charge_index",
        "expected_charges / total_discharges / national_mean AS case_mix_index",
    )


def charge_growth_decomposition(charges_df: DataFrame) -> DataFrame:
    """Decompose each provider's year-over-year growth in mean charge into price and case-mix factors.

    The price factor is a Laspeyres index: prior-year volumes at current-year prices, over DRGs billed in both years.
    """
    # Emit each row again as the following year's prior-year row, which aligns the years without a self-join.
    stacked_df = filter_valid_charges(charges_df).selectExpr(
        "provider_ccn",
        "drg_code",
        "discharges",
        "discharges * avg_submitted_charge AS amount",
        "stack(2, release_year, true, try_add(release_year, 1), false) AS (release_year, this_year)",
    )
    provider_drg_df = stacked_df.groupBy(*PROVIDER_YEAR_KEYS, "drg_code").agg(
        expr("sum(IF(this_year, discharges, NULL)) AS volume"),
        expr("sum(IF(this_year, amount, NULL)) AS billed"),
        expr("sum(IF(this_year, NULL, discharges)) AS old_volume"),
        expr("sum(IF(this_year, NULL, amount)) AS old_billed"),
    )
    return (
        provider_drg_df.withColumn("repriced", expr("billed / volume * old_volume"))
        .groupBy(PROVIDER_YEAR_KEYS)
        .agg(
            count("repriced").alias("shared_drgs"),
            expr(
                "(sum(billed) / sum(volume)) / (sum(old_billed) / sum(old_volume)) AS growth_factor"
            ),
            expr(
                "sum(repriced) / sum(IF(repriced IS NULL, NULL, old_billed)) AS price_factor"
            ),
        )
        .filter("shared_drgs > 0")
        .withColumn("mix_factor", expr("growth_factor / price_factor"))
    )


def charge_quartile_migration(costs_df: DataFrame) -> DataFrame:
    """Count providers for each year-to-year quartile transition. Quartile 0 means no billing in that year."""
    yearly_df = checkpoint_df(
        drop_null_keys(costs_df, "release_year").select(
            *PROVIDER_YEAR_KEYS, "weighted_avg_charge"
        )
    )
    timeline = build_timeline(yearly_df, "release_year")
    ranked_df = assign_quantile_buckets(
        yearly_df,
        ["weighted_avg_charge", "provider_ccn"],
        len(QUARTILES),
        "quartile",
        ["release_year"],
    ).withColumns(
        {
            "before": shift_label(timeline, "release_year", -1),
            "after": shift_label(timeline, "release_year", 1),
        }
    )
    transition_cols = ["from_year", "to_year", "from_quartile", "to_quartile"]
    partial_transitions_df = ranked_df.selectExpr(
        "provider_ccn",
        f"stack(2, release_year, after, quartile, 0L, before, release_year, 0L, quartile) AS ({', '.join(transition_cols)})",
    )
    return (
        drop_null_keys(partial_transitions_df, "from_year", "to_year")
        .groupBy("provider_ccn", "from_year", "to_year")
        .agg(
            F.max("from_quartile").alias("from_quartile"),
            F.max("to_quartile").alias("to_quartile"),
        )
        .groupBy(transition_cols)
        .agg(count("*").alias("providers"))
    )


def approx_charge_quantiles(costs_df: DataFrame) -> DataFrame:
    """Estimate each year's quartile boundaries of the providers' weighted average charge without sorting."""
    valid_df = drop_null_keys(costs_df, "release_year")
    return approx_quantiles(
        valid_df, "release_year", "weighted_avg_charge", [0.25, 0.5, 0.75]
    ).selectExpr(
        "release_year",
        "quantile",
        "value_count AS providers",
        "estimate AS approx_charge",
    )


def payment_exceeds_charge(costs_df: DataFrame, providers_df: DataFrame) -> DataFrame:
    """Find provider-years where payments exceed charges, enriched with name and ownership where available."""
    amount_cols = [
        "total_submitted_charges",
        "total_medicare_payment",
        "payment_to_charge_ratio",
    ]
    overpaid_df = materialize(
        costs_df.filter("payment_to_charge_ratio > 1").select(
            *PROVIDER_YEAR_KEYS, *amount_cols
        )
    )
    attributes_df = providers_df.select(
        "provider_ccn", "provider_name", "hospital_ownership", "is_safety_net"
    )
    # Use an inner join plus an anti join, because a single outer join could not split a key skewed in the dimension.
    matched_df = lookup_join(attributes_df, overpaid_df, ["provider_ccn"])
    unmatched_df = lookup_join(
        overpaid_df,
        providers_df.select("provider_ccn").distinct(),
        ["provider_ccn"],
        "anti",
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        *PROVIDER_YEAR_KEYS, *attributes_df.columns[1:], *amount_cols
    )
