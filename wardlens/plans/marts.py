"""Marts: the provider dimension, the quality fact table, and the cost vs. quality mart.

The optional `vintages` and `years` list an input's partition values, in the form `latest_label` expects. They avoid
a scan of its full history and do not affect results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, when

from wardlens.operators.joins import left_join_lookups, lookup_join
from wardlens.operators.ranking import assign_quantile_buckets
from wardlens.operators.snapshots import get_first_seen_dates, filter_latest_snapshot
from wardlens.plans.staging import (
    COMPLICATIONS_DOMAIN,
    SPENDING_DOMAIN,
    VISITS_DOMAIN,
    filter_latest_vintage,
)
from wardlens.runtime import checkpoint_df

QUARTILES = (1, 2, 3, 4)
QUALITY_TIERS = ("High", "Average", "Low", "Not Rated")

# Public and tribal owners, whose low list prices would confound a pooled comparison.
SAFETY_NET_OWNERSHIP_PATTERN = "(?i)^government|tribal"

PROVIDER_ATTRIBUTES = (
    "provider_ccn",
    "provider_name",
    "state",
    "hospital_type",
    "hospital_ownership",
    "is_safety_net",
    "overall_star_rating",
    "quality_tier",
)
COST_METRICS = (
    "total_discharges",
    "drg_count",
    "weighted_avg_charge",
    "weighted_avg_medicare_payment",
    "payment_to_charge_ratio",
    "unweighted_avg_charge",
)
QUALITY_METRICS = (
    "overall_star_rating",
    "patient_experience_stars",
    "avg_readmission_rate",
    "avg_mortality_rate",
    "medicare_spending_ratio",
)


def flag_safety_net(ownership: str = "hospital_ownership") -> Column:
    """Return true for government or tribal ownership, and false otherwise, including for nulls."""
    return coalesce(col(ownership).rlike(SAFETY_NET_OWNERSHIP_PATTERN), lit(False))


def rating_tier(rating: str = "overall_star_rating") -> Column:
    """Map a star rating to a quality tier: above, at or below three stars, or not rated."""
    high, average, low, not_rated = QUALITY_TIERS
    stars = col(rating)
    return (
        when(stars >= 4, high)
        .when(stars == 3, average)
        .when(stars <= 2, low)
        .otherwise(not_rated)
    )


def dim_provider(roster: DataFrame, vintages: Sequence[str] = ()) -> DataFrame:
    """Build the provider dimension from the latest roster, excluding providers that are no longer listed."""
    return build_provider_dimension(
        filter_latest_vintage(roster, vintages),
        get_first_seen_dates(roster, "provider_ccn", "vintage_date"),
    )


def build_provider_dimension(
    current_roster: DataFrame, first_seen_dates: DataFrame
) -> DataFrame:
    """Join staged roster rows to their first-seen dates and select the dimension columns."""
    return left_join_lookups(
        current_roster, [first_seen_dates], ["provider_ccn"]
    ).select(
        "provider_ccn",
        "provider_name",
        "city",
        "state",
        "zip_code",
        "county",
        "hospital_type",
        "hospital_ownership",
        "emergency_services",
        "overall_star_rating",
        flag_safety_net().alias("is_safety_net"),
        rating_tier().alias("quality_tier"),
        "first_seen_date",
        col("vintage_date").alias("current_as_of"),
    )


def fct_quality(measures: DataFrame, footnotes: DataFrame) -> DataFrame:
    """Build the quality fact table across all vintages, joining each footnote code to its text in the same vintage."""
    columns = [
        name
        for name in measures.columns
        if name not in ("patients_returned", "footnote_code")
    ]
    period_idx = columns.index("measurement_start")
    return left_join_lookups(
        measures, [footnotes.drop("vintage_date")], ["footnote_code", "vintage"]
    ).selectExpr(
        *columns[:period_idx], "footnote_code", "footnote_text", *columns[period_idx:]
    )


def select_scores(domain: str, id_prefix: str = "") -> Column:
    """Return the score for measures in `domain` whose ID starts with `id_prefix` (case-insensitive), otherwise null."""
    return when(
        (col("measure_domain") == domain)
        & col("measure_id").rlike(f"(?i)^{id_prefix}"),
        col("score"),
    )


def provider_outcome_metrics(
    facts: DataFrame, vintages: Sequence[str] = ()
) -> DataFrame:
    """Compute each provider's readmission, mortality and spending metrics for the latest vintage in a single pass.

    A domain missing from that vintage yields nulls, with no fallback to older values.
    """
    return (
        filter_latest_vintage(facts, vintages)
        .groupBy("provider_ccn")
        .agg(
            avg(select_scores(VISITS_DOMAIN, "READM")).alias("avg_readmission_rate"),
            avg(select_scores(COMPLICATIONS_DOMAIN, "MORT")).alias(
                "avg_mortality_rate"
            ),
            F.max(select_scores(SPENDING_DOMAIN)).alias("medicare_spending_ratio"),
        )
    )


def survey_headline_aggregates() -> list[Column]:
    """Return the aggregates that pivot a provider's survey rows into the four headline metrics."""

    def max_for_measure(value: str, measure_id: str) -> Column:
        return F.max(when(col("measure_id") == measure_id, col(value)))

    return [
        max_for_measure("star_rating", "H_STAR_RATING").alias(
            "patient_experience_stars"
        ),
        max_for_measure("star_rating", "H_HSP_RATING_STAR_RATING").alias(
            "overall_hospital_rating_stars"
        ),
        max_for_measure("answer_percent", "H_RECMND_DY").alias("pct_would_recommend"),
        F.max("completed_surveys").alias("survey_responses"),
    ]


def patient_experience_pivot(
    survey: DataFrame, vintages: Sequence[str] = ()
) -> DataFrame:
    """Pivot the latest patient survey to one row per provider."""
    return (
        filter_latest_vintage(survey, vintages)
        .groupBy("provider_ccn")
        .agg(*survey_headline_aggregates())
    )


def build_charge_cohorts(
    costs: DataFrame, providers: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Assign a `charge_quartile` to each provider with cost data, separately for each `within` group.

    Ties are broken by the provider attributes, so the quartiles are deterministic.
    """
    provider_costs_df = lookup_join(providers, costs, ["provider_ccn"]).selectExpr(
        *PROVIDER_ATTRIBUTES,
        *COST_METRICS,
        "round(unweighted_avg_charge - weighted_avg_charge, 2) AS weighting_gap",
        "release_year",
    )
    order_by = ["weighted_avg_charge", *PROVIDER_ATTRIBUTES]
    # Checkpoint first: a retried task could sum floats in a different order and move a row to another range partition.
    return assign_quantile_buckets(
        checkpoint_df(provider_costs_df),
        order_by,
        len(QUARTILES),
        "charge_quartile",
        within,
    )


def build_latest_cohorts(
    costs: DataFrame, providers: DataFrame, years: Sequence[str] = ()
) -> DataFrame:
    """Build the charge cohorts for the latest year, which form the base rows of the provider mart."""
    return build_charge_cohorts(
        filter_latest_snapshot(costs, "release_year", years), providers
    )


def join_provider_metrics(cohorts: DataFrame, *metrics: DataFrame) -> DataFrame:
    """Left join per-provider metric tables to the charge cohorts, and apply the mart's column order."""
    mart_df = left_join_lookups(cohorts, metrics, ["provider_ccn"])
    trailing_cols = ["charge_quartile", "release_year"]
    return mart_df.selectExpr(
        *[name for name in mart_df.columns if name not in trailing_cols], *trailing_cols
    )


def mart_cost_vs_quality(
    costs: DataFrame,
    providers: DataFrame,
    facts: DataFrame,
    survey: DataFrame,
    years: Sequence[str] = (),
    fact_vintages: Sequence[str] = (),
    survey_vintages: Sequence[str] = (),
) -> DataFrame:
    """Join the latest year's charges to current ratings, outcomes and patient experience."""
    metrics = provider_outcome_metrics(facts, fact_vintages), patient_experience_pivot(
        survey, survey_vintages
    )
    return join_provider_metrics(
        build_latest_cohorts(costs, providers, years), *metrics
    )
