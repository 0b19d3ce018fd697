"""Cost versus quality comparisons across the charge quartiles of the provider mart.

Unless noted otherwise, mart rows are weighted equally and each mean ignores nulls in its own column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    grouping_id,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from wardlens.functions.arithmetic import weighted_mean
from wardlens.operators.joins import left_join_lookups, lookup_join
from wardlens.operators.ranking import sort_report, assign_quantile_buckets
from wardlens.plans.marts import (
    PROVIDER_ATTRIBUTES,
    QUALITY_METRICS,
    QUARTILES,
    build_charge_cohorts,
)
from wardlens.plans.staging import filter_latest_vintage
from wardlens.runtime import checkpoint_df

CHEAPEST, DEAREST = QUARTILES[0], QUARTILES[-1]

# Matches star rating measures in the patient survey. Accepts any separator because IDs are sometimes misspelled.
STAR_MEASURE_PATTERN = r"(?is)STAR.RATING\z"

# Maps each output column to the mart column it averages and the number of decimal places to round to.
REPORTED_MEANS = {
    "avg_charge": ("weighted_avg_charge", 0),
    "avg_charge_index": ("charge_index", 3),
    "avg_stars": ("overall_star_rating", 2),
    "avg_readmission": ("avg_readmission_rate", 2),
    "avg_mortality": ("avg_mortality_rate", 2),
    "avg_spending_ratio": ("medicare_spending_ratio", 3),
    "avg_experience_stars": ("patient_experience_stars", 2),
    "avg_pct_would_recommend": ("pct_would_recommend", 1),
}
HEADLINE_MEANS = (
    "avg_charge",
    "avg_stars",
    "avg_readmission",
    "avg_mortality",
    "avg_spending_ratio",
)


def _aggregate_group_means(
    mart_df: DataFrame, group_cols: Sequence[str], mean_names: Sequence[str]
) -> DataFrame:
    def rounded_mean(name: str) -> Column:
        column, decimals = REPORTED_MEANS[name]
        return F.round(avg(column), decimals).alias(name)

    return sort_report(
        mart_df.groupBy(*group_cols).agg(
            count("*").alias("hospitals"), *map(rounded_mean, mean_names)
        ),
        *group_cols,
    )


def _quartile_mean(column: str, quartile: int) -> Column:
    return expr(f"avg(IF(charge_quartile = {quartile}, {column}, NULL))")


def cost_vs_quality_findings(mart_df: DataFrame) -> DataFrame:
    """Compute the headline metrics per charge quartile: mean charge, rating, readmission, mortality and spending."""
    return _aggregate_group_means(mart_df, ["charge_quartile"], HEADLINE_MEANS)


def findings_by_release_year(
    costs_df: DataFrame, providers_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    """Compute the headline metrics for each charge year, using within-year quartiles and the latest quality data."""
    cohorts_df = build_charge_cohorts(
        costs_df.filter(isnotnull("release_year")),
        providers_df,
        within=["release_year"],
    )
    yearly_mart_df = left_join_lookups(cohorts_df, [outcomes_df], ["provider_ccn"])
    return _aggregate_group_means(
        yearly_mart_df, ["release_year", "charge_quartile"], HEADLINE_MEANS
    )


def case_mix_adjusted_findings(
    mart_df: DataFrame, charge_index_df: DataFrame
) -> DataFrame:
    """Compute the headline metrics by quartile of the case-mix adjusted `charge_index` instead of the raw charge.

    This separates hospitals that charge more for the same care from those that simply treat more expensive cases.
    """
    join_keys = ["provider_ccn", "release_year"]
    # Round the index so that floating-point summation error does not break ties.
    joined_df = checkpoint_df(
        lookup_join(
            mart_df,
            charge_index_df.selectExpr(
                *join_keys, "round(charge_index, 9) AS charge_index"
            ),
            join_keys,
        )
    )
    cohorts_df = assign_quantile_buckets(
        joined_df,
        ["charge_index", *PROVIDER_ATTRIBUTES],
        len(QUARTILES),
        "index_quartile",
    )
    return _aggregate_group_means(
        cohorts_df, ["index_quartile"], ["avg_charge_index", *HEADLINE_MEANS]
    )


def payment_by_charge_quartile(mart_df: DataFrame, costs_df: DataFrame) -> DataFrame:
    """Compute charges and payments per discharge, and the share of charges paid, for each charge quartile.

    `paid_share` covers all payers, while `medicare_share` covers Medicare only.
    """
    join_keys = ["provider_ccn", "release_year"]
    total_cols = ["total_submitted_charges", "total_payment"]
    amounts_df = costs_df.select(
        *join_keys, *total_cols, "total_medicare_payment"
    ).dropna(subset=total_cols)

    def ratio_of_sums(numerator_col: str, denominator_col: str) -> Column:
        return try_divide(F.sum(numerator_col), F.sum(denominator_col))

    quartiles_df = (
        lookup_join(mart_df, amounts_df, join_keys)
        .groupBy("charge_quartile")
        .agg(
            count("*").alias("hospitals"),
            ratio_of_sums("total_submitted_charges", "total_discharges").alias(
                "charge_per_discharge"
            ),
            ratio_of_sums("total_payment", "total_discharges").alias(
                "payment_per_discharge"
            ),
            ratio_of_sums("total_payment", "total_submitted_charges").alias(
                "paid_share"
            ),
            ratio_of_sums("total_medicare_payment", "total_submitted_charges").alias(
                "medicare_share"
            ),
        )
    )
    return sort_report(quartiles_df, "charge_quartile")


def safety_net_quality_gap(mart_df: DataFrame) -> DataFrame:
    """Compare mean charges and star ratings of safety-net and other hospitals within each charge quartile."""
    return _aggregate_group_means(
        mart_df, ["is_safety_net", "charge_quartile"], ["avg_charge", "avg_stars"]
    )


def experience_by_quartile(mart_df: DataFrame) -> DataFrame:
    """Compute the mean patient experience rating and would-recommend percentage per charge quartile."""
    return _aggregate_group_means(
        mart_df,
        ["charge_quartile"],
        ["avg_experience_stars", "avg_pct_would_recommend"],
    )


def safety_net_crosstab(mart_df: DataFrame) -> DataFrame:
    """Pivot mean star ratings, with the safety-net flag as rows and charge quartiles as columns."""
    column, decimals = REPORTED_MEANS["avg_stars"]
    pivot_exprs = [
        F.round(_quartile_mean(column, quartile), decimals).alias(f"q{quartile}_stars")
        for quartile in QUARTILES
    ]
    return mart_df.groupBy("is_safety_net").agg(*pivot_exprs)


def quartile_change(mart_df: DataFrame) -> DataFrame:
    """Compute the change in charges and each quality metric from the lowest to the highest charge quartile."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            _quartile_mean(metric, CHEAPEST).alias("q1_mean"),
            _quartile_mean(metric, DEAREST).alias("q4_mean"),
        )
        for metric in ("weighted_avg_charge", *QUALITY_METRICS)
    ]
    ratio = try_divide("q4_mean", "q1_mean")
    return (
        mart_df.agg(array(metric_structs).alias("means"))
        .select(inline("means"))
        .withColumns({"ratio": ratio, "pct_change": 100 * (ratio - 1)})
    )


def patient_experience_breakdown(mart_df: DataFrame, survey_df: DataFrame) -> DataFrame:
    """Compute the star rating gap (highest minus lowest charge quartile) per survey measure, most negative first.

    Every pair of a survey row and a mart row for the same provider is weighted equally. Both sides are
    pre-aggregated per provider, so keys duplicated on both sides do not cause a many-to-many join explosion.
    """
    ratings_df = (
        filter_latest_vintage(survey_df)
        .filter(col("measure_id").rlike(STAR_MEASURE_PATTERN))
        .groupBy("provider_ccn", "measure_name")
        .agg(
            F.sum(col("star_rating").cast("double")).alias("stars"),
            count("star_rating").alias("rated"),
        )
        .filter("rated > 0")
    )
    quartile = col("charge_quartile")
    quartile_counts_df = mart_df.groupBy("provider_ccn").agg(
        count_if(quartile == CHEAPEST).cast("double").alias("cheapest"),
        count_if(quartile == DEAREST).cast("double").alias("dearest"),
    )
    q1_mean, q4_mean = (
        expr(f"try_divide(sum(stars * {count_col}), sum(rated * {count_col}))")
        for count_col in ("cheapest", "dearest")
    )
    gaps_df = (
        lookup_join(ratings_df, quartile_counts_df, ["provider_ccn"])
        .groupBy("measure_name")
        .agg(
            F.round(q1_mean, 2).alias("q1_lowest_charge"),
            F.round(q4_mean, 2).alias("q4_highest_charge"),
            F.round(q4_mean - q1_mean, 2).alias("gap"),
        )
    )
    return sort_report(gaps_df, "gap", "measure_name")


def regional_rollup(mart_df: DataFrame) -> DataFrame:
    """Aggregate cost and quality by state and safety-net status, with subtotals for each and a national total."""
    grouping_levels = lit(["state_and_flag", "state", "flag", "all"])
    cube_df = mart_df.cube("state", "is_safety_net").agg(
        get(grouping_levels, grouping_id().cast("int")).alias("level"),
        count("*").alias("hospitals"),
        F.sum("total_discharges").alias("total_discharges"),
        weighted_mean("weighted_avg_charge", "total_discharges").alias(
            "charge_per_discharge"
        ),
        *[
            avg(REPORTED_MEANS[name][0]).alias(name)
            for name in ("avg_stars", "avg_readmission", "avg_mortality")
        ],
    )
    return cube_df.select(
        "level", *[name for name in cube_df.columns if name != "level"]
    )
