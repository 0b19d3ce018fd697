"""Impute scores suppressed for low case counts, to measure how the reporting threshold biases the findings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from wardlens.functions.casts import snapshot_date
from wardlens.learning.features import SIGNAL_VINTAGE_KEYS, compute_standard_scores
from wardlens.operators.conform import union_by_name
from wardlens.operators.joins import left_join_lookups, lookup_join
from wardlens.operators.ranking import sort_report
from wardlens.operators.statistics import fit_least_squares
from wardlens.plans.marts import provider_outcome_metrics
from wardlens.plans.staging import EXPERIENCE_DOMAIN, filter_latest_vintage
from wardlens.runtime import materialize, checkpoint_df

PREDICTOR_COLUMNS = (
    "other_years",
    "same_domain",
    "other_domains",
    "experience",
    "rating",
)
RIDGE_PENALTY = 5.0


def estimate_suppressed_scores(
    roster_df: DataFrame, measures_df: DataFrame, survey_df: DataFrame
) -> DataFrame:
    """Return an `estimated_score` and its `standard_error` for each suppressed provider, measure and vintage.

    For each measure, a ridge regression is fitted on the reported scores, using the provider's other years, other
    measures, patient survey and star rating as predictors. If none are available, the estimate is close to
    `reported_mean`. Estimates are clipped to the reported range, and are null if no provider reported the measure
    in that vintage. The standard error is based on reported scores, so it is understated for small hospitals.

    `suppression_bias` is the measure's reported mean minus its mean after imputation.
    """
    # Case counts are not predictors, so null them out to avoid reading and parsing the raw columns.
    null_cases = lit(None).cast("bigint")
    scores = compute_standard_scores(
        measures_df.withColumn("denominator", null_cases),
        survey_df.withColumn("completed_surveys", null_cases),
    )
    cells_df = checkpoint_df(
        _with_predictors(scores.cells, roster_df, scores.partitions())
    )
    # Fit separate models for cells with and without another year's score, as the other coefficients differ.
    model_keys = ["signal", "has_other_years"]
    # A cell with other years is used to train both models: once as is, and once with those years masked.
    train_df = (
        cells_df.filter("z IS NOT NULL")
        .withColumn(
            "has_other_years",
            expr("explode(IF(has_other_years, array(true, false), array(false)))"),
        )
        .withColumn("other_years", expr("IF(has_other_years, other_years, 0)"))
    )
    coefficients_df = fit_least_squares(
        train_df, model_keys, "z", PREDICTOR_COLUMNS, RIDGE_PENALTY
    )

    predicted_z_expr = (
        "coalesce(intercept + "
        + " + ".join(f"{name}_coef * {name}" for name in PREDICTOR_COLUMNS)
        + ", 0)"
    )
    suppressed_df = lookup_join(
        cells_df.filter("is_suppressed"), scores.norms, SIGNAL_VINTAGE_KEYS
    )
    cell_keys = ["provider_ccn", "measure_domain", "measure_id", "vintage"]
    context_cols = ["other_years_scored", "other_measures_scored", "reported_mean"]
    estimates_df = materialize(
        lookup_join(
            suppressed_df, materialize(coefficients_df), model_keys, "left"
        ).selectExpr(
            *cell_keys,
            f"greatest(reported_min, least(reported_max, reported_mean + reported_deviation * {predicted_z_expr})) AS estimated_score",
            "reported_deviation * sqrt(coalesce(residual_variance, 1)) AS standard_error",
            *context_cols,
            "signal",
            "reported_count",
        )
    )
    bias_df = estimates_df.groupBy(SIGNAL_VINTAGE_KEYS).agg(
        expr(
            "sum(reported_mean - estimated_score) / (max(reported_count) + count(*)) AS suppression_bias"
        )
    )
    return lookup_join(estimates_df, materialize(bias_df), SIGNAL_VINTAGE_KEYS).select(
        *cell_keys,
        "estimated_score",
        "standard_error",
        *context_cols,
        "suppression_bias",
    )


def _with_predictors(
    cells_df: DataFrame, roster_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Return each clinical cell with leave-one-out predictors computed from its provider's other data."""
    is_survey = col("measure_domain") == EXPERIENCE_DOMAIN
    ratings_df = roster_df.filter("overall_star_rating BETWEEN 1 AND 5").selectExpr(
        "provider_ccn", "overall_star_rating - 3 AS stars"
    )
    provider_features_df = (
        union_by_name(
            [cells_df.filter(is_survey).select("provider_ccn", "z"), ratings_df]
        )
        .groupBy("provider_ccn")
        .agg(
            expr("sum(z) / (count(z) + 1) AS experience"), avg("stars").alias("rating")
        )
        .repartition(num_partitions, "provider_ccn")
    )

    # There is one cell per measure and vintage, so these windows stay small even for a heavily duplicated provider.
    hierarchy_cols = ["provider_ccn", "measure_domain", "signal"]
    window_keys_by_level = {
        "signal": hierarchy_cols,
        "domain": hierarchy_cols[:2],
        "provider": hierarchy_cols[:1],
    }
    totals_df = (
        cells_df.filter(~is_survey)
        .repartition(num_partitions, "provider_ccn")
        .sortWithinPartitions(hierarchy_cols)
        .selectExpr(
            "*",
            "coalesce(z, 0) AS own_sum",
            "nvl2(z, 1L, 0L) AS own_count",
            *[
                f"coalesce({agg_func}(z) OVER (PARTITION BY {', '.join(keys)}), 0) AS {level}_{agg_func}"
                for level, keys in window_keys_by_level.items()
                for agg_func in ("sum", "count")
            ],
        )
    )

    def leave_out_mean_expr(inner_level: str, outer_level: str) -> str:
        # Adding 1 to the denominator shrinks small-sample means towards the overall average (z = 0).
        return f"({outer_level}_sum - {inner_level}_sum) / ({outer_level}_count - {inner_level}_count + 1)"

    return totals_df.join(provider_features_df, "provider_ccn", "left").selectExpr(
        *hierarchy_cols,
        "measure_id",
        "vintage",
        "z",
        "is_suppressed",
        f"{leave_out_mean_expr('own', 'signal')} AS other_years",
        f"{leave_out_mean_expr('signal', 'domain')} AS same_domain",
        f"{leave_out_mean_expr('domain', 'provider')} AS other_domains",
        "coalesce(experience, 0) AS experience",
        "coalesce(rating, 0) AS rating",
        "signal_count > own_count AS has_other_years",
        "signal_count - own_count AS other_years_scored",
        "provider_count - signal_count AS other_measures_scored",
    )


def suppression_bias_by_quartile(
    cohorts_df: DataFrame, facts_df: DataFrame, estimates_df: DataFrame
) -> DataFrame:
    """Compare readmission and mortality per charge quartile, before and after imputing suppressed scores."""
    history_df = facts_df.select(
        "provider_ccn",
        "measure_domain",
        "measure_id",
        "vintage_date",
        "vintage",
        "score",
    )
    # Outcomes use only the latest vintage, so materialize it once for both variants.
    reported_df = materialize(filter_latest_vintage(history_df))
    dated_estimates_df = estimates_df.withColumn(
        "vintage_date", snapshot_date("vintage")
    )
    imputed_df = dated_estimates_df.withColumnRenamed(
        "estimated_score", "score"
    ).select(reported_df.columns)
    variants = {"reported": reported_df, "completed": reported_df.union(imputed_df)}
    outcome_dfs = [
        provider_outcome_metrics(scores_df).selectExpr(
            "provider_ccn",
            f"avg_readmission_rate AS {name}_readmission",
            f"avg_mortality_rate AS {name}_mortality",
        )
        for name, scores_df in variants.items()
    ]
    agg_exprs = [
        agg_expr
        for outcome in ("readmission", "mortality")
        for agg_expr in (
            f"avg(reported_{outcome}) AS reported_{outcome}",
            f"avg(completed_{outcome}) AS completed_{outcome}",
            f"count(completed_{outcome}) - count(reported_{outcome}) AS {outcome}_hospitals_added",
        )
    ]
    by_quartile = left_join_lookups(cohorts_df, outcome_dfs, ["provider_ccn"]).groupBy(
        "charge_quartile"
    )
    return sort_report(
        by_quartile.agg(count("*").alias("hospitals"), *map(expr, agg_exprs)),
        "charge_quartile",
    )
