"""Statistical analysis of charges versus quality: correlation, regression and confidence intervals."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    percentile,
    when,
)

from wardlens.analyses.findings import CHEAPEST, DEAREST
from wardlens.operators.statistics import (
    compute_correlations,
    fit_least_squares,
    poisson_bootstrap,
)
from wardlens.plans.marts import QUALITY_METRICS
from wardlens.runtime import create_local_df

COHORTS = ("all", "safety_net", "other")


def _unpivot_metrics(mart: DataFrame, *expressions: str) -> DataFrame:
    """Unpivot the mart's quality metrics into `metric` and `value` columns."""
    stack_args = ", ".join(
        f"'{metric}', double({metric})" for metric in QUALITY_METRICS
    )
    return mart.selectExpr(
        *expressions, f"stack({len(QUALITY_METRICS)}, {stack_args}) AS (metric, value)"
    )


def _fill_missing_groups(
    results: DataFrame, count_columns: list[str], **groups: tuple[str, ...]
) -> DataFrame:
    """Add a row with zero counts for each combination of group values that has no data."""
    schema = ", ".join(f"{name} string" for name in groups)
    all_groups = create_local_df(
        results.sparkSession, product(*groups.values()), schema
    )
    return all_groups.join(results, list(groups), "left").fillna(0, count_columns)


def cost_quality_correlation(mart: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations of charges with each metric, overall and by safety-net status."""
    overall, safety_net, other = COHORTS
    hospital_cohort = when(col("is_safety_net"), safety_net).otherwise(other)
    pairs = _unpivot_metrics(
        mart, "is_safety_net", "weighted_avg_charge AS charge"
    ).withColumn("cohort", explode(array(lit(overall), hospital_cohort)))
    correlations = compute_correlations(
        pairs, ["cohort", "metric"], "charge", "value"
    ).withColumnRenamed("pairs", "hospitals")
    return _fill_missing_groups(
        correlations, ["hospitals"], cohort=COHORTS, metric=QUALITY_METRICS
    )


def outcome_charge_regression(mart: DataFrame) -> DataFrame:
    """Regress each metric on log charges, controlling for hospital size and safety-net status."""
    observations = _unpivot_metrics(
        mart.filter("weighted_avg_charge > 0"),
        "ln(weighted_avg_charge) AS log_charge",
        "ln(total_discharges) AS log_discharges",
        "double(is_safety_net) AS safety_net",
    )
    fits = fit_least_squares(
        observations,
        ["metric"],
        "value",
        ["log_charge", "log_discharges", "safety_net"],
    )
    results = fits.withColumnRenamed("observations", "hospitals").drop(
        "residual_variance"
    )
    return _fill_missing_groups(results, ["hospitals"], metric=QUALITY_METRICS)


def quartile_gap_bootstrap(
    mart: DataFrame, resamples: int = 1000, confidence: float = 0.95
) -> DataFrame:
    """Estimate each metric's gap between the top and bottom charge quartiles, with a percentile bootstrap interval."""

    def build_gap_expr(metric: str) -> str:
        low, high = (
            f"IF(charge_quartile = {quartile}, double({metric}), NULL)"
            for quartile in (CHEAPEST, DEAREST)
        )
        low_mean, high_mean = (
            f"try_divide(sum(draws * {x}), sum(nvl2({x}, draws, 0)))"
            for x in (low, high)
        )
        return f"""named_struct('metric', '{metric}', 'q1_hospitals', count({low}), 'q4_hospitals', count({high}),
                                'gap', {high_mean} - {low_mean})"""

    outer_quartiles = mart.filter(col("charge_quartile").isin(CHEAPEST, DEAREST))
    gaps = (
        poisson_bootstrap(
            outer_quartiles.select("provider_ccn", "charge_quartile", *QUALITY_METRICS),
            resamples,
        )
        .groupBy("resample")
        .agg(expr(f"array({', '.join(map(build_gap_expr, QUALITY_METRICS))}) AS gaps"))
        .select("resample", inline("gaps"))
    )
    resampled_gap = when(col("resample") > 0, col("gap"))
    tail_probability = (1 - confidence) / 2
    count_columns = ["q1_hospitals", "q4_hospitals"]
    intervals = gaps.groupBy("metric", *count_columns).agg(
        F.max(when(col("resample") == 0, col("gap"))).alias("gap"),
        percentile(resampled_gap, tail_probability).alias("ci_low"),
        percentile(resampled_gap, 1 - tail_probability).alias("ci_high"),
    )
    return _fill_missing_groups(intervals, count_columns, metric=QUALITY_METRICS)
