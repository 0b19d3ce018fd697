"""Analyses of quality measures and the patient survey: trends, rankings, suppression and national results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    lag,
    lit,
    nvl2,
    split,
    struct,
)

from wardlens.functions.arithmetic import weighted_mean
from wardlens.operators.joins import lookup_join
from wardlens.operators.ranking import cumulative_weights
from wardlens.operators.sketches import find_heavy_hitters
from wardlens.plans.intermediate import flag_suppressed
from wardlens.runtime import materialize, checkpoint_df

MEASURE_KEYS = ["measure_domain", "measure_id"]

# Midpoint between the 2% share of a snapshot that must be reported and the 1% share that can be ignored.
HEAVY_HITTER_SHARE = 0.015


def settled_scores(measures: DataFrame) -> DataFrame:
    """Deduplicate to the maximum `score` per provider, measure and vintage, ignoring null scores."""
    grouped = measures.filter("score IS NOT NULL").groupBy(
        "provider_ccn", *MEASURE_KEYS, "vintage"
    )
    return grouped.agg(F.max("score").alias("score"))


def _count_distinct_providers(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(keys).agg(count_distinct("provider_ccn").alias("providers"))


def measure_score_trend(measures: DataFrame) -> DataFrame:
    """Compare each score with the provider's previous one for the measure, skipping missing and suppressed vintages."""
    window = Window.partitionBy("provider_ccn", *MEASURE_KEYS).orderBy("vintage")
    lag_columns = {
        f"previous_{name}": lag(name).over(window) for name in ("vintage", "score")
    }
    return (
        settled_scores(measures)
        .withColumns(lag_columns)
        .withColumn("score_change", expr("score - previous_score"))
    )


def measure_percentile_ranks(measures: DataFrame) -> DataFrame:
    """Compute each provider's national rank and percentile per measure and vintage, along with the exact median.

    Ranks are computed on the distinct scores and joined back, so no task has to sort all of a measure's providers.
    """
    group_keys = ["vintage", *MEASURE_KEYS]
    scores = checkpoint_df(settled_scores(measures))
    cumulative = cumulative_weights(scores, group_keys, "score")
    ranks = cumulative.selectExpr(
        *group_keys,
        "score",
        "group_weight AS peer_count",
        "weight_through - weight_at AS lower",
    )
    lower_median, upper_median = (
        f"min(IF(2 * weight_through {op} group_weight, score, NULL))"
        for op in (">=", ">")
    )
    medians = cumulative.groupBy(group_keys).agg(
        expr(f"{lower_median} / 2 + {upper_median} / 2 AS national_median")
    )
    return lookup_join(
        scores,
        materialize(lookup_join(ranks, medians, group_keys)),
        [*group_keys, "score"],
    ).selectExpr(
        *group_keys,
        "provider_ccn",
        "score",
        "peer_count",
        "lower + 1 AS national_rank",
        "100D * lower / greatest(peer_count - 1, 1) AS percentile",
        "national_median",
    )


def measure_lifecycle(measures: DataFrame, survey: DataFrame) -> DataFrame:
    """Summarize each measure's vintage range and whether it was added, retired or renamed."""
    columns = [*MEASURE_KEYS, "measure_name", "provider_ccn", "vintage"]
    combined = measures.select(columns).union(survey.select(columns))
    # Three distinct counts in one aggregation would triple every row, so two run on a small deduplicated DataFrame.
    # The checkpoint stops the optimizer from removing that deduplication as redundant.
    catalog = (
        checkpoint_df(combined.drop("provider_ccn").distinct())
        .groupBy(MEASURE_KEYS)
        .agg(
            F.min("vintage").alias("first_vintage"),
            F.max("vintage").alias("last_vintage"),
            count_distinct("vintage").alias("vintage_count"),
            count_distinct("measure_name").alias("name_count"),
        )
        .join(_count_distinct_providers(combined, MEASURE_KEYS), MEASURE_KEYS)
        .select(
            *MEASURE_KEYS,
            "first_vintage",
            "last_vintage",
            "vintage_count",
            "providers",
            "name_count",
        )
    )
    domain_window = Window.partitionBy("measure_domain")
    return catalog.withColumns(
        {
            "is_added": col("first_vintage")
            > F.min("first_vintage").over(domain_window),
            "is_retired": col("last_vintage")
            < F.max("last_vintage").over(domain_window),
        }
    )


def stale_measurement_periods(measures: DataFrame) -> DataFrame:
    """Find scores whose measurement period ended before the most common end date for that measure and vintage.

    These scores are carried over from an earlier period, but the mart compares them with current ones.
    """
    group_keys = ["vintage", *MEASURE_KEYS]
    scores = measures.select(
        "provider_ccn", *MEASURE_KEYS, "vintage", "score", "measurement_end"
    )
    modal_end_dates = (
        scores.groupBy(*group_keys, "measurement_end")
        .agg(
            count_distinct(nvl2("measurement_end", "provider_ccn", lit(None))).alias(
                "providers"
            )
        )
        .groupBy(group_keys)
        .agg(
            F.max(struct("providers", "measurement_end"))["measurement_end"].alias(
                "usual_end"
            )
        )
    )
    return (
        lookup_join(scores, materialize(modal_end_dates), group_keys)
        .filter("score IS NOT NULL AND measurement_end < usual_end")
        .withColumn(
            "days_behind", datediff("usual_end", "measurement_end").cast("bigint")
        )
    )


def measure_drift(survey: DataFrame) -> DataFrame:
    """Count the survey measures in each vintage, overall and per provider."""
    provider_measures = survey.select(
        "vintage", "provider_ccn", "measure_id"
    ).distinct()
    measure_counts = provider_measures.groupBy("vintage").agg(
        count_distinct("measure_id").alias("distinct_measures")
    )
    provider_stats = (
        provider_measures.groupBy("vintage", "provider_ccn")
        .agg(count("measure_id").alias("measures"))
        .groupBy("vintage")
        .agg(
            count("*").alias("providers"),
            avg("measures").alias("avg_measures_per_provider"),
            F.min("measures").alias("min_measures"),
            F.max("measures").alias("max_measures"),
        )
    )
    return provider_stats.join(measure_counts, "vintage").select(
        "vintage", "providers", "distinct_measures", *provider_stats.columns[2:]
    )


def suppression_by_reason(measures: DataFrame, footnotes: DataFrame) -> DataFrame:
    """Count suppressed scores per vintage, domain and footnote reason. A value like '1, 22' counts under both codes."""
    domain_keys = ["vintage", "measure_domain"]
    reason_codes = array_distinct(split("footnote_code", " *, *"))
    suppressed_counts = (
        measures.filter("is_suppressed")
        .select(
            *domain_keys, "provider_ccn", explode(reason_codes).alias("reason_code")
        )
        .groupBy(*domain_keys, "reason_code")
        .agg(
            count("*").alias("suppressed_rows"),
            count_distinct("provider_ccn").alias("providers"),
        )
    )
    domain_counts = measures.groupBy(domain_keys).agg(count("*").alias("domain_rows"))
    reason_lookup = footnotes.groupBy(
        "vintage", col("footnote_code").alias("reason_code")
    ).agg(F.min("footnote_text").alias("reason_text"))
    return (
        suppressed_counts.join(domain_counts, domain_keys)
        .join(reason_lookup, ["vintage", "reason_code"], "left")
        .selectExpr(
            *domain_keys,
            "reason_code",
            "reason_text",
            "suppressed_rows",
            "providers",
            "100D * suppressed_rows / domain_rows AS pct_of_domain_rows",
        )
    )


def survey_score_rollup(survey: DataFrame) -> DataFrame:
    """Aggregate national results per measure and vintage, weighted by completed surveys, with suppression counts."""
    keys = ["vintage", "measure_id"]
    # Count providers separately, since a distinct count here would shuffle all of these partial sums per provider.
    results = survey.groupBy(keys).agg(
        count("*").alias("row_count"),
        weighted_mean("star_rating", "completed_surveys").alias("weighted_stars"),
        weighted_mean("answer_percent", "completed_surveys").alias("weighted_percent"),
        weighted_mean("linear_mean_value", "completed_surveys").alias(
            "weighted_linear_mean"
        ),
        count_if(flag_suppressed("star_rating", "star_rating_footnote")).alias(
            "suppressed_stars"
        ),
        count_if(flag_suppressed("answer_percent", "answer_percent_footnote")).alias(
            "suppressed_percents"
        ),
        count_if(
            flag_suppressed("completed_surveys", "completed_surveys_footnote")
        ).alias("suppressed_counts"),
        count_if(
            flag_suppressed("response_rate_percent", "response_rate_footnote")
        ).alias("suppressed_rates"),
    )
    return results.join(_count_distinct_providers(survey, keys), keys).select(
        *keys, "row_count", "providers", *results.columns[3:]
    )


def heavy_survey_keys(
    survey: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find providers with a large enough share of a vintage's survey rows to skew its row-weighted means."""
    return find_heavy_hitters(survey, "vintage", "provider_ccn", share).selectExpr(
        "vintage", "provider_ccn", "group_rows AS vintage_rows", "approx_rows"
    )
