"""Predict which providers will have left the roster by the next snapshot."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, bool_or, col, exp, expr, lag, lead, lit

from wardlens.learning.features import (
    PROVIDER_VINTAGE_KEYS,
    to_training_examples,
    domain_mean_exprs,
    linear_score,
    compute_standard_scores,
)
from wardlens.operators.snapshots import list_labels, shift_label
from wardlens.plans.marts import flag_safety_net
from wardlens.plans.staging import EXPERIENCE_DOMAIN
from wardlens.runtime import create_local_df, checkpoint_df

_IS_SURVEY = f"measure_domain = '{EXPERIENCE_DOMAIN}'"

# Hospitals that close tend to be small, perform poorly and report little data.
_REPORTING_FEATURES = (
    *domain_mean_exprs(),
    f"avg(IF({_IS_SURVEY}, NULL, log1p(cases)))",
    f"avg(IF({_IS_SURVEY}, log1p(cases), NULL))",
    f"avg(IF({_IS_SURVEY}, NULL, double(is_suppressed)))",
    f"double(bool_or({_IS_SURVEY} AND cases IS NOT NULL))",
    f"double(bool_or(NOT {_IS_SURVEY} AND cases IS NOT NULL))",
)
_ROSTER_FEATURES = ("stars - 3", "stars IS NULL", "is_safety_net", "is_newcomer")


def predict_exits(
    roster_df: DataFrame, measures_df: DataFrame, survey_df: DataFrame
) -> DataFrame:
    """Return `exit_probability` and the actual `exited` label for each provider in the second-latest roster.

    A logistic regression is trained on the vintages before that one. The latest vintage is used only for
    ground-truth labels. The result is empty if there are fewer than three vintages.
    """
    vintages = list_labels(roster_df, "vintage")
    if len(vintages) < 3:
        return create_local_df(
            roster_df.sparkSession,
            [],
            "provider_ccn string, exited boolean, exit_probability double",
        )
    is_labeled = col("vintage") <= vintages[-2]
    is_holdout = col("vintage") == vintages[-2]

    reporting_features_df = (
        compute_standard_scores(
            measures_df.filter(is_labeled), survey_df.filter(is_labeled)
        )
        .cells.groupBy(PROVIDER_VINTAGE_KEYS)
        .agg(expr(f"array({', '.join(_REPORTING_FEATURES)}) AS reported"))
    )
    feature_exprs = [
        *_ROSTER_FEATURES,
        *[f"reported[{index}]" for index in range(len(_REPORTING_FEATURES))],
    ]
    inputs_sql = ", ".join(
        f"coalesce(double({feature}), 0)" for feature in feature_exprs
    )
    dataset_df = checkpoint_df(
        _build_provider_history(roster_df, vintages)
        .filter(is_labeled)
        .join(reporting_features_df, PROVIDER_VINTAGE_KEYS, "left")
        .selectExpr(*PROVIDER_VINTAGE_KEYS, "exited", f"array({inputs_sql}) AS inputs")
    )

    train_df = dataset_df.filter(~is_holdout)
    (exit_rate,) = train_df.agg(avg(col("exited").cast("double"))).collect()[0]
    if exit_rate in (0, 1):
        probability = lit(exit_rate)
    else:
        model = LogisticRegression(regParam=0.003, tol=1e-5).fit(
            to_training_examples(train_df, "exited")
        )
        probability = 1 / (1 + exp(-linear_score(model)))
    return dataset_df.filter(is_holdout).select(
        "provider_ccn", "exited", probability.alias("exit_probability")
    )


def _build_provider_history(roster_df: DataFrame, vintages: list[str]) -> DataFrame:
    """Return one row per provider and vintage, with its roster attributes and `is_newcomer` and `exited` flags."""
    vintage_array = lit(vintages)
    provider_window = Window.partitionBy("provider_ccn").orderBy("vintage")
    return (
        roster_df.groupBy(PROVIDER_VINTAGE_KEYS)
        .agg(
            expr(
                "max(IF(overall_star_rating BETWEEN 1 AND 5, overall_star_rating, NULL)) AS stars"
            ),
            bool_or(flag_safety_net()).alias("is_safety_net"),
        )
        .withColumns(
            {
                "is_newcomer": ~lag("vintage")
                .over(provider_window)
                .eqNullSafe(shift_label(vintage_array, "vintage", -1)),
                "exited": ~lead("vintage")
                .over(provider_window)
                .eqNullSafe(shift_label(vintage_array, "vintage", 1)),
            }
        )
    )
