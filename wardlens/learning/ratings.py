"""Predict the overall star rating from outcomes and surveys, in order to score unrated hospitals."""

from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expr,
    from_json,
    greatest,
    isnotnull,
    least,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from wardlens.learning.features import (
    DOMAINS,
    PROVIDER_VINTAGE_KEYS,
    domain_mean_exprs,
    compute_standard_scores,
)
from wardlens.operators.joins import lookup_join
from wardlens.operators.ranking import add_row_numbers
from wardlens.runtime import materialize, checkpoint_df

LOWEST_STARS, HIGHEST_STARS = 1, 5


def predict_star_ratings(
    roster_df: DataFrame, measures_df: DataFrame, survey_df: DataFrame
) -> DataFrame:
    """Return `actual_stars` and `predicted_stars` for every provider in the latest roster.

    A ridge regression on z-scores is trained on earlier vintages only. Each measure is a feature and also
    contributes to its domain's mean. Missing measures are treated as average, so a provider with no measures gets
    roughly the mean rating. Predictions are null if there are no training labels.
    """
    rating = col("overall_star_rating")
    labels_df = roster_df.groupBy(PROVIDER_VINTAGE_KEYS).agg(
        F.max(when(rating.between(LOWEST_STARS, HIGHEST_STARS), rating)).alias(
            "actual_stars"
        )
    )
    is_past = col("vintage") < lit(roster_df.agg(F.max("vintage")).collect()[0][0])

    scores = compute_standard_scores(measures_df, survey_df)
    train_signals_df = (
        scores.norms.filter(is_past & (col("reported_count") > 0))
        .select("signal")
        .distinct()
    )
    feature_index_df = materialize(
        add_row_numbers(train_signals_df, ["signal"]).selectExpr(
            "signal", f"int(position) - 1 + {len(DOMAINS)} AS slot"
        )
    )
    num_partitions = scores.partitions()
    features_df = _build_features(scores.cells, feature_index_df, num_partitions)
    joined_df = labels_df.repartition(num_partitions, *PROVIDER_VINTAGE_KEYS).join(
        features_df, PROVIDER_VINTAGE_KEYS, "left"
    )
    dataset_df = checkpoint_df(
        joined_df.withColumn("inputs", coalesce("inputs", array()))
    )

    train_df = dataset_df.filter(is_past & isnotnull("actual_stars"))
    min_stars, max_stars = train_df.agg(
        F.min("actual_stars"), F.max("actual_stars")
    ).collect()[0]
    if min_stars == max_stars:
        prediction = lit(min_stars).cast("double")
    else:
        model = _fit_ridge_regression(train_df, len(DOMAINS) + feature_index_df.count())
        prediction = greatest(
            lit(LOWEST_STARS), least(lit(HIGHEST_STARS), _linear_score(model))
        )
    return dataset_df.filter(~is_past).select(
        "provider_ccn", "actual_stars", prediction.alias("predicted_stars")
    )


def _build_features(
    cells_df: DataFrame, feature_index_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Build `inputs` per provider and vintage as (`slot`, `z`) pairs: the domain means, then the individual measures.

    There is already one cell per measure, so partial aggregation before the shuffle would not reduce the data.
    """
    domain_means_sql = ", ".join(
        f"struct({index} AS slot, coalesce({mean_expr}, 0) AS z)"
        for index, mean_expr in enumerate(domain_mean_exprs())
    )
    measures_sql = "sort_array(collect_list(nvl2(slot, struct(slot, z), NULL)))"
    return (
        lookup_join(
            cells_df.filter("value IS NOT NULL"), feature_index_df, ["signal"], "left"
        )
        .repartition(num_partitions, *PROVIDER_VINTAGE_KEYS)
        # Measure ids that differ only in case share a feature index, so average them.
        .groupBy(*PROVIDER_VINTAGE_KEYS, "measure_domain", "signal", "slot")
        .agg(avg("z").alias("z"))
        .groupBy(PROVIDER_VINTAGE_KEYS)
        .agg(expr(f"concat(array({domain_means_sql}), {measures_sql}) AS inputs"))
    )


def _fit_ridge_regression(
    train_df: DataFrame, num_features: int
) -> LinearRegressionModel:
    # Spark does not regularize constant features, so the solver fails. A near-zero-weight dummy row adds variance.
    all_ones_expr = (
        f"transform(sequence(0, {num_features - 1}), slot -> struct(slot, 1D AS z))"
    )
    dummy_row_df = train_df.sparkSession.range(1, numPartitions=1).selectExpr(
        all_ones_expr, f"{LOWEST_STARS}", "1e-12"
    )
    examples_df = train_df.selectExpr(
        "inputs", "actual_stars AS label", "1D AS weight"
    ).union(dummy_row_df)
    regression = LinearRegression(
        weightCol="weight", regParam=0.01, standardization=False
    )
    return regression.fit(
        examples_df.withColumn("features", _to_sparse_vector(num_features))
    )


def _to_sparse_vector(size: int) -> Column:
    """Convert `inputs` to a sparse vector. A JSON round trip is the only way to build one without leaving the JVM."""
    vector_struct = expr(
        f"struct(struct(0 AS type, {size} AS size, inputs.slot AS indices, inputs.z AS values) AS vector)"
    )
    return from_json(to_json(vector_struct), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def _linear_score(model: LinearRegressionModel) -> Column:
    """Return the linear predictor. Weights are rounded because their last digits depend on task completion order."""
    weights = ", ".join(f"{weight:.6f}D" for weight in model.coefficients.toArray())
    return expr(
        f"aggregate(inputs, {model.intercept:.6f}D, (total, x) -> total + x.z * array({weights})[x.slot])"
    )
