"""Shared helpers for the predictive models: z-score standardization and linear scoring inside the JVM."""

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, stddev_pop, upper, xxhash64

from wardlens.operators.joins import lookup_join
from wardlens.plans.rules import MEASURE_DOMAINS
from wardlens.plans.staging import EXPERIENCE_DOMAIN
from wardlens.runtime import materialize, checkpoint_df

DOMAINS = (*MEASURE_DOMAINS, EXPERIENCE_DOMAIN)
PROVIDER_VINTAGE_KEYS = ["provider_ccn", "vintage"]
SIGNAL_VINTAGE_KEYS = ["signal", "vintage"]

# Clip z-scores at this magnitude so that an outlier, such as a misplaced decimal point, cannot dominate a fit.
MAX_Z_SCORE = 4

# Target number of cells per task when repartitioning by provider. Configurable per session; does not affect results.
CELLS_PER_TASK_CONF = "spark.wardlens.cellsPerTask"
DEFAULT_CELLS_PER_TASK = 500_000


class StandardScores(NamedTuple):
    """Standardized measures. A `signal` identifies a measure or survey item by its case-insensitive id."""

    cells: DataFrame
    """One row per provider, vintage and measure: `value`, z-score `z`, sample size `cases` and `is_suppressed`."""

    norms: DataFrame
    """One row per vintage and signal: `cell_count`, `reported_count`, and the mean, stddev, min and max value."""

    def partitions(self) -> int:
        """Return the partition count for shuffling the cells, rounded up to a multiple of the core count.

        Spark would size partitions by compressed bytes, which greatly understates the memory used to sort and group.
        """
        spark = self.cells.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        cells_per_task = int(
            spark.conf.get(CELLS_PER_TASK_CONF, str(DEFAULT_CELLS_PER_TASK))
        )
        (num_cells,) = self.norms.agg(F.sum("cell_count")).first()
        return num_cores * math.ceil((num_cells or 1) / cells_per_task / num_cores)


def compute_standard_scores(
    measures_df: DataFrame, survey_df: DataFrame
) -> StandardScores:
    """Compute z-scores within each signal and vintage, so that no data leaks between vintages."""
    cell_keys = [*PROVIDER_VINTAGE_KEYS, "measure_domain", "measure_id"]
    answer_expr = "coalesce(star_rating, answer_percent, linear_mean_value)"
    cells_df = checkpoint_df(
        measures_df.selectExpr(
            *cell_keys, "score AS value", "denominator AS cases", "is_suppressed"
        )
        .union(
            survey_df.selectExpr(*cell_keys, answer_expr, "completed_surveys", "false")
        )
        .groupBy(cell_keys)
        .agg(
            avg("value").alias("value"),
            F.max("cases").alias("cases"),
            expr("bool_or(is_suppressed) AND count(value) = 0 AS is_suppressed"),
        )
    ).withColumn("signal", xxhash64("measure_domain", upper("measure_id")))
    stats_df = materialize(
        cells_df.groupBy(SIGNAL_VINTAGE_KEYS).agg(
            count("*").alias("cell_count"),
            count("value").alias("reported_count"),
            avg("value").alias("reported_mean"),
            stddev_pop("value").alias("reported_deviation"),
            F.min("value").alias("reported_min"),
            F.max("value").alias("reported_max"),
        )
    )
    z_expr = (
        "IF(reported_deviation > 0, (value - reported_mean) / reported_deviation, 0)"
    )
    clipped_z_expr = f"nvl2(value, greatest(-{MAX_Z_SCORE}, least({MAX_Z_SCORE}, {z_expr})), NULL) AS z"
    return StandardScores(
        lookup_join(cells_df, stats_df, SIGNAL_VINTAGE_KEYS).selectExpr(
            *cells_df.columns, clipped_z_expr
        ),
        stats_df,
    )


def domain_mean_exprs() -> list[str]:
    """Return SQL aggregate expressions for the mean z-score in each domain."""
    return [f"avg(IF(measure_domain = '{domain}', z, NULL))" for domain in DOMAINS]


def to_training_examples(df: DataFrame, label_col: str) -> DataFrame:
    """Convert the `inputs` array and label column to the `features` and `label` columns that Spark ML expects."""
    return df.select(
        array_to_vector(col("inputs")).alias("features"),
        col(label_col).cast("double").alias("label"),
    )


def linear_score(model: LogisticRegressionModel) -> Column:
    """Return a fitted model's linear predictor over the array column `inputs`.

    Weights are rounded for reproducibility, because their last digits depend on task completion order.
    """
    terms = [
        f"{weight:.6f}D * inputs[{index}]"
        for index, weight in enumerate(model.coefficients.toArray())
    ]
    return expr(
        f"aggregate(array({', '.join(terms)}), {model.intercept:.6f}D, (total, term) -> total + term)"
    )
