"""Grouped correlation, regression and resampling, all using partial aggregation before the shuffle."""

import math
from collections.abc import Sequence
from itertools import accumulate, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence

from wardlens.operators.joins import lookup_join
from wardlens.operators.ranking import cumulative_weights, add_row_numbers
from wardlens.runtime import materialize, checkpoint_df, ensure_parallelism

# A feature is collinear if the preceding features leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-10

_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(draws) for draws in range(12))
)


def has_variance_sql(column: str) -> str:
    """Return a SQL aggregate that checks whether a column's values differ by more than floating-point noise."""
    return f"max({column}) - min({column}) > 1e-12 * greatest(abs(max({column})), abs(min({column})))"


def _safe_corr(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate that is null for a constant column, where `corr` would divide by zero."""
    return expr(
        f"IF({has_variance_sql(x)} AND {has_variance_sql(y)}, covar_pop({x}, {y}) / stddev_pop({x}) / stddev_pop({y}), NULL)"
    )


def compute_correlations(
    df: DataFrame, group_by: Sequence[str], x: str, y: str, rank_decimals: int = 6
) -> DataFrame:
    """Compute the number of non-null `pairs` and their `pearson` and `spearman` correlations per group.

    Ties get their average rank. Values are rounded before ranking so that summation error does not break ties.
    """
    rounded_cols = {f"{name}_rounded": F.round(name, rank_decimals) for name in (x, y)}
    pairs_df = checkpoint_df(
        df.dropna(subset=[x, y]).select(*group_by, x, y).withColumns(rounded_cols)
    )
    unpivoted_df = pairs_df.unpivot(
        list(group_by), list(rounded_cols), "_side", "_value"
    )
    cumulative_df = cumulative_weights(unpivoted_df, [*group_by, "_side"], "_value")
    ranks_df = materialize(
        cumulative_df.selectExpr(
            *group_by,
            "_side",
            "_value",
            "weight_through - (weight_at - 1) / 2 AS _rank",
        )
    )
    for name, rounded_name in zip((x, y), rounded_cols, strict=True):
        column_ranks_df = ranks_df.filter(col("_side") == rounded_name).selectExpr(
            *group_by, f"_value AS {rounded_name}", f"_rank AS {name}_rank"
        )
        pairs_df = lookup_join(pairs_df, column_ranks_df, [*group_by, rounded_name])
    return pairs_df.groupBy(*group_by).agg(
        count("*").alias("pairs"),
        _safe_corr(x, y).alias("pearson"),
        _safe_corr(f"{x}_rank", f"{y}_rank").alias("spearman"),
    )


def fit_least_squares(
    df: DataFrame,
    group_by: Sequence[str],
    target: str,
    features: Sequence[str],
    ridge: float = 0.0,
) -> DataFrame:
    """Fit a linear regression per group in a single pass. Intended for a small number of features.

    Returns `observations`, `intercept`, a `<feature>_coef` per feature, `r_squared` and `residual_variance`. All but
    `observations` are null if there is no unique solution. `ridge` is added to each feature's sum of squares.
    """
    columns = [*features, target]
    target_idx = len(features)

    def covariance_sql(i: int, j: int) -> str:
        return (
            f"var_pop({columns[i]})"
            if i == j
            else f"covar_pop({columns[i]}, {columns[j]})"
        )

    # Spark is many times slower with over 100 aggregation buffer fields, so each moment uses the form with the fewest.
    moments_df = (
        df.dropna(subset=columns)
        .groupBy(*group_by)
        .agg(
            count("*").alias("observations"),
            *[
                expr(f"sum(double({name})) / count(*) AS mean_{i}")
                for i, name in enumerate(columns)
            ],
            *[
                expr(f"{has_variance_sql(name)} AS varies_{i}")
                for i, name in enumerate(columns)
            ],
            *[
                expr(f"{covariance_sql(i, j)} AS cov_{i}_{j}")
                for i, j in combinations_with_replacement(range(len(columns)), 2)
            ],
        )
    )

    def initial_cell_sql(i: int, j: int) -> str:
        penalty = f" + {ridge}D / observations" if i == j != target_idx else ""
        return f"IF(varies_{i} AND varies_{j}, cov_{min(i, j)}_{max(i, j)}, 0){penalty} AS cell_{i}_{j}"

    # Gauss-Jordan elimination on the covariance matrix, one projection per pivot. It leaves the coefficients
    # and the residual variance in the target's column. A null pivot propagates to all of them.
    indexes = range(len(columns))
    has_enough_rows = f"observations > {0 if ridge else target_idx}"
    matrix_df = moments_df.selectExpr(
        "*", *[initial_cell_sql(i, j) for i in indexes for j in indexes]
    )
    for k in range(target_idx):
        pivot = f"IF({has_enough_rows} AND cell_{k}_{k} > {COLLINEARITY_TOLERANCE} * cov_{k}_{k}, cell_{k}_{k}, NULL)"
        matrix_df = matrix_df.withColumns(
            {
                f"cell_{i}_{j}": expr(
                    f"cell_{k}_{j} / {pivot}"
                    if i == k
                    else f"cell_{i}_{j} - cell_{i}_{k} * cell_{k}_{j} / {pivot}"
                )
                for i in indexes
                for j in indexes[k + 1 :]
            }
        )
    explained_mean = " + ".join(
        f"cell_{i}_{target_idx} * mean_{i}" for i in range(target_idx)
    )
    return matrix_df.selectExpr(
        *group_by,
        "observations",
        f"mean_{target_idx} - ({explained_mean}) AS intercept",
        *[f"cell_{i}_{target_idx} AS {name}_coef" for i, name in enumerate(features)],
        f"IF(varies_{target_idx}, 1 - abs(cell_{target_idx}_{target_idx}) / cov_{target_idx}_{target_idx}, NULL) AS r_squared",
        f"abs(cell_{target_idx}_{target_idx}) AS residual_variance",
    )


def poisson_bootstrap(df: DataFrame, num_resamples: int, seed: int = 0) -> DataFrame:
    """Replicate each row once per `resample`, with its bootstrap weight in `draws`. Resample 0 is the original data.

    Drawing each row a Poisson(1) number of times needs no coordination between tasks (Chamandy et al.,
    "Estimating uncertainty for massive data streams", 2012). Draws are hashed from a row's sorted position, so
    duplicate rows are drawn independently and neither retries nor the input order change the result.
    Aggregate the result directly to avoid shuffling the replicated rows.
    """
    uniform_sql = (
        f"shiftrightunsigned(xxhash64(position, resample, {seed}), 11) / pow(2, 53)"
    )
    poisson_cases = " ".join(
        f"WHEN _uniform < {cumulative_prob}D THEN {draws}"
        for draws, cumulative_prob in enumerate(_POISSON_CDF)
    )
    return (
        ensure_parallelism(add_row_numbers(df, df.columns), "position")
        .withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("_uniform", expr(uniform_sql))
        .selectExpr(
            *df.columns,
            "resample",
            f"CASE WHEN resample = 0 THEN 1 {poisson_cases} ELSE {len(_POISSON_CDF)} END AS draws",
        )
    )
