"""Two-way fixed effects: weighted least squares regression of a value on unit effects and item effects.

Given the item effects, each unit effect is a weighted mean. Substituting it leaves a linear system in the item
effects only, whose matrix is the Laplacian of the graph that connects items through shared units. The system is
solved with a matrix-free conjugate gradient method. Each iteration makes one pass over the units without
shuffling them; only one value per item is transferred.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wardlens.functions.arithmetic import weighted_mean
from wardlens.operators.graph import group_by_shared_token
from wardlens.operators.joins import lookup_join
from wardlens.operators.kernels import laplacian_product
from wardlens.operators.ranking import add_row_numbers
from wardlens.runtime import run_concurrently, materialize, checkpoint_df

RELATIVE_TOLERANCE = 1e-11
MAX_ITERATIONS = 10_000


def fit_two_way_fixed_effects(
    df: DataFrame, unit: str, item: str, value: str, weight: str
) -> DataFrame:
    """Return one row per `unit` with its number of distinct `items`, total `weight` and least-squares `effect`.

    Effects are only comparable among units connected through shared items, so they are centred to a
    weighted mean of 0 within each connected component.
    """
    cells = checkpoint_df(
        df.groupBy(col(unit).alias("unit"), col(item).cast("string").alias("item")).agg(
            F.sum(weight).alias("weight"), weighted_mean(value, weight).alias("value")
        )
    )
    effects, components = run_concurrently(
        df.sparkSession,
        lambda: _solve_item_effects(cells),
        lambda: group_by_shared_token(cells, "item", "unit"),
    )
    item_effects = materialize(
        effects.join(components.selectExpr("item", "group_id AS connected_set"), "item")
    )

    unit_effects = (
        lookup_join(cells, item_effects, ["item"])
        .withColumn("rest", expr("value - item_effect"))
        .groupBy("unit", "connected_set")
        .agg(
            count("*").alias("items"),
            F.sum("weight").alias("weight"),
            weighted_mean("rest", "weight").alias("effect"),
        )
    )
    component_means = unit_effects.groupBy("connected_set").agg(
        weighted_mean("effect", "weight").alias("centre")
    )
    return lookup_join(unit_effects, component_means, ["connected_set"]).selectExpr(
        "unit", "items", "weight", "effect - centre AS effect"
    )


def _solve_item_effects(cells: DataFrame) -> DataFrame:
    """Solve for each item's `item_effect`, up to an additive constant per connected component."""
    unit_means = cells.groupBy("unit").agg(
        weighted_mean("value", "weight").alias("unit_mean")
    )
    item_totals = (
        lookup_join(cells, unit_means, ["unit"])
        .groupBy("item")
        .agg(
            expr("sum(weight * (value - unit_mean)) AS net"),
            expr("sum(double(weight)) AS item_weight"),
        )
    )
    items = materialize(
        add_row_numbers(item_totals, ["item"]).withColumn("number", col("position") - 1)
    )
    units = checkpoint_df(
        lookup_join(cells, items.select("item", "number"), ["item"])
        .groupBy("unit")
        .agg(expr("collect_list(struct(number, double(weight) AS weight)) AS cells"))
        .selectExpr("cells.number AS items", "cells.weight AS weights")
    )
    item_table = (
        items.select("number", "net", "item_weight").toArrow().sort_by("number")
    )
    solution = _solve_conjugate_gradient(
        units, item_table["net"].to_numpy(), item_table["item_weight"].to_numpy()
    )
    effects = cells.sparkSession.createDataFrame(
        pa.table({"number": item_table["number"], "item_effect": solution})
    )
    return items.join(effects, "number").select("item", "item_effect")


def _apply_laplacian(units: DataFrame, direction: np.ndarray) -> np.ndarray:
    partial_sums = units.mapInArrow(
        lambda batches: laplacian_product(batches, direction),
        "number bigint, net double",
    )
    item_indices, sums = partial_sums.groupBy("number").sum("net").toArrow().columns
    return np.bincount(item_indices.to_numpy(), sums.to_numpy(), len(direction))


def _solve_conjugate_gradient(
    units: DataFrame, residual: np.ndarray, item_weights: np.ndarray
) -> np.ndarray:
    """Solve for the item effects given the initial `residual`, using the item weights as a diagonal preconditioner."""
    effects = np.zeros(len(residual))
    direction = residual / item_weights
    sq_norm = residual @ direction
    # The second term is an absolute tolerance, which avoids iterating on rounding error when the residual starts near 0.
    tolerance = RELATIVE_TOLERANCE**2 * (sq_norm + 1e-3 * item_weights.sum())
    for _ in range(MAX_ITERATIONS):
        if sq_norm <= tolerance:
            return effects
        matvec = _apply_laplacian(units, direction)
        step_size = sq_norm / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / item_weights)
        direction = residual / item_weights + sq_norm / prev_sq_norm * direction
    raise RuntimeError(f"The effects did not converge in {MAX_ITERATIONS} iterations")
