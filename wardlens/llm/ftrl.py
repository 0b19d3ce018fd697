"""Distributed training of linear text models with follow-the-regularised-leader (FTRL) updates.

Implements FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013). The algorithm
processes one example at a time, so it is parallelized by iterative parameter mixing: each task trains on a
bounded-size shard from a shared state, Spark averages the resulting states, and the next round starts from the average.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, pmod, xxhash64

from wardlens.llm.characters import iter_text_chunks
from wardlens.llm.features import Featurizer

# Maps (dot product, intercepts, label) to the loss gradients with respect to the dot product and the intercepts.
GradientFn = Callable[[float, np.ndarray, int], tuple[float, np.ndarray]]


def sigmoid(value: float) -> float:
    return 0.5 + 0.5 * math.tanh(value / 2)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. `alpha` and `beta` set the learning rates; each of `mixes` rounds runs `passes` epochs."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 3
    mixes: int = 2
    shard_rows: int = 2000
    shard_bytes: int = 16 << 20

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the adjusted gradient sums `z` and squared gradient sums `n`."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LinearProblem:
    """A linear model's featurizer, number of weights (`width`), number of intercepts and loss gradient (`slopes`)."""

    featurize: Featurizer
    width: int
    intercepts: int
    slopes: GradientFn


def _featurize_shard(
    shard: pa.Table, problem: LinearProblem
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, for each text, the state indices of its features and the intercepts, and its feature values."""
    intercept_indices = problem.width + np.arange(problem.intercepts)
    examples = []
    for texts in iter_text_chunks(shard["text"].chunks):
        rows, features, values = problem.featurize(texts)
        row_offsets = np.searchsorted(rows, np.arange(1, len(texts)))
        indices = [
            np.concatenate([row_features, intercept_indices])
            for row_features in np.split(features, row_offsets)
        ]
        examples += zip(indices, np.split(values, row_offsets), strict=True)
    return examples


def run_ftrl_updates(
    shard: pa.Table, state: np.ndarray, problem: LinearProblem, config: FtrlConfig
) -> np.ndarray:
    """Train on the shard's `text` and `label` rows in order and return the updated state, with rows `z` and `n`."""
    z, n = state = state.copy()
    examples = list(
        zip(_featurize_shard(shard, problem), shard["label"].to_pylist(), strict=True)
    )
    for (indices, values), label in examples * config.passes:
        z_old, n_old = z[indices], n[indices]
        weights = config.weights(z_old, n_old)
        score_grad, intercept_grads = problem.slopes(
            weights[: len(values)] @ values, weights[len(values) :], label
        )
        grads = np.concatenate([score_grad * values, intercept_grads])
        n[indices] = n_new = n_old + grads**2
        z[indices] = (
            z_old + grads - (np.sqrt(n_new) - np.sqrt(n_old)) / config.alpha * weights
        )
    return state


def _train_and_mix_shards(
    sharded_df: DataFrame,
    num_shards: int,
    state: np.ndarray,
    problem: LinearProblem,
    config: FtrlConfig,
) -> np.ndarray:
    def train_shard(shard: pa.Table) -> pa.Table:
        delta = run_ftrl_updates(shard.sort_by("turn"), state, problem, config) - state
        (indices,) = delta.any(axis=0).nonzero()
        return pa.table(
            {"place": indices, "z": delta[0, indices], "n": delta[1, indices]}
        )

    deltas_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "place bigint, z double, n double"
    )
    indices, *delta_sums = (
        column.to_numpy()
        for column in deltas_df.groupBy("place").sum("z", "n").toArrow().columns
    )
    averaged_state = state.copy()
    averaged_state[:, indices] += np.array(delta_sums) / num_shards
    return averaged_state


def fit_linear(
    train_df: DataFrame, problem: LinearProblem, config: FtrlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a linear model on `text` and `label`, returning its weights and intercepts (all zeros for empty input).

    Examples are sharded and sorted by a content hash, so the result is independent of input partitioning and order.
    Only one row per weight is collected to the driver.
    """
    num_rows, total_bytes = train_df.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    num_shards = math.ceil(
        max(num_rows / config.shard_rows, (total_bytes or 0) / config.shard_bytes)
    )
    state = np.zeros((2, problem.width + problem.intercepts))
    if num_shards:
        sharded_df = train_df.withColumn("turn", xxhash64("text", "label")).withColumn(
            "shard", pmod("turn", num_shards)
        )
        for _ in range(config.mixes):
            state = _train_and_mix_shards(
                sharded_df, num_shards, state, problem, config
            )
    coefficients = config.weights(*state)
    return coefficients[: problem.width], coefficients[problem.width :]
