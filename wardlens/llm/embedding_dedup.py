"""Near-duplicate detection by cosine similarity, prefiltered with int8 dot products and verified in double precision.

A unit vector u is quantised as s * q + e, with int8 codes q, scale s and a residual of known norm |e|. Then
u . v <= s_u * s_v * (q_u . q_v) + |e_u| + |e_v| + |e_u| * |e_v|. Only pairs whose upper bound reaches the threshold
are recomputed, so the matches are identical to those of a full-precision comparison.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    expr,
    first,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from wardlens.llm.expressions import is_finite
from wardlens.llm.linking import TILE_KEYS, with_component_min, assign_tiles
from wardlens.operators.joins import lookup_join
from wardlens.operators.kernels import find_component_roots
from wardlens.runtime import materialize

ROWS_PER_BLOCK = 4096
ROWS_PER_STRIP = 256
MAX_INT8_CODE = 127
# Exceeds the rounding error of the upper bound itself, which is computed in single precision.
ROUNDING_TOLERANCE = 1e-5


class QuantisedVectors(NamedTuple):
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(unit_vectors: np.ndarray) -> QuantisedVectors:
    """Quantise unit vectors to int8, returning each vector's codes, scale and residual norm."""
    scales = np.abs(unit_vectors).max(axis=1) / MAX_INT8_CODE
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return QuantisedVectors(codes, scales.astype(np.float32), errors.astype(np.float32))


def cosine_upper_bounds(
    vectors: QuantisedVectors, rows: slice, columns: slice
) -> np.ndarray:
    """Return pairwise upper bounds on the cosine similarity between the vectors in `rows` and those in `columns`."""
    # BLAS has no int8 matrix multiply, but float arithmetic on integers is exact while the sums fit in the mantissa.
    float_dtype = (
        np.float32
        if vectors.codes.shape[1] * MAX_INT8_CODE**2 < 1 << 24
        else np.float64
    )
    upper_bounds = (
        vectors.codes[rows].astype(float_dtype)
        @ vectors.codes[columns].astype(float_dtype).T
    )
    upper_bounds *= np.outer(vectors.scales[rows], vectors.scales[columns])
    upper_bounds += np.outer(1 + vectors.errors[rows], 1 + vectors.errors[columns])
    upper_bounds += ROUNDING_TOLERANCE - 1
    return upper_bounds


def _find_similar_pairs(
    vectors: np.ndarray, left_size: int, threshold: float
) -> Iterator[dict[int, np.ndarray]]:
    """Yield, per strip, the matches of the first `left_size` rows in the second block, or in later rows if absent."""
    # Scaling by a power of two is exact and prevents overflow when squaring extreme components.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    quantised = quantise(vectors / norms[:, None])
    for start in range(0, left_size, ROWS_PER_STRIP):
        offset = left_size if left_size < len(vectors) else start
        strip = slice(start, min(start + ROWS_PER_STRIP, left_size))
        is_candidate = np.triu(
            cosine_upper_bounds(quantised, strip, slice(offset, None)) >= threshold,
            start - offset + 1,
        )
        matches = {}
        for row in start + np.flatnonzero(is_candidate.any(axis=1)):
            candidates = offset + np.flatnonzero(is_candidate[row - start])
            matches[row] = candidates[
                vectors[candidates] @ vectors[row] / (norms[candidates] * norms[row])
                >= threshold
            ]
        yield matches


def link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched `node` in a tile with its matching row count (`links`) and component `root` in that tile."""
    tile = tile.sort_by("part")
    block_ids = tile["part"].to_numpy()
    row_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    # If either block is empty, the tile has no pairs to compare.
    if (block_ids[0], block_ids[-1]) == (
        tile["low"][0].as_py(),
        tile["high"][0].as_py(),
    ):
        vectors = (
            pc.list_flatten(tile["vector"])
            .to_numpy()
            .reshape(len(tile), -1)
            .astype(np.float64)
        )
        for matches in filter(
            None,
            _find_similar_pairs(
                vectors, np.count_nonzero(block_ids == block_ids[0]), threshold
            ),
        ):
            left = np.repeat(
                list(matches), [len(neighbours) for neighbours in matches.values()]
            )
            right = np.concatenate(list(matches.values()))
            np.add.at(link_counts, left, row_counts[right])
            np.add.at(link_counts, right, row_counts[left])
            roots = find_component_roots(roots[left], roots[right], len(tile))[roots]
    return pa.table(
        {"node": tile["node"], "root": tile["node"].take(roots), "links": link_counts}
    ).filter(link_counts > 0)


def group_by_cosine_similarity(
    embeddings: DataFrame,
    threshold: float = 0.98,
    part_rows: int = ROWS_PER_BLOCK,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Cluster vectors that share a label and dimension and have a cosine similarity of at least `threshold`.

    Returns one row per input row with its key, the number of other rows it matches (`n_links`), the minimum key in its
    connected component (`component_id`) and whether that is its own key (`kept`). A row has no matches if its label is
    null, or its vector is null, empty, all zeros or contains a null or non-finite element. Duplicate rows match each
    other, and extra columns are ignored.

    Identical vectors are deduplicated before comparison, and each task holds two blocks of about `part_rows` vectors.
    Matching pairs are aggregated within the task and never shuffled.
    """
    df = embeddings.select(
        col(key).alias("key"), col(vector).alias("vector"), col(label).alias("label")
    )
    is_valid = (
        isnotnull("label")
        & is_finite(col("vector"))
        & exists("vector", lambda x: x != 0)
    )
    # Two 64-bit hashes give a 128-bit digest, so collisions are negligible in practice.
    digest = concat_ws(
        " ", *[F.hex(xxhash64(lit(seed), "label", "vector")) for seed in (1, 2)]
    )
    df = df.withColumn("node", when(is_valid, digest))

    nodes_df = materialize(
        df.filter(is_valid)
        .groupBy(
            "node", struct("label", size("vector").alias("length")).alias("bucket")
        )
        .agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("key").alias("first"),
        )
    )
    matches_df = materialize(
        assign_tiles(nodes_df.drop("first"), part_rows)
        .groupBy(*TILE_KEYS)
        .applyInArrow(
            lambda tile: link_tile(tile, threshold),
            "node string, root string, links bigint",
        )
    )
    edges_df = matches_df.select(col("node").alias("left"), col("root").alias("right"))
    components_df = with_component_min(
        nodes_df.select("node", "copies", "first"), edges_df, col("first"), "leader"
    ).join(
        matches_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    component_id = coalesce("leader", "key")
    return lookup_join(
        df.select("key", "node"), components_df, ["node"], "left"
    ).select(
        col("key").alias(key),
        expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key")).alias("kept"),
    )
