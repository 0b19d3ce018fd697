"""NumPy kernels that run inside Spark tasks, each on one bounded-size Arrow batch or block at a time.

The module is pickled by value, so executors need NumPy and PyArrow but do not need this package installed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the minimum node index in each node's connected component, given edges between zero-indexed nodes."""
    roots = np.arange(num_nodes)
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def local_roots(batches: Batches) -> Batches:
    """Map each node to the node with the minimum priority in its connected component, per batch of edges."""
    for edges in batches:
        endpoints = pa.concat_arrays(
            [edges["left"], edges["right"]]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        priority = np.empty(len(nodes), np.int64)
        priority[codes] = np.concatenate(
            [edges["left_priority"], edges["right_priority"]]
        )
        order = np.argsort(priority)
        roots = order[
            find_component_roots(*np.argsort(order)[codes].reshape(2, -1), len(nodes))
        ]
        yield pa.record_batch(
            {
                "node": nodes.take(order),
                "root": nodes.take(roots),
                "priority": priority[roots],
            }
        )


def _to_dense_matrix(vectors: pa.RecordBatch, features: pa.Array) -> np.ndarray:
    """Convert sparse vectors (`features` and `weights` lists) to a dense matrix with one column per given feature."""
    columns = (
        pc.index_in(vectors["features"].flatten(), features).fill_null(-1).to_numpy()
    )
    rows = np.repeat(np.arange(len(vectors)), vectors["features"].value_lengths())
    matrix = np.zeros((len(vectors), len(features)))
    mask = columns >= 0
    matrix[rows[mask], columns[mask]] = vectors["weights"].flatten().to_numpy()[mask]
    return matrix


def top_k_matches(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each query's top `k` candidates by dot product, excluding self-matches and non-positive scores."""
    features = queries["features"].flatten().unique()
    scores = (
        _to_dense_matrix(queries, features) @ _to_dense_matrix(candidates, features).T
    )
    key_codes = (
        pa.concat_arrays([queries["key"], candidates["key"]])
        .dictionary_encode()
        .indices.to_numpy()
    )
    scores[key_codes[: len(queries), None] == key_codes[len(queries) :]] = 0

    k = min(k, len(candidates))
    rows = np.repeat(np.arange(len(queries)), k)
    columns = np.argpartition(-scores, k - 1, axis=1)[:, :k].ravel() if k else rows
    similarity = scores[rows, columns]
    matches = {
        "key": queries["key"].take(rows),
        "peer": candidates["key"].take(columns),
        "similarity": similarity,
    }
    return pa.record_batch(matches).filter(similarity > 0)


def top_k_within_blocks(batches: Batches, block_size: int, k: int) -> Batches:
    """Yield each row's top `k` matches within its block of `block_size` consecutive input rows."""
    for vectors in batches:
        for start in range(0, len(vectors), block_size):
            # The last block overlaps the previous one so that its rows get the same number of candidates.
            candidates = vectors.slice(
                max(0, min(start, len(vectors) - block_size)), block_size
            )
            yield top_k_matches(vectors.slice(start, block_size), candidates, k)


def top_k_within_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the top `k` matches for each of a tile's query rows (where `asks` is true) among its non-query rows."""
    (batch,) = tile.combine_chunks().to_batches()
    return pa.table(
        top_k_matches(
            batch.filter(batch["asks"]), batch.filter(pc.invert(batch["asks"])), k
        )
    )


def laplacian_product(batches: Batches, direction: np.ndarray) -> Batches:
    """Yield this partition's contribution to the product of the item Laplacian and `direction`.

    For each item, this is the weighted sum over units of its `direction` minus the unit's weighted mean `direction`.
    """
    product = np.zeros(len(direction))
    for units in batches:
        items, weights = (
            units[name].flatten().to_numpy() for name in ("items", "weights")
        )
        unit_indices = np.repeat(np.arange(len(units)), units["items"].value_lengths())
        unit_means = np.bincount(
            unit_indices, weights * direction[items]
        ) / np.bincount(unit_indices, weights)
        np.add.at(
            product, items, weights * (direction[items] - unit_means[unit_indices])
        )
    (items,) = product.nonzero()
    yield pa.record_batch({"number": items, "net": product[items]})


def join_lines(batches: Batches, lines_per_chunk: int = 1024) -> Batches:
    """Merge consecutive lines with the same `url` and `block` into chunks, joining their `content` with newlines."""
    for lines in batches:
        is_boundary = pc.or_(
            *(
                pc.not_equal(lines[name][1:], lines[name][:-1])
                for name in ("url", "block")
            )
        )
        offsets = np.union1d(
            np.flatnonzero(is_boundary) + 1, np.arange(0, len(lines), lines_per_chunk)
        )
        chunks = pa.ListArray.from_arrays(
            np.append(offsets, len(lines)), lines["content"]
        )
        content = pc.binary_join(chunks, pa.scalar(b"\n", lines["content"].type))
        yield lines.drop_columns(["content"]).take(offsets).append_column(
            "content", content
        )
