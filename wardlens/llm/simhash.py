"""Near-duplicate text detection using SimHash fingerprints bucketed by Golay-code keys.

Fingerprints are deduplicated first, then joined on their bucket keys and compared by Hamming distance within
size-limited tiles. Each task emits only a spanning forest, so a large group never expands into all of its pairs.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, struct, xxhash64

from wardlens.llm.expressions import unique_column_name
from wardlens.llm.golay import GolayKeys
from wardlens.llm.linking import TILE_KEYS, with_component_min, assign_tiles
from wardlens.operators.joins import lookup_join
from wardlens.operators.kernels import Batches, find_component_roots
from wardlens.runtime import materialize

SEED = 42
PART_ROWS = 1024
VOTE_BATCH_SIZE = 1 << 15
# Above this many fingerprints, the buckets of 24-bit keys fill entire tiles. Both key lengths find the same matches.
LONG_KEY_THRESHOLD = 10**9


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as the bitwise majority vote of its shingle hashes, including duplicates."""
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = text.lower().split()
    shifted = [
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), ">u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), signed=True)


def fingerprint(text_col: str, shingle_words: int) -> Column:
    """Return each full text's SimHash as a bigint. Texts shorter than a shingle form one shingle; blank texts hash to 0."""

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return fingerprints(col(text_col).cast("binary"))


def _emit_bucket_keys(batches: Batches, keys: GolayKeys) -> Batches:
    for batch in batches:
        for nodes, buckets in keys.of(batch["node"].to_numpy()):
            yield pa.record_batch({"node": nodes, "bucket": buckets})


def _iter_complete_tiles(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch rows sorted by tile so that no tile is split, yielding each batch's fingerprints and tile sizes."""
    pending = np.zeros((len(TILE_KEYS) + 1, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch[name].to_numpy() for name in (*TILE_KEYS, "node")]]
        )
        tile_starts = np.append(
            0, np.flatnonzero((rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0)) + 1
        )
        yield rows[-1, : tile_starts[-1]], np.diff(tile_starts)
        pending = rows[:, tile_starts[-1] :]
    yield pending[-1], np.array([pending.shape[1]])


def _find_spanning_edges(batches: Batches, max_distance: int) -> Batches:
    """Compare all pairs within each tile and yield a spanning forest of the pairs within `max_distance` bits."""
    for fingerprints, tile_sizes in _iter_complete_tiles(batches):
        # Sort the largest tiles first, so the tiles with more than `offset` rows form a contiguous slice.
        neg_sizes = -np.repeat(tile_sizes, tile_sizes)
        order = np.argsort(neg_sizes, kind="stable")
        fingerprints = fingerprints[order].view(np.uint64)
        neg_sizes = neg_sizes[order]
        nodes, node_indices = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for offset in range(1, tile_sizes.max(initial=0)):
            end = np.searchsorted(neg_sizes, -offset)
            matches = np.flatnonzero(
                np.bitwise_count(
                    fingerprints[offset:end] ^ fingerprints[: end - offset]
                )
                <= max_distance
            )
            left = roots[node_indices[matches]]
            right = roots[node_indices[matches + offset]]
            if not np.array_equal(left, right):
                roots = find_component_roots(left, right, len(nodes))[roots]
        non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"left": nodes[non_root], "right": nodes[roots[non_root]]}
        )


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, key_segments: int, part_rows: int = PART_ROWS
) -> DataFrame:
    """Return (`left`, `right`) edges between distinct fingerprints (`node`) with the same components as all matching pairs."""
    emit_keys = partial(_emit_bucket_keys, keys=GolayKeys(max_distance, key_segments))
    bucketed = nodes.select("node").mapInArrow(emit_keys, "node bigint, bucket bigint")
    tiles = (
        assign_tiles(bucketed, part_rows)
        .drop("part")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
    )
    return tiles.mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance),
        "left bigint, right bigint",
    )


def _row_identity(key_col: str, text_col: str) -> Column:
    """Build a row identifier that sorts by key with nulls last. A text hash disambiguates duplicate keys."""
    return struct(
        isnull(key_col).alias("nameless"),
        col(key_col).alias("key"),
        xxhash64(text_col).alias("digest"),
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, key_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `identity` and fingerprint (`node`), and each fingerprint's `leader` (its component's minimum identity)."""
    fingerprints = materialize(
        docs.select(
            _row_identity(key_col, text_col), fingerprint(text_col, shingle_words)
        ).toDF("identity", "node")
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("identity").alias("first"))
    )
    edges = build_fingerprint_edges(
        nodes, max_distance, key_segments=3 if nodes.count() > LONG_KEY_THRESHOLD else 2
    )
    return fingerprints, with_component_min(nodes, edges, col("first"), "leader")


def assign_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's key, `fingerprint` and `component_id`, the minimum key in its near-duplicate connected component.

    Every pair within `max_distance` bits is found. Null and blank texts have fingerprint 0 and are matched like any
    other. Returns one row per input row, including duplicates. `component_id` is null only if all keys in the
    component are null. Other columns are ignored.
    """
    fingerprints, components = _cluster_fingerprints(
        docs, shingle_words, max_distance, key_col, text_col
    )
    return lookup_join(fingerprints, components.drop("first"), ["node"]).select(
        col("identity.key").alias(key_col),
        col("node").alias("fingerprint"),
        col("leader.key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `assign_simhash_groups` group, the one with the minimum key, with its columns unchanged."""
    _, components = _cluster_fingerprints(
        docs, shingle_words, max_distance, key_col, text_col
    )
    identity_col = unique_column_name(docs, "identity")
    # Cast both join keys to string so their types match and the join reuses the shuffle from dropDuplicates.
    representatives = components.filter("first = leader").select(
        col("leader").cast("string").alias(identity_col)
    )
    deduplicated = docs.withColumn(
        identity_col, _row_identity(key_col, text_col).cast("string")
    ).dropDuplicates([identity_col])
    return deduplicated.join(representatives, identity_col, "left_semi").drop(
        identity_col
    )
