"""Exact top-k search by inner product.

Queries are partitioned into blocks and the corpus into shards. Each (block, shard) pair forms a tile, which multiplies
the two matrices and selects the top k per query without sorting. The partial results are merged by tree aggregation, so
no task receives more than `fan_in` lists per query. Nothing is broadcast, since the query set may be as large as the corpus.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
)
from pyspark.sql.types import IntegralType

from wardlens.llm.expressions import is_finite

TILE_ROWS = 8192
QUERY_BATCH_ROWS = 128
MAX_SCORE = (1 << 63) - 1


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to `width`."""
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    return matrix


def _select_exact_dtype(queries: np.ndarray, corpus: np.ndarray) -> type:
    """Return the fastest dtype that multiplies these integer matrices without losing precision."""
    max_product = math.prod(
        float(np.abs(matrix, dtype=float).max(initial=0))
        for matrix in (queries, corpus)
    )
    return np.float64 if max_product * corpus.shape[1] < 1 << 52 else object


def _top_k_mask(scores: np.ndarray, excluded: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the top `count` non-excluded scores in each row, breaking ties by lowest index."""
    scores = np.where(excluded, -np.inf, scores)
    count = min(count, scores.shape[1])
    cutoff = np.partition(scores, -count, axis=1)[:, [-count]]
    above, tied = scores > cutoff, scores == cutoff
    remaining = count - above.sum(axis=1, keepdims=True)
    return (
        above | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining)
    ) & ~excluded


def top_k_in_tile(
    queries: pa.Table, shard: pa.Table, count: int, is_integral: bool, skip_own: bool
) -> pa.Table:
    """Return each query's top matches in a shard as `best`, an unsorted list of negated scores (`cost`) and keys."""
    shard = shard.sort_by("key")
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (queries, shard)
    )
    query_matrix = _to_padded_matrix(queries["vector"], width)
    shard_matrix = _to_padded_matrix(shard["vector"], width)
    dtype = (
        _select_exact_dtype(query_matrix, shard_matrix) if is_integral else np.float64
    )
    query_matrix = query_matrix.astype(dtype)
    shard_matrix = shard_matrix.astype(dtype)
    query_keys = queries["key"].to_numpy()
    shard_keys = shard["key"].to_numpy()

    costs = []
    match_indices = []
    match_counts = np.zeros(len(queries), np.int64)
    for start in range(0, len(queries) if len(shard) else 0, QUERY_BATCH_ROWS):
        batch = slice(start, start + QUERY_BATCH_ROWS)
        scores = query_matrix[batch] @ shard_matrix.T
        if dtype is object:
            scores = np.clip(scores, -MAX_SCORE, MAX_SCORE)
        mask = _top_k_mask(
            scores, (query_keys[batch, None] == shard_keys) & skip_own, count
        )
        costs += (
            (-scores[mask]).astype(np.int64 if is_integral else np.float64).tolist()
        )
        match_indices += mask.nonzero()[1].tolist()
        match_counts[batch] = mask.sum(axis=1)
    columns = [
        pa.array(costs, pa.int64() if is_integral else pa.float64()),
        shard["key"].combine_chunks().take(pa.array(match_indices, pa.int64())),
    ]
    entries = pa.StructArray.from_arrays(columns, ["cost", "key"])
    top_k = pa.ListArray.from_arrays(np.append(0, np.cumsum(match_counts)), entries)
    return pa.table(
        {"query_id": queries["key"], "branch": queries["shard"], "best": top_k}
    )


def _filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(col(key_col).alias("key"), col(vector_col).alias("vector"))
    return vectors.filter(isnotnull("key") & is_finite(col("vector")))


def _assign_tiles(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    replica_ids = explode(sequence(lit(0), lit(num_replicas - 1)))
    return df.withColumn(
        partition_col, pmod(F.hash("key", "vector"), lit(num_partitions))
    ).withColumn(replica_col, replica_ids)


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    count: int,
    skip_own: bool = True,
    tile_rows: int = TILE_ROWS,
    fan_in: int = 64,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top `count` rows of `corpus` by inner product for each query, as `query_id`, `rank`, key and `score`.

    Ties are broken by the smaller key. With `skip_own`, corpus rows that share the query's key are excluded. Integer
    vectors produce exact bigint scores that saturate on overflow; other vectors produce doubles. Shorter vectors are
    zero-padded. Rows with a null key, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated, and if a query key has several vectors, the smallest is used. Other columns are ignored.
    """
    if count < 1 or fan_in < 2:
        raise ValueError("Need a count of at least 1 and a fan-in of at least 2")
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    num_blocks, num_shards = (
        math.ceil(df.count() / tile_rows) or 1 for df in (queries, corpus)
    )
    query_vectors = (
        _filter_valid_vectors(queries, key_col, vector_col)
        .groupBy("key")
        .agg(F.min("vector").alias("vector"))
    )
    corpus_vectors = _filter_valid_vectors(corpus, key_col, vector_col).distinct()

    query_type, key_type = (
        df.schema[key_col].dataType.simpleString() for df in (queries, corpus)
    )
    entry_type = (
        f"struct<cost: {'bigint' if is_integral else 'double'}, key: {key_type}>"
    )
    candidates = (
        _assign_tiles(query_vectors, "block", num_blocks, "shard", num_shards)
        .groupBy("block", "shard")
        .cogroup(
            _assign_tiles(
                corpus_vectors, "shard", num_shards, "block", num_blocks
            ).groupBy("block", "shard")
        )
        .applyInArrow(
            lambda block, shard: top_k_in_tile(
                block, shard, count, is_integral, skip_own
            ),
            f"query_id {query_type}, branch int, best array<{entry_type}>",
        )
    )
    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, count).alias(
        "best"
    )
    while num_shards > 1:
        candidates = candidates.groupBy(
            "query_id", expr(f"branch DIV {fan_in}").alias("branch")
        ).agg(merged_top_k)
        num_shards = math.ceil(num_shards / fan_in)
    return candidates.select("query_id", posexplode(sort_array("best"))).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.key").alias(key_col),
        (-col("col.cost")).alias("score"),
    )
