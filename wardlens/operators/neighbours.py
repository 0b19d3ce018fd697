"""Approximate nearest neighbour search by cosine similarity over sparse, non-negative vectors.

To avoid comparing all pairs, vectors are sorted by a weighted MinHash signature, which places vectors with the
same high-weight features next to each other, and each is compared with one block of adjacent vectors. Blocks have
a fixed size, so a very common feature produces more blocks rather than one skewed block.

The result is then refined iteratively, at a constant cost per key and step, until it reaches the target quality
relative to an exact search on a fixed sample of keys. Each step adds new orderings and scores two-hop neighbours.
Keys known to be missing neighbours are backfilled from the vectors with the highest weights for their features.
"""

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    xxhash64,
)

from wardlens.operators.conform import union_by_name
from wardlens.operators.joins import lookup_join
from wardlens.operators.kernels import top_k_within_blocks, top_k_within_tile
from wardlens.runtime import run_concurrently, materialize, checkpoint_df

BLOCK_SIZE = 256
TILE_SIZE = 2048
ORDERINGS_PER_STEP = 4
MAX_STEPS = 200
RECALL_SAMPLE_SIZE = 400
SIGNATURE_LENGTH = 6
# The probability that a feature comes first in a signature is proportional to its weight raised to this power.
SIGNATURE_POWER = 4


def nearest_neighbours(
    df: DataFrame,
    key: str,
    feature: str,
    weight: str,
    count: int,
    quality: float = 0.96,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to `count` neighbours per key as `key`, `peer`, `rank` and exact, positive cosine `similarity`.

    A key's vector is its total `weight` per `feature`. On the evaluation sample, the total similarity of the
    returned neighbours is at least `quality` times that of the true nearest neighbours.
    """
    vectors = checkpoint_df(_build_unit_vectors(df, key, feature, weight))
    sample = checkpoint_df(
        vectors.orderBy(xxhash64("key"), "key").limit(RECALL_SAMPLE_SIZE)
    )

    def sum_sample_similarity(matches: DataFrame) -> float:
        sample_matches = matches.join(broadcast(sample.select("key")), "key")
        return sample_matches.agg(F.sum("similarity")).collect()[0][0] or 0.0

    def search(step: int, *extra_matches: DataFrame) -> DataFrame:
        orderings = range(step * ORDERINGS_PER_STEP, (step + 1) * ORDERINGS_PER_STEP)
        return materialize(
            _merge(
                [_block_matches(vectors, orderings, block_size, count), *extra_matches],
                count,
            )
        )

    exact_total, neighbours = run_concurrently(
        df.sparkSession,
        lambda: sum_sample_similarity(_compute_exact_matches(sample, vectors, count)),
        lambda: _backfill_missing_neighbours(search(0), vectors, count),
    )
    for step in itertools.count(1):
        if sum_sample_similarity(neighbours) >= quality * exact_total:
            return neighbours
        if step == MAX_STEPS:
            raise RuntimeError(
                f"The neighbours did not reach a quality of {quality} in {MAX_STEPS} steps"
            )
        neighbours = search(
            step, neighbours, _expand_two_hop_neighbours(neighbours, vectors)
        )


def _expand_two_hop_neighbours(matches: DataFrame, vectors: DataFrame) -> DataFrame:
    """Score each key against its neighbours' neighbours, and add the reverse of every existing match."""
    second_hop = matches.selectExpr("key AS peer", "peer AS next")
    pairs = lookup_join(matches, second_hop, ["peer"]).selectExpr("key", "next AS peer")
    return _score_pairs(pairs, vectors).union(
        matches.select("peer", "key", "similarity")
    )


def _backfill_missing_neighbours(
    matches: DataFrame, vectors: DataFrame, count: int
) -> DataFrame:
    n_peers = matches.groupBy("key").agg(F.count("*").alias("peers"))
    gaps = checkpoint_df(
        vectors.join(n_peers, "key", "left").filter(
            f"coalesce(peers, 0) < least({count}, sure_peers)"
        )
    )
    if gaps.isEmpty():
        return matches
    # Spark applies the per-feature rank limit within each task before the shuffle.
    weight_rank = row_number().over(
        Window.partitionBy("feature").orderBy(desc("weight"), "peer")
    )
    postings = vectors.selectExpr(
        "key AS peer", "inline(arrays_zip(features, weights)) AS (feature, weight)"
    )
    top_postings = postings.withColumn("place", weight_rank).filter(
        col("place") <= count + 1
    )
    pairs = lookup_join(
        gaps.selectExpr("key", "explode(features) AS feature"),
        top_postings,
        ["feature"],
    )
    return materialize(_merge([matches, _score_pairs(pairs, vectors)], count))


def _score_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the `similarity` of each distinct (`key`, `peer`) pair that shares a feature, excluding self-pairs."""
    peer_vectors = vectors.selectExpr(
        "key AS peer", "map_from_arrays(features, weights) AS theirs"
    )
    key_vectors = lookup_join(
        pairs.select("key", "peer").filter("key != peer").distinct(), vectors, ["key"]
    )
    dot_product = "aggregate(zip_with(features, weights, (f, w) -> w * coalesce(theirs[f], 0)), 0D, (a, b) -> a + b)"
    joined = lookup_join(
        key_vectors,
        peer_vectors,
        ["peer"],
        condition="arrays_overlap(features, map_keys(theirs))",
    )
    return joined.selectExpr("key", "peer", f"{dot_product} AS similarity")


def _build_unit_vectors(
    df: DataFrame, key: str, feature: str, weight: str
) -> DataFrame:
    """Build each key's L2-normalized vector, without unshared features, and a lower bound on its neighbour count."""
    entries = df.groupBy(col(key).alias("key"), col(feature).alias("feature")).agg(
        F.sum(col(weight).cast("double")).alias("weight")
    )
    feature_counts = entries.groupBy("feature").agg(F.count("weight").alias("holders"))
    return (
        lookup_join(entries, feature_counts, ["feature"])
        .groupBy("key")
        .agg(
            expr(
                "collect_list(IF(holders > 1, struct(feature, weight), NULL)) AS shared"
            ),
            expr("sqrt(sum(weight * weight)) AS length"),
            expr("max(holders) - 1 AS sure_peers"),
        )
        .filter("sure_peers > 0")
        .selectExpr(
            "key",
            "shared.feature AS features",
            "transform(shared.weight, w -> w / length) AS weights",
            "sure_peers",
        )
    )


def _match_schema(vectors: DataFrame) -> str:
    key_type = vectors.schema["key"].dataType.simpleString()
    return f"key {key_type}, peer {key_type}, similarity double"


def _block_matches(
    vectors: DataFrame, orderings: range, block_size: int, count: int
) -> DataFrame:
    """Return each key's top `count` matches within its block, for each ordering."""
    uniform = "(shiftrightunsigned(xxhash64(f, ordering), 12) + 0.5D) / pow(2, 52)"
    sort_key = f"struct(ln(-ln({uniform})) - {SIGNATURE_POWER} * ln(w) AS time, hash(f, ordering) AS feature)"
    signature = f"slice(array_sort(zip_with(features, weights, (f, w) -> {sort_key})).feature, 1, {SIGNATURE_LENGTH})"
    sort_cols = ["ordering", "signature", xxhash64("key", "ordering")]
    return (
        vectors.withColumn("ordering", explode(lit(list(orderings))))
        .withColumn("signature", expr(signature))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("key", "features", "weights")
        .mapInArrow(
            lambda batches: top_k_within_blocks(batches, block_size, count),
            _match_schema(vectors),
        )
    )


def _compute_exact_matches(
    sample: DataFrame, vectors: DataFrame, count: int
) -> DataFrame:
    """Compute the sample's exact top matches. Each bounded-size tile is scored separately and emits only its top k."""
    num_tiles = max(1, math.ceil(vectors.count() / TILE_SIZE))
    queries = sample.selectExpr(
        "*", "true AS asks", f"explode(sequence(0, {num_tiles - 1})) AS tile"
    )
    tiled = queries.union(
        vectors.selectExpr("*", "false", f"pmod(hash(key), {num_tiles})")
    )
    scored = tiled.groupBy("tile").applyInArrow(
        lambda tile: top_k_within_tile(tile, count), _match_schema(vectors)
    )
    return _keep_top_k(scored, count)


def _merge(match_dfs: list[DataFrame], count: int) -> DataFrame:
    """Union and deduplicate matches, keeping the top `count` per key. Hot keys are pruned within each task."""
    deduplicated = (
        union_by_name(match_dfs)
        .groupBy("key", "peer")
        .agg(F.max("similarity").alias("similarity"))
    )
    return _keep_top_k(deduplicated, count)


def _keep_top_k(matches: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("key").orderBy(desc("similarity"), "peer")
    )
    return (
        matches.withColumn("rank", rank)
        .filter(col("rank") <= count)
        .selectExpr(
            "key", "peer", "bigint(rank) AS rank", "least(similarity, 1D) AS similarity"
        )
    )
