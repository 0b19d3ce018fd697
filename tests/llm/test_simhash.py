import collections
import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    reference_connected_components,
    get_physical_plan,
    prose,
    records,
    read_table_records,
    with_colliding_columns,
)
from tests.support import assert_same_rows
from wardlens.llm.golay import GolayKeys, compute_syndromes
from wardlens.llm.linking import TILE_KEYS, with_component_min, assign_tiles
from wardlens.llm.queries import near_duplicate_documents
from wardlens.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash,
    assign_simhash_groups,
)
from wardlens.runtime import create_local_df


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def flip_random_bits(rng, value, num_bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def test_golay_code_is_perfect():
    errors = [
        sum(bits)
        for weight in range(4)
        for bits in itertools.combinations([1 << i for i in range(23)], weight)
    ]
    assert sorted(compute_syndromes(np.array(errors))) == list(range(2048))


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 2), (3, 2), (4, 1), (4, 2), (4, 3), (5, 2), (7, 2)]
)
def test_fingerprints_within_hamming_distance_share_a_bucket(distance, segments):
    rng = random.Random(distance)
    bucket_keys = collections.defaultdict(set)
    originals = [rng.getrandbits(64) for _ in range(3000)]
    originals, perturbed = to_signed_int64(originals), to_signed_int64(
        [flip_random_bits(rng, x, distance) for x in originals]
    )
    for fingerprints, buckets in GolayKeys(distance, segments).of(
        np.concatenate([originals, perturbed])
    ):
        for fingerprint, bucket in zip(
            fingerprints.tolist(), buckets.tolist(), strict=True
        ):
            bucket_keys[fingerprint].add(bucket)
    assert all(
        bucket_keys[a] & bucket_keys[b]
        for a, b in zip(originals.tolist(), perturbed.tolist(), strict=True)
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\n",
        "One",
        "a b c",
        "É\u00a0é  X\x0by\x1cz \u212a",
        "a b c d e",
        "ab " * 70_000 + "c d e f g",
    ],
    ids=len,
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text.encode(), 4) % 2**64 == reference_simhash(text)


def test_groups_match_brute_force_pairwise_comparison(spark, small_dir):
    docs = read_table_records(small_dir, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    component_ids = reference_connected_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert component_ids != ids
    expected = zip(
        ids, [f"{value:016x}" for value in fingerprints], component_ids, strict=True
    )
    assert_same_rows(near_duplicate_documents(spark, small_dir), expected)


@pytest.mark.parametrize("segments", [2, 3])
def test_tiling_preserves_connectivity_of_dense_cluster_and_chain(spark, segments):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    rng = random.Random(segments)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice([4, 4, 4, 5])))
    fingerprints = list(
        {
            *chain,
            *[
                flip_random_bits(rng, centre, rng.randint(2, 7), range(0, 64, 2))
                for _ in range(400)
            ],
        }
    )
    keys = to_signed_int64(fingerprints).tolist()
    nodes_df = create_local_df(session, [(key,) for key in keys], "node bigint")
    actual_df = with_component_min(
        nodes_df,
        build_fingerprint_edges(nodes_df, 4, segments, part_rows=16),
        col("node"),
        "least",
    )
    expected = reference_connected_components(
        keys, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    assert_same_rows(actual_df, zip(keys, expected, strict=True))


def test_tile_size_is_bounded_for_skewed_bucket(spark):
    nodes_df = spark.range(3000).selectExpr("id AS node", "least(id, 1000) AS bucket")
    assert (
        assign_tiles(nodes_df, 100)
        .groupBy(*TILE_KEYS)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 300
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    texts = [
        None,
        "",
        "  ",
        prose(2),
        prose(2),
        prose(2).upper(),
        prose(3),
        prose(4),
        long_text,
        long_text + " more",
        prose(5),
    ]
    ids = [3, 1, 2, 4, 4, None, 4, None, 9, 8, 10]
    docs = with_colliding_columns(
        documents(spark, texts, ids=ids), "fingerprint", "component_id"
    )
    groups_df = assign_simhash_groups(docs).select("doc_id", "component_id")
    assert_same_rows(
        groups_df, zip(ids, [1, 1, 1, 4, 4, 4, 4, None, 8, 8, 10], strict=True)
    )

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(ids[i], texts[i]) for i in (1, 3, 6, 7, 9, 10)],
    )
    assert_colliding_columns_preserved(records(deduped_df))


def test_texts_are_shuffled_once(split_spark, tiny_dir):
    deduped_df = drop_near_duplicates(
        split_spark.read.parquet(f"{tiny_dir}/documents.parquet")
    )
    # Expect one shuffle for the documents and one for the keys to keep.
    assert len(re.findall("Exchange.*_identity", get_physical_plan(deduped_df))) == 2


def test_empty_table_returns_no_rows(spark):
    assert (
        records(assign_simhash_groups(documents(spark, [])))
        == records(drop_near_duplicates(documents(spark, [])))
        == []
    )
