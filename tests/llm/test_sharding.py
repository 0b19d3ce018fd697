import collections
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    get_physical_plan,
    records,
    read_table_records,
    with_colliding_columns,
)
from tests.support import assert_same_rows
from wardlens.llm.expressions import permute_index
from wardlens.llm.queries import document_shards
from wardlens.llm.sharding import (
    CommunicationMatrix,
    sample_hypergeometric,
    shuffle_rows,
    shuffle_table,
)


def assert_exact_shards(rows, num_shards):
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected_slots


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    observed = collections.Counter(
        sample_hypergeometric(rng, 6, 5, 7) for _ in range(10_000)
    )
    pmf = {
        k: math.comb(6, k) * math.comb(5, 7 - k) / math.comb(11, 7) for k in range(2, 7)
    }
    assert {k: count / 10_000 for k, count in observed.items()} == pytest.approx(
        pmf, abs=0.02
    )

    large_samples = [
        sample_hypergeometric(rng, 10**9, 3 * 10**9, 2 * 10**9) for _ in range(60)
    ]
    expected_std = math.sqrt(2 * 10**9 / 4 * 3 / 4 / 2)
    assert abs(np.mean(large_samples) - 10**9 / 2) < expected_std / 2 and np.std(
        large_samples
    ) == pytest.approx(expected_std, rel=0.3)


def test_communication_matrix_has_exact_row_and_column_sums():
    matrix = CommunicationMatrix(1003, 7, 50, seed=3)
    counts, offsets = np.array(
        [matrix.row(partition) for partition in range(21)]
    ).transpose(1, 0, 2)
    assert counts.sum(axis=1).tolist() == [50] * 20 + [3]
    assert counts.sum(axis=0).tolist() == [144] * 2 + [143] * 5
    assert (offsets == counts.cumsum(axis=0) - counts).all()


def test_shard_assignments_are_uniformly_distributed():
    assignments = (
        CommunicationMatrix(5, 2, 2, seed).destinations(np.arange(5))[0].tolist()
        for seed in range(3000)
    )
    observed = collections.Counter(map(tuple, assignments))
    assert len(observed) == 10 and all(240 < count < 360 for count in observed.values())


def test_permutations_within_shard_are_uniformly_distributed(spark):
    permutation = array(
        *[permute_index(lit(index), lit(4), col("id")) for index in range(4)]
    )
    counts = [
        row["count"]
        for row in spark.range(12_000).groupBy(permutation).count().collect()
    ]
    assert len(counts) == 24 and all(420 < count < 580 for count in counts)


def test_each_document_is_assigned_once_with_text_preserved(spark, small_dir):
    sharded_df = document_shards(spark, small_dir)
    # Expect one shuffle for the documents and one broadcast for the per-file row offsets.
    assert re.findall(r"\w*Exchange", get_physical_plan(sharded_df)) == [
        "Exchange",
        "BroadcastExchange",
    ]
    assert_exact_shards(records(sharded_df), 16)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_records(small_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(sharded_df.drop("shard", "slot"), expected)


def test_shuffle_depends_on_seed_not_input_splits(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(0, 20_000, 1, 3).write.option("parquet.block.size", 4096).parquet(path)
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    baseline_df, same_seed_df, other_seed_df = (
        shuffle_table(s, path, 5, seed, 512)
        for s, seed in [(spark, 1), (small_split_session, 1), (spark, 2)]
    )
    assert_exact_shards(records(baseline_df), 5)
    assert_same_rows(baseline_df, same_seed_df)
    assert baseline_df.intersect(other_seed_df).count() < 10
    assert (
        abs(baseline_df.corr("id", "slot")) < 0.03
        and abs(baseline_df.corr("id", "shard")) < 0.03
    )


def test_shards_match_with_and_without_broadcast_join(spark, split_spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(0, 3000, 1, 12).write.parquet(path)
    no_broadcast_df = shuffle_table(split_spark, path, 7, partition_rows=128)
    assert "Broadcast" not in get_physical_plan(no_broadcast_df)
    assert_same_rows(no_broadcast_df, shuffle_table(spark, path, 7, partition_rows=128))


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark, [None, "", "x" * 3_000_000, *["same"] * 40], ids=[None, 1, 2, *[3] * 40]
    )
    shuffled_df = shuffle_rows(
        with_colliding_columns(docs, "shard", "SLOT"), 4, partition_rows=8
    )
    assert_exact_shards(records(shuffled_df), 4)
    assert_same_rows(shuffled_df.select(docs.columns), docs)
    assert_colliding_columns_preserved(records(shuffled_df))


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards(spark, count):
    rows = records(shuffle_rows(documents(spark, ["a"] * count), 16))
    assert len(rows) == count
    assert_exact_shards(rows, 16)
