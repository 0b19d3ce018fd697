import collections
import math
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    get_physical_plan,
    prose,
    records,
    read_table_records,
    with_colliding_columns,
)
from tests.support import assert_same_rows
from wardlens.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    multivariate_hypergeometric,
    split_quotas,
)
from wardlens.llm.queries import source_mix
from wardlens.runtime import create_local_df


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: 1 + index % 3 for index, name in enumerate(names)}, {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 3.0 * sizes[name]
            for name in weights
            if weights[name] * words_per_weight > 3 * sizes[name]
        }
        targets |= capped or {
            name: weight * words_per_weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_mixture_matches_targets(actual_rows, docs):
    source_by_id = {doc["doc_id"]: doc["source"] for doc in docs}
    assert {row["doc_id"]: row["size"] for row in actual_rows} == {
        doc["doc_id"]: count_words(doc["text"]) for doc in docs
    }
    groups = collections.defaultdict(list)
    for row in actual_rows:
        groups[source_by_id[row["doc_id"]]].append(row)
        assert row["taken"] in [copies * row["size"] for copies in range(4)]
    sizes = {name: sum(row["size"] for row in rows) for name, rows in groups.items()}
    for name, target in reference_targets(sizes).items():
        assert all(
            (row["source_size"], row["target"]) == (sizes[name], pytest.approx(target))
            for row in groups[name]
        )
        assert (
            abs(sum(row["taken"] for row in groups[name]) - target)
            <= max(row["size"] for row in groups[name]) / 2
        )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    sample_col = multivariate_hypergeometric(
        lit([3, 0, 2, 4]), lit(9), lit(5), col("id")
    )
    observed = {
        tuple(row[0]): row[1] / 20_000
        for row in spark.range(20_000).groupBy(sample_col).count().collect()
    }
    pmf = {
        outcome: math.prod(map(math.comb, [3, 0, 2, 4], outcome)) / math.comb(9, 5)
        for outcome in observed
    }
    assert sum(pmf.values()) == pytest.approx(1) and observed == pytest.approx(
        pmf, abs=0.01
    )


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_split_quotas_preserves_totals_and_balances_shards(spark, shards):
    quotas = [3_000_000_000, 0, 7, 1_000_003]
    split_df = split_quotas(
        create_local_df(spark, enumerate(quotas), "number int, quota bigint"),
        shards,
        seed=1,
    )
    blocks = np.diff([row.bounds for row in split_df.orderBy("number").collect()])
    assert blocks.shape == (4, shards) and blocks.min() >= 0
    assert blocks.sum(axis=1).tolist() == quotas and np.ptp(blocks.sum(axis=0)) <= 1
    assert blocks[3] == pytest.approx(quotas[3] / shards, rel=0.03)


def test_each_source_is_within_tolerance_of_target(spark, small_dir):
    mixed_df = source_mix(spark, small_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mixed_df))
    assert_mixture_matches_targets(
        records(mixed_df), read_table_records(small_dir, "documents")
    )


def test_redistributes_capped_quotas_with_skewed_sources(spark, tmp_path):
    sources = (
        ["hot"] * 300
        + ["B"] * 2
        + ["a"] * 45
        + ["é"] * 20
        + [None] * 8
        + ["😀", "￮", "blank", "blank"]
    )
    texts = [prose(i, 5 + i % 20) for i in range(len(sources) - 2)] + [None, " "]
    docs = documents(spark, texts, sources=sources)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_mixture_matches_targets(
        records(source_mix(spark, str(tmp_path))), records(docs)
    )


def test_rows_with_duplicate_ids_are_reported_separately(spark, tmp_path):
    texts = ["a b", "a b", "c d e", "f", "g h", "word " * 90]
    docs = documents(
        spark, texts, sources=[None] * 5 + ["x"], ids=[1, 1, 1, None, None, 2]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    capped_rows = [
        (doc_id, size, 10, 30.0, 3 * size)
        for doc_id, size in [(1, 2), (1, 2), (1, 3), (None, 1), (None, 2)]
    ]
    assert_same_rows(
        source_mix(spark, str(tmp_path)), [*capped_rows, (2, 90, 90, 70.0, 90)]
    )


def test_each_shard_matches_source_weights_regardless_of_partitioning(split_spark):
    docs = documents(
        split_spark, [prose(i, 10) for i in range(4000)], sources=list("aaab") * 1000
    )
    weights = create_local_df(
        split_spark,
        [("a", 1.0), ("b", 1.0), ("absent", 9.0)],
        "source string, weight double",
    )
    config = MixConfig(shards=4, block_words=50)
    mixed_df, repartitioned_df = (
        mix_sources(df, weights, config).rows for df in (docs, docs.repartition(3))
    )
    assert_same_rows(mixed_df, repartitioned_df)
    rows = records(mixed_df.withColumn("task", spark_partition_id()))
    assert len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows) == 4000
    assert rows == sorted(
        rows, key=lambda row: (row["task"], row["shard"], row["turn"])
    )
    shard_source_counts = collections.Counter(
        (row["shard"], row["source"]) for row in rows
    )
    assert shard_source_counts == pytest.approx(
        {(shard, name): 500 for shard in range(4) for name in "ab"}, rel=0.25
    )


def test_handles_edge_case_rows(spark):
    texts = ["a b", "a b", None, "", "word " * 300_000, "unweighted"]
    docs = documents(
        spark, texts, sources=["x", "x", "x", "x", None, "y"], ids=[1, 1, None, 2, 3, 4]
    )
    weights = create_local_df(
        spark, [("x", 1.0), (None, 1.0), ("y", None)], "source string, weight double"
    )
    rows = records(
        mix_sources(
            with_colliding_columns(docs, "epoch", "shard", "turn"), weights
        ).rows
    )
    assert collections.Counter(row["doc_id"] for row in rows) == {
        1: 6,
        None: 3,
        2: 3,
        3: 1,
    }
    assert_colliding_columns_preserved(rows)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_returns_no_rows_when_corpus_has_no_words(spark, texts):
    docs = documents(spark, texts)
    assert records(mix_sources(docs, assign_cyclic_weights(docs)).rows) == []
