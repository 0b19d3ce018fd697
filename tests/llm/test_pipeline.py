import collections
import hashlib
import re

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import (
    LABELS_SCHEMA,
    assert_colliding_columns_preserved,
    documents,
    records,
    read_table_records,
    with_colliding_columns,
)
from wardlens.llm.simhash import simhash
from wardlens.runtime import create_local_df, materialize


def test_each_stage_applies_its_transformation(spark, small_dir):
    stage_dfs = [spark.read.parquet(f"{small_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, deduped, masked, _ = (
        {row["doc_id"]: row["text"] for row in records(df)} for df in stage_dfs[:-1]
    )
    mixed, tokenized = map(records, stage_dfs[-2:])

    assert (
        np.mean(
            [
                (row["doc_id"] in filtered) == row["quality"]
                for row in read_table_records(small_dir, "labels")
            ]
        )
        > 0.98
    )

    fingerprints = {
        doc_id: simhash(text.encode(), 4) % 2**64 for doc_id, text in filtered.items()
    }
    assert deduped.items() < filtered.items()
    assert all(
        (fingerprints[a] ^ fingerprints[b]).bit_count() > 4
        for a in deduped
        for b in deduped
        if a < b
    )
    assert all(
        any(
            (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
            for b in filtered
            if b != a
        )
        for a in filtered.keys() - deduped
    )

    assert masked.keys() == deduped.keys() and not any(
        "@" in text for text in masked.values()
    )
    assert all(
        masked[doc_id] == text
        for doc_id, text in deduped.items()
        if not re.search("[0-9]{2}|AKIA", text)
    )

    copy_counts = collections.Counter(row["doc_id"] for row in mixed)
    assert copy_counts.keys() < masked.keys() and 1 < max(copy_counts.values()) <= 3
    assert all(
        row["text"] == masked[row["doc_id"]] and row["n_chars"] == len(row["text"])
        for row in mixed
    )

    assert collections.Counter(row["doc_id"] for row in tokenized) == copy_counts
    assert all(
        row["decoded_sha256"]
        == hashlib.sha256(masked[row["doc_id"]].encode()).hexdigest()
        for row in tokenized
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tiny_dir, name, stage):
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_records(tiny_dir, "labels")
        if row["quality"]
    }
    first_text, second_text, *_ = [
        doc["text"]
        for doc in read_table_records(tiny_dir, "documents")
        if doc["doc_id"] in high_quality_ids
    ]
    texts = [first_text, first_text, f"{second_text}\n" * 300, None, ""]
    docs = with_colliding_columns(
        documents(spark, texts, ids=[1, 1, None, 3, 4]),
        "others",
        "shard",
        "score",
        "spans",
    )
    result_df = stage(spark, docs, tiny_dir)
    rows = records(result_df)
    assert name == "tokens" or result_df.columns == docs.columns
    assert [row["doc_id"] for row in rows].count(1) == (
        1 if name == "near_duplicates" else 2
    )
    assert None in [row["doc_id"] for row in rows] and {
        row["shard"] for row in rows
    } == {"shard"}
    assert_colliding_columns_preserved(rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_local_df(spark, [], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
