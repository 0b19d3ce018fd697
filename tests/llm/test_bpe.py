import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    prose,
    records,
    read_table_records,
    with_colliding_columns,
)
from tests.support import assert_same_rows
from wardlens.llm import bpe
from wardlens.llm.queries import document_tokens, load_standard_vocabulary
from wardlens.runtime import create_local_df

FRAGMENTS = [
    *"  \n\n\t\r\x00\x1c\x85\u00a0\u180e\u2003\u3000'.-=<|é語😀\u0301\U0001e4d0",
    *[
        "'s",
        "'ll",
        "the",
        " the",
        "a" * 41,
        "12345",
        "<|endoftext|>",
        "<|endof",
        "-" * 70,
        "語" * 15,
        " " * 9,
    ],
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("leaf_bytes", [8, 150, 700, 10**6])
def test_concatenated_leaves_match_full_text_encoding(library, vocabulary, leaf_bytes):
    rng = random.Random(leaf_bytes)
    encoder = bpe.Encoder(vocabulary)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 300))) for _ in range(120)]
    texts += ["x" + fragment * (3001 // len(fragment)) for fragment in FRAGMENTS] + [
        prose(0, 900).replace(" ", "")
    ]
    for text in texts:
        leaves = encoder.encode_leaves(
            pa.array(bpe.bisect_text(text.encode(), leaf_bytes), pa.binary())
        )
        assert encoder.concatenate(leaves).tolist() == reference_token_ids(
            library, text
        )


def test_batched_short_texts_match_reference_tokenizer(library, vocabulary):
    rng = random.Random(1)
    fragments = [
        *FRAGMENTS,
        *"'''  stmdrevlS1²٣",
        "'re",
        "'ve",
        "<|endoftext|>" * 2,
        "text|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(20_000)
    ]
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, 0x110000, 97),
    ]
    texts += [f"a{chr(code)}'s 1{chr(code)}.  {chr(code)}" for code in code_points]
    actual = (
        bpe.Encoder(vocabulary).encode_leaves(pa.array(texts, pa.binary())).to_pylist()
    )
    assert [
        text
        for text, ids in zip(texts, actual, strict=True)
        if ids != reference_token_ids(library, text)
    ] == []


def test_digests_match_reference_tokenizer(spark, small_dir, library):
    def build_expected_row(doc):
        ids = reference_token_ids(library, doc["text"])
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc["doc_id"],
            len(ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        )

    assert_same_rows(
        document_tokens(spark, small_dir),
        map(build_expected_row, read_table_records(small_dir, "documents")),
    )


def test_encode_decode_round_trips_edge_case_rows(split_spark, library, vocabulary):
    long_word = prose(1, 60_000).replace(" ", "")
    texts = {
        None: "x",
        1: None,
        2: "",
        3: "a <|endoftext|>b",
        4: long_word,
        5: "😀" * 30_001,
        6: "a" * 100_001,
    }
    doc_ids = [*texts, 3, 4]
    docs = with_colliding_columns(
        documents(split_spark, [texts[doc_id] for doc_id in doc_ids], ids=doc_ids),
        "token_ids",
    )
    rows = records(
        bpe.encode_texts(docs, vocabulary).withColumn(
            "back", bpe.decode_tokens("token_ids", vocabulary)
        )
    )
    assert sorted(map(str, doc_ids)) == sorted(str(row["doc_id"]) for row in rows)
    for row in rows:
        assert row["token_ids"] == reference_token_ids(library, texts[row["doc_id"]])
        assert row["back"] == (texts[row["doc_id"]] or "")
    assert_colliding_columns_preserved(rows)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, library, vocabulary):
    rng = random.Random(0)
    id_arrays = [
        rng.choices([*range(90, 260), 50256, 60000], k=rng.randint(0, 12))
        for _ in range(500)
    ]
    df = create_local_df(
        spark, [(ids,) for ids in [*id_arrays, None, [64, None, -1]]], "ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_arrays]
    assert [
        row[0] for row in df.select(bpe.decode_tokens("ids", vocabulary)).collect()
    ] == [*expected, "", "a"]


@pytest.mark.parametrize("texts", [[], [None]])
def test_encodes_empty_table_and_null_text(spark, tmp_path, texts):
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    empty_digest = hashlib.sha256().hexdigest()
    assert_same_rows(
        document_tokens(spark, str(tmp_path)),
        [(0, 0, empty_digest, empty_digest)] * len(texts),
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
