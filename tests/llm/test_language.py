import string

import numpy as np
import pytest

from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    get_physical_plan,
    prose,
    records,
    read_table_records,
    with_colliding_columns,
)
from wardlens.llm import characters
from wardlens.llm.language import (
    fit_language_filters,
    identify_languages,
    letter_ngrams,
)
from wardlens.llm.queries import document_languages
from wardlens.llm.sampling import sample_labelled_docs, select_sample_candidates

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("zu", "ßt", "wy", "xö"),
    "cc": ("да", "ну", "же", "語"),
}


@pytest.fixture(scope="module")
def filters(spark):
    langs = list(SYLLABLES) * 5
    texts = [prose(seed, syllables=SYLLABLES[lang]) for seed, lang in enumerate(langs)]
    docs = documents(spark, [*texts, None, "", "kalo"], [*langs, "aa", "bb", None])
    return fit_language_filters(with_colliding_columns(docs))


def test_identifies_language_of_held_out_documents(spark, small_dir):
    true_langs = {
        doc["doc_id"]: doc["lang"] for doc in read_table_records(small_dir, "documents")
    }
    rows = records(document_languages(spark, small_dir))
    assert len(rows) == len(true_langs) and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_langs[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_handles_edge_case_texts(spark, filters):
    mixed_lang_text = "kalo mine " * 20_000 + "zußt wyxö " * 60_000
    texts = [None, "", " 12 _ ½ !", "KALO", "KALO", "дану語", "qqq", mixed_lang_text]
    docs = with_colliding_columns(
        documents(spark, texts, ids=[0, 1, 2, 3, 3, None, 5, 6]), "score", "lang_pred"
    )
    rows = records(identify_languages(docs, filters))
    assert [row["lang_pred"] for row in rows] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "cc",
        "aa",
        "bb",
    ]
    assert [row["score"] > 0 for row in rows] == [
        False,
        False,
        False,
        True,
        True,
        True,
        False,
        True,
    ]
    assert_colliding_columns_preserved(rows)


def test_windowed_hit_counts_match_full_text_counts(filters, monkeypatch):
    texts = ["kalo", prose(1, 3000) + " 12, " + prose(2, 3000, SYLLABLES["cc"]), ""]
    expected = np.column_stack(filters.corrected_hits(texts))
    monkeypatch.setattr(characters, "WINDOW_CHARS", 5003)
    assert np.allclose(np.column_stack(filters.corrected_hits(texts)), expected)


def test_prediction_runs_in_one_pass_without_shuffle(spark, filters):
    plan = get_physical_plan(identify_languages(documents(spark, ["kalo"]), filters))
    assert "Exchange" not in plan and plan.count("predict(") == 1


def test_handles_empty_training_and_prediction_input(spark, filters):
    untrained_filters = fit_language_filters(documents(spark, []))
    assert identify_languages(documents(spark, ["kalo"]), untrained_filters).first()[
        -2:
    ] == ("und", 0.0)
    assert records(identify_languages(documents(spark, []), filters)) == []


def test_supports_multi_byte_language_bitmask(spark):
    langs = list(string.ascii_lowercase[:19])
    docs = documents(spark, [f"{letter * 6} {letter * 3}" for letter in langs], langs)
    assert [
        row["lang_pred"]
        for row in records(identify_languages(docs, fit_language_filters(docs)))
    ] == langs


def test_corrects_for_false_positives_in_saturated_filter(spark):
    training_text = prose(1, 3000, string.ascii_lowercase)
    unrelated_text = prose(2, 3000, [chr(0x4E00 + i) for i in range(3000)])
    saturated_filters = fit_language_filters(
        documents(spark, [training_text], ["rich"]), slot_bits=14
    )
    hits, totals = saturated_filters.corrected_hits([training_text, unrelated_text])
    assert saturated_filters.false_positive_rates[0] > 0.5
    assert totals[0] == sum(len(rows) for _, rows, _ in letter_ngrams([training_text]))
    assert hits[:, 0] / totals == pytest.approx([1, 0], abs=0.04)


def test_balanced_sample_is_bounded_and_keeps_rare_labels(spark):
    docs = documents(spark, [str(i) for i in range(603)], ["hot"] * 600 + ["rare"] * 3)
    sample_df = sample_labelled_docs(
        docs, docs, "lang", 40, "doc_id", "text", balanced=True
    )
    assert dict(sample_df.groupBy("label").count().collect()) == {"hot": 37, "rare": 3}


@pytest.mark.parametrize(("balanced", "lists"), [(False, 1), (True, 2)])
def test_sample_candidate_count_is_bounded_for_large_corpus(spark, balanced, lists):
    labels_df = spark.range(300_000).selectExpr(
        "least(id, 200000) AS key", "id % 2 AS label"
    )
    assert (
        100 * lists
        < select_sample_candidates(labels_df, 100, balanced).count()
        < 350 * lists
    )


def test_hot_key_does_not_dominate_or_overflow_sample(spark):
    docs = documents(
        spark,
        [f"{i:03}" for i in range(309)],
        ["aa"] * 309,
        ids=[9] * 300 + [*range(9)],
    )
    sample_df = sample_labelled_docs(docs, docs, "lang", 10, "doc_id", "text")
    assert sorted(row.text for row in sample_df.collect()) == [
        "000",
        *map(str, range(300, 309)),
    ]
