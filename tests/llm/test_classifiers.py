import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    LABELS_SCHEMA,
    assert_colliding_columns_preserved,
    documents,
    get_physical_plan,
    prose,
    records,
    read_table_records,
    with_colliding_columns,
)
from wardlens.llm import characters, quality, toxicity
from wardlens.llm.features import TokenizedWords
from wardlens.llm.ftrl import FtrlConfig, run_ftrl_updates, sigmoid
from wardlens.llm.queries import document_quality, document_toxicity
from wardlens.runtime import create_local_df

# Synthetic placeholders for insults of toxicity grades 1 to 3.
TOXIC_SUFFIXES = ("", " grumph grumph", " snarxle snarxle", " zwibbit zwibbit")


def junk(seed):
    """Generate deliberately corrupted synthetic text."""
    return prose(seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def graded(spark):
    texts = [
        (prose if doc_id % 5 else junk)(doc_id) + TOXIC_SUFFIXES[doc_id % 4]
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 > 0), doc_id % 4) for doc_id in range(200)]
    labels += [(None, 1, 1), (200, 1, 0), (201, None, None), (999, 0, -1), labels[0]]
    return with_colliding_columns(
        documents(spark, [*texts, None, ""])
    ), create_local_df(spark, labels, LABELS_SCHEMA)


def test_word_hash_is_independent_of_position():
    words = TokenizedWords(["Été, été!! x", "", "y ÉTÉ étés"])
    assert words.rows.tolist() == [0, 0, 0, 0, 0, 2, 2, 2]
    assert np.flatnonzero(
        words.spellings == TokenizedWords(["été"]).spellings[0]
    ).tolist() == [0, 2, 6]
    assert words.stems(3)[7] == words.stems(3)[0]
    assert words.ngrams(words.spellings, 2)[0].tolist() == [0, 0, 0, 0, 2, 2]


@pytest.mark.parametrize("texts", [[""], ["a"], ["", " "], ["a b"]])
def test_features_are_finite_for_nearly_empty_batches(texts):
    assert np.isfinite(quality.quality_features(texts).values).all()


def test_windowed_features_match_full_text_features(monkeypatch):
    texts = ["short", prose(1, 4000) + junk(2) * 30, ""]
    expected = quality.quality_features(texts)
    monkeypatch.setattr(characters, "WINDOW_CHARS", 5003)
    assert np.array_equal(quality.quality_features(texts), expected)


def test_ftrl_updates_match_published_algorithm():
    texts = [prose(1), junk(2), prose(3)]
    labels = [1, 0, 1]
    config = FtrlConfig(passes=2)
    problem = quality.LOGISTIC_REGRESSION
    z, n = expected = np.zeros((2, problem.width + 1))
    for text, label in [*zip(texts, labels, strict=True)] * 2:
        _, features, values = quality.quality_features([text])
        x = dict(zip(features, values, strict=True)) | {problem.width: 1.0}
        inverse_rates = {
            i: (config.beta + math.sqrt(n[i])) / config.alpha + config.l2 for i in x
        }
        w = {
            i: (
                0
                if abs(z[i]) <= config.l1
                else (math.copysign(config.l1, z[i]) - z[i]) / inverse_rates[i]
            )
            for i in x
        }
        error = (
            1 / (1 + math.exp(-quality.PRIOR_LOG_ODDS - sum(w[i] * x[i] for i in x)))
            - label
        )
        for i, value in x.items():
            z[i] += (
                error * value
                - (math.sqrt(n[i] + (error * value) ** 2) - math.sqrt(n[i]))
                / config.alpha
                * w[i]
            )
            n[i] += (error * value) ** 2
    state = run_ftrl_updates(
        pa.table({"text": texts, "label": labels}),
        np.zeros_like(expected),
        problem,
        config,
    )
    assert np.allclose(state, expected)


def test_ordinal_gradients_match_finite_differences():
    def loss(params, grade):
        tail_probs = [
            1,
            *[
                sigmoid(params[0] - threshold)
                for threshold in toxicity.intercepts_to_thresholds(params[1:])
            ],
            0,
        ]
        return -math.log(tail_probs[grade] - tail_probs[grade + 1])

    params = np.array([0.7, -0.4, 0.3, -1.2])
    for grade in range(4):
        numerical_grads = [
            (loss(params + step, grade) - loss(params - step, grade)) / 2e-6
            for step in 1e-6 * np.eye(4)
        ]
        score_grad, intercept_grads = toxicity.cumulative_link_slopes(
            params[0], params[1:], grade
        )
        assert [score_grad, *intercept_grads] == pytest.approx(
            numerical_grads, abs=1e-6
        )


@pytest.mark.parametrize(
    ("query", "label", "least_recalls"),
    [
        (document_quality, "quality", (0.97, 0.99)),
        (document_toxicity, "toxic", (0.99, 0.85)),
    ],
)
def test_held_out_recall_meets_minimum_per_class(
    spark, medium_dir, query, label, least_recalls
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_table_records(medium_dir, "labels")
    }
    rows = records(query(spark, medium_dir))
    assert len(rows) == len(read_table_records(medium_dir, "documents")) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    for class_id, min_recall in enumerate(least_recalls):
        held_out = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == class_id
        ]
        assert np.mean([row["predicted"] == class_id for row in held_out]) >= min_recall


def test_quality_scoring_handles_edge_case_rows(spark, graded):
    model = quality.fit_quality_model(*graded)
    texts = [
        prose(901),
        prose(901),
        junk(902),
        prose(903) + junk(904) * 2000,
        prose(905) * 2000,
        None,
        "",
    ]
    docs = with_colliding_columns(
        documents(spark, texts, ids=[1, 1, None, 3, 4, 5, 6]), "score", "predicted"
    )
    scored_df = quality.score_quality(docs, model)
    rows = records(scored_df)
    assert [row["predicted"] for row in rows[:5]] == [1, 1, 0, 0, 1]
    assert rows[5]["score"] == rows[6]["score"] == pytest.approx(sigmoid(model.bias))
    assert "Exchange" not in get_physical_plan(scored_df)
    assert_colliding_columns_preserved(rows)

    filtered_rows = records(quality.drop_low_quality(docs, model))
    assert filtered_rows == [
        doc for doc, row in zip(records(docs), rows, strict=True) if row["predicted"]
    ]


def test_sharded_training_is_independent_of_partitioning(graded):
    docs, labels = graded
    repartitioned_model, coalesced_model = (
        quality.fit_quality_model(df, labels, settings=FtrlConfig(shard_rows=50))
        for df in (docs.repartition(7), docs.coalesce(1))
    )
    assert np.allclose(repartitioned_model.weights, coalesced_model.weights)
    predicted = [
        row["predicted"]
        for row in records(quality.score_quality(docs, repartitioned_model))
    ]
    assert predicted[:200] == [int(doc_id % 5 > 0) for doc_id in range(200)]


def test_severity_model_predicts_four_grades_on_edge_case_rows(spark, graded):
    model = toxicity.fit_severity_model(*graded)
    assert len(model.thresholds) == 3 and model.thresholds == sorted(model.thresholds)
    texts = [prose(700 + grade) + suffix for grade, suffix in enumerate(TOXIC_SUFFIXES)]
    texts += [
        texts[3],
        None,
        "",
        prose(710, 100_000),
        prose(711, 100_000) + TOXIC_SUFFIXES[3] * 2000,
    ]
    docs = with_colliding_columns(
        documents(spark, texts, ids=[0, 1, 2, 3, 3, None, 6, 7, 8]),
        "grade",
        "exceedances",
    )
    rows = records(toxicity.grade_toxicity(docs, model))
    assert [row["grade"] for row in rows] == [0, 1, 2, 3, 3, 0, 0, 0, 3]
    assert [row["expected_severity"] for row in rows] == pytest.approx(
        [row["grade"] for row in rows], abs=0.3
    )
    assert_colliding_columns_preserved(rows)


def test_models_fit_without_labels_drop_and_flag_nothing(spark):
    docs = documents(spark, ["some text", None])
    empty_docs = documents(spark, [])
    empty_labels = create_local_df(spark, [], LABELS_SCHEMA)
    quality_model = quality.fit_quality_model(empty_docs, empty_labels)
    severity_model = toxicity.fit_severity_model(empty_docs, empty_labels)
    assert quality.drop_low_quality(docs, quality_model).count() == 2
    assert [
        row["expected_severity"]
        for row in records(toxicity.grade_toxicity(docs, severity_model))
    ] == [0, 0]
    assert (
        records(quality.score_quality(empty_docs, quality_model))
        == records(toxicity.grade_toxicity(empty_docs, severity_model))
        == []
    )


def test_predicts_majority_grade_without_informative_features(spark):
    docs = documents(spark, ["one", "two", "three", None])
    labels = create_local_df(
        spark, [(0, 1, 1), (1, 1, 0), (2, 1, 0), (3, 1, 0)], LABELS_SCHEMA
    )
    model = toxicity.fit_severity_model(docs, labels)
    assert [row["grade"] for row in records(toxicity.grade_toxicity(docs, model))] == [
        0,
        0,
        0,
        0,
    ]
