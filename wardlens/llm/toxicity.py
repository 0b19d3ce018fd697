"""Toxicity severity scoring using cumulative-link ordinal regression on sparse text features.

A single weight vector maps a text to a latent severity s. Ordered thresholds t divide that scale into grades:
P(grade > k) = sigmoid(s - t[k]). The expected grade is the sum of these probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    exp,
    lit,
    log,
    size,
    try_divide,
    zip_with,
)

from wardlens.llm.characters import iter_text_chunks
from wardlens.llm.features import (
    Occurrences,
    SparseRows,
    TokenizedWords,
    count_hashed_ngrams,
    linear_score,
)
from wardlens.llm.ftrl import FtrlConfig, LinearProblem, fit_linear, sigmoid
from wardlens.llm.sampling import sample_labelled_docs
from wardlens.runtime import materialize

FEATURE_BITS = 22
STEM_LENGTHS = (4, 5, 7)
# Added to each text's word count during length normalization, so a single word is not overweighted in short texts.
LENGTH_PRIOR = 100
# Minimum log-likelihood ratio for a feature's association with toxic texts to be considered significant.
MIN_LIKELIHOOD_RATIO = 6.0
DEFAULT_FTRL_SETTINGS = FtrlConfig(alpha=1.0)


def _extract_words_and_stems(words: TokenizedWords) -> list[Occurrences]:
    return [
        words.ngrams(codes, 1)
        for codes in (words.spellings, *map(words.stems, STEM_LENGTHS))
    ]


def _compute_term_frequencies(texts: list[str]) -> tuple[SparseRows, np.ndarray]:
    """Return the square-root term frequencies of hashed words and stems, and the word count of each text."""
    (rows, features, counts), lengths = count_hashed_ngrams(
        texts, _extract_words_and_stems, FEATURE_BITS
    )
    return SparseRows(rows, features, np.sqrt(counts)), lengths


@dataclass(frozen=True)
class SelectedFeatures:
    """Sorted hashed features associated with toxic texts, each with a scale from 0 to 1 for the strength of association."""

    features: np.ndarray
    scales: np.ndarray

    def __call__(self, texts: list[str]) -> SparseRows:
        (rows, features, term_freqs), lengths = _compute_term_frequencies(texts)
        is_selected = np.isin(features, self.features, kind="table")
        rows = rows[is_selected]
        feature_indices = np.searchsorted(self.features, features[is_selected])
        length_norm = np.sqrt(2 * LENGTH_PRIOR / (lengths[rows] + LENGTH_PRIOR))
        return SparseRows(
            rows,
            feature_indices,
            term_freqs[is_selected] * self.scales[feature_indices] * length_norm,
        )


@dataclass(frozen=True)
class SeverityModel:
    featurize: SelectedFeatures
    weights: np.ndarray
    thresholds: list[float]


def select_features(sample: DataFrame) -> SelectedFeatures:
    """Select features with a likelihood-ratio test, since a few words carry the signal and the rest only add noise."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs, toxic_freqs, non_toxic_freqs = np.zeros((3, 1 << FEATURE_BITS))
        for batch in batches:
            is_toxic = batch["label"].to_numpy() > 0
            for texts in iter_text_chunks([batch["text"]]):
                (rows, features, term_freqs), _ = _compute_term_frequencies(texts)
                np.add.at(doc_freqs, features, 1.0)
                np.add.at(toxic_freqs, features, term_freqs * is_toxic[rows])
                np.add.at(non_toxic_freqs, features, term_freqs * ~is_toxic[rows])
                is_toxic = is_toxic[len(texts) :]
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {
                "feature": seen,
                "holders": doc_freqs[seen],
                "harsh": toxic_freqs[seen],
                "mild": non_toxic_freqs[seen],
            }
        )

    partial_counts = sample.mapInArrow(
        count_features, "feature bigint, holders double, harsh double, mild double"
    )
    sums = [F.sum(name).alias(name) for name in ("holders", "harsh", "mild")]
    counts = materialize(
        partial_counts.groupBy("feature").agg(*sums).filter("holders > 1")
    )
    base_rate = (
        counts.agg(try_divide(F.sum("harsh"), F.sum("harsh") + F.sum("mild"))).first()[
            0
        ]
        or 0.0
    )
    total = col("harsh") + col("mild")

    def llr_term(count_col: str, expected_rate: float) -> Column:
        return coalesce(
            col(count_col) * log(try_divide(col(count_col), expected_rate * total)),
            lit(0.0),
        )

    log_likelihood_ratio = llr_term("harsh", base_rate) + llr_term(
        "mild", 1 - base_rate
    )
    significant = counts.filter(
        (col("harsh") > base_rate * total)
        & (log_likelihood_ratio >= MIN_LIKELIHOOD_RATIO)
    )
    selected = (
        significant.select("feature", (col("harsh") / (total + 2)) ** 2)
        .toArrow()
        .sort_by("feature")
    )
    return SelectedFeatures(selected[0].to_numpy(), selected[1].to_numpy())


def intercepts_to_thresholds(intercepts: np.ndarray) -> np.ndarray:
    """Convert intercepts to increasing thresholds. The first is the lowest threshold; the rest become positive gaps via softplus."""
    return np.cumsum(
        np.concatenate([intercepts[:1], np.logaddexp(0, intercepts[1:]) + 1e-6])
    )


def cumulative_link_slopes(
    severity: float, intercepts: np.ndarray, grade: int
) -> tuple[float, np.ndarray]:
    """Return the gradients of the negative log-likelihood of `grade` with respect to `severity` and `intercepts`.

    The likelihood of a grade is the probability mass between its two adjacent thresholds.
    """
    thresholds = intercepts_to_thresholds(intercepts)
    gradients = np.zeros(len(thresholds))
    if grade > 0:
        gradients[grade - 1] = sigmoid(thresholds[grade - 1] - severity)
    if grade < len(thresholds):
        gradients[grade] = -sigmoid(severity - thresholds[grade])
    if 0 < grade < len(thresholds):
        gradients[grade - 1 : grade + 1] += np.array([1, -1]) / np.expm1(
            thresholds[grade] - thresholds[grade - 1]
        )
    suffix_sums = np.cumsum(gradients[::-1])[::-1]
    return -suffix_sums[0], suffix_sums * np.array([1, *map(sigmoid, intercepts[1:])])


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    config: FtrlConfig = DEFAULT_FTRL_SETTINGS,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> SeverityModel:
    """Fit the model on up to `max_rows` documents graded 0 (non-toxic), 1, 2 and so on. Binary labels also work.

    Null and negative grades are ignored. If no grade is above 0, the model has no thresholds and always predicts 0.
    """
    valid_labels = labels.withColumn(label_col, col(label_col).cast("int")).filter(
        col(label_col) >= 0
    )
    sample = sample_labelled_docs(
        docs, valid_labels, label_col, max_rows, key_col, text_col
    )
    max_grade = sample.agg(F.max("label")).first()[0]
    if not max_grade:
        return SeverityModel(
            SelectedFeatures(np.zeros(0, np.int64), np.zeros(0)), np.zeros(0), []
        )
    featurize = select_features(sample)
    problem = LinearProblem(
        featurize, len(featurize.features), max_grade, cumulative_link_slopes
    )
    weights, intercepts = fit_linear(sample, problem, config)
    return SeverityModel(
        featurize, weights, intercepts_to_thresholds(intercepts).tolist()
    )


def grade_toxicity(
    docs: DataFrame, model: SeverityModel, text_col: str = "text"
) -> DataFrame:
    """Score each full text and add its `expected_severity` and median `grade`, without a shuffle.

    `exceedances` holds P(grade > 0), P(grade > 1) and so on. Null and empty texts score the same as a text with no
    selected features. Duplicate rows are preserved, and existing columns with the output names are overwritten.
    """
    latent = array_repeat(
        linear_score(text_col, model.featurize, model.weights), len(model.thresholds)
    )
    thresholds = lit(model.thresholds).cast("array<double>")
    graded = docs.withColumn(
        "exceedances", zip_with(latent, thresholds, lambda s, t: 1 / (1 + exp(t - s)))
    )
    return graded.withColumns(
        {
            "expected_severity": aggregate(
                "exceedances", lit(0.0), lambda acc, prob: acc + prob
            ),
            "grade": size(F.filter("exceedances", lambda prob: prob > 0.5)),
        }
    )
