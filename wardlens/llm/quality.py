"""Quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from wardlens.llm.features import (
    Occurrences,
    SparseRows,
    TokenizedWords,
    count_hashed_ngrams,
    linear_score,
)
from wardlens.llm.ftrl import FtrlConfig, LinearProblem, fit_linear, sigmoid
from wardlens.llm.sampling import sample_labelled_docs

FEATURE_BITS = 18
THRESHOLD = 0.7
# Initial log-odds, chosen so that a model with no training examples accepts every document.
PRIOR_LOG_ODDS = 1.0
DEFAULT_FTRL_SETTINGS = FtrlConfig()


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float


def _extract_ngrams(words: TokenizedWords) -> list[Occurrences]:
    return [
        words.ngrams(codes, order)
        for codes in (words.spellings, words.shapes())
        for order in (1, 2)
    ]


def quality_features(texts: list[str]) -> SparseRows:
    """Extract hashed unigrams and bigrams of words and word shapes, weighted by the square root of term frequency.

    Word shapes let patterns such as all caps, symbols and repetition generalise to out-of-vocabulary words.
    """
    (rows, features, counts), lengths = count_hashed_ngrams(
        texts, _extract_ngrams, FEATURE_BITS
    )
    return SparseRows(rows, features, np.sqrt(counts / lengths[rows]))


def logistic_slopes(
    product: float, intercepts: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    error = sigmoid(product + intercepts[0] + PRIOR_LOG_ODDS) - (label > 0)
    return error, np.array([error])


LOGISTIC_REGRESSION = LinearProblem(
    quality_features, 1 << FEATURE_BITS, 1, logistic_slopes
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    settings: FtrlConfig = DEFAULT_FTRL_SETTINGS,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit the model on at most `max_rows` documents labelled 1 (good) or 0 (bad). Null labels are ignored."""
    sample = sample_labelled_docs(docs, labels, label, max_rows, key, text)
    weights, (intercept,) = fit_linear(sample, LOGISTIC_REGRESSION, settings)
    return QualityModel(weights.astype(np.float32), float(intercept) + PRIOR_LOG_ODDS)


def _predict_probability(model: QualityModel, text: str) -> Column:
    return 1 / (
        1 + exp(-model.bias - linear_score(text, quality_features, model.weights))
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add `score`, the probability that the full text is good, and `predicted`: 1 if `score >= threshold`, else 0.

    No shuffle is needed. Null and empty texts have no features, so their score depends only on the bias. Duplicate
    rows are preserved, and existing `score` and `predicted` columns are overwritten.
    """
    scored = docs.withColumn("score", _predict_probability(model, text))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep only the rows that `score_quality` accepts, leaving their columns unchanged."""
    return docs.filter(_predict_probability(model, text) >= threshold)
