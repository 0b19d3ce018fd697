"""PII detection and masking with weak supervision. Texts are processed with SQL functions only.

Labeling functions vote on every candidate span in the corpus, and Spark counts each combination of votes. From those
counts alone, expectation-maximisation estimates each labeling function's reliability (Dawid and Skene, 1979) and the
probability that each combination is PII. These soft labels train a logistic regression span classifier, whose
weights are embedded in the query as literals. No hand-labelled data is required.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    decode,
    element_at,
    encode,
    getbit,
    greatest,
    inline,
    length,
    lit,
    size,
    struct,
    substring,
    transform,
    upper,
    when,
)

from wardlens.llm.expressions import let, scan_array, text_or_empty
from wardlens.llm.pii_labelers import (
    PII_TYPES,
    LABELING_FUNCTIONS,
    SPAN_FEATURES,
    candidate_spans,
    is_base_pii_type,
)

NUM_FEATURES = len(LABELING_FUNCTIONS) + len(SPAN_FEATURES)
# Pseudo-count (in spans) for the priors on labeling function rates and class balance, and the prior positive fraction.
GUESS_WEIGHT, GUESSED_SHARE = 20.0, 0.3
# Labeling functions are assumed to be far better than chance. These bounds prevent label switching between classes.
LEAST_HIT_RATE, MOST_ERROR_RATE = 0.2, 0.05
EM_STEPS, NEWTON_STEPS = 100, 50
# Fraction of training examples in which any one vote is masked, so the classifier also learns from the span features.
VOTE_DROPOUT = 0.02
# Maximum soft label for a span with no positive vote.
UNSUPPORTED_SOFT_LABEL = 0.05

_LABELER_POLARITY = np.array([labeler.speaks_for for labeler in LABELING_FUNCTIONS])
_LABELER_COVERAGE = np.array(
    [
        [labeler.knows(pii_type) for labeler in LABELING_FUNCTIONS]
        for pii_type in PII_TYPES
    ]
)
_BASE_RATES = np.array([pii_type.base for pii_type in PII_TYPES])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class LabelModel:
    """Each labeling function's vote rates on its target and opposite classes, and each PII type's positive fraction."""

    hit_rates: np.ndarray
    error_rates: np.ndarray
    true_shares: np.ndarray

    def log_odds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds per PII type when all labeling functions abstain, and the log-odds each vote adds."""
        rates_if_positive = np.where(
            _LABELER_POLARITY, self.hit_rates, self.error_rates
        )
        rates_if_negative = np.where(
            _LABELER_POLARITY, self.error_rates, self.hit_rates
        )
        abstain_log_ratio = np.log((1 - rates_if_positive) / (1 - rates_if_negative))
        prior = np.log(self.true_shares / (1 - self.true_shares))
        return (
            prior + _LABELER_COVERAGE @ abstain_log_ratio,
            np.log(rates_if_positive / rates_if_negative) - abstain_log_ratio,
        )

    def posterior(
        self, type_ids: np.ndarray, votes: np.ndarray, unsupported_cap: float = 0.0
    ) -> np.ndarray:
        """Return the PII probability: 1 for base types, otherwise at most `unsupported_cap` without a positive vote."""
        biases, weights = self.log_odds()
        caps = np.where(votes @ _LABELER_POLARITY > 0, 1, unsupported_cap)
        return np.where(
            _BASE_RATES[type_ids],
            1,
            np.minimum(_sigmoid(biases[type_ids] + votes @ weights), caps),
        )


@dataclass(frozen=True)
class SpanClassifier:
    """Linear classifier that accepts a span if its PII type's bias plus its active feature weights exceeds 0."""

    biases: list[float]
    weights: list[float]
    label_model: LabelModel


def estimate_reliabilities(
    type_ids: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the label model by expectation-maximisation on the counts of each PII type and vote combination."""
    prior_rates = np.array(
        [(labeler.hit_rate, labeler.error_rate) for labeler in LABELING_FUNCTIONS]
    ).T
    model = LabelModel(*prior_rates, np.full(len(PII_TYPES), GUESSED_SHARE))
    votes = votes * _LABELER_COVERAGE[type_ids]
    for _ in range(EM_STEPS):
        expected_positives = counts * model.posterior(type_ids, votes)
        target_class_counts = np.where(
            _LABELER_POLARITY,
            expected_positives[:, None],
            (counts - expected_positives)[:, None],
        )
        hit_rates, error_rates = (
            ((weights * votes).sum(axis=0) + GUESS_WEIGHT * prior)
            / ((weights * _LABELER_COVERAGE[type_ids]).sum(axis=0) + GUESS_WEIGHT)
            for weights, prior in zip(
                (target_class_counts, counts[:, None] - target_class_counts),
                prior_rates,
                strict=True,
            )
        )
        positives_by_type, totals_by_type = (
            np.bincount(type_ids, weights, len(PII_TYPES))
            for weights in (expected_positives, counts)
        )
        positive_fractions = (positives_by_type + GUESS_WEIGHT * GUESSED_SHARE) / (
            totals_by_type + GUESS_WEIGHT
        )
        model = LabelModel(
            np.maximum(hit_rates, LEAST_HIT_RATE),
            np.minimum(error_rates, MOST_ERROR_RATE),
            positive_fractions,
        )
    return model


def train_classifier(
    type_ids: np.ndarray, features: np.ndarray, counts: np.ndarray, model: LabelModel
) -> SpanClassifier:
    """Fit logistic regression to the label model's soft labels by damped Newton steps, regularised towards its log-odds."""
    labels = np.tile(
        model.posterior(
            type_ids, features[:, : len(LABELING_FUNCTIONS)], UNSUPPORTED_SOFT_LABEL
        ),
        1 + len(LABELING_FUNCTIONS),
    )
    views = [features] + [
        features * (np.arange(NUM_FEATURES) != masked_index)
        for masked_index in range(len(LABELING_FUNCTIONS))
    ]
    design_matrix = np.vstack(
        [np.hstack([np.eye(len(PII_TYPES))[type_ids], view]) for view in views]
    )
    sample_weights = np.concatenate(
        [counts, *[counts * VOTE_DROPOUT] * len(LABELING_FUNCTIONS)]
    )

    prior_params = params = np.concatenate(
        [*model.log_odds(), np.zeros(len(SPAN_FEATURES))]
    )
    for step in range(NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ params)
        gradient = (
            design_matrix.T @ (sample_weights * (probs - labels))
            + params
            - prior_params
        )
        hessian = (
            design_matrix.T * (sample_weights * probs * (1 - probs))
        ) @ design_matrix + np.eye(len(prior_params))
        update = np.linalg.solve(hessian, gradient)
        params = params - update / max(1, np.abs(update).max() * (1 + step / 10))
    return SpanClassifier(
        params[: len(PII_TYPES)].tolist(), params[len(PII_TYPES) :].tolist(), model
    )


def fit_span_classifier(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Fit the classifier to the votes on all candidate spans, falling back to the priors if there are no candidates.

    At most one row per PII type and feature combination is collected to the driver, regardless of corpus size.
    """
    evidence_counts = (
        docs.select(inline(candidate_spans(text))).groupBy("kind", "evidence").count()
    )
    type_ids, evidence, counts = (
        np.array(sorted(evidence_counts.collect()), np.int64).reshape(-1, 3).T
    )
    features = evidence[:, None] >> np.arange(NUM_FEATURES) & 1
    return train_classifier(
        type_ids,
        features,
        counts,
        estimate_reliabilities(
            type_ids, features[:, : len(LABELING_FUNCTIONS)], counts
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return scan_array(spans["end"], greatest)


def _accepted_spans(classifier: SpanClassifier, text: str) -> Column:
    def is_accepted(span: Column) -> Column:
        terms = [
            getbit(span["evidence"], lit(bit)) * weight
            for bit, weight in enumerate(classifier.weights)
        ]
        return is_base_pii_type(span) | (
            reduce(add, terms, lit(classifier.biases)[span["kind"]]) > 0
        )

    def drop_contained_spans(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda s, i: is_base_pii_type(s) | (s["end"] > max_ends[i])
            ),
        )

    def with_type_name(span: Column) -> Column:
        name = lit([pii_type.name for pii_type in PII_TYPES])[span["kind"]]
        return struct(
            name.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(
        let(F.filter(candidate_spans(text), is_accepted), drop_contained_spans),
        with_type_name,
    )


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, text: str = "text"
) -> DataFrame:
    """Add each full text's PII `spans` without a shuffle: `kind`, `start` and exclusive `end`, in code points.

    Spans are sorted by start, with ties in `PII_TYPES` order. Base-type spans are always kept, even if they overlap.
    Other spans are kept if the classifier accepts them and no earlier span contains them. Null and empty texts have no
    spans. Duplicate rows are preserved, and an existing `spans` column is overwritten.
    """
    return docs.withColumn("spans", _accepted_spans(classifier, text))


def mask_personal_data(
    docs: DataFrame, classifier: SpanClassifier, text: str = "text"
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its type, such as `[EMAIL]`.

    Overlapping spans are merged under the first span's placeholder. Texts without spans (including nulls) and all
    other columns are unchanged.
    """

    def apply_masks(spans: Column, max_ends: Column, utf32_text: Column) -> Column:
        # UTF-32 is fixed-width, so slices use direct offsets. A string substring would rescan from the start each time.
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(
                utf32_text,
                (4 * start + 1).cast("int"),
                greatest(4 * (end - start), lit(0)).cast("int"),
            )
            return decode(concat(lit("\ufeff".encode("utf-32-be")), segment), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[index],
                concat(slice_text(max_ends[index], span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), length(utf32_text) / 4)
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    def mask_text(spans: Column) -> Column:
        utf32_text = encode(text_or_empty(text), "UTF-32")
        masked_text = let(
            _running_max_end(spans),
            lambda max_ends: let(
                utf32_text, lambda encoded: apply_masks(spans, max_ends, encoded)
            ),
        )
        return when(size(spans) > 0, masked_text).otherwise(col(text))

    return docs.withColumn(text, let(_accepted_spans(classifier, text), mask_text))
