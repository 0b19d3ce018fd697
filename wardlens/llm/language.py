"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are interleaved, with one bit
per language in each slot, so ANDing an n-gram's slots gives a bitmask of all languages that contain it.
The predicted language is the one with the most hits, after subtracting the expected false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    bit_or,
    col,
    collect_list,
    inline,
    lit,
    struct,
)

from wardlens.llm.characters import (
    CharacterBuffer,
    high_bits,
    mix_hash64,
    iter_text_chunks,
    iter_signed_windows,
)
from wardlens.llm.expressions import unique_column_name, text_or_empty
from wardlens.llm.sampling import sample_labelled_docs
from wardlens.runtime import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 3, 5)
NUM_PROBES = 2
# Minimum frequency for adding an n-gram to a language's filter, relative to its highest frequency in any language.
# This keeps quotations and boilerplate from other languages out of the filter.
MIN_RELATIVE_FREQUENCY = 0.25


def _letter_code(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def letter_ngrams(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield all n-grams in batches of (window sign, text indices, hashes).

    Letters are lowercased, and each run of non-letters is collapsed into a single separator.
    """
    return (
        (sign, rows, hashes)
        for sign, windows in iter_signed_windows(texts)
        for rows, hashes in _window_ngrams(windows)
    )


def _window_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    characters = CharacterBuffer(texts)
    codes = characters.map(_letter_code, np.uint32)
    rows = characters.rows
    keep_mask = np.concatenate(
        [[True], ((codes[1:] | codes[:-1]) != 0) | (rows[1:] != rows[:-1])]
    )
    codes, rows = codes[keep_mask], rows[keep_mask]
    rolling_hashes = np.ones(len(codes) + 1, np.uint64)
    for order in range(1, max(NGRAM_ORDERS) + 1):
        rolling_hashes = (
            rolling_hashes[:-1] * np.uint64(0x100000001B3) + codes[order - 1 :]
        )
        if order in NGRAM_ORDERS:
            is_valid = (
                codes != 0
                if order == 1
                else rows[: len(rolling_hashes)] == rows[order - 1 :]
            )
            yield rows[order - 1 :][is_valid], mix_hash64(rolling_hashes[is_valid])


def _probe_slots(hashes: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    return [
        high_bits(hashes << np.uint64(probe * slot_bits), slot_bits)
        for probe in range(NUM_PROBES)
    ]


def _popcounts(rows: np.ndarray, masks: np.ndarray, row_count: int) -> np.ndarray:
    """Count how often each of the eight bits is set across each row's masks."""
    histogram = np.bincount(rows * 256 + masks, minlength=row_count * 256).reshape(
        row_count, 256
    )
    return histogram @ (np.arange(256)[:, None] >> np.arange(8) & 1)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters of `2 ** slot_bits` bits each. Language `i` is bit `i % 8` of `planes[i // 8]`."""

    languages: list[str]
    planes: np.ndarray
    slot_bits: int
    false_positive_rates: np.ndarray

    def corrected_hits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language hit counts, corrected for false positives, and its total n-gram count."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        totals = np.zeros(len(texts))
        for sign, rows, hashes in letter_ngrams(texts):
            totals += sign * np.bincount(rows, minlength=len(texts))
            slots = _probe_slots(hashes, self.slot_bits)
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce(
                    [plane[probe_slots] for probe_slots in slots]
                )
                hits[:, plane_index] += sign * _popcounts(rows, masks, len(texts))
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        fp_rates = self.false_positive_rates
        return (
            np.maximum(hits - totals[:, None] * fp_rates, 0)
            / np.maximum(1 - fp_rates, 1e-9),
            totals,
        )

    def predict(self, texts: list[str]) -> pa.StructArray:
        hits, totals = self.corrected_hits(texts)
        # Pad with two zero-hit languages so that the top two counts always exist.
        hits = np.pad(hits, ((0, 0), (0, 2)))
        best_indices = np.where(totals > 0, hits.argmax(axis=1), len(self.languages))
        runner_up_hits, top_hits = np.sort(hits, axis=1)[:, -2:].T
        scores = np.clip(
            (top_hits - runner_up_hits) / np.maximum(totals - runner_up_hits, 1), 0, 1
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            for texts in iter_text_chunks(
                [batch["text"].filter(pc.equal(batch["label"], label))]
            ):
                for sign, _, hashes in letter_ngrams(texts):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label, len(counts)),
                            "ngram": ngrams,
                            "uses": sign * counts,
                        }
                    )


def fit_language_filters(
    docs: DataFrame,
    max_rows: int = 20_000,
    slot_bits: int = 21,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> LanguageFilters:
    """Fit the filters on a roughly class-balanced sample of at most `max_rows` documents with a non-null language.

    N-grams are counted, selected and ORed into the filters in Spark. Only the filters are collected to the driver.
    """
    sample = sample_labelled_docs(
        docs, docs, language, max_rows, key, text, balanced=True
    )
    partial_counts = sample.mapInArrow(
        _count_ngrams, "label string, ngram bigint, uses bigint"
    )
    counts = materialize(
        partial_counts.groupBy("label", "ngram")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 0")
    )
    totals = dict(sorted(counts.groupBy("label").sum("uses").collect()))
    planes = np.zeros((-(-len(totals) // 8), 1 << slot_bits), np.uint8)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plane, bit = np.divmod(batch["number"].to_numpy(), 8)
            for slots in _probe_slots(
                batch["ngram"].to_numpy().view(np.uint64), slot_bits
            ):
                word_index, bit_offset = np.divmod(
                    ((plane << slot_bits) + slots) * 8 + bit, 64
                )
                yield pa.record_batch(
                    {"word": word_index, "bits": np.int64(1) << bit_offset}
                )

    if totals:
        language_index = array_position(lit(list(totals)), col("label")) - 1
        frequency = col("uses") / lit(list(totals.values()))[language_index]
        ngram_stats = counts.groupBy("ngram").agg(
            collect_list(
                struct(language_index.alias("number"), frequency.alias("rate"))
            ).alias("users"),
            F.max(frequency).alias("top_rate"),
        )
        members = ngram_stats.select("ngram", "top_rate", inline("users")).filter(
            f"rate >= {MIN_RELATIVE_FREQUENCY} * top_rate"
        )
        bit_words = (
            members.mapInArrow(set_bits, "word bigint, bits bigint")
            .groupBy("word")
            .agg(bit_or("bits"))
            .toArrow()
        )
        planes.reshape(-1).view("<i8")[bit_words[0].to_numpy()] = bit_words[
            1
        ].to_numpy()
    fill_ratios = np.array(
        [np.mean(planes[i // 8] >> i % 8 & 1) for i in range(len(totals))]
    )
    return LanguageFilters(list(totals), planes, slot_bits, fill_ratios**NUM_PROBES)


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add each full text's predicted language as `lang_pred`, and a `score` from 0 to 1, without a shuffle.

    The score is the top language's margin over the runner-up, as a fraction of the n-grams the runner-up does not
    match. Ties resolve to the first language by name, with score 0. Texts that are null or contain no letters get
    `und` with score 0, as do all texts if the model is empty. Duplicate rows are preserved, and existing `lang_pred`
    and `score` columns are overwritten.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(filters.predict, iter_text_chunks(batches))

    prediction_col = unique_column_name(docs, "found")
    predictions = docs.withColumn(prediction_col, predict(text_or_empty(text)))
    return predictions.withColumns(
        {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)
