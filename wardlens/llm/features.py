"""Word-level feature hashing for text batches, and linear scoring over the resulting sparse features."""

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wardlens.llm.characters import (
    CharacterBuffer,
    high_bits,
    mix_hash64,
    iter_text_chunks,
    iter_signed_windows,
)
from wardlens.llm.expressions import text_or_empty

SPACE, LOWER, UPPER, DIGIT, SYMBOL = 0, 1, 2, 4, 8
_HASH_BASE = 0xD6E8FEB86659FD93

Occurrences = tuple[np.ndarray, np.ndarray]


class SparseRows(NamedTuple):
    """Sparse matrix in coordinate (COO) format with one row per text, sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


Featurizer = Callable[[list[str]], SparseRows]


def _character_class(character: str) -> int:
    if character.isspace():
        return SPACE
    if unicodedata.category(character)[0] in "LM":
        return UPPER if character.isupper() else LOWER
    return DIGIT if character.isdigit() else SYMBOL


class TokenizedWords:
    """A batch of texts tokenized into words: runs of letters and digits, or runs of other non-whitespace characters."""

    def __init__(self, texts: list[str]):
        char_buffer = CharacterBuffer(texts)
        self._classes = char_buffer.map(_character_class, np.uint8)
        run_types = np.minimum(self._classes, 1) + (self._classes == SYMBOL)
        boundaries = np.flatnonzero(run_types[1:] != run_types[:-1]) + 1
        is_word = run_types[boundaries[:-1]] != SPACE
        self._starts = boundaries[:-1][is_word]
        self._ends = boundaries[1:][is_word]

        # Polynomial rolling hash: prefix sums give the hash of any substring in constant time.
        terms = char_buffer.map(
            lambda character: ord(character.lower()[0]) + 1, np.uint64
        )
        powers = np.cumprod(np.full(len(terms), _HASH_BASE, np.uint64))
        self._sums, self._shifts = np.cumsum(terms * powers), powers[::-1][self._starts]
        self._shifts *= np.uint64(pow(_HASH_BASE, -len(terms), 1 << 64))

        self.rows = char_buffer.rows[self._starts].astype(np.int64)
        self.counts = np.bincount(self.rows, minlength=len(texts))
        self.spellings = self._hashes(self._ends)

    def _hashes(self, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends - 1] - self._sums[self._starts - 1]) * self._shifts

    def stems(self, length: int) -> np.ndarray:
        """Hash each word's first `length` characters to approximate its stem. Case-insensitive, like `spellings`."""
        return self._hashes(np.minimum(self._ends, self._starts + length)) + np.uint64(
            length
        )

    def shapes(self) -> np.ndarray:
        """Encode each word's character classes, length bucket and which of the previous two words it repeats."""
        codes = np.bitwise_or.reduceat(self._classes, self._starts).astype(np.uint64)
        codes |= np.minimum((self._ends - self._starts + 2) // 4, 7).astype(
            np.uint64
        ) << np.uint64(4)
        for lag in (1, 2):
            is_repeat = (self.spellings[lag:] == self.spellings[:-lag]) & (
                self.rows[lag:] == self.rows[:-lag]
            )
            codes[lag:] |= is_repeat.astype(np.uint64) << np.uint64(6 + lag)
        return codes

    def ngrams(self, codes: np.ndarray, order: int) -> Occurrences:
        """Return the text index and hash of every n-gram of `order` consecutive codes within a single text."""
        hashes = mix_hash64(codes)
        for offset in range(1, order):
            hashes = mix_hash64(hashes[:-1] + codes[offset:])
        is_same_text = self.rows[: len(hashes)] == self.rows[order - 1 :]
        return self.rows[order - 1 :][is_same_text], hashes[is_same_text]


def count_hashed_ngrams(
    texts: list[str],
    extract_ngrams: Callable[[TokenizedWords], list[Occurrences]],
    bits: int,
) -> tuple[SparseRows, np.ndarray]:
    """Return each text's n-gram counts, hashed into `2 ** bits` features, and its word count."""
    keys = np.zeros(0, np.int64)
    counts = np.zeros(0)
    word_counts = np.zeros(len(texts))
    for sign, windows in iter_signed_windows(texts):
        words = TokenizedWords(windows)
        word_counts += sign * words.counts
        ngram_keys = np.concatenate(
            [
                rows << bits | high_bits(hashes, bits)
                for rows, hashes in extract_ngrams(words)
            ]
        )
        new_keys, new_counts = np.unique(ngram_keys, return_counts=True)
        if len(keys):
            new_keys, inverse = np.unique(
                np.concatenate([keys, new_keys]), return_inverse=True
            )
            new_counts = np.bincount(
                inverse, np.concatenate([counts, sign * new_counts])
            )
        keys, counts = new_keys, new_counts
    keys = keys[counts > 0]
    counts = counts[counts > 0]
    return SparseRows(keys >> bits, keys & (1 << bits) - 1, counts), word_counts


def linear_score(text: str, featurize: Featurizer, weights: np.ndarray) -> Column:
    """Compute the dot product of `weights` with each full text's sparse features, treating null as empty."""

    @arrow_udf("double")
    def dot_products(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            rows, features, values = featurize(texts)
            yield pa.array(
                np.bincount(rows, weights[features] * values, len(texts)), pa.float64()
            )

    return dot_products(text_or_empty(text))
