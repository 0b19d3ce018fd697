"""Vectorized byte-level BPE for batches of short texts: pre-tokenization into words, then merging within each word."""

import sys

import numpy as np
import pandas as pd
from tokenizers.pre_tokenizers import ByteLevel

UNSEEN, LETTER, NUMBER, SYMBOL, SPACE = range(5)
# Suffixes that form a single word with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
WORD_END = -1


class WordSplitter:
    """Pre-tokenizer equivalent to the byte-level regex. Character classes are inferred by probing `tokenizers`."""

    def __init__(self):
        self._pattern = ByteLevel(add_prefix_space=False)
        self._classes = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)

    def _class_of(self, char: str) -> int:
        probes = {"a": LETTER, "1": NUMBER, "!": SYMBOL}
        matches = (
            kind
            for probe, kind in probes.items()
            if len(self._pattern.pre_tokenize_str(probe + char)) == 1
        )
        return next(matches, SPACE)

    def _classified(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        uncached = np.unique(code_points[classes == UNSEEN])
        self._classes[uncached] = [
            self._class_of(chr(code_point)) for code_point in uncached.tolist()
        ]
        return self._classes.take(code_points) if len(uncached) else classes

    def cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries in concatenated UTF-8 texts delimited by `text_offsets`."""
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        char_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        classes = self._classified(code_points)
        is_text_boundary = np.zeros(len(char_offsets), bool)
        is_text_boundary[np.searchsorted(char_offsets, text_offsets)] = True
        is_word_boundary = is_text_boundary.copy()
        is_word_boundary[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
        last_spaces = np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_boundary[1:-1]
        )
        is_word_boundary[last_spaces] = True
        is_word_boundary[last_spaces + 1] = code_points[last_spaces] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_boundary[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_boundary[matches + 1] = False
            is_word_boundary[matches + 1 + len(suffix)] = True
        return char_offsets[np.flatnonzero(is_word_boundary)]


class WordMerger:
    """Applies `merges`, rank-ordered rows of (left, right, merged) ids, to words initially encoded with `byte_ids`."""

    def __init__(self, byte_ids: np.ndarray, merges: np.ndarray):
        self._byte_ids = byte_ids
        self._merged = merges[:, 2]
        self._pairs = pd.Index(self._keys(merges[:, 0], merges[:, 1]))

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # An odd multiplier keeps the keys unique and distributes them evenly across the hash table.
        return (left.astype(np.int64) << 32 | right) * 0x2545F4914F6CDD1D

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Pairs with no merge get -1, which sorts last once cast to unsigned."""
        return self._pairs.get_indexer(self._keys(left, right)).astype(np.uint32)

    def encode(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words of the given byte `lengths`, returning flat token ids and per-word token counts.

        Words with the same token count are processed as one matrix. Each word either merges its lowest-ranked pair
        and moves to the next narrower matrix, or is finished. The iteration count is the longest word's byte length.
        """
        starts = np.cumsum(lengths) - lengths
        counts = np.zeros_like(lengths)
        ids = np.full(len(data), WORD_END, np.int32)
        active_words = np.zeros(0, np.int64)
        tokens = np.zeros(0, np.int32)
        ranks = np.zeros(0, np.uint32)
        for width in range(lengths.max(initial=0), 0, -1):
            new_words = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            new_tokens = np.full((len(new_words), width + 1), WORD_END, np.int32)
            new_tokens[:, :-1] = self._byte_ids.take(
                data.take(starts[new_words, None] + columns)
            )
            active_words = np.append(active_words, new_words)
            tokens = np.append(tokens, new_tokens)
            ranks = np.append(
                ranks, self._ranks(new_tokens.ravel(), np.roll(new_tokens.ravel(), -1))
            )

            best_pos = ranks.reshape(-1, width + 1).argmin(axis=1) + np.arange(
                0, len(ranks), width + 1
            )
            is_done = ranks[best_pos] >= len(self._merged)
            ids[starts[active_words[is_done], None] + columns] = tokens.reshape(
                -1, width + 1
            )[is_done, :-1]
            counts[active_words[is_done]] = width

            pos = best_pos[~is_done]
            tokens[pos] = merged = self._merged.take(ranks[pos])
            ranks[pos - 1], ranks[pos] = self._ranks(
                tokens[pos - 1], merged
            ), self._ranks(merged, tokens[pos + 2])
            keep_mask = np.repeat(~is_done, width + 1)
            keep_mask[pos + 1] = False
            active_words = active_words[~is_done]
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
        return ids[ids != WORD_END], counts
