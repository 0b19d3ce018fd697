"""Batches of texts as NumPy arrays of characters, for work inside tasks."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 17
WINDOW_CHARS, OVERLAP_CHARS = 1 << 18, 1 << 12


def slice_by_size(lengths: pa.Array, size: int) -> list[slice]:
    """Consecutive runs of rows whose lengths add up to about `size`. A longer row is never cut."""
    through = np.cumsum(lengths.fill_null(0).to_numpy() + 1, dtype=np.int64)
    starts = np.flatnonzero(np.diff(through // size, prepend=-1)).tolist()
    return [
        slice(start, end) for start, end in itertools.pairwise([*starts, len(lengths)])
    ]


def iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[list[str]]:
    """The texts in order, in lists small enough for the processor's cache."""
    for texts in batches:
        for part in slice_by_size(pc.binary_length(texts), CHUNK_BYTES):
            yield texts[part].to_pylist()


def iter_signed_windows(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Signed stretches of bounded length, whose counts of any short pattern add up to those of the whole texts.

    A long text is covered by overlapping windows, and each overlap is taken off again.
    """
    for start in range(0, max(map(len, texts)) or 1, WINDOW_CHARS):
        yield 1, [text[start : start + WINDOW_CHARS + OVERLAP_CHARS] for text in texts]
        if start:
            yield -1, [text[start : start + OVERLAP_CHARS] for text in texts]


class CharacterBuffer:
    """Texts laid end to end, each between two spaces of its own. `rows` tells which text a character is of."""

    def __init__(self, texts: list[str]):
        joined = "".join(f" {text} " for text in texts)
        self._codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._present = np.flatnonzero(np.bincount(self._codes))
        self.rows = np.repeat(
            np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
        )

    def map(self, describe: Callable[[str], int], dtype: type) -> np.ndarray:
        """`describe` of every character. It is called once per distinct character."""
        table = np.zeros(self._present[-1] + 1, dtype)
        table[self._present] = [describe(chr(code)) for code in self._present.tolist()]
        return table[self._codes]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit numbers so that every input bit reaches the high bits of the result."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def high_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The leading bits of 64-bit hashes, as array positions."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
