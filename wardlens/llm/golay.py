"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code, so that nearby fingerprints always share a key.

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, and
decodes to that codeword's 12-bit index. A fingerprint is split into three segments, and a key concatenates the indices
of a subset of them.

By the pigeonhole principle, the most similar segments of two nearby fingerprints contain few bit errors: with 4 errors,
some pair of segments contains at most 2. A midpoint word is within half that distance of both fingerprints. Each
fingerprint therefore emits the keys of all words within that radius, so both emit the midpoint's key.
"""

import itertools
from collections.abc import Iterator

import numpy as np

# The generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = 11
CORRECTABLE = 3
# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each 23-bit word modulo the generator polynomial. The result is 0 if and only if it is a codeword."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_error_pattern_table(flips: int) -> np.ndarray:
    """Map each syndrome to the error patterns of codewords that take `flips` bit flips to decode to, padded with -1."""
    weights = [CORRECTABLE + flips] if flips else range(CORRECTABLE + 1)
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    patterns = np.array(
        [
            sum(masks)
            for weight in weights
            for masks in itertools.combinations(bit_masks, weight)
        ]
    )
    patterns = patterns[np.argsort(compute_syndromes(patterns))]
    syndromes = compute_syndromes(patterns)
    columns = np.arange(len(syndromes)) - np.searchsorted(syndromes, syndromes)
    table = np.full((1 << CHECK_BITS, columns.max() + 1), -1)
    table[syndromes, columns] = patterns
    return table


class GolayKeys:
    """Generates blocking keys such that any two fingerprints within Hamming distance `max_distance` share a key.

    At distance 4, `key_segments=2` yields about 29 keys of 24 bits each, and `key_segments=3` about 119 keys of
    36 bits. The longer keys produce 80 times fewer false positives, which pays off above about a billion fingerprints.
    """

    def __init__(self, max_distance: int, key_segments: int):
        if max_distance < 0 or not 1 <= key_segments <= len(SEGMENTS):
            raise ValueError(
                "Need a distance of at least 0, and keys of 1 to 3 segments"
            )
        errors_per_segment, remainder = divmod(max_distance, len(SEGMENTS))
        max_errors = errors_per_segment * key_segments + max(
            0, remainder - (len(SEGMENTS) - key_segments)
        )
        self._flips = -(-max_errors // 2)
        self._tables = [
            _build_error_pattern_table(flips) for flips in range(self._flips + 1)
        ]
        self._choices = list(itertools.combinations(SEGMENTS, key_segments))

    def _extend(
        self,
        fingerprints: np.ndarray,
        keys: np.ndarray,
        segments: tuple,
        max_flips: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not segments:
            yield fingerprints, keys
            return
        offset, width = segments[0]
        words = fingerprints >> offset & (1 << width) - 1
        syndromes = compute_syndromes(words)
        for flips in range(max_flips + 1):
            patterns = self._tables[flips][syndromes]
            rows, columns = np.nonzero(patterns >= 0)
            indices = (words[rows] ^ patterns[rows, columns]) >> CHECK_BITS
            yield from self._extend(
                fingerprints[rows],
                keys[rows] << INDEX_BITS | indices,
                segments[1:],
                max_flips - flips,
            )

    def of(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of fingerprints and keys that together cover every key of every fingerprint."""
        for subset_id, segments in enumerate(self._choices):
            yield from self._extend(
                fingerprints,
                np.full(len(fingerprints), subset_id),
                segments,
                self._flips,
            )
