"""Byte-level BPE encoding and decoding, with long texts encoded in parallel by tree concatenation.

A long text is recursively bisected into short leaves, ignoring word boundaries. The leaves are encoded in separate
tasks, and their encodings are merged pairwise, bottom-up. Each merge re-encodes a window of tokens around the boundary,
doubling the window until it aligns with the encodings on both sides.

The result is exact. A token sequence is a text's encoding if every adjacent pair is the encoding of its own bytes, and
pre-tokenization boundaries depend on only a few characters. Two encodings can therefore be spliced at a shared token,
provided it is far enough from where either text was split.
"""

import itertools
import json
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    concat_ws,
    length,
    lit,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer

from wardlens.functions.quoting import identifier
from wardlens.llm.bpe_words import WordMerger, WordSplitter
from wardlens.llm.characters import slice_by_size
from wardlens.llm.expressions import text_or_empty
from wardlens.operators.kernels import Batches
from wardlens.runtime import materialize

OUTPUT_FORMAT_TYPES = {
    "token_ids": "array<int>",
    "token_bytes": "binary",
    "decoded_text": "string",
}

LEAF_BYTES = 1 << 15
CHUNK_BYTES = 1 << 19
CHUNK_TOKENS = 1 << 20
# Vectorized merging is quadratic in word length, so longer words are merged individually using a heap.
SHORT_WORD_BYTES = 48
INITIAL_WINDOW_SIZE = 32
# The pre-tokenizer regex inspects at most five characters around a boundary, each up to four bytes long.
PATTERN_LOOKAHEAD = 20
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition`, the bytes of each token id (`pieces`), and the bytes of its `added` tokens.

    `byte_ids` maps each byte to its token id. `merges` holds (left, right, merged) token ids, ordered by rank.
    """

    definition: str
    pieces: list[bytes]
    added: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray


def _parse_merges(model: dict) -> np.ndarray:
    """Parse merges, stored as pairs or single strings, into token ids. A duplicate merge takes its last rank."""
    ranks = {
        tuple(pair.split(" ") if isinstance(pair, str) else pair): n
        for n, pair in enumerate(model["merges"])
    }
    merges = [
        (left, right, left + right) for left, right in sorted(ranks, key=ranks.get)
    ]
    return np.array(
        [model["vocab"][token] for merge in merges for token in merge], np.int32
    ).reshape(-1, 3)


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a `tokenizers` JSON file. Its contents are sent to the executors, so only the driver needs the file.

    Raises `ValueError` unless the tokenizer is lossless byte-level BPE with plain ASCII added tokens.
    """
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    code_to_byte = dict(
        enumerate([byte for byte in range(256) if byte not in PRINTABLE_BYTES], 256)
    )
    byte_to_char = {byte: chr(byte) for byte in range(256)} | {
        byte: chr(code) for code, byte in code_to_byte.items()
    }
    if (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        != ("BPE", "ByteLevel", None)
        or not all(char in model["vocab"] for char in byte_to_char.values())
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        or any(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        )
        or len({token["normalized"] for token in added}) > 1
        or not all("!" <= char <= "~" for token in added for char in token["content"])
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    id_to_token = {idx: token for token, idx in model["vocab"].items()} | {
        t["id"]: t["content"] for t in added
    }
    pieces = [
        id_to_token.get(idx, "").translate(code_to_byte).encode("latin-1")
        for idx in range(max(id_to_token) + 1)
    ]
    byte_ids = np.array(
        [model["vocab"][char] for char in byte_to_char.values()], np.int32
    )
    return Vocabulary(
        definition,
        pieces,
        [token["content"].encode() for token in added],
        byte_ids,
        _parse_merges(model),
    )


def _to_binary_array(
    data: bytes | pa.Buffer | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _lengths_to_offsets(lengths: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64))


def _next_char_boundary(data: bytes, offset: int) -> int:
    """Return the first UTF-8 character boundary at or after `offset`."""
    while offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset += 1
    return offset


def bisect_text(text: bytes, leaf_bytes: int) -> list[bytes]:
    """Recursively bisect a text at character boundaries into leaves of at most `leaf_bytes`, which must be >= 8."""
    if len(text) <= leaf_bytes:
        return [text]
    middle = _next_char_boundary(text, len(text) // 2)
    return bisect_text(text[:middle], leaf_bytes) + bisect_text(
        text[middle:], leaf_bytes
    )


class Encoder:
    """Per-task BPE encoder that batch-encodes short words with NumPy and delegates long ones to `tokenizers`."""

    def __init__(self, vocabulary: Vocabulary):
        self._definition = vocabulary.definition
        self._tokenizer = None
        self._splitter = WordSplitter()
        self._merger = WordMerger(vocabulary.byte_ids, vocabulary.merges)
        self._pieces = vocabulary.pieces
        self._added = sorted(vocabulary.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, self._added)) or b"(?!)"
        )
        self._lengths = np.array([len(piece) for piece in vocabulary.pieces])
        self._margin = PATTERN_LOOKAHEAD + max(map(len, vocabulary.added), default=0)

    def _ids(self, text: str) -> np.ndarray:
        if self._tokenizer is None:
            # Spark allocates one core per task, but the library would use every core on the machine by default.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def _word_ids(self, words: pa.DictionaryArray) -> pa.Array:
        """Return the packed token ids of each word, encoding each distinct word only once."""
        distinct = words.dictionary
        lengths = pc.binary_length(words.dictionary).to_numpy()
        is_added = pc.is_in(distinct, pa.array(self._added, distinct.type)).to_numpy(
            zero_copy_only=False
        )
        is_fallback = is_added | (lengths > SHORT_WORD_BYTES)
        data = np.frombuffer(
            distinct.filter(~is_fallback).buffers()[2] or b"",
            np.uint8,
            lengths[~is_fallback].sum(),
        )
        ids, counts = self._merger.encode(data, lengths[~is_fallback])
        fallback_ids = [
            self._ids(word.decode()).tobytes()
            for word in distinct.filter(is_fallback).to_pylist()
        ]
        packed = pa.concat_arrays(
            [
                _to_binary_array(ids, 4 * _lengths_to_offsets(pa.array(counts))),
                pa.array(fallback_ids, distinct.type),
            ]
        )
        indices = (
            np.where(
                is_fallback,
                len(counts) + np.cumsum(is_fallback),
                np.cumsum(~is_fallback),
            )
            - 1
        )
        return packed.take(indices.take(words.indices.to_numpy()))

    def _word_cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return word boundary offsets for the concatenated texts. An added token is one word and splits its text."""
        text_matches = (
            self._added_pattern.finditer(data, *span)
            for span in itertools.pairwise(text_offsets.tolist())
        )
        edges = np.array(
            [
                edge
                for matches in text_matches
                for match in matches
                for edge in match.span()
            ],
            np.int64,
        )
        offsets = self._splitter.cuts(data, np.append(text_offsets, edges))
        return (
            np.union1d(offsets[np.searchsorted(edges, offsets) % 2 == 0], edges)
            if len(edges)
            else offsets
        )

    def encode_leaves(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data = b"".join(texts.to_pylist())
        text_offsets = _lengths_to_offsets(pc.binary_length(texts))
        word_offsets = self._word_cuts(data, text_offsets)
        packed = self._word_ids(
            _to_binary_array(data, word_offsets).dictionary_encode()
        )
        starts = (
            _lengths_to_offsets(pc.binary_length(packed))[
                np.searchsorted(word_offsets, text_offsets)
            ]
            // 4
        )
        return pa.ListArray.from_arrays(
            starts, np.frombuffer(packed.buffers()[2] or b"", np.int32, starts[-1])
        )

    def _anchor(
        self, side: np.ndarray, window: np.ndarray, offset: int
    ) -> tuple[int, int] | None:
        """Find the indices of a token with the same byte span in `side` and `window`, away from the ends of `side`.

        Both are ordered towards the merge boundary, and `window` starts `offset` bytes after `side`.
        """
        ends = np.cumsum(self._lengths[side])
        window_ends = offset + np.cumsum(self._lengths[window])
        candidates = np.minimum(np.searchsorted(window_ends, ends), len(window) - 1)
        is_stable = (ends - self._lengths[side] >= offset + self._margin) & (
            ends <= ends[-1] - self._margin
        )
        matches = np.flatnonzero(
            is_stable & (window_ends[candidates] == ends) & (window[candidates] == side)
        )
        return (matches[0], candidates[matches[0]]) if len(matches) else None

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the encodings of two texts into the encoding of their concatenation."""
        window_size = INITIAL_WINDOW_SIZE
        while True:
            before, after = left[-window_size:], right[:window_size]
            data = b"".join(
                [self._pieces[token] for token in [*before.tolist(), *after.tolist()]]
            )
            # A token boundary can fall inside a character, so decoding may drop a few bytes at either end.
            text = data.decode(errors="ignore")
            dropped_head = _next_char_boundary(data, 0)
            window = self._ids(text)
            dropped_tail = len(data) - dropped_head - len(text.encode())
            head = (
                (0, 0)
                if window_size >= len(left)
                else self._anchor(before, window, dropped_head)
            )
            tail = (
                (0, 0)
                if window_size >= len(right)
                else self._anchor(after[::-1], window[::-1], dropped_tail)
            )
            if head and tail:
                prefix = left[: len(left) - len(before) + head[0]]
                return np.concatenate(
                    [
                        prefix,
                        window[head[1] : len(window) - tail[1]],
                        right[len(after) - tail[0] :],
                    ]
                )
            window_size *= 2

    def concatenate(self, leaves: pa.ListArray) -> np.ndarray:
        """Recursively merge leaf encodings into the encoding of the full text."""
        if len(leaves) == 1:
            return leaves.flatten().to_numpy()
        return self.join(
            self.concatenate(leaves[: len(leaves) // 2]),
            self.concatenate(leaves[len(leaves) // 2 :]),
        )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    return _to_binary_array(
        ids.flatten().to_numpy().astype("<u4"),
        4 * _lengths_to_offsets(ids.value_lengths()),
    ).cast(pa.binary())


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    return pa.array([*vocabulary.pieces, b""], pa.large_binary())


def _decode_ids(ids: pa.ListArray, spellings: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    pieces = spellings.take(
        np.where(
            (flat_ids >= 0) & (flat_ids < len(spellings)), flat_ids, len(spellings) - 1
        )
    )
    offsets = _lengths_to_offsets(pc.binary_length(pieces))[
        _lengths_to_offsets(ids.value_lengths())
    ]
    raw_texts = _to_binary_array(pieces.buffers()[2] or b"", offsets)
    return pa.array(
        [raw_text.as_py().decode(errors="replace") for raw_text in raw_texts],
        pa.string(),
    )


def _encode_batches(
    batches: Batches, vocabulary: Vocabulary, forms: Sequence[str]
) -> Batches:
    """Encode each `text`, or merge its encoded `leaves`, and yield `row` with the requested output formats."""
    encoder, decode = None, partial(
        _decode_ids, spellings=_build_decode_table(vocabulary)
    )
    formatters = {
        "token_ids": lambda ids: ids,
        "token_bytes": _pack_token_ids,
        "decoded_text": decode,
    }
    for batch in batches:
        encoder = encoder or Encoder(vocabulary)
        if "text" in batch.schema.names:
            chunks = slice_by_size(pc.binary_length(batch["text"]), CHUNK_BYTES)
            encodings = (
                encoder.encode_leaves(batch["text"][chunk]) for chunk in chunks
            )
        else:
            chunks = [slice(row, row + 1) for row in range(len(batch))]
            encodings = (
                pa.array([encoder.concatenate(leaves.values)])
                for leaves in batch["leaves"]
            )
        for chunk, ids in zip(chunks, encodings, strict=True):
            yield pa.record_batch(
                {
                    "row": batch["row"][chunk],
                    **{form: formatters[form](ids) for form in forms},
                }
            )
    # Spark reuses the Python worker in later stages, so release the freed memory that Arrow's pool would retain.
    pa.default_memory_pool().release_unused()


def _encode_rows(
    df: DataFrame, vocabulary: Vocabulary, forms: Sequence[str]
) -> DataFrame:
    schema = df.select(
        "row",
        *[lit(None).cast(OUTPUT_FORMAT_TYPES[form]).alias(form) for form in forms],
    ).schema
    return df.mapInArrow(
        partial(_encode_batches, vocabulary=vocabulary, forms=forms), schema
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    forms: Sequence[str] = ("token_ids",),
    leaf_bytes: int = LEAF_BYTES,
    text: str = "text",
) -> DataFrame:
    """Replace the text column with its full encoding, exactly matching the output of the `tokenizers` library.

    `forms` selects one or more output formats: `token_ids`, an array of ids; `token_bytes`, the ids packed as
    little-endian uint32, as stored in training files; and `decoded_text`, the ids decoded back to text. No special
    tokens are added, but any that appear literally in a text map to their ids. Null and empty texts produce no ids.
    Duplicate rows are preserved, and existing columns named after a requested format are overwritten.

    Texts that fit in one leaf are never shuffled. Longer texts are shuffled once as leaves and once as token ids.
    """
    if leaf_bytes < 8:
        raise ValueError(
            f"A leaf needs room for two characters, which {leaf_bytes} bytes may not be"
        )
    # The placeholder field keeps the struct non-empty when there are no passthrough columns.
    passthrough_cols = [
        identifier(name)
        for name in docs.columns
        if name.lower() not in (text.lower(), *forms)
    ]
    row_struct = struct(*passthrough_cols, lit(0).alias(forms[0]))
    texts_df = docs.select(
        row_struct.alias("row"), text_or_empty(text).cast("binary").alias("text")
    )
    is_long = length("text") > leaf_bytes

    def split_into_leaves(batches: Batches) -> Batches:
        for batch in batches:
            for tree, full_text in zip(batch["tree"], batch["text"], strict=True):
                leaves = bisect_text(full_text.as_py(), leaf_bytes)
                leaf_keys = pa.record_batch(
                    {
                        "tree": pa.repeat(tree, len(leaves)),
                        "place": np.arange(len(leaves)),
                    }
                )
                yield pa.record_batch(
                    {"row": leaf_keys.to_struct_array(), "text": leaves}
                )

    # Salt the key with the partition id: duplicates share a tree only within a partition, avoiding hot join keys below.
    tree_key = concat_ws(" ", sha2("text", 256), spark_partition_id())
    long_df = materialize(texts_df.filter(is_long).withColumn("tree", tree_key))
    leaves_df = (
        long_df.drop("row")
        .mapInArrow(
            split_into_leaves, "row struct<tree: string, place: bigint>, text binary"
        )
        .distinct()
    )
    sorted_leaves = sort_array(collect_list(struct("place", "token_ids")))[
        "token_ids"
    ].alias("leaves")
    trees_df = (
        _encode_rows(leaves_df, vocabulary, ["token_ids"])
        .select("row.*", "token_ids")
        .groupBy("tree")
        .agg(sorted_leaves)
    )
    joined_df = long_df.join(trees_df, "tree").select("row", "leaves")
    encoded_df = _encode_rows(texts_df.filter(~is_long), vocabulary, forms).union(
        _encode_rows(joined_df, vocabulary, forms)
    )
    return encoded_df.select(*[f"row.{name}" for name in passthrough_cols], *forms)


def decode_tokens(token_ids: str, vocabulary: Vocabulary) -> Column:
    """Decode each array of token ids to text, including special tokens, matching the `tokenizers` library.

    Null and unknown ids are skipped, invalid UTF-8 becomes U+FFFD, and a null array decodes to an empty string.
    """
    decode_table = _build_decode_table(vocabulary)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from (
                _decode_ids(ids[chunk], decode_table)
                for chunk in slice_by_size(ids.value_lengths(), CHUNK_TOKENS)
            )

    return decode(token_ids)
