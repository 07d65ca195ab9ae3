"""Token counting with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from plumbline.llm import text

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex of the default vocabulary, applied before BPE merges.
DEFAULT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Dropping the lookahead doubles the speed and only affects whitespace runs that precede text.
_PLAIN_PATTERN = DEFAULT_PATTERN.replace(r"|\s+(?!\S)", "")
_WHITESPACE = r"\s\x0b\x85\p{Z}"
_WHITESPACE_RUN_END = rf"([{_WHITESPACE}])([{_WHITESPACE}][^{_WHITESPACE}])"

# A run of a million similar characters overflows the tokenizer's stack, so long texts are split.
# Where possible, a segment ends before a word's leading space, which is already a token boundary.
_MAX_SEGMENT_CHARS = 100_000
_SEGMENT_PATTERN = re.compile(
    rf".{{1,{_MAX_SEGMENT_CHARS}}}(?= \S|\Z)|.{{1,{_MAX_SEGMENT_CHARS}}}", re.DOTALL
)

# Each worker caches words of up to 16 bytes in a fixed-size hash table, 17 MB in total.
_SLOT_BITS, _KEY_BYTES = 20, 16
# Cache key padding, indexed by word size. The byte 0xFF never occurs in UTF-8.
_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)
# Delimits words tokenized in one call. No word contains it, as `_find_split_points` would split it.
_SEPARATOR = "a "


def token_count(
    spark: SparkSession,
    content: Column,
    ranks_path: str | None = None,
    pattern: str = DEFAULT_PATTERN,
) -> Column:
    """Count the tokens in each text, returning 0 for null. Special tokens count as plain text.

    ``ranks_path`` is a tiktoken rank file on the machine that submits the job. It defaults to
    `DEFAULT_RANKS` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    encoding = _read_encoding(
        ranks_path, _PLAIN_PATTERN if pattern == DEFAULT_PATTERN else pattern
    )
    broadcast_counter = spark.sparkContext.broadcast(_CachedTokenCounter(encoding))
    text.configure_python_workers(spark)

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = broadcast_counter.value
        counts = np.empty(len(texts), np.int64)
        for chunk in text.slice_by_bytes(texts):
            strings = text.decode_texts(texts[chunk])
            if pattern == DEFAULT_PATTERN:
                counts[chunk] = counter.of_texts(strings)
            else:
                counts[chunk] = [
                    _count_tokens(counter.encoding, string) for string in strings
                ]
        return pa.array(counts)

    return count(content.cast("string"))


def _read_encoding(ranks_path: str | None, pattern: str) -> tiktoken.Encoding:
    path = Path(ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {_SEPARATOR: max(ranks.values()) + 1}
    return tiktoken.Encoding(
        path.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_tokens
    )


class _CachedTokenCounter:
    """Counts tokens per word and caches the results, so repeated words are rarely re-tokenized.

    Slots are chosen by hash but store the full word, so counts are exact despite collisions.
    """

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        self.encoding = encoding
        self._keys = np.tile(_PADDING[0], (1 << _SLOT_BITS, 1))
        self._counts = np.zeros(1 << _SLOT_BITS, np.uint8)

    def __reduce__(self) -> tuple:
        """Pickle only the encoding for broadcast. Each worker's cache persists across tasks."""
        return _CachedTokenCounter, (self.encoding,)

    def of_texts(self, texts: list[str]) -> np.ndarray:
        encoded = [string.encode() for string in texts]
        offsets = text.lengths_to_offsets(list(map(len, encoded)))
        content = b"".join([*encoded, bytes(_KEY_BYTES)])
        split_points = _find_split_points(
            np.frombuffer(content, np.uint8, offsets[-1]), offsets
        )
        return np.diff(
            text.lengths_to_offsets(self._of_words(content, split_points))[
                split_points.searchsorted(offsets)
            ]
        )

    def _of_words(self, content: bytes, split_points: np.ndarray) -> np.ndarray:
        sizes = np.diff(split_points)
        windows = np.ndarray(split_points[-1], f"V{_KEY_BYTES}", content, strides=(1,))
        keys = windows[split_points[:-1]].view(np.uint64).reshape(-1, 2)
        keys |= _PADDING.take(sizes, axis=0, mode="clip")
        hashes = (keys[:, 0] + keys[:, 1] * 0xBF58476D1CE4E5B9) * 0x9E3779B97F4A7C15
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        key_mismatch = self._keys.take(slots, axis=0) != keys
        misses = np.flatnonzero(
            key_mismatch[:, 0] | key_mismatch[:, 1] | (sizes > _KEY_BYTES)
        )

        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.large_string(), len(sizes), buffers)
        encoded = words.take(misses).dictionary_encode()
        counts = self._counts[slots].astype(np.int64)
        counts[misses] = self._tokenised(encoded.dictionary)[encoded.indices.to_numpy()]
        cacheable = misses[sizes[misses] <= _KEY_BYTES]
        self._keys[slots[cacheable]], self._counts[slots[cacheable]] = (
            keys[cacheable],
            counts[cacheable],
        )
        return counts

    def _tokenised(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word, pre-splitting where the lookahead would so both patterns agree."""
        if not pc.any(pc.match_substring_regex(words, _WHITESPACE_RUN_END)).as_py():
            return self._of_pieces(words)
        delimited = pc.replace_substring_regex(
            words, _WHITESPACE_RUN_END, rf"\1{_SEPARATOR}\2"
        )
        pieces = pc.split_pattern(delimited, _SEPARATOR)
        return np.add.reduceat(
            self._of_pieces(pieces.values), pieces.offsets.to_numpy()[:-1]
        )

    def _of_pieces(self, words: pa.Array) -> np.ndarray:
        is_long = text.byte_sizes(words) > _MAX_SEGMENT_CHARS
        strings = words.to_numpy(zero_copy_only=False)
        counts = np.empty(len(words), np.int64)
        joined = _SEPARATOR.join([*strings[~is_long], ""])
        tokens = self.encoding.encode_to_numpy(joined, allowed_special="all")
        separator_positions = np.flatnonzero(tokens == self.encoding.max_token_value)
        counts[~is_long] = np.diff(separator_positions, prepend=-1) - 1
        counts[is_long] = [
            _count_tokens(self.encoding, word) for word in strings[is_long]
        ]
        return counts


def _find_split_points(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text ``offsets`` plus byte positions where `DEFAULT_PATTERN` always splits.

    Splits fall before the last space of a whitespace run and after the last letter of a word.
    """
    current_byte = content[:-1]
    next_byte = content[1:]
    # In UTF-8, non-ASCII whitespace starts with 0xC2, 0xE1, 0xE2 or 0xE3.
    may_be_whitespace = (
        (next_byte <= text.SPACE)
        | (next_byte == 0xC2)
        | ((next_byte >= 0xE1) & (next_byte <= 0xE3))
    )
    is_letter = (content | 0x20) - ord("a") < 26
    is_split = np.zeros(len(content) + 1, bool)
    is_split[:-2] = (current_byte == text.SPACE) & ~may_be_whitespace
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (next_byte < 0x80)
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _count_tokens(encoding: tiktoken.Encoding, content: str) -> int:
    return sum(
        map(len, map(encoding.encode_ordinary, _SEGMENT_PATTERN.findall(content)))
    )
