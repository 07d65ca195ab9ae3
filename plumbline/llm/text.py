"""Text utilities: Spark column expressions and flat NumPy representations for use in tasks."""

from __future__ import annotations

import functools
import itertools
import string
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lower, octet_length, translate, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.session import ship_package

SPACE = ord(" ")
GAP = 0
SLICE_BYTES = 512 << 10

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string")).toDF(
        "doc_id", "text"
    )


def configure_python_workers(spark: SparkSession) -> None:
    """Ship this package to the workers and cap the Arrow batch size unless it is already set.

    Spark's default batch size suits short rows; 10,000 documents strain a small executor's memory.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(4 << 20))


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to batch slices of bounded ``text`` size. It must return a dict of columns."""
    configure_python_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                yield pa.RecordBatch.from_pydict(func(batch[chunk]), output_schema)

    return df.mapInArrow(map_batches, schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's size in bytes plus a per-row overhead, so empty texts also count."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 16


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Group whole texts into slices of about `SLICE_BYTES`, so working arrays fit in CPU cache."""
    return slice_by_size(byte_sizes(texts), SLICE_BYTES)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size exceeds ``limit`` by at most the last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(*bounds) for bounds in itertools.pairwise([*starts.tolist(), len(sizes)])
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


class TokenizedTexts(NamedTuple):
    """Per-text word counts, with concatenated ``codes`` indexing a vocabulary of 64-bit hashes."""

    lengths: np.ndarray
    vocabulary: np.ndarray
    codes: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.vocabulary.take(self.codes)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    lowered = pc.ascii_lower(texts.fill_null("")).cast(pa.large_binary())
    results = [
        _hash_words(lowered[chunk].to_pylist())
        for chunk in slice_by_bytes(texts) or [slice(0)]
    ]
    lengths, hashes = map(np.concatenate, zip(*results, strict=True))
    encoded = pa.array(hashes).dictionary_encode()
    return TokenizedTexts(
        lengths, encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
    )


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count of each text and the hash of each word, computed in 8-byte blocks."""
    content = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    is_whitespace = (content == SPACE) | (content - ord("\t") < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    # XOR with SPACE makes every byte of a word nonzero, so zero padding is unambiguous.
    windows = np.ndarray(len(content) - 7, "<u8", content ^ SPACE, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return _splitmix64(
            windows[positions] & _BYTE_MASKS.take(remaining, mode="clip")
        )

    hashes = hash_blocks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_words] - 1) >> 3
    word_ids = long_words.repeat(tail_counts)
    tail_starts = lengths_to_offsets(tail_counts)[:-1]
    offsets = 8 * (np.arange(1, len(word_ids) + 1) - tail_starts.repeat(tail_counts))
    tail_hashes = _splitmix64(
        hash_blocks(starts[word_ids] + offsets, sizes[word_ids] - offsets)
        + offsets.view(np.uint64)
    )
    hashes[long_words] = _splitmix64(
        hashes[long_words] + np.add.reduceat(tail_hashes, tail_starts)
    )
    return (
        np.diff(
            starts.searchsorted(lengths_to_offsets([len(text) + 1 for text in texts]))
        ),
        hashes,
    )


def _splitmix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    keys ^= keys >> 30
    keys *= 0xBF58476D1CE4E5B9
    keys ^= keys >> 27
    keys *= 0x94D049BB133111EB
    keys ^= keys >> 31
    return keys


class NormalizedTexts(NamedTuple):
    """Concatenated texts as lowercase code points, with a single space around every word."""

    codes: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position in ``codes``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def original(self, text_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` in ``codes`` to character offsets in the original texts."""
        return self.origins[positions] - self.origins[self.offsets[text_indices]] - 1


def fold(texts: pa.Array, digits: bool, gap: int = 1) -> NormalizedTexts:
    """Normalize texts to lowercase letters and optional ``digits``, ``gap`` `GAP` codes apart."""
    strings = decode_texts(texts)
    separator = " " * (gap + 2)
    joined = f"{separator}{separator.join(strings)}{separator}"[1:-1]
    codes = _case_folding_table(digits).take(
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    )
    offsets = gap + lengths_to_offsets(
        np.array([len(text) + len(separator) for text in strings])
    )
    codes[offsets[:, None] - np.arange(1, gap + 1)] = GAP
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    origins = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        codes.take(origins), np.searchsorted(origins, offsets), origins
    )


@functools.cache
def _case_folding_table(digits: bool) -> np.ndarray:
    """Build a code point lookup table mapping word characters to lowercase and others to space."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_word_char = (np.strings.isalnum if digits else np.strings.isalpha)(characters)
    table = np.full(len(characters), SPACE, np.uint32)
    table[is_word_char] = [
        ord(char.lower()[0]) for char in characters[is_word_char].tolist()
    ]
    return table
