"""Corpus-wide frequency counts for every n-gram in a corpus.

The counts grow with the corpus, so they are joined, never broadcast. Documents are tokenized once
and grouped into chunks of a few megabytes. Each chunk pre-aggregates its n-grams, so even the most
frequent n-gram shuffles only one entry per chunk. Counts are range-partitioned by 64-bit n-gram
hash and summed, and only the sums are shuffled back to each chunk, in request order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, lit, monotonically_increasing_id

from plumbline.llm import text
from plumbline.llm.tables import materialize

# A task needs about 30x this much memory. Larger chunks reduce shuffle volume.
CHUNK_BYTES = 6 << 20

# Store long numeric arrays as binary: Spark copies binary in bulk, but arrays element by element.
_WORDS_SCHEMA = "lengths array<long>, vocabulary binary, codes binary"
_CHUNKS_SCHEMA = f"doc_ids array<long>, {_WORDS_SCHEMA}, fullness double"
# One byte per count. Counts of at least `_LARGE_COUNT_THRESHOLD` are stored in full in ``large``.
_COUNTS_SCHEMA = "counts binary, large array<long>"
_LARGE_COUNT_THRESHOLD = 255
_REQUESTS_SCHEMA = f"chunk long, part int, shard int, keys binary, {_COUNTS_SCHEMA}"
_SUMS_SCHEMA = f"chunk long, part int, shard int, {_COUNTS_SCHEMA}, occurrences long, distinct_keys long"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Chunk(NamedTuple):
    """Tokenized documents with their corpus counts; ``sums`` has one array per count table."""

    part: int
    doc_ids: pa.Array
    words: text.TokenizedTexts
    sums: list[np.ndarray]


def ngram_keys(tokens: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n = 1, 2, ...

    ``tokens`` concatenates documents of the given ``lengths``. N-grams are left-padded at the
    start of each document.
    """
    doc_starts = text.lengths_to_offsets(lengths)[:-1][lengths > 0]
    keys = tokens
    while True:
        yield keys
        prefix_keys = np.roll(keys, 1)
        prefix_keys[doc_starts] = 1
        keys = scramble_keys(prefix_keys)
        keys += tokens


def scramble_keys(keys: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit keys."""
    mixed = keys * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def build_chunk_table(
    parts: Sequence[DataFrame], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Tokenize documents and materialize them as rows covering about ``chunk_bytes`` of text each.

    Documents are neither split across chunks nor shuffled. A chunk's ``part`` is the index of its
    source DataFrame in ``parts``.
    """
    text.configure_python_workers(parts[0].sparkSession)
    arrow_schema = text.arrow_schema(_CHUNKS_SCHEMA)

    def encode_chunk(slices: list[pa.RecordBatch], n_bytes: int) -> pa.RecordBatch:
        docs = pa.concat_batches(slices)
        lengths, vocabulary, codes = text.split_words(docs["text"])
        per_doc_values = docs["doc_id"], lengths
        list_columns = [
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in per_doc_values
        ]
        # Transpose the codes' bytes: high bytes are mostly zero and compress far better together.
        transposed_codes = codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
        columns = [
            *list_columns,
            [vocabulary.tobytes()],
            [transposed_codes],
            [n_bytes / chunk_bytes],
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def build_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices, n_bytes = [], 0
        for batch in batches:
            sizes = text.byte_sizes(batch["text"])
            for row_slice in text.slice_by_size(sizes, max(chunk_bytes // 16, 1)):
                slices.append(batch[row_slice])
                n_bytes += int(sizes[row_slice].sum())
                if n_bytes >= chunk_bytes:
                    yield encode_chunk(slices, n_bytes)
                    slices, n_bytes = [], 0
        if slices:
            yield encode_chunk(slices, n_bytes)

    chunks = [
        text.select_id_and_text(docs)
        .mapInArrow(build_chunks, _CHUNKS_SCHEMA)
        .withColumn("part", lit(part))
        for part, docs in enumerate(parts)
    ]
    return materialize(
        reduce(DataFrame.union, chunks).withColumn(
            "chunk", monotonically_increasing_id()
        )
    )


def corpus_counts(
    chunks: DataFrame,
    key_func: Callable[[text.TokenizedTexts], np.ndarray],
    counted_parts: Sequence[int] = (0,),
) -> DataFrame:
    """Materialize the total count of each chunk's keys across all chunks in ``counted_parts``.

    ``key_func`` maps words to uniformly distributed unsigned 64-bit keys, one per occurrence. The
    result is the input to `map_with_counts`. Its ``occurrences`` and ``distinct_keys`` columns sum
    to the totals for the counted parts.
    """
    # Use one hash range per full chunk, so aggregating a range takes about one chunk's memory.
    n_full_chunks = chunks.agg(ceil(F.sum("fullness"))).first()[0] or 0
    n_shards = max(n_full_chunks, chunks.sparkSession.sparkContext.defaultParallelism)
    request_schema = text.arrow_schema(_REQUESTS_SCHEMA)
    sum_schema = text.arrow_schema(_SUMS_SCHEMA)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, part, *encoded_words in zip(*batch.columns, strict=True):
                keys, counts = np.unique(
                    key_func(_decode_words(*encoded_words)), return_counts=True
                )
                shard_ids = (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(
                    32
                )
                shard_starts = np.flatnonzero(
                    np.diff(shard_ids.view(np.int64), prepend=-1)
                )
                offsets = np.append(shard_starts, len(keys))
                counts *= part.as_py() in counted_parts
                columns = [
                    pa.repeat(chunk_id, len(shard_starts)),
                    pa.repeat(part, len(shard_starts)),
                    shard_ids[shard_starts],
                    _encode_binary(keys, offsets),
                    *_encode_counts(counts, offsets),
                ]
                yield pa.record_batch(columns, schema=request_schema)

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        key_index = dense_ranks(_decode_binary(requests["keys"], np.uint64))
        sums = np.bincount(key_index, _counts(requests)).astype(np.int64)
        offsets = text.lengths_to_offsets(
            pc.binary_length(requests["counts"]).to_numpy()
        )
        count_columns = _encode_counts(sums.take(key_index), offsets)
        totals = np.zeros((2, len(requests)), np.int64)
        totals[:, 0] = sums.sum(), np.count_nonzero(sums)
        id_columns = requests.select(["chunk", "part", "shard"]).columns
        return pa.table([*id_columns, *count_columns, *totals], schema=sum_schema)

    requests = chunks.select("chunk", "part", *text.TokenizedTexts._fields).mapInArrow(
        build_requests, _REQUESTS_SCHEMA
    )
    return materialize(
        requests.groupBy("shard").applyInArrow(aggregate_shard, _SUMS_SCHEMA)
    )


def map_with_counts(
    chunks: DataFrame,
    counts: Sequence[DataFrame],
    func: Callable[[Chunk], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each chunk with its ``counts``. ``func`` must return a dict of columns."""
    arrow_schema = text.arrow_schema(schema)
    n_tables = len(counts)

    def process_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        shard_order = np.argsort(responses["shard"].to_numpy())
        table_ids = responses["table"].to_numpy()[shard_order]
        sums = [
            _counts(responses.take(shard_order[table_ids == table_id]))
            for table_id in range(n_tables)
        ]
        words = _decode_words(*(chunk[name][0] for name in text.TokenizedTexts._fields))
        columns = func(
            Chunk(chunk["part"][0].as_py(), chunk["doc_ids"][0].values, words, sums)
        )
        return pa.Table.from_pydict(columns, arrow_schema)

    responses = [
        sums.select("chunk", "shard", "counts", "large", lit(table_id).alias("table"))
        for table_id, sums in enumerate(counts)
    ]
    by_chunk = chunks.select(
        "chunk", "part", "doc_ids", *text.TokenizedTexts._fields
    ).groupBy("chunk")
    cogrouped = by_chunk.cogroup(reduce(DataFrame.union, responses).groupBy("chunk"))
    return cogrouped.applyInArrow(process_chunk, schema)


def per_occurrence(sums: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up the corpus count of each of a chunk's ``keys`` in its per-distinct-key ``sums``."""
    return sums.take(dense_ranks(keys))


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each unsigned 64-bit key.

    Sorting values is several times faster than argsort, so each key's index is packed into its
    low bits. Keys that differ only in those bits are sorted in a second pass.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    is_new_key = np.ones(len(keys), bool)
    is_new_key[1:] = (packed[1:] ^ packed[:-1]) > index_mask
    packed &= index_mask
    order = packed.view(np.int64)
    ties = np.flatnonzero(~is_new_key)
    if (keys.take(order.take(ties)) != keys.take(order.take(ties - 1))).any():
        collisions = np.flatnonzero(~(is_new_key & np.append(is_new_key[1:], True)))
        order[collisions] = order[collisions][
            keys.take(order[collisions]).argsort(stable=True)
        ]
        is_new_key[ties] = keys.take(order.take(ties)) != keys.take(
            order.take(ties - 1)
        )
    is_new_key[:1] = False
    ranks = np.empty(len(keys), np.intp)
    ranks[order] = is_new_key.cumsum()
    return ranks


def _encode_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of ``values`` between consecutive ``offsets`` as one binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _decode_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _encode_counts(
    counts: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Encode the slices of ``counts`` between ``offsets`` as `_COUNTS_SCHEMA` columns."""
    large_indexes = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    uint8_counts = counts.astype(np.uint8)
    uint8_counts[large_indexes] = _LARGE_COUNT_THRESHOLD
    large_counts = pa.ListArray.from_arrays(
        large_indexes.searchsorted(offsets), counts.take(large_indexes)
    )
    return _encode_binary(uint8_counts, offsets), large_counts


def _counts(table: pa.Table) -> np.ndarray:
    """Decode the `_COUNTS_SCHEMA` columns of all rows into one flat array."""
    uint8_counts = _decode_binary(table["counts"], np.uint8)
    counts = uint8_counts.astype(np.int64)
    counts[uint8_counts == _LARGE_COUNT_THRESHOLD] = pc.list_flatten(
        table["large"]
    ).to_numpy()
    return counts


def _decode_words(
    lengths: pa.Scalar, vocabulary: pa.Scalar, codes: pa.Scalar
) -> text.TokenizedTexts:
    byte_planes = np.frombuffer(codes.as_buffer(), np.uint8).reshape(4, -1)
    return text.TokenizedTexts(
        lengths.values.to_numpy(),
        np.frombuffer(vocabulary.as_py(), np.uint64),
        np.stack(byte_planes, axis=1).ravel().view("<i4"),
    )
