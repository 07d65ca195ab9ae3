"""Substring deduplication based on repeated spans of consecutive sentences."""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, expr

from plumbline.llm import text
from plumbline.llm.tables import drop_materialized, salted_join, materialize

# Sentences with more words than this are treated as run-on text, such as tables or transcripts.
MAX_SENTENCE_LENGTH = 50

# A sentence ends at a newline, a full-width terminator, or . ! or ? followed by optional closing
# quotes or brackets and then whitespace. Trailing whitespace is part of the sentence.
_SENTENCE_END = re.compile(r"""([.!?\n。！？](?:(?<![.!?])|["'”’)\]]*\s)\s*)""")
_WORD = re.compile(r"\S+\s*")
_NEIGHBOURS = 2
_SPANS_SCHEMA = "doc_id long, repeats_itself boolean, spans array<binary>"
_CLEANED_SCHEMA = (
    "doc_id long, text string, n_sentences int, removed_sentences int, removed_chars long, "
    "removed array<struct<start long, end long>>"
)


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as ``sentences`` consecutive sentences, adjusted by word count.

    Very short sentences repeat by chance, so a span is extended until it has ``min_words`` words.
    Long sentences would leave long duplicates undetected, so a span may end early once it has
    ``enough_words`` words.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= enough_words"
            )

    def spans(self, sentences: list[str]) -> list[tuple[bytes, int, int]]:
        """Return (digest, start, end) for the spans that start or end at each sentence.

        Scanning in both directions covers every sentence of a repeated passage that contains at
        least one span. Case and whitespace are normalized before computing the 128-bit digest.
        """
        tokenized = [sentence.lower().split() for sentence in sentences]
        lengths = np.array([len(words) for words in tokenized], np.int64)
        n = len(sentences)
        backward_spans = (
            (n - end, n - start) for start, end in self._runs(lengths[::-1])
        )
        normalized = [f"{' '.join(words)} ".encode() for words in tokenized]
        return [
            (xxhash.xxh3_128_digest(b"".join(normalized[start:end])), start, end)
            for start, end in sorted({*self._runs(lengths), *backward_spans})
        ]

    def _runs(self, lengths: np.ndarray) -> list[tuple[int, int]]:
        offsets = text.lengths_to_offsets(lengths)
        min_ends = np.searchsorted(offsets, offsets[:-1] + self.min_words)
        max_ends = np.searchsorted(offsets, offsets[:-1] + self.enough_words)
        ends = np.maximum(
            min_ends, np.minimum(np.arange(len(lengths)) + self.sentences, max_ends)
        )
        return list(enumerate(ends[ends <= len(lengths)].tolist()))


def split_sentences(content: str) -> list[str]:
    """Split text into sentences that concatenate to the original, minus leading whitespace.

    Run-on text is split into short phrases so that duplicates within it can still be detected.
    """
    parts = _SENTENCE_END.split(content.lstrip())
    terminated = [
        body + terminator
        for body, terminator in zip(parts[::2], parts[1::2], strict=False)
    ]
    sentences = []
    for sentence in filter(None, [*terminated, parts[-1]]):
        is_run_on = (
            len(sentence.split(maxsplit=MAX_SENTENCE_LENGTH)) > MAX_SENTENCE_LENGTH
        )
        sentences += _split_into_phrases(sentence) if is_run_on else [sentence]
    return sentences


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentence spans that also occur earlier in the text or in a document with a lower ID.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original
    ``n_sentences``, ``removed_sentences``, ``removed_chars`` and the ``removed`` character ranges
    (zero-based, end-exclusive). Null texts stay null, and fully removed texts become empty. Rows
    with the same ID are not deduplicated against each other. Rows with a null ID are only
    deduplicated internally and do not affect other rows.

    Duplicates are found by joining only digests and IDs. Texts are shuffled once, to join them
    with their lists of duplicate spans.
    """
    docs = text.select_id_and_text(docs)

    def hash_spans(batch: pa.RecordBatch) -> dict:
        all_digests = [
            [digest for digest, _, _ in rule.spans(split_sentences(content))]
            for content in text.decode_texts(batch["text"])
        ]
        distinct_digests = [list(set(digests)) for digests in all_digests]
        has_internal_duplicates = [
            len(distinct) < len(digests)
            for distinct, digests in zip(distinct_digests, all_digests)
        ]
        return {
            "doc_id": batch["doc_id"],
            "repeats_itself": has_internal_duplicates,
            "spans": distinct_digests,
        }

    def deduplicate_batch(batch: pa.RecordBatch) -> dict:
        contents = text.decode_texts(batch["text"])
        duplicate_digests = batch["repeats"].to_pylist()
        rows = [
            _remove_repeats(*pair, rule)
            for pair in zip(contents, duplicate_digests, strict=True)
        ]
        columns = {name: [row[name] for row in rows] for name in rows[0]}
        null_mask = batch["text"].is_null().to_numpy(zero_copy_only=False)
        cleaned_texts = pa.array(columns["text"], pa.string(), mask=null_mask)
        return {**columns, "doc_id": batch["doc_id"], "text": cleaned_texts}

    docs_with_id = docs.where("doc_id IS NOT NULL")
    spans_by_doc = text.map_slices(docs_with_id, hash_spans, _SPANS_SCHEMA)
    spans = materialize(
        spans_by_doc.select("doc_id", "repeats_itself", explode("spans").alias("span"))
    )
    shared_spans = materialize(
        spans.groupBy("span")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("n"))
        .where("n > 1")
    )
    duplicates_by_doc = materialize(
        salted_join(spans, shared_spans, ["span"], weight="n", spread_by="doc_id")
        .where("doc_id > first_id")
        .unionByName(
            spans.where("repeats_itself").select("doc_id"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(collect_set("span").alias("repeats"))
    )
    drop_materialized(spans, shared_spans)
    annotated_docs = docs.join(
        duplicates_by_doc.hint("merge"), "doc_id", "left"
    ).withColumn("repeats", expr("if(doc_id IS NULL, array(), repeats)"))
    return text.map_slices(annotated_docs, deduplicate_batch, _CLEANED_SCHEMA)


def _split_into_phrases(sentence: str) -> list[str]:
    """Split after each word whose hash is a local minimum, about every fifth word.

    This is content-defined chunking: boundaries depend only on nearby words, so a passage is
    split the same way wherever it appears.
    """
    words = _WORD.findall(sentence)
    hashes = np.array(
        [xxhash.xxh32_intdigest(word.rstrip().lower().encode()) for word in words]
    )
    windows = sliding_window_view(
        np.pad(hashes, _NEIGHBOURS, "edge"), 2 * _NEIGHBOURS + 1
    )
    split_points = np.flatnonzero((hashes == windows.min(axis=1))[:-1]) + 1
    bounds = itertools.pairwise([0, *split_points.tolist(), len(words)])
    return ["".join(words[start:end]) for start, end in bounds]


def _remove_repeats(
    content: str, duplicate_digests: list[bytes] | None, rule: SpanRule
) -> dict:
    """Remove spans listed in ``duplicate_digests`` or seen earlier in the same text.

    ``None`` means the text has neither kind of duplicate, so nothing is removed.
    """
    sentences = split_sentences(content)
    seen = set(duplicate_digests or ())
    is_duplicate = np.zeros(len(sentences), bool)
    for digest, start, end in (
        [] if duplicate_digests is None else rule.spans(sentences)
    ):
        if digest in seen:
            is_duplicate[start:end] = True
        seen.add(digest)
    offsets = text.lengths_to_offsets([len(sentence) for sentence in sentences])
    offsets += len(content) - offsets[-1]
    boundaries = offsets[np.diff(is_duplicate, prepend=False, append=False)].tolist()
    removed_ranges = list(zip(boundaries[::2], boundaries[1::2], strict=True))
    retained_ranges = zip(
        [0, *boundaries[1::2]], [*boundaries[::2], len(content)], strict=True
    )
    return {
        "text": "".join(content[start:end] for start, end in retained_ranges),
        "n_sentences": len(sentences),
        "removed_sentences": int(is_duplicate.sum()),
        "removed_chars": sum(end - start for start, end in removed_ranges),
        "removed": removed_ranges,
    }
