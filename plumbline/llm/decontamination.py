"""Detect benchmark contamination in documents by exact and approximate string matching.

By the q-gram lemma, a text within k edits of a passage of m characters shares at least
``m + 1 - q * (k + 1)`` of its q-grams, all on k + 1 adjacent diagonals of the alignment matrix
(Rasmussen et al., 2006). Shared q-grams are counted in every such band. Bands that meet this
threshold are scanned with a sliding window, and each window that also meets it is verified by
alignment. The filter has no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    substring,
    xxhash64,
)

from plumbline.llm import text
from plumbline.llm.tables import (
    drop_materialized,
    left_join_to_doc_ids,
    materialize,
    anti_join_ids,
)

# Benchmark block size in characters. Each block is broadcast for one scan of the documents.
BLOCK_CHARS = 2 << 20

_HIT_BATCH_SIZE = 1 << 20
_BAND_BATCH_SIZE = 512
_WINDOW_BATCH_SIZE = 4096
# No index is needed within a band, so windows use short q-grams, which give a tighter bound.
_WINDOW_Q = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each hit is packed into one integer: section in the high bits, diagonal in the low bits.
_DIAGONAL_BITS = 36
_MATCHES_SCHEMA = (
    "doc_id long, item_id long, item_offset int, edits int, start long, end long"
)


@dataclass(frozen=True)
class MatchRule:
    """Matching criteria for benchmark contamination.

    Case, punctuation and whitespace are ignored. A passage is any substring of a benchmark item
    of length ``passage_chars``, and an excerpt is any substring of length ``excerpt_chars``.
    Shorter items are matched in full, but those under ``min_chars`` are skipped as too short to
    indicate contamination. A match allows up to ``edit_rate`` insertions, deletions or
    substitutions per character.
    """

    passage_chars: int = 128
    min_chars: int = 32
    edit_rate: float = 0.1
    excerpt_chars: int = 50

    def __post_init__(self) -> None:
        if not (
            2 <= self.min_chars <= self.passage_chars and 0 <= self.edit_rate < 0.5
        ):
            raise ValueError(
                "needs 2 <= min_chars <= passage_chars and 0 <= edit_rate < 0.5"
            )

    @property
    def spans(self) -> set[int]:
        """The lengths to search for, with excerpts clamped to ``[min_chars, passage_chars]``."""
        excerpt_length = min(
            max(self.excerpt_chars, self.min_chars), self.passage_chars
        )
        return {self.passage_chars, excerpt_length}

    @property
    def section_chars(self) -> int:
        """The indexed section length. Sections overlap by half, so every passage fits in one."""
        return 2 * self.passage_chars

    def budget(self, lengths):
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(lengths * self.edit_rate + 1e-9).astype(np.int64)

    @property
    def q(self) -> int:
        """The largest q for which every match is guaranteed to share at least one q-gram."""
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        return int((lengths // (self.budget(lengths) + 1)).min())


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Find the best passage match per document and section of ``benchmark`` (``item_id``, ``text``).

    Output columns: ``doc_id``, ``item_id``, ``item_offset`` (passage offset in the normalised
    item), ``edits``, ``start`` and ``end`` (zero-based character offsets in the document, end
    exclusive). Ties go to the first passage. Null and empty texts never match, ids are passed
    through, and benchmark items are deduplicated. Documents are not shuffled.
    """
    return _find_matches(docs, benchmark, rule, {rule.passage_chars}, block_chars)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Like `find_passages`, but also match excerpts, preferring passages on equal edit distance."""
    return _find_matches(docs, benchmark, rule, rule.spans, block_chars)


def contamination_report(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Report ``doc_id``, ``contaminated``, ``n_items`` and ``item_ids`` for each input row.

    ``edits`` is the minimum edit distance over all matches, or null if there are none. Rows with
    the same id, including null, are evaluated as one group.
    """
    item_ids_agg = array_sort(collect_set("item_id")).alias("item_ids")
    matches = find_leaks(docs, benchmark, **kwargs)
    doc_matches = left_join_to_doc_ids(
        docs, matches.groupBy("doc_id").agg(item_ids_agg, F.min("edits").alias("edits"))
    )
    item_ids = coalesce("item_ids", array())
    return doc_matches.select(
        "doc_id",
        col("edits").isNotNull().alias("contaminated"),
        size(item_ids).alias("n_items"),
        item_ids.alias("item_ids"),
        "edits",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows that `contamination_report` flags as contaminated, preserving all columns."""
    contaminated_ids = find_leaks(docs, benchmark, **kwargs).select("doc_id").distinct()
    return anti_join_ids(docs, materialize(contaminated_ids))


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule,
    spans: set[int],
    block_chars: int,
) -> DataFrame:
    spark = docs.sparkSession
    sections = materialize(_split_into_sections(benchmark, rule).distinct())
    num_blocks = max(math.ceil(sections.count() * rule.section_chars / block_chars), 1)

    def search_block(block_id: int) -> DataFrame:
        block_sections = sections.where(
            pmod(xxhash64(*sections.columns), lit(num_blocks)) == block_id
        )
        index = spark.sparkContext.broadcast(
            _QGramIndex(block_sections.toArrow(), rule, spans)
        )
        doc_texts = text.select_id_and_text(docs)
        block_matches = materialize(
            text.map_slices(
                doc_texts, lambda batch: index.value.search(batch), _MATCHES_SCHEMA
            )
        )
        index.destroy()
        return block_matches

    matches = reduce(DataFrame.union, map(search_block, range(num_blocks)))
    drop_materialized(sections)
    return matches


def _split_into_sections(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    def normalize_items(batch: pa.RecordBatch) -> dict:
        normalized = text.fold(batch["text"], digits=True)
        items = (
            normalized.codes.tobytes().decode("utf-32-le").split(chr(text.GAP))[1:-1]
        )
        return {"item_id": batch["item_id"], "item": [item.strip() for item in items]}

    item_texts = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    )
    max_offset = greatest(F.length("item") - rule.passage_chars - 1, lit(0))
    offsets = sequence(lit(0), max_offset, lit(rule.passage_chars))
    return (
        text.map_slices(item_texts, normalize_items, "item_id long, item string")
        .where(F.length("item") >= rule.min_chars)
        .withColumn("item_offset", explode(offsets))
        .withColumn(
            "section", substring("item", col("item_offset") + 1, rule.section_chars)
        )
        .drop("item")
    )


class _QGramIndex:
    """Inverted q-gram index over a block of sections. Hash collisions only add candidate hits."""

    def __init__(self, sections: pa.Table, rule: MatchRule, spans: set[int]) -> None:
        self.item_ids = sections["item_id"].combine_chunks()
        self.item_offsets = sections["item_offset"].to_numpy()
        self.rule = rule
        self.spans = spans
        self.longest = rule.section_chars
        # Any q <= rule.q finds the same matches, but at rule.q a single shared word is enough to
        # make an excerpt a candidate.
        self.q = max(rule.q - 1, 1)
        section_texts = np.array(sections["section"].to_pylist(), f"U{self.longest}")
        self.codes = section_texts.view(np.uint32).reshape(
            len(section_texts), self.longest
        )
        self.lengths = np.strings.str_len(section_texts)
        self.most_edits = int(rule.budget(rule.passage_chars))

        section, position = np.nonzero(
            np.arange(self.longest) <= self.lengths[:, None] - self.q
        )
        self.bits = min(len(position).bit_length() + 4, 23)
        slots = self._slots(self.codes.ravel())[section * self.longest + position]
        # Adding a text position to a posting yields the packed hit, with a positive diagonal.
        self.postings = ((section << _DIAGONAL_BITS) + self.longest - position)[
            np.argsort(slots)
        ]
        slot_sizes = np.bincount(slots, minlength=1 << self.bits)
        self.occupied = slot_sizes > 0
        self.offsets = text.lengths_to_offsets(slot_sizes).astype(np.int32)

    def search(self, docs: pa.RecordBatch) -> dict:
        """Return the best match per section and document, as a dict of columns."""
        # Pad between documents so a matching window's band cannot extend into the next one.
        gap = 4 * self.most_edits + 2
        normalized = text.fold(docs["text"], digits=True, gap=gap)
        # Mask the leading and trailing spaces, which are not part of the text.
        normalized.codes[normalized.offsets[:-1]] = normalized.codes[
            normalized.offsets[1:] - gap - 1
        ] = text.GAP
        match_batches = [np.empty((7, 0), np.int64)]
        for hits in self._hits(normalized.codes):
            for span in self.spans:
                bands = self._promising_bands(hits, span)
                for batch_start in range(0, len(bands), _BAND_BATCH_SIZE):
                    match_batches += self._matches(
                        normalized,
                        bands[batch_start : batch_start + _BAND_BATCH_SIZE],
                        span,
                    )
        section, doc, offset, _, edits, start, end = _select_best_matches(
            np.hstack(match_batches)
        )
        # Clamp to the document bounds, since a match may extend into the padding.
        start = np.maximum(start, normalized.offsets[doc] + 1)
        end = np.minimum(end, normalized.offsets[doc + 1] - gap - 1)
        return {
            "doc_id": docs["doc_id"].take(doc),
            "item_id": self.item_ids.take(section),
            "item_offset": self.item_offsets[section] + offset,
            "edits": edits,
            "start": normalized.original(doc, start),
            "end": normalized.original(doc, end - 1) + 1,
        }

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(codes) - self.q + 1, 0), np.uint32)
        for shift in range(self.q):
            hashes += codes[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return (hashes >> np.uint32(32 - self.bits)).astype(np.intp)

    def _hits(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted hits for each text chunk. Chunks overlap by the maximum match length."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self.occupied.take(slots))
        slots = slots[positions]
        posting_starts = self.offsets[slots]
        counts = self.offsets[slots + 1] - posting_starts
        for chunk in text.slice_by_size(counts, _HIT_BATCH_SIZE):
            overlap_end = (
                positions[chunk.stop - 1] + self.rule.passage_chars + self.most_edits
            )
            chunk = slice(chunk.start, np.searchsorted(positions, overlap_end))
            hit_offsets = text.lengths_to_offsets(counts[chunk])
            posting_indices = np.repeat(
                posting_starts[chunk] - hit_offsets[:-1], counts[chunk]
            ) + np.arange(hit_offsets[-1])
            yield np.sort(
                self.postings[posting_indices]
                + np.repeat(positions[chunk], counts[chunk])
            )

    def _promising_bands(self, hits: np.ndarray, span: int) -> np.ndarray:
        """Return starts of bands meeting the q-gram threshold, rounded down to merge neighbours."""
        lengths = np.minimum(self.lengths, span)
        max_edits = self.rule.budget(lengths)
        section = hits >> _DIAGONAL_BITS
        last_hit_idx = (
            np.arange(len(hits)) + (lengths - self.q * (max_edits + 1))[section]
        )
        in_band = hits.take(last_hit_idx, mode="clip") - hits <= max_edits[section]
        bands = hits[in_band & (last_hit_idx < len(hits))]
        bands -= bands % (1 << _DIAGONAL_BITS) % (self.rule.budget(span) + 1)
        return bands[np.diff(bands, prepend=-1) > 0]

    def _matches(
        self, normalized: text.NormalizedTexts, bands: np.ndarray, span: int
    ) -> Iterator[np.ndarray]:
        """Align the top window per section and document, then the rest if it is not an exact match."""
        windows = self._promising_windows(normalized, bands, span)
        if not windows.size:
            return
        _, top_indices = np.unique(_pair_keys(windows), return_index=True)
        matches = self._align(normalized.codes, windows[:, top_indices], span)
        yield matches
        *_, edits, _, _ = matches
        remaining = np.delete(windows, top_indices, axis=1)
        remaining = remaining[
            :, ~np.isin(_pair_keys(remaining), _pair_keys(matches)[edits == 0])
        ]
        for batch_start in range(0, remaining.shape[1], _WINDOW_BATCH_SIZE):
            batch = remaining[:, batch_start : batch_start + _WINDOW_BATCH_SIZE]
            yield _select_best_matches(self._align(normalized.codes, batch, span))

    def _promising_windows(
        self, normalized: text.NormalizedTexts, bands: np.ndarray, span: int
    ) -> np.ndarray:
        """Return windows meeting the q-gram threshold in their band, most shared q-grams first.

        Each window holds a section, document, offset, length and earliest start in the text.
        """
        section, diagonal = np.divmod(bands, 1 << _DIAGONAL_BITS)
        max_edits = int(self.rule.budget(span))
        q = min(self.q, _WINDOW_Q)
        width = 3 * max_edits + 1
        band_start = diagonal - self.longest - max_edits
        doc_codes = normalized.codes.take(
            np.arange(self.longest + width)[:, None] + band_start, mode="clip"
        )
        pattern_codes = np.ascontiguousarray(self.codes[section].T)
        qgram_matches = np.zeros((self.longest - q + 1, len(bands)), bool)
        for shift in range(width):
            char_matches = doc_codes[shift : shift + self.longest] == pattern_codes
            qgram_matches |= reduce(
                np.logical_and,
                (char_matches[i : i + len(qgram_matches)] for i in range(q)),
            )
        prefix_sums = np.zeros((len(qgram_matches) + 1, len(bands)), np.int32)
        for position, row in enumerate(qgram_matches):
            np.add(prefix_sums[position], row, out=prefix_sums[position + 1])
        shared_counts = (
            prefix_sums[span - q + 1 :] - prefix_sums[: self.longest - span + 1]
        )

        lengths = np.minimum(self.lengths[section], span)
        thresholds = (lengths + 1 - q * (self.rule.budget(lengths) + 1)).astype(
            np.int32
        )
        offset, band = np.divmod(
            np.flatnonzero(shared_counts >= thresholds), len(bands)
        )
        section = section[band]
        length = lengths[band]
        min_start = band_start[band] + offset
        doc = normalized.text_of(min_start + width + length - 1)
        order = np.lexsort((min_start, offset, -shared_counts[offset, band]))
        in_bounds = offset + length <= self.lengths[section]
        return np.stack([section, doc, offset, length, min_start])[
            :, order[in_bounds[order]]
        ]

    def _align(self, codes: np.ndarray, windows: np.ndarray, span: int) -> np.ndarray:
        """Compute banded edit distances and return the windows within the edit budget.

        Each match holds a section, document, offset, length, edits, start and end. A dynamic
        programming cell encodes ``edits * width`` plus the starting diagonal of its path.
        """
        section, doc, offset, lengths, min_start = windows
        width = 3 * int(self.rule.budget(span)) + 1
        doc_codes = codes.take(
            min_start[:, None] + np.arange(span + width), mode="clip"
        )
        pattern_codes = self.codes[section[:, None], offset[:, None] + np.arange(span)]
        insertion_costs = np.arange(width, dtype=np.int32) * width
        costs = np.tile(np.arange(width, dtype=np.int32), (len(section), 1))
        final_costs = np.empty_like(costs)
        for row in range(lengths.max()):
            deletion_costs = costs[:, 1:] + width
            costs += (
                doc_codes[:, row : row + width] != pattern_codes[:, row, None]
            ) * np.int32(width)
            np.minimum(costs[:, :-1], deletion_costs, out=costs[:, :-1])
            costs = (
                np.minimum.accumulate(costs - insertion_costs, axis=1) + insertion_costs
            )
            np.copyto(final_costs, costs, where=(lengths == row + 1)[:, None])
        edits, start_diagonal = np.divmod(final_costs.min(axis=1), width)
        start = min_start + start_diagonal
        end = min_start + lengths + final_costs.argmin(1)
        matches = np.stack([section, doc, offset, lengths, edits, start, end])
        return matches[:, edits <= self.rule.budget(lengths)]


def _pair_keys(records: np.ndarray) -> np.ndarray:
    """Pack the section and document of each window or match into a single integer key."""
    return (records[0] << _DIAGONAL_BITS) + records[1]


def _select_best_matches(matches: np.ndarray) -> np.ndarray:
    """Select one match per section and document: fewest edits, then longest, then earliest."""
    _, _, offset, length, edits, start, end = matches
    ranked = matches[:, np.lexsort((end, start, offset, -length, edits))]
    return ranked[:, np.unique(_pair_keys(ranked), return_index=True)[1]]
