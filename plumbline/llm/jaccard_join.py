"""Near-duplicate detection using an exact Jaccard self-join with multiple prefix filters.

Two shingle sets with similarity t share one of their first ``(1 - t) * size + 1`` shingles under
any global ordering (Rong et al., 2013). The join applies this in four steps:

1. Compute each shingle's document frequency. Shingles unique to one document sort first in every
   ordering, so a document with too many of them cannot match. Identical sets are deduplicated.
2. Group the sets that share a prefix shingle under the first ordering (ascending frequency).
3. Within bounded-size tiles, keep the pairs whose prefixes overlap under every ordering, and
   verify them. Candidate pairs are never materialized as rows.
4. For connected components, a group too large for one tile is first joined within each block,
   which connects most duplicates in linear time. Members outside the group's largest component
   are then compared with all other members.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from plumbline.llm import ngram_counts, text
from plumbline.llm.components import connected_components
from plumbline.llm.prefix_filter import Tile, min_overlap
from plumbline.llm.tables import (
    drop_materialized,
    salted_join,
    materialize,
    anti_join_ids,
)

# Added to each set's shingle count when sizing blocks, to limit the number of small sets per block.
_SET_OVERHEAD = 256
# One in N members of a large group is replicated to a second block to connect the blocks.
_VISITOR_SHARE = 8
_SETS_SCHEMA = "doc_id long, size long, digest binary, shared array<long>"
_EDGES_SCHEMA = "doc_id long, other_id long"


@dataclass(frozen=True)
class SimilarityRule:
    """Documents match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    A document's set holds the 64-bit hashes of its distinct shingles of ``words`` words, after
    ASCII lowercasing. A shorter text is a single shingle. Null or blank texts have no shingles and
    never match, and neither do rows with a null id. The other fields only affect performance.
    """

    words: int = 5
    threshold: float = 0.8
    orders: int = 3
    block_shingles: int = 200_000
    chunk_bytes: int = ngram_counts.CHUNK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.words, self.orders) < 1:
            raise ValueError(
                "the threshold must be in (0, 1], words and orders at least 1"
            )

    @property
    def similarity(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def similarity_components(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    The component id is the smallest id in the document's connected component, or null if its id
    is null. Rows with the same id belong to the same component.
    """
    join = _JoinTables(docs, rule)
    edges = join.in_tiles(
        _build_block_tiles(join.members, join.groups), Tile.connections, _EDGES_SCHEMA
    )
    components = connected_components(edges.union(join.copies()))

    large_groups = join.groups.where("blocks > 1")
    if not large_groups.isEmpty():
        labelled = materialize(_with_components(join.members, large_groups, components))
        tiles = _build_remaining_tiles(labelled, rule.block_shingles)
        edges = materialize(join.in_tiles(tiles, Tile.connections, _EDGES_SCHEMA))
        if not edges.isEmpty():
            previous = components
            components = connected_components(components.union(edges))
            drop_materialized(previous)
        drop_materialized(labelled, edges)

    result = materialize(
        join.sets.join(components.hint("merge"), "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
        )
    )
    drop_materialized(components, *join.tables)
    return result


def similar_pairs(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return matching pairs as ``doc_id``, a larger ``other_id`` and their ``jaccard`` similarity.

    Documents with identical sets are paired only with the smallest id among them, which represents
    them in all other pairs. Distinct but mutually similar texts still produce a quadratic number
    of pairs; `similarity_components` avoids that cost.
    """
    join = _JoinTables(docs, rule)
    members = salted_join(
        join.members, join.groups, ["leader"], weight="n", spread_by="doc_id"
    )
    block = pmod(xxhash64("doc_id"), "blocks")
    tiles = _replicate_to_tiles(
        members.withColumn("node", col("doc_id")), block, col("blocks")
    )
    edges = join.in_tiles(tiles, Tile.similar_pairs, f"{_EDGES_SCHEMA}, jaccard double")
    duplicate_edges = join.copies().withColumn("jaccard", lit(1.0))
    result = materialize(
        edges.union(duplicate_edges).where("doc_id < other_id").distinct()
    )
    drop_materialized(*join.tables)
    return result


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the rows with the smallest id in each component, plus any rows with a null id."""
    components = similarity_components(docs, rule)
    duplicate_ids = materialize(
        components.where("doc_id != component_id").select("doc_id")
    )
    drop_materialized(components)
    return anti_join_ids(docs, duplicate_ids)


class _JoinTables:
    """Materialized join inputs: all ``sets``, the ``distinct`` candidate sets, and their groups."""

    def __init__(self, docs: DataFrame, rule: SimilarityRule) -> None:
        self.rule = rule
        self.sets = _build_shingle_sets(docs, rule)
        self._candidates = self.sets.where("digest IS NOT NULL AND doc_id IS NOT NULL")
        self.distinct = materialize(
            self._candidates.groupBy("digest", "size").agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                first("shared").alias("shared"),
            )
        )
        self.members = _build_prefix_groups(self.distinct, rule.similarity)
        n_blocks = _blocks(F.sum("load"), F.count("*"), rule.block_shingles).alias(
            "blocks"
        )
        groups = self.members.groupBy("leader").agg(F.count("*").alias("n"), n_blocks)
        self.groups = materialize(groups.where("n > 1"))
        self.tables = self.sets, self.distinct, self.members, self.groups

    def copies(self) -> DataFrame:
        """Return edges from each duplicated set's smallest id to every document with that set."""
        canonical = self.distinct.where("copies > 1").select(
            "digest", "copies", "doc_id"
        )
        others = self._candidates.selectExpr("digest", "doc_id AS other_id")
        joined = salted_join(
            others, canonical, ["digest"], weight="copies", spread_by="other_id"
        )
        return joined.select("doc_id", "other_id")

    def in_tiles(
        self, tiles: DataFrame, match_fn: Callable[[Tile], Iterator[tuple]], schema: str
    ) -> DataFrame:
        """Join tile members to their shingle sets and apply ``match_fn`` to each tile."""
        similarity = self.rule.similarity
        n_orderings = self.rule.orders
        fields = text.arrow_schema(schema)

        def join_tile(rows: pa.Table) -> pa.Table:
            columns = list(
                zip(*match_fn(Tile(rows, similarity, n_orderings)), strict=True)
            )
            return pa.table(columns or [[]] * len(fields), fields)

        return (
            tiles.select("leader", "low", "high", "block", "node", "doc_id")
            .join(
                self.distinct.select("doc_id", "size", "shared").hint("merge"), "doc_id"
            )
            .groupBy("leader", "low", "high")
            .applyInArrow(join_tile, schema)
        )


def _distinct_shingles(
    texts: text.TokenizedTexts, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    tokens, lengths = texts.hashes(), texts.lengths
    keys = next(
        itertools.islice(ngram_counts.ngram_keys(tokens, lengths), n_words - 1, None)
    )
    offsets = text.lengths_to_offsets(lengths)
    keep_mask = np.zeros(len(keys), bool)
    starts = offsets[:-1] + np.clip(lengths - 1, 0, n_words - 1)
    for start, end in zip(starts.tolist(), offsets[1:].tolist(), strict=True):
        keys[start:end].sort()
        keep_mask[start:end] = True
    keep_mask[1:] &= keys[1:] != keys[:-1]
    keep_mask[starts[lengths > 0]] = True
    return keys[keep_mask], offsets - np.flatnonzero(~keep_mask).searchsorted(offsets)


def _build_shingle_sets(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Materialize each document's shingle count and, if it could have a match, its shingle set.

    A set is stored only as a ``digest`` and the shingles ``shared`` with any other document, in
    ascending order of document frequency.
    """
    n_words, similarity = rule.words, rule.similarity

    def build_sets(chunk: ngram_counts.Chunk) -> dict:
        shingles, offsets = _distinct_shingles(chunk.words, n_words)
        frequencies = ngram_counts.per_occurrence(chunk.sums[0], shingles)
        sizes = np.diff(offsets)
        n_shared = np.diff(np.flatnonzero(frequencies > 1).searchsorted(offsets))
        digests = [None] * len(sizes)
        shared = [None] * len(sizes)
        for doc in np.flatnonzero(
            (sizes > 0) & (n_shared >= min_overlap(sizes, similarity))
        ):
            doc_slice = slice(offsets[doc], offsets[doc + 1])
            rarest_first = np.argsort(frequencies[doc_slice], kind="stable")
            digests[doc] = xxhash.xxh3_128_digest(shingles[doc_slice].tobytes())
            shared[doc] = shingles[doc_slice][rarest_first[-n_shared[doc] :]].view(
                np.int64
            )
        return {
            "doc_id": chunk.doc_ids,
            "size": sizes,
            "digest": digests,
            "shared": shared,
        }

    chunks = ngram_counts.build_chunk_table([docs], rule.chunk_bytes)
    counts = ngram_counts.corpus_counts(
        chunks, lambda texts: _distinct_shingles(texts, n_words)[0]
    )
    sets = materialize(
        ngram_counts.map_with_counts(chunks, [counts], build_sets, _SETS_SCHEMA)
    )
    drop_materialized(chunks, counts)
    return sets


def _build_prefix_groups(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Materialize ``(leader, doc_id, load)`` rows such that any two similar sets share a leader.

    Near duplicates share many prefix shingles. Each shingle's leader is therefore its set with the
    lowest fraction of unshared shingles, and shingles with the same leader form one group.
    """
    numer, denom = similarity.as_integer_ratio()
    prefix_len = expr(
        f"size(shared) - (size * {numer} + {denom - 1}) DIV {denom} + 1"
    ).cast("int")
    postings = sets.select(
        "doc_id",
        "size",
        size("shared").cast("long").alias("n_shared"),
        posexplode(F.slice("shared", 1, prefix_len)).alias("place", "shingle"),
    ).withColumn(
        # Positional filter: the maximum size of a matching set if this is the first shared shingle.
        "reach",
        expr(f"(n_shared - place) * {numer + denom} DIV {numer} - size"),
    )
    unshared_fraction = 1 - col("n_shared") / col("size")
    shingle_stats = materialize(
        postings.groupBy("shingle")
        .agg(
            F.min(struct(unshared_fraction, "doc_id"))["doc_id"].alias("leader"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.count("*").alias("n"),
        )
        .where("n > 1 AND least_size <= most_reach")
    )
    members = materialize(
        salted_join(
            postings, shingle_stats, ["shingle"], weight="n", spread_by="doc_id"
        )
        .where("reach >= least_size AND size <= most_reach")
        .select("leader", "doc_id", (col("n_shared") + _SET_OVERHEAD).alias("load"))
        .distinct()
    )
    drop_materialized(shingle_stats)
    return members


def _blocks(load: Column, n_sets: Column, block_shingles: int) -> Column:
    return least(ceil(load / block_shingles), n_sets)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _build_block_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build one tile per block of each group, adding the leader and a sample of other members."""
    primary, replica = (
        pmod(xxhash64("doc_id", lit(seed)), "blocks") for seed in (0, 1)
    )
    is_replicated = pmod(xxhash64("doc_id"), lit(_VISITOR_SHARE)) == 0
    blocks = array_distinct(
        array(primary, when(is_replicated, replica).otherwise(primary))
    )
    non_leaders = salted_join(
        members.where("doc_id != leader"),
        groups,
        ["leader"],
        weight="n",
        spread_by="doc_id",
    ).select("leader", "doc_id", explode(blocks).alias("block"))
    leaders = groups.select(
        "leader", col("leader").alias("doc_id"), _explode_range(col("blocks"))
    )
    return non_leaders.union(leaders).withColumns(
        {"node": col("doc_id"), "low": col("block"), "high": col("block")}
    )


def _with_components(
    members: DataFrame, groups: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of ``groups`` with their current component id as ``node``."""
    return (
        salted_join(members, groups, ["leader"], weight="n", spread_by="doc_id")
        .join(components.hint("merge"), "doc_id", "left")
        .select(
            "leader", "doc_id", "load", coalesce("component_id", "doc_id").alias("node")
        )
    )


def _build_remaining_tiles(labelled: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles for all pairs in a group except those within its largest component (the core)."""
    core = F.max(struct("load", "n", "node"))
    non_core_totals = (F.sum(name) - core[name] for name in ("load", "n"))
    groups = (
        labelled.groupBy("leader", "node")
        .agg(F.sum("load").alias("load"), F.count("*").alias("n"))
        .groupBy("leader")
        .agg(
            core["node"].alias("core"),
            _blocks(core["load"], core["n"], block_shingles).alias("inner"),
            _blocks(*non_core_totals, block_shingles).alias("outer"),
            F.sum("n").alias("n_members"),
        )
        .where(col("outer") > 0)
    )
    n_inner = col("inner")
    n_outer = col("outer")
    in_core = col("node") == col("core")
    id_hash = xxhash64("doc_id")
    block = when(in_core, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    members = salted_join(
        labelled, groups, ["leader"], weight="n_members", spread_by="doc_id"
    )
    return _replicate_to_tiles(
        members, block, when(in_core, n_outer).otherwise(n_outer + n_inner)
    )


def _replicate_to_tiles(
    members: DataFrame, block: Column, n_blocks: Column
) -> DataFrame:
    """Replicate each member to the tiles pairing its ``block`` with blocks ``[0, n_blocks)``."""
    return (
        members.withColumn("block", block)
        .withColumn("other", _explode_range(n_blocks))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
