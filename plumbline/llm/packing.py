"""Best-fit packing of documents into training sequences, with source and cluster constraints."""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from plumbline.llm import text
from plumbline.llm.tables import drop_materialized, materialize
from plumbline.llm.token_counts import token_count

SHARD_ITEMS = 4096

_PIECES_SCHEMA = (
    "sequence_id long, sequence_offset long, doc_id long, token_offset long, n_tokens long, "
    "source string, cluster long"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    ranks_path: str | None = None,
    components: DataFrame | None = None,
) -> DataFrame:
    """Count each document's tokens, plus one end-of-text token, and pack with `pack_items`.

    Texts that are identical ignoring ASCII case form a duplicate cluster. If ``components`` (the
    output of `similarity_components` for ``docs``) is given, clusters also include near
    duplicates. A null or empty text consists of only the end-of-text token.
    """
    content = coalesce(col("text").cast("string"), lit(""))
    n_tokens = token_count(docs.sparkSession, content, ranks_path) + 1
    cluster = arrow_udf(_case_insensitive_hashes, "long")(content)
    items = docs.select(
        "doc_id", "source", cluster.alias("cluster"), n_tokens.alias("n_tokens")
    )
    if components is None:
        return pack_items(items, capacity)
    materialized_items = materialize(items)
    packed = pack_items(
        _merge_near_duplicate_clusters(materialized_items, components), capacity
    )
    drop_materialized(materialized_items)
    return packed


def _case_insensitive_hashes(texts: pa.Array) -> pa.Array:
    """Reproduce ``xxhash64`` of `text.ascii_lower`, which is slow in Spark for non-ASCII text."""
    lowercased = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    return pa.array(
        [xxhash.xxh64_intdigest(value, 42) for value in lowercased], "uint64"
    ).view("int64")


def _merge_near_duplicate_clusters(
    items: DataFrame, components: DataFrame
) -> DataFrame:
    """Relabel exact-duplicate clusters by component ID, including blank texts and null IDs."""
    labels = components.select("doc_id", "component_id").distinct()
    cluster_components = (
        items.where(col("doc_id").isNotNull())
        .groupBy("cluster")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(labels.hint("merge"), "doc_id")
        .drop("doc_id")
    )
    labeled_items = items.join(cluster_components.hint("merge"), "cluster", "left")
    return labeled_items.withColumn("cluster", coalesce("component_id", "cluster"))


def pack_items(
    items: DataFrame, capacity: int, shard_items: int = SHARD_ITEMS
) -> DataFrame:
    """Pack items (``doc_id``, ``n_tokens``, ``source``, ``cluster``) into sequences.

    Each sequence has at most ``capacity`` tokens, one piece per source, and one piece per
    duplicate cluster (such as a ``component_id`` from the Jaccard join). Null sources and clusters
    never conflict. Only items longer than ``capacity`` are split, into full-length pieces and a
    remainder. Items with no tokens are dropped, rows are deduplicated on all four columns, and
    IDs are simply passed through.

    Returns one row per piece: ``sequence_id``, ``sequence_offset``, ``doc_id``, ``token_offset``
    within the item, the piece's ``n_tokens``, ``source`` and ``cluster``. Items are
    hash-partitioned into shards of about ``shard_items``, which are packed independently. Each
    shard thus has the corpus's source distribution, and the result does not depend on row order.
    """
    if min(capacity, shard_items) < 1:
        raise ValueError("the capacity and the size of shards must be positive")
    column_types = {
        "doc_id": "long",
        "source": "string",
        "cluster": "long",
        "n_tokens": "long",
    }
    distinct_items = materialize(
        items.select(
            [col(name).cast(dtype) for name, dtype in column_types.items()]
        ).distinct()
    )
    n_shards = max(math.ceil(distinct_items.count() / shard_items), 1)
    arrow_schema = text.arrow_schema(_PIECES_SCHEMA)

    def pack_shard(shard: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending")
            for name in ("doc_id", "token_offset", "source", "cluster")
        ]
        pieces = shard.sort_by([("n_tokens", "descending"), *tiebreakers]).to_pydict()
        piece_specs = zip(
            pieces["n_tokens"], pieces["source"], pieces["cluster"], strict=True
        )
        bin_ids, offsets = zip(*best_fit(piece_specs, capacity), strict=True)
        sequence_ids = [bin_id * n_shards + pieces["shard"][0] for bin_id in bin_ids]
        return pa.table(
            {**pieces, "sequence_id": sequence_ids, "sequence_offset": offsets},
            arrow_schema,
        )

    text.configure_python_workers(items.sparkSession)
    length = col("n_tokens")
    return (
        distinct_items.where(length > 0)
        .withColumn(
            "token_offset", explode(sequence(lit(0), length - 1, lit(capacity)))
        )
        .withColumn(
            "shard", pmod(xxhash64(*column_types, "token_offset"), lit(n_shards))
        )
        .withColumn("n_tokens", least(length - col("token_offset"), lit(capacity)))
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECES_SCHEMA)
    )


@dataclass(slots=True)
class _Bin:
    """Bitmaps of the sources and clusters in a sequence."""

    sources: int = 0
    clusters: int = 0


def best_fit(pieces: Iterable[tuple], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the best-fit compatible bin ID and offset for each ``(size, source, cluster)``.

    Open bins are sorted by remaining capacity, then by creation order. The search scans forward
    from the first bin with enough capacity and opens a new bin if all candidates conflict.
    """
    open_bins: list[tuple[int, int, _Bin]] = []
    source_bits = {None: 0}
    cluster_bits = {None: 0}
    n_bins = 0
    for size, source, cluster in pieces:
        source_bit = source_bits.setdefault(source, 1 << len(source_bits))
        cluster_bit = cluster_bits.setdefault(cluster, 1 << len(cluster_bits))
        for i in range(bisect.bisect_left(open_bins, (size,)), len(open_bins)):
            bin_state = open_bins[i][2]
            if not (bin_state.sources & source_bit or bin_state.clusters & cluster_bit):
                remaining, bin_id, bin_state = open_bins.pop(i)
                break
        else:
            remaining = capacity
            bin_id = n_bins
            bin_state = _Bin()
            n_bins += 1
        yield bin_id, capacity - remaining
        if remaining > size:
            bin_state.sources |= source_bit
            bin_state.clusters |= cluster_bit
            bisect.insort(open_bins, (remaining - size, bin_id, bin_state))
