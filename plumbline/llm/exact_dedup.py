"""Exact deduplication using three-stage aggregation to avoid skew from large duplicate groups.

Only built-in Spark functions are used. Rows with a unique digest cannot be duplicates, so they
skip the text aggregation. All other rows are grouped by both digest and full text at every stage,
so a hash collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    struct,
)

from plumbline.llm.tables import (
    drop_materialized,
    salted_join,
    materialize,
    semi_join_ids,
    anti_join_ids,
)
from plumbline.llm.text import ascii_lower

NUM_SALTS = 64


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group rows whose texts are identical after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest id),
    ``group_size``, ``kept`` and the ``digest`` of the normalised text. Null text is treated as
    empty, and null ids sort lowest. Exactly one row per group is kept, even if several share the
    largest id.
    """
    digests = _compute_digests(docs, digest)
    candidate_ids = _find_candidate_ids(digests)
    unique_docs = anti_join_ids(digests, candidate_ids).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    grouped_docs = _assign_duplicate_groups(
        semi_join_ids(docs, candidate_ids), digest, lit(True)
    )
    output_cols = ["doc_id", "keep_id", "group_size", "kept", "digest"]
    return unique_docs.select(output_cols).union(grouped_docs.select(output_cols))


def drop_exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all columns."""
    digests = _compute_digests(docs, digest)
    candidate_ids = _find_candidate_ids(digests)
    drop_materialized(digests)
    grouped_docs = _assign_duplicate_groups(
        semi_join_ids(docs, candidate_ids), digest, struct("*")
    )
    return anti_join_ids(docs, candidate_ids).union(
        grouped_docs.where("kept").select("carried.*")
    )


def _normalized_text() -> Column:
    return ascii_lower(coalesce(col("text").cast("string"), lit("")))


def _compute_digests(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    return materialize(
        docs.select("doc_id", digest(_normalized_text()).alias("digest"))
    )


def _find_candidate_ids(digests: DataFrame) -> DataFrame:
    duplicate_digests = (
        digests.groupBy("digest").agg(count("*").alias("n")).where("n > 1")
    )
    candidates = salted_join(
        digests, duplicate_digests, ["digest"], weight="n", spread_by="doc_id"
    )
    return materialize(candidates.select("doc_id").distinct())


def _assign_duplicate_groups(
    docs: DataFrame, digest: Callable[[Column], Column], payload: Column
) -> DataFrame:
    """Annotate each row with its group's ``keep_id`` and ``group_size``, and a ``kept`` flag."""
    salted_docs = materialize(
        docs.select(
            "doc_id", _normalized_text().alias("content"), payload.alias("carried")
        ).withColumns(
            {
                "digest": digest(col("content")),
                "salt": spark_partition_id() % NUM_SALTS,
                "rank": struct(
                    "doc_id", monotonically_increasing_id().alias("tie_break")
                ),
            }
        )
    )
    # Each partition has one salt, so map-side aggregation emits one row per text before the
    # shuffle. Each salt is then aggregated separately, so the final aggregation receives at most
    # NUM_SALTS rows per text.
    partial_groups = salted_docs.groupBy("digest", "salt", "content").agg(
        F.max("rank").alias("winner"), count("*").alias("group_size")
    )
    groups = materialize(
        partial_groups.groupBy("digest", "content").agg(
            F.max("winner").alias("winner"), F.sum("group_size").alias("group_size")
        )
    )
    joined = salted_join(
        salted_docs,
        groups,
        ["digest", "content"],
        weight="group_size",
        spread_by="rank",
    )
    return joined.withColumns(
        {
            "keep_id": col("winner.doc_id"),
            "kept": col("rank.tie_break") == col("winner.tie_break"),
        }
    )
