"""Helpers for materializing intermediate tables in shared storage and for skew-resistant joins."""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from plumbline.session import new_folder, get_shuffle_partitions
from plumbline.sources import files

# Any key outside the top MAX_HOT_KEYS accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 64
MAX_BROADCAST_IDS = 1_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes, so use small row groups to limit reader memory usage.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, where it survives executor loss, and read it back.

    Upstream shuffle files are cleaned up immediately, so they do not accumulate on executor disks
    across the steps of an operator.
    """
    spark = df.sparkSession
    path = new_folder(spark, "table")
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
    table = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[table] = path
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables created by `materialize`. They must not be read afterwards."""
    for table in tables:
        files.remove_owned_dir(table.sparkSession, _materialized_paths.pop(table))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    *,
    weight: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` with ``lookup_df``, salting hot keys to avoid skew.

    ``lookup_df`` must have one row per key, with that key's row count in ``df`` in its ``weight``
    column. Rows with a hot key are distributed across tasks by hashing ``spread_by``, and the
    lookup row is replicated per salt. Only the hashes of at most `MAX_HOT_KEYS` keys are broadcast.
    """
    key_hash = xxhash64(*join_keys)
    max_salts = lit(4 * get_shuffle_partitions(df.sparkSession))
    hot_keys = (
        lookup_df.where(col(weight) > ROWS_PER_SALT)
        .select(
            key_hash.alias("_hot"), ceil(col(weight) / ROWS_PER_SALT).alias("_salts")
        )
        .orderBy(desc("_salts"), "_hot")
        .limit(MAX_HOT_KEYS)
        .groupBy("_hot")
        .agg(least(F.max("_salts"), max_salts).alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.withColumn("_hot", key_hash).join(
            broadcast(hot_keys), "_hot", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hot", "_salts")

    salted_df = add_salt(df, pmod(xxhash64(spread_by), n_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows of ``docs`` whose ``doc_id`` is in the materialized table ``ids`` (null-safe)."""
    return _filter_by_id(docs, ids, "left_semi")


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that `semi_join_ids` excludes."""
    return _filter_by_id(docs, ids, "left_anti")


def left_join_to_doc_ids(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join each row's ``doc_id`` (null-safe) to ``results``, which must have unique IDs."""
    renamed_results = results.withColumnRenamed("doc_id", "_found")
    join_condition = col("doc_id").eqNullSafe(col("_found"))
    return (
        docs.select("doc_id")
        .join(renamed_results.hint("merge"), join_condition, "left")
        .drop("_found")
    )


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a semi or anti join on ``doc_id``.

    Small ID sets are broadcast to avoid shuffling the text. Larger ones use a shuffle hash join
    to avoid sorting it.
    """
    renamed_ids = ids.select(col("doc_id").alias("listed"))
    strategy = "broadcast" if ids.count() <= MAX_BROADCAST_IDS else "shuffle_hash"
    return docs.join(
        renamed_ids.hint(strategy),
        docs["doc_id"].eqNullSafe(renamed_ids["listed"]),
        how,
    )
