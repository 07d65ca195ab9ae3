"""Deterministic pseudo-random values derived from a seed and the row key.

Results are stable across task retries, repartitioning and changes in row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring, xxhash64

from plumbline.functions.columns import column


def key_digest(key_col: str, seed: int | str) -> Column:
    """Return the lowercase hex MD5 of ``<seed>:<key>``, which is reproducible outside Spark."""
    return md5(concat(lit(f"{seed}:"), column(key_col).cast("string")))


def key_hash(key_col: str, seed: int) -> Column:
    """Return a seeded 64-bit hash of the key. Several times cheaper than `key_digest`."""
    return xxhash64(lit(seed).cast("bigint"), column(key_col))


def fold_number(key_col: str, seed: int, num_folds: int) -> Column:
    """Assign a cross-validation fold: the digest's first eight hex digits modulo ``num_folds``."""
    digest_prefix = conv(substring(key_digest(key_col, seed), 1, 8), 16, 10).cast(
        "bigint"
    )
    return (digest_prefix % num_folds).cast("int")


def scramble_group_key(key_col: Column | str) -> Column:
    """Hash a numeric key to a one-to-one surrogate grouping key.

    Evenly spaced keys collide in Spark's fast aggregation hash map and fall back to the slow one.
    """
    return xxhash64(key_col).alias("_scattered")
