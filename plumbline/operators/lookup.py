"""Skew-aware joins between a large DataFrame and a lookup table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, octet_length

from plumbline.functions.columns import column
from plumbline.session import checkpoint

BROADCAST_THRESHOLD_BYTES = 64 << 20

# A key is hot if it covers this fraction of the rows, so there are at most 1 / fraction hot keys.
_HOT_KEY_FRACTION = 1e-4
_BYTES_PER_FIELD = 16


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Inner or left join ``df`` with ``lookup_df``, which has one row of numeric values per key.

    The lookup table is broadcast if its estimated size is within ``broadcast_bytes``. Otherwise,
    hot keys use a broadcast join to avoid shuffling their rows, and the remaining keys use a
    sort-merge join.
    """
    lookup_df = checkpoint(lookup_df)
    row_bytes = octet_length(column(join_key).cast("string")) + _BYTES_PER_FIELD * len(
        lookup_df.columns
    )
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        return df.join(broadcast(lookup_df), join_key, how)

    freq_items_df = df.select(column(join_key).alias("key")).freqItems(
        ["key"], _HOT_KEY_FRACTION
    )
    hot_keys_df = broadcast(
        checkpoint(freq_items_df.select(explode("key_freqItems").alias("_hot")))
    )
    is_hot = column(join_key).eqNullSafe(col("_hot"))
    hot_df, hot_lookup_df = (
        side.join(hot_keys_df, is_hot, "left_semi") for side in (df, lookup_df)
    )
    non_hot_joined_df = df.join(hot_keys_df, is_hot, "left_anti").join(
        lookup_df.hint("merge"), join_key, how
    )
    return hot_df.join(broadcast(hot_lookup_df), join_key, how).unionByName(
        non_hot_joined_df
    )
