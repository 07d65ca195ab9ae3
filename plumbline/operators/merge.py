"""Deduplication and upserts that keep the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, struct, when

from plumbline.functions.columns import column


def latest_per_key(
    df: DataFrame, key_col: str, version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row by ``version_cols``. Nulls count as oldest.

    Each task keeps only its latest row per key before the shuffle, so hot keys stay cheap.
    """
    version_window = Window.partitionBy(column(key_col)).orderBy(
        *(column(c).desc() for c in version_cols)
    )
    return (
        df.withColumn("_age", row_number().over(version_window))
        .where("_age = 1")
        .drop("_age")
    )


def with_merge_columns(
    df: DataFrame, updates_df: DataFrame, version_cols: Sequence[str]
) -> DataFrame:
    """Add the metadata columns that `upsert` maintains: null version columns and ``origin``."""
    null_versions = {
        name: lit(None).cast(updates_df.schema[name].dataType) for name in version_cols
    }
    return df.withColumns({**null_versions, "origin": lit("unchanged")})


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    key_col: str,
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert the latest update per key, replacing a whole row only if the update is newer.

    Target rows store their version, so replaying the same or older updates is a no-op.
    ``origin`` distinguishes rows of the initial table (``unchanged`` or ``updated``) from rows
    added later (``inserted``).
    """
    value_cols = [
        column(name) for name in target_df.columns if name not in (key_col, "origin")
    ]
    old, new = col("_old"), col("_new")
    joined_df = target_df.select(
        column(key_col), struct(*value_cols).alias("_old"), "origin"
    ).join(
        latest_per_key(updates_df, key_col, version_cols).select(
            column(key_col), struct(*value_cols).alias("_new")
        ),
        key_col,
        "full",
    )
    old_version, new_version = (
        struct(*(side[name] for name in version_cols)) for side in (old, new)
    )
    should_upsert = old.isNull() | (new.isNotNull() & (new_version > old_version))
    origin = (
        when(old.isNull(), "inserted")
        .when(should_upsert & (col("origin") == "unchanged"), "updated")
        .otherwise(col("origin"))
    )
    latest_row = when(should_upsert, new).otherwise(old).alias("_row")
    merged_df = joined_df.select(column(key_col), latest_row, origin.alias("origin"))
    return merged_df.select(column(key_col), "_row.*", "origin")
