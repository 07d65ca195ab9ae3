"""Forward as-of join: match each row to its key's next event without a per-key cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_diff,
)

from plumbline.functions.columns import column
from plumbline.operators.lookup import join_lookup
from plumbline.session import checkpoint

_MICROSECONDS_PER_PERIOD = 60_000_000


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    key_col: str,
    time_col: str,
    tie_break_col: str,
    output_col: str,
) -> DataFrame:
    """Add the earliest same-key event strictly after each row's time as the struct ``output_col``.

    Ties go to the event with the greatest ``tie_break_col``. A null key or time never matches.
    The search runs first within the row's one-minute bucket and then over the first events of
    later buckets, so even a heavily skewed key is never sorted in a single task.
    """
    df = checkpoint(df)
    key_time_cols = [
        column(key_col).alias("key"),
        _epoch_microseconds(time_col).alias("time"),
    ]
    period = expr(f"time DIV {_MICROSECONDS_PER_PERIOD}").alias("period")
    probes = df.select(key_time_cols).dropna().distinct().select("*", period)
    deduped_events = (
        events.select(
            *key_time_cols,
            column(tie_break_col).alias("rank"),
            struct("*").alias("event"),
        )
        .dropna(subset=["key", "time"])
        .groupBy("key", "time", period)
        .agg(max_by("event", "rank").alias("event"))
    )
    first_events = deduped_events.groupBy("key", "period").agg(
        min_by("event", "time").alias("event")
    )
    same_period = _forward_as_of_join(probes, deduped_events, ["key", "period"], "time")
    later_period = _forward_as_of_join(
        probes.select("key", "period").distinct(), first_events, ["key"], "period"
    )
    matches = same_period.join(
        later_period.withColumnRenamed("event", "later"), ["key", "period"]
    ).select(
        _moment(col("key"), col("time")).alias("_moment"),
        coalesce("event", "later").alias(output_col),
    )
    keyed = df.withColumn(
        "_moment", _moment(column(key_col), _epoch_microseconds(time_col))
    )
    return join_lookup(keyed, matches.dropna(), "_moment", "left").drop("_moment")


def _forward_as_of_join(
    probes: DataFrame, events: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add to each row of ``probes`` the ``event`` of the first strictly later row in ``events``."""
    descending_window = Window.partitionBy(*partition_cols).orderBy(
        desc(order_col), desc("is_asked")
    )
    running_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        probes.unionByName(events, allowMissingColumns=True)
        .withColumn("is_asked", isnull("event"))
        .withColumn("event", last("event", ignorenulls=True).over(running_window))
        .where("is_asked")
        .drop("is_asked")
    )


def _epoch_microseconds(time_col: str) -> Column:
    return timestamp_diff(
        "MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), column(time_col)
    )


def _moment(key: Column, time: Column) -> Column:
    return concat(key.cast("string"), lit("@"), time.cast("string"))
