"""One-hot encoding. Categories are matched exactly and indexed in code point order.

A model stores its categories in a list of bounded length. `Vocabulary` stores them in a DataFrame
and has no cardinality limit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from plumbline.functions import sql
from plumbline.functions.columns import column, stack_expressions
from plumbline.operators.lookup import BROADCAST_THRESHOLD_BYTES, join_lookup
from plumbline.operators.numbering import running_offsets
from plumbline.session import get_size_limit
from plumbline.sources.tables import create_small_df

MAX_LISTED_CATEGORIES = 100_000

# Up to this many categories, a CASE expression is cheaper than a hash join.
_SHORT_LIST_THRESHOLD = 32


def list_categories(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[str, ...]]:
    """Collect the sorted, distinct non-null values of each column in a single scan."""
    if not columns:
        return {}
    limit = get_size_limit(rows.sparkSession, "maxCategories", MAX_LISTED_CATEGORIES)
    exceeds_limit = (
        f"count(*) > {limit} OR sum(octet_length(value)) > {BROADCAST_THRESHOLD_BYTES}"
    )
    agg_expr = (
        f"if({exceeds_limit}, NULL, array_sort(collect_list(struct(column_no, value))))"
    )
    ((categories,),) = (
        _distinct_values(rows, columns).limit(limit + 1).selectExpr(agg_expr).collect()
    )
    if categories is None:
        raise ValueError(
            f"too many categories to become model features in: {', '.join(columns)}"
        )
    return {
        name: tuple(value for column_no, value in categories if column_no == index)
        for index, name in enumerate(columns)
    }


def with_category_index(
    rows: DataFrame, name: str, known: Sequence[str], output_col: str, first: int = 0
) -> DataFrame:
    """Add the index of column ``name``'s value in a `list_categories` list, offset by ``first``."""
    value_expr = f"string({sql.quote_identifier(name)})"
    if len(known) <= _SHORT_LIST_THRESHOLD:
        cases = " ".join(
            f"WHEN {sql.literal(v)} THEN {i}" for i, v in enumerate(known, first)
        )
        return rows.withColumn(
            output_col, expr(f"CASE {value_expr} {cases} END" if known else "int(NULL)")
        )
    lookup = create_small_df(
        rows.sparkSession, enumerate(known, first), f"{output_col} int, _known string"
    )
    return rows.join(broadcast(lookup), expr(f"{value_expr} = _known"), "left").drop(
        "_known"
    )


@dataclass(frozen=True)
class Vocabulary:
    """Maps the values of several columns to consecutive one-hot slots, starting at 0."""

    columns: tuple[str, ...]
    slots: DataFrame
    size: int

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Index the columns' distinct non-null values without collecting them on a single node."""
        values = _distinct_values(rows, columns)
        slots, size = running_offsets(values, ["column_no", "value"], lit(1), "slot")
        return cls(tuple(columns), slots, size)

    def encode(self, rows: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
        """Add each column's slot under its name in ``output_cols``; null if missing or unseen."""
        for name, output_col in output_cols.items():
            slots = self.slots.where(
                col("column_no") == self.columns.index(name)
            ).select(
                col("value").alias("_known"), col("slot").cast("int").alias(output_col)
            )
            keyed = rows.withColumn("_known", column(name).cast("string"))
            rows = join_lookup(keyed, slots, "_known", "left").drop("_known")
        return rows


def _distinct_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    stacked = stack_expressions(
        f"string({sql.quote_identifier(name)})" for name in columns
    )
    return rows.select(stacked).where("value IS NOT NULL").distinct()
