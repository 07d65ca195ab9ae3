"""Helpers for referencing, selecting, validating and unpivoting columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from plumbline.functions import sql


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(sql.quote_identifier(name))


def numeric_columns(df: DataFrame, subset: Sequence[str] | None = None) -> list[str]:
    """Return the numeric column names in schema order, or those in ``subset`` in its order."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return (
        numeric_cols
        if subset is None
        else [name for name in subset if name in numeric_cols]
    )


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise a `ValueError` listing any required columns that are missing."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise ValueError(f"input lacks the column(s): {', '.join(missing_cols)}")


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like `DataFrame.withColumns`, using SQL expression strings."""
    projection = {name: sql.quote_identifier(name) for name in df.columns}
    projection |= {
        name: f"{expr} AS {sql.quote_identifier(name)}"
        for name, expr in expressions.items()
    }
    return df.selectExpr(*projection.values())


def stack_expressions(expressions: Iterable[str], name: str = "value") -> Column:
    """Unpivot SQL expressions into ``(column_no, value)`` rows, with a zero-based ``column_no``.

    A single small aggregation by ``column_no`` can then cover any number of columns in one scan.
    """
    return F.expr(f"posexplode(array({', '.join(expressions)})) AS (column_no, {name})")


def lookup_by_column_no(constants: Iterable) -> Column:
    """Look up the constant at an unpivoted row's ``column_no``."""
    return F.expr(f"{sql.array_literal(constants)}[column_no]")
