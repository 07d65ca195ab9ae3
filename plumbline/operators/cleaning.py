"""Data cleaning that prepares raw rows for the other operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from plumbline.functions import sql
from plumbline.functions.columns import column, require_columns, with_expressions


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return with_expressions(df, {name: sql.finite(name) for name in float_cols})


def filter_valid_labels(
    df: DataFrame, label_col: str, cap: float | None = None
) -> DataFrame:
    """Keep rows whose label is finite and, if ``cap`` is given, at most ``cap``.

    Top-coded labels are not real measurements and would flatten the upper range of any fit. The
    filter uses two simple comparisons so it can be pushed down to Parquet statistics.
    """
    require_columns(df, [label_col])
    label = column(label_col)
    return df.where(
        (label > -math.inf) & (label < math.inf if cap is None else label <= cap)
    )
