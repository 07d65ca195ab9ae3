"""Numeric column expressions that always represent missing values as null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor

from plumbline.functions import sql

_MAX_SPLITTABLE_VALUE = 1e290


def finite(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return expr(sql.finite(name))


def varies(col: Column) -> Column:
    """Check whether a group has multiple distinct values. Unlike variance, this is exact."""
    return F.min(col) < F.max(col)


def right_closed_bin(name: str, edges: Sequence[float]) -> Column:
    """Return the bin number: 1 for ``(edges[0], edges[1]]``, 2 for the next interval, and so on.

    The last bin has no upper bound. Missing values and values at or below the first edge give null.
    """
    quoted_col = sql.quote_identifier(name)
    indexed_edges = reversed(list(enumerate(edges, start=1)))
    cases = " ".join(
        f"WHEN {quoted_col} > {sql.literal(edge)} THEN {i}" for i, edge in indexed_edges
    )
    return expr(f"CASE WHEN {quoted_col} >= double('inf') THEN NULL {cases} END")


def grid_cell(name: str, width: float) -> Column:
    """Return the value's cell index on a fixed-width grid with its origin at 0."""
    return floor(finite(name) / width)


def round_to_significant_bits(name: str, bits: int) -> Column:
    """Round to the nearest value with ``bits`` significant bits using Veltkamp splitting.

    The rounding is monotonic and independent of the value range, so it can bucket any column.
    """
    limit = sql.literal(_MAX_SPLITTABLE_VALUE)
    clamped = f"greatest(least({sql.quote_identifier(name)}, {limit}), -{limit})"
    scaled = f"{clamped} * {sql.literal(2.0 ** (53 - bits) + 1)}"
    return expr(f"{scaled} - ({scaled} - {clamped})")
