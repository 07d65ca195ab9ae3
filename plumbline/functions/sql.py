"""Spark SQL string builders for projections that apply one expression to many columns.

A projection built from SQL strings is sent to the JVM in one call, whereas `Column` objects need
several calls per operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LiteralLookup:
    """A per-row lookup into ``values``, indexed by column ``by``, usable in place of a literal."""

    values: Sequence[float]
    by: str

    def __str__(self) -> str:
        return f"{array_literal(self.values)}[{quote_identifier(self.by)}]"


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | bool | int | float | LiteralLookup) -> str:
    """Render a SQL literal, hex-encoding strings to bypass escaping and ``${...}`` substitution."""
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def array_literal(values: Iterable[str | bool | int | float]) -> str:
    return f"array({', '.join(map(literal, values))})"


def finite(name: str) -> str:
    """Build SQL that casts the column to double, replacing NaN and infinite values with null."""
    cast_expr = f"double({quote_identifier(name)})"
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"if(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
