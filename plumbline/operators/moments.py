"""Sums of products of the label and features: the sufficient statistics for linear models.

They are computed in a single aggregation and are additive across folds, counties and
micro-batches, so any number of models can be fitted and evaluated without rescanning the data.
Rows are grouped by their category indexes first, so the cost per row does not grow with the number
of one-hot features.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from plumbline.functions.columns import column
from plumbline.operators.preparation import Preparation
from plumbline.session import get_size_limit

# Matches the feature limit of Spark ML's normal-equation solver.
MAX_FEATURES = 4096

# Matrix row and column order: the constant 1, the label, then the features.
_FIRST_FEATURE_INDEX = 2


@dataclass(frozen=True, eq=False)
class Moments:
    """The Gram matrix ``Z'Z`` for ``Z = [1, label - origin, features]``.

    An ``origin`` close to the label values reduces loss of precision.
    """

    matrix: np.ndarray
    origin: float

    @classmethod
    def from_entries(cls, entries: pa.Table, n_features: int, origin: float) -> Moments:
        """Build the moments from one group's `matrix_entries`."""
        matrix = np.zeros((n_features + _FIRST_FEATURE_INDEX,) * 2)
        i, j, total = (entries[name].to_numpy() for name in ("i", "j", "total"))
        matrix[i, j] = matrix[j, i] = total
        return cls(matrix, origin)

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.matrix + other.matrix, self.origin)

    @property
    def n(self) -> int:
        return int(self.matrix[0, 0])

    @property
    def label_mean(self) -> float:
        return self.origin + self.matrix[0, 1] / self.n

    @property
    def feature_means(self) -> np.ndarray:
        return self.matrix[0, _FIRST_FEATURE_INDEX:] / self.n

    def covariances(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature-feature and feature-label population covariances."""
        means = self.matrix[0, 1:] / self.n
        covariance = self.matrix[1:, 1:] / self.n - np.outer(means, means)
        return covariance[1:, 1:], covariance[0, 1:]

    def rmse(self, intercept: float, weights: np.ndarray) -> float:
        """Compute the RMSE of a linear model on the aggregated rows."""
        residual_coefs = np.concatenate([[intercept - self.origin, -1.0], weights])
        return math.sqrt(
            max(residual_coefs @ self.matrix @ residual_coefs, 0.0) / self.n
        )

    def without_feature(self, index: int) -> Moments:
        """Return the moments with the feature at ``index`` removed."""
        keep_indexes = np.delete(
            np.arange(len(self.matrix)), index + _FIRST_FEATURE_INDEX
        )
        return Moments(self.matrix[np.ix_(keep_indexes, keep_indexes)], self.origin)


def product_sums(
    df: DataFrame,
    preparation: Preparation,
    label_col: str,
    origin: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum the pairwise products of numeric terms into ``sums``, per group and category combination.

    This is a plain aggregation, so it can also run as a stateful streaming query.
    """
    max_features = get_size_limit(df.sparkSession, "maxLinearFeatures", MAX_FEATURES)
    if len(preparation.feature_names) > max_features:
        raise ValueError(f"a linear model can have at most {max_features} features")
    terms = ["1D", "_label", *preparation.value_fields]
    sums_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    return (
        preparation.apply(df)
        .withColumn("_label", column(label_col).cast("double") - origin)
        .groupBy(*map(column, group_cols), *preparation.slot_fields)
        .agg(expr(f"array({sums_sql})").alias("sums"))
    )


def matrix_entries(
    sums_df: DataFrame, preparation: Preparation, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `product_sums` into each group's upper triangle, as ``(i, j, total)`` rows."""
    n_dense = _FIRST_FEATURE_INDEX + len(preparation.value_fields)
    slot_exprs = [
        f"{slot} + {_FIRST_FEATURE_INDEX}" for slot in preparation.slot_fields
    ]
    index_exprs = [*map(str, range(n_dense)), *slot_exprs]
    pair_to_index = {
        pair: i
        for i, pair in enumerate(combinations_with_replacement(range(n_dense), 2))
    }

    def get_sum_index(*pair: int) -> int:
        # Within a category combination, an active one-hot feature equals the constant term.
        return pair_to_index[
            tuple(sorted(term if term < n_dense else 0 for term in pair))
        ]

    pairs = combinations_with_replacement(range(len(index_exprs)), 2)
    entries_sql = ", ".join(
        f"struct({a} AS _a, {b} AS _b, {get_sum_index(a, b)} AS _sum)" for a, b in pairs
    )
    index_array = expr(f"array({', '.join(index_exprs)})")
    return (
        sums_df.select("*", index_array.alias("_index"))
        .selectExpr("*", f"inline(array({entries_sql}))")
        .groupBy(
            *map(column, group_cols), expr("_index[_a] AS i"), expr("_index[_b] AS j")
        )
        .agg(expr("sum(sums[_sum]) AS total"))
        .where("i IS NOT NULL AND j IS NOT NULL")
    )


def collect_moments(
    sums_df: DataFrame, preparation: Preparation, origin: float
) -> Moments:
    """Aggregate `product_sums` and collect the overall moments to the driver."""
    entries = matrix_entries(sums_df, preparation).toArrow()
    return Moments.from_entries(entries, len(preparation.feature_names), origin)


def collect_fold_moments(
    sums_df: DataFrame, preparation: Preparation, origin: float
) -> dict[int, Moments]:
    """Collect the moments of each non-empty ``fold`` to the driver."""
    entries = matrix_entries(sums_df, preparation, ["fold"]).toArrow()
    folds = entries["fold"]
    n_features = len(preparation.feature_names)
    return {
        fold: Moments.from_entries(
            entries.filter(pc.equal(folds, fold)), n_features, origin
        )
        for fold in sorted(folds.unique().to_pylist())
    }
