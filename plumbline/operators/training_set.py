"""Training data, with the preprocessing and statistics shared by all model families."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from plumbline.functions.hashing import fold_number
from plumbline.operators.cleaning import filter_valid_labels
from plumbline.operators.moments import (
    Moments,
    collect_fold_moments,
    collect_moments,
    product_sums,
)
from plumbline.operators.preparation import (
    Preparation,
    Ratio,
    InputProfile,
    fit_preparation,
)
from plumbline.operators.summary import Summary

DEFAULT_SEED = 42
FOLDS = 5
# Sentinel for the held-out fold when fitting on all training rows.
NO_FOLD = -1


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Labelled ``rows``, the ``preparation`` fitted on them and a summary of their ``labels``.

    If a unique ``key`` is given, the rows also have a ``fold`` column. Folds, bootstrap samples and
    permutations are all derived from the key and the ``seed``; a plain linear fit needs neither.
    Tree models derive their split thresholds from ``feature_buckets``.
    """

    rows: DataFrame
    label: str
    preparation: Preparation
    labels: Summary
    key: str | None = None
    seed: int = DEFAULT_SEED
    feature_buckets: Sequence[Sequence[Summary]] | None = None

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        label: str,
        inputs: Sequence[str],
        ratios: Sequence[Ratio] = (),
        key: str | None = None,
        seed: int = DEFAULT_SEED,
        n_folds: int = FOLDS,
        known: InputProfile | None = None,
    ) -> TrainingSet:
        """Fit the preparation on the labelled rows of ``df``, reusing any ``known`` statistics."""
        if label in inputs:
            raise ValueError(f"the label {label} cannot also be an input")
        df = filter_valid_labels(df, label)
        preparation, label_summary, buckets = fit_preparation(
            df, label, inputs, ratios, known
        )
        if not label_summary.n:
            raise ValueError("there are no labelled rows to train on")
        if key:
            df = df.withColumn("fold", fold_number(key, seed, n_folds))
        return cls(df, label, preparation, label_summary, key, seed, buckets)

    def product_sums(self, df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Compute `product_sums` for ``df`` using this training set's preparation."""
        return product_sums(
            df, self.preparation, self.label, self.labels.mean, group_cols
        )

    @cached_property
    def moments(self) -> Moments:
        """Sufficient statistics for fitting a linear model."""
        sums_df = self.product_sums(self.rows)
        return collect_moments(sums_df, self.preparation, self.labels.mean)

    @cached_property
    def fold_moments(self) -> dict[int, Moments]:
        """`moments` of each non-empty fold, computed in one scan."""
        sums_df = self.product_sums(self.rows, ["fold"])
        return collect_fold_moments(sums_df, self.preparation, self.labels.mean)

    @cached_property
    def fold_sizes(self) -> dict[int, int]:
        """Row count of each non-empty fold, taken from `fold_moments` if already cached."""
        if "fold_moments" in vars(self):
            return {fold: moments.n for fold, moments in self.fold_moments.items()}
        return dict(sorted(self.rows.groupBy("fold").count().collect()))
