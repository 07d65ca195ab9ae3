"""Per-fold feature preparation and moments for cross-validation, computed from shared scans.

Summaries and sums of products are aggregated once per fold and then merged, which avoids
rescanning the data for each held-out fold.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, when

from plumbline.functions import sql
from plumbline.functions.columns import column, numeric_columns, with_expressions
from plumbline.operators.categories import list_categories
from plumbline.operators.cleaning import filter_valid_labels
from plumbline.operators.moments import Moments
from plumbline.operators.preparation import (
    Preparation,
    Ratio,
    Scale,
    InputProfile,
    numeric_buckets,
)
from plumbline.operators.summary import (
    Buckets,
    Summary,
    refine_median_buckets,
    merge_other_folds,
)
from plumbline.operators.training_set import TrainingSet
from plumbline.session import run_in_parallel

# In a shared scan, each task holds one aggregation group per fold, preparation and combination of
# categories. If the group count could exceed this limit, fall back to one scan per preparation.
_MAX_SHARED_GROUPS = 1024


@dataclass(frozen=True, eq=False)
class FoldPreparations:
    """Feature preparations fitted for each cross-validation split.

    ``rows`` has a ``fold`` column, ``buckets`` holds per-fold summaries, and ``without`` maps each
    held-out fold to the training set that excludes it.
    """

    rows: DataFrame
    label: str
    ratios: tuple[Ratio, ...]
    buckets: Buckets
    without: Mapping[int, TrainingSet]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str,
        input_cols: Sequence[str],
        ratios: Sequence[Ratio],
        folds: Sequence[int],
    ) -> FoldPreparations:
        """Fit one preparation per fold in ``folds``, using only rows from the other folds."""
        labelled_df = filter_valid_labels(df, label_col)
        numeric_cols = numeric_columns(df, input_cols)
        categorical_cols = [name for name in input_cols if name not in numeric_cols]

        def profile_numeric_columns() -> Buckets:
            initial = numeric_buckets(
                labelled_df, label_col, numeric_cols, ratios, len(folds)
            )
            return initial | refine_median_buckets(
                labelled_df, {c: initial[c] for c in numeric_cols}, folds
            )

        buckets, categories = run_in_parallel(
            df.sparkSession,
            profile_numeric_columns,
            lambda: _out_of_fold_categories(labelled_df, categorical_cols, folds),
        )
        training_sets = {}
        has_overflow = _has_overflow(buckets)
        for fold in folds:
            merged = {
                name: merge_other_folds(summaries, fold)
                for name, summaries in buckets.items()
            }
            profile = None if has_overflow else InputProfile(merged, categories[fold])
            train_df = df.where(col("fold") != fold)
            training_sets[fold] = TrainingSet.prepare(
                train_df, label_col, input_cols, ratios, known=profile
            )
        return cls(df, label_col, tuple(ratios), buckets, training_sets)

    def fold_moments(self) -> dict[int, dict[int, Moments]]:
        """Compute every fold's moments under each preparation, keyed by held-out fold, then fold.

        Complete rows differ between preparations only in scale, so they are aggregated once and
        the sums are rescaled. Aggregating them in their own fold's scale avoids catastrophic
        cancellation and keeps constant features at exactly 0. Rows with missing values are
        aggregated once per preparation.
        """
        if not self._can_share_sums():
            scans = (
                partial(self._scan_under, dataset) for dataset in self.without.values()
            )
            return dict(
                zip(self.without, run_in_parallel(self.rows.sparkSession, *scans))
            )
        in_fold_sets = {fold: self._scaled_on(fold) for fold in self.without}
        sums = self._scan_under_all(in_fold_sets)

        def merge_moments(fold: int, dataset: TrainingSet) -> Moments:
            first, *rest = (
                self._converted(sums[fold, source], source, dataset)
                for source in (in_fold_sets[fold], dataset)
                if (fold, source) in sums
            )
            return sum(rest, first)

        return {
            held_out: {fold: merge_moments(fold, dataset) for fold in self.without}
            for held_out, dataset in self.without.items()
        }

    @cached_property
    def _categories(self) -> dict[str, tuple[str, ...]]:
        """The sorted union of each column's categories across all preparations."""
        vocabs = [dataset.preparation.categories for dataset in self.without.values()]
        return {
            c: tuple(sorted({v for vocab in vocabs for v in vocab[c]}))
            for c in vocabs[0]
        }

    def _can_share_sums(self) -> bool:
        n_combinations = math.prod(
            len(vocab) + 1 for vocab in self._categories.values()
        )
        n_groups = len(self.without) * (len(self.without) + 1) * n_combinations
        return n_groups <= _MAX_SHARED_GROUPS and not _has_overflow(self.buckets)

    def _scaled_on(self, fold: int) -> TrainingSet:
        """Build a training set with scales and label mean from the fold's non-missing values."""

        def summarize_column(name: str) -> Summary:
            return Summary.merge(
                [bucket for bucket in self.buckets[name] if bucket.fold == fold]
            )

        dataset = self.without[fold]
        scales = {
            name: Scale.of(summarize_column(name)) for name in dataset.preparation.fills
        }
        scales |= {
            ratio.name: Scale.of(summarize_column(ratio.parts()[0].name))
            for ratio in self.ratios
        }
        label_stats = summarize_column(self.label)
        preparation = replace(dataset.preparation, scales=scales)
        fold_df = self.rows.where(col("fold") == fold)
        return TrainingSet(
            fold_df,
            self.label,
            preparation,
            label_stats if label_stats.n else dataset.labels,
        )

    def _scan_under(self, dataset: TrainingSet) -> dict[int, Moments]:
        return replace(dataset, rows=self.rows).fold_moments

    def _scan_under_all(
        self, in_fold_sets: Mapping[int, TrainingSet]
    ) -> dict[tuple[int, TrainingSet], np.ndarray]:
        """Compute sums of products, keyed by fold and the training set used to prepare the rows."""
        datasets = [*self.without.values(), *in_fold_sets.values()]
        combined = _combine_fold_preparations(
            [dataset.preparation for dataset in datasets], "_set_no", self._categories
        )
        cast_exprs = {
            name: f"double({sql.quote_identifier(name)})"
            for name in [self.label, *combined.fills]
        }
        # The sum is finite only if none of its terms is missing.
        sum_expr = " + ".join(
            [
                *cast_exprs.values(),
                *(ratio.formula(cast_exprs) for ratio in self.ratios),
            ]
        )
        when_clauses = " ".join(
            f"WHEN {fold} THEN {datasets.index(dataset)}"
            for fold, dataset in in_fold_sets.items()
        )
        out_of_fold_ids = sql.array_literal(range(len(self.without)))
        dataset_ids = f"if(abs({sum_expr}) < double('inf'), array(CASE fold {when_clauses} END), {out_of_fold_ids})"
        origin = sql.LiteralLookup(
            [dataset.labels.mean for dataset in datasets], "_set_no"
        )
        exploded_df = with_expressions(
            self.rows.withColumn("_set_no", explode(expr(dataset_ids))),
            {
                self.label: f"coalesce({cast_exprs[self.label]} - {origin}, 0D)",
                "fold": f"fold * {len(datasets)} + _set_no",
            },
        )
        moments = TrainingSet(
            exploded_df, self.label, combined, Summary(mean=0.0)
        ).fold_moments
        return {
            (key // len(datasets), datasets[key % len(datasets)]): m.matrix
            for key, m in moments.items()
        }

    def _converted(
        self, sums: np.ndarray, source: TrainingSet, target: TrainingSet
    ) -> Moments:
        """Rescale sums from ``source`` to ``target``, dropping categories not in ``target``."""
        old_scales = source.preparation.scales
        new_scales = target.preparation.scales
        target_categories = target.preparation.categories
        category_mask = [
            v in target_categories[c]
            for c, values in self._categories.items()
            for v in values
        ]
        term_mask = [True] * (len(sums) - len(category_mask)) + category_mask
        sums = sums[np.ix_(term_mask, term_mask)]
        if source is not target:
            # Terms follow the `Moments` order: the constant 1, the label, then the features.
            transform = np.eye(len(sums))
            transform[1, 0] = source.labels.mean - target.labels.mean
            for i, name in enumerate(new_scales, start=2):
                transform[i, i] = old_scales[name].spread / new_scales[name].spread
                transform[i, 0] = (
                    old_scales[name].center - new_scales[name].center
                ) / new_scales[name].spread
            sums = transform @ sums @ transform.T
        return Moments(sums, target.labels.mean)


def _has_overflow(buckets: Buckets) -> bool:
    """Check if any column's variance overflows a double. Such sums cannot be merged or rescaled."""
    variances = (
        Summary.merge(summaries).variance for summaries in buckets.values() if summaries
    )
    return not all(map(math.isfinite, variances))


def _combine_fold_preparations(
    preparations: Sequence[Preparation],
    index_col: str,
    categories: dict[str, tuple[str, ...]],
) -> Preparation:
    """Combine ``preparations`` into one that looks up fill values and scales by ``index_col``."""
    first = preparations[0]
    fills = {
        name: sql.LiteralLookup([p.fills[name] for p in preparations], index_col)
        for name in first.fills
    }
    scales = {}
    for name in first.scales:
        centers, spreads = zip(*(p.scales[name] for p in preparations))
        scales[name] = Scale(
            sql.LiteralLookup(centers, index_col), sql.LiteralLookup(spreads, index_col)
        )
    return Preparation(fills, first.ratios, scales, categories)


def _out_of_fold_categories(
    df: DataFrame, columns: Sequence[str], folds: Sequence[int]
) -> dict[int, dict[str, tuple[str, ...]]]:
    """For each fold, return the `list_categories` result for the remaining folds."""
    masked_cols = {
        f"{name} {fold}": when(col("fold") != fold, column(name))
        for name in columns
        for fold in folds
    }
    try:
        categories = list_categories(df.withColumns(masked_cols), list(masked_cols))
    except ValueError:
        # The size limit applies per fold, so each fold may fit even if the combined lists do not.
        return {
            fold: list_categories(df.where(col("fold") != fold), columns)
            for fold in folds
        }
    return {
        fold: {name: categories[f"{name} {fold}"] for name in columns} for fold in folds
    }
