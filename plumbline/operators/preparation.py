"""Feature preparation: imputation, ratio features, standardisation and one-hot encoding.

Fitting runs a few aggregations over the training data. The fitted state is a small set of
constants, so applying it is a projection that Spark compiles into the scan, in both batch and
streaming queries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from plumbline.functions import sql
from plumbline.functions.columns import (
    numeric_columns,
    require_columns,
    with_expressions,
)
from plumbline.operators.categories import list_categories, with_category_index
from plumbline.operators.summary import (
    Buckets,
    Summary,
    quantiles,
    summarize,
    value_buckets,
)
from plumbline.session import run_in_parallel

# Equal ratios can differ by rounding error because imputation reorders the arithmetic.
_RATIO_TOLERANCE = 1e-15


class Ratio(NamedTuple):
    """A feature defined as the ratio of two numeric input columns."""

    name: str
    numerator: str
    denominator: str

    def formula(self, input_exprs: Mapping[str, str]) -> str:
        """Build the ratio's SQL from its input expressions. A zero denominator gives null."""
        return f"try_divide({input_exprs[self.numerator]}, {input_exprs[self.denominator]})"

    def parts(self) -> list[_RatioPart]:
        """Split the ratio into four parts, one per combination of missing inputs."""
        return [
            _RatioPart(self, *missing_flags)
            for missing_flags in product([False, True], repeat=2)
        ]


class _RatioPart(NamedTuple):
    """A ratio over rows with one pattern of missing inputs, using 1 as their placeholder."""

    ratio: Ratio
    no_numerator: bool
    no_denominator: bool

    @property
    def name(self) -> str:
        return f"_{self.ratio.name}_{self.no_numerator:d}{self.no_denominator:d}"

    @property
    def formula(self) -> str:
        def build_operand(name: str, is_missing: bool) -> str:
            return (
                f"if({sql.finite(name)} IS NULL, 1D, NULL)"
                if is_missing
                else sql.finite(name)
            )

        numerator = build_operand(self.ratio.numerator, self.no_numerator)
        return f"try_divide({numerator}, {build_operand(self.ratio.denominator, self.no_denominator)})"

    def filled(
        self, buckets: Sequence[Summary], fills: Mapping[str, float]
    ) -> list[Summary]:
        """Rescale this part's buckets to replace the placeholder 1s with the fill values."""
        numerator = fills[self.ratio.numerator] if self.no_numerator else 1.0
        denominator = fills[self.ratio.denominator] if self.no_denominator else 1.0
        return (
            [bucket.transformed(numerator / denominator) for bucket in buckets]
            if denominator
            else []
        )


class Scale(NamedTuple):
    """Standardisation parameters for a column."""

    center: float = 0.0
    spread: float = 1.0

    @classmethod
    def of(cls, stats: Summary, rel_tol: float = 0.0) -> Scale:
        """Build a scale from the mean and population standard deviation.

        The spread falls back to 1 if the values are constant within ``rel_tol``.
        """
        if not stats.n:
            return cls()
        stddev = math.sqrt(stats.variance)
        return cls(stats.mean, stddev if stddev > rel_tol * abs(stats.mean) else 1.0)

    def formula(self, expr: str) -> str:
        return f"({expr} - {sql.literal(self.center)}) / {sql.literal(self.spread)}"


def fit_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0
) -> dict[str, float]:
    """Compute each column's median, defaulting to 0 if it has no values."""
    return _compute_medians(df, value_buckets(df, columns), rank_error)


def fill_missing(df: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    """Impute missing numeric values with each column's fill value."""
    return with_expressions(
        df, {name: _fill_missing_sql(name, value) for name, value in fills.items()}
    )


def add_ratios(df: DataFrame, ratios: Sequence[Ratio]) -> DataFrame:
    """Add one column per ratio. A missing input or a zero denominator gives null."""
    input_exprs = {name: sql.finite(name) for name in df.columns}
    return with_expressions(
        df, {ratio.name: ratio.formula(input_exprs) for ratio in ratios}
    )


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit a `Scale` to each column's non-missing values in a single scan."""
    return {name: Scale.of(stats) for name, stats in summarize(df, columns).items()}


def apply_scales(df: DataFrame, scales: Mapping[str, Scale]) -> DataFrame:
    """Replace the columns with their standardised values. Missing values stay null."""
    return with_expressions(
        df, {c: scale.formula(sql.finite(c)) for c, scale in scales.items()}
    )


class PreparationFit(NamedTuple):
    """A fitted preparation with its label statistics and numeric feature distributions.

    ``feature_buckets`` are in scaled units and exclude imputed values.
    """

    preparation: Preparation
    labels: Summary
    feature_buckets: list[list[Summary]]


class InputProfile(NamedTuple):
    """Precomputed `numeric_buckets` and `list_categories` results for a DataFrame."""

    buckets: Buckets
    categories: dict[str, tuple[str, ...]]


def numeric_buckets(
    df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    ratios: Sequence[Ratio],
    n_folds: int = 0,
) -> dict[str, list[Summary]]:
    """Compute `value_buckets` for the numeric inputs, the ratio parts and the label."""
    ratio_exprs = {
        part.name: part.formula for ratio in ratios for part in ratio.parts()
    }
    return value_buckets(
        with_expressions(df, ratio_exprs),
        [*numeric_cols, *ratio_exprs, label_col],
        n_folds,
    )


def fit_preparation(
    df: DataFrame,
    label_col: str,
    input_cols: Sequence[str],
    ratios: Sequence[Ratio] = (),
    profile: InputProfile | None = None,
) -> PreparationFit:
    """Fit a preparation on labelled rows. Non-numeric inputs are treated as categorical.

    Scales describe the data after imputation but need no extra scan once the medians are known:
    each fill value is a constant, so its effect can be derived from the pre-imputation summaries.
    If a ``profile`` is given, its buckets and categories are reused instead of being recomputed.
    """
    require_columns(df, [label_col, *input_cols])
    numeric_cols = numeric_columns(df, input_cols)
    parts_by_ratio = {ratio: ratio.parts() for ratio in ratios}
    categorical_cols = [name for name in input_cols if name not in numeric_cols]

    def profile_numeric_columns() -> tuple[Buckets, dict[str, float]]:
        buckets = (
            profile.buckets
            if profile
            else numeric_buckets(df, label_col, numeric_cols, ratios)
        )
        return buckets, _compute_medians(
            df, {name: buckets[name] for name in numeric_cols}
        )

    (buckets, fills), categories = run_in_parallel(
        df.sparkSession,
        profile_numeric_columns,
        lambda: (
            profile.categories if profile else list_categories(df, categorical_cols)
        ),
    )
    label_stats = Summary.merge(buckets[label_col])
    scales = {}
    feature_buckets = {}
    for name, fill_value in fills.items():
        n_missing = label_stats.n - sum(bucket.n for bucket in buckets[name])
        scales[name] = Scale.of(
            Summary.merge([*buckets[name], Summary.constant(fill_value, n_missing)])
        )
        feature_buckets[name] = buckets[name]
    for ratio, parts in parts_by_ratio.items():
        imputed_buckets = [part.filled(buckets[part.name], fills) for part in parts]
        scales[ratio.name] = Scale.of(
            Summary.merge(sum(imputed_buckets, [])), _RATIO_TOLERANCE
        )
        feature_buckets[ratio.name] = max(imputed_buckets, key=len)
    scaled_buckets = [
        [
            bucket.transformed(1 / spread, -center / spread)
            for bucket in feature_buckets[name]
        ]
        for name, (center, spread) in scales.items()
    ]
    return PreparationFit(
        Preparation(fills, tuple(ratios), scales, categories),
        label_stats,
        scaled_buckets,
    )


@dataclass(frozen=True)
class Preparation:
    """Parameters fitted on the training data for transforming input columns into features.

    The features are, in order: the numeric inputs and ratios listed in ``scales``, then a one-hot
    indicator per category of each categorical input.
    """

    fills: dict[str, float]
    ratios: tuple[Ratio, ...]
    scales: dict[str, Scale]
    categories: dict[str, tuple[str, ...]]

    @property
    def inputs(self) -> list[str]:
        return [*self.fills, *self.categories]

    @property
    def feature_names(self) -> list[str]:
        indicators = (
            f"{name}_{value}"
            for name, vocab in self.categories.items()
            for value in vocab
        )
        return [*self.scales, *indicators]

    @property
    def value_fields(self) -> list[str]:
        """The columns added by `apply` for the scaled numeric features."""
        return [f"_value_{index}" for index in range(len(self.scales))]

    @property
    def slot_fields(self) -> list[str]:
        """The columns added by `apply` for each categorical input's active feature index."""
        return [f"_slot_{index}" for index in range(len(self.categories))]

    @property
    def fields(self) -> list[str]:
        return self.value_fields + self.slot_fields

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the feature columns in `fields`, leaving the other columns unchanged.

        The one-hot encoding is sparse: each row stores one feature index per categorical input,
        regardless of cardinality. The index is null for a missing or unseen category.
        """
        require_columns(df, self.inputs)
        output_cols = dict(zip(self.scales, self.value_fields))
        imputed_exprs = {
            name: _fill_missing_sql(name, value) for name, value in self.fills.items()
        }
        feature_exprs = {
            output_cols[name]: self.scales[name].formula(expr)
            for name, expr in imputed_exprs.items()
        }
        for ratio in self.ratios:
            scaled_expr = self.scales[ratio.name].formula(ratio.formula(imputed_exprs))
            feature_exprs[output_cols[ratio.name]] = f"coalesce({scaled_expr}, 0D)"
        df = with_expressions(df, feature_exprs)
        offset = len(self.scales)
        for slot, (name, vocab) in zip(self.slot_fields, self.categories.items()):
            df = with_category_index(df, name, vocab, slot, offset)
            offset += len(vocab)
        return df

    def readable_features(self) -> list[str]:
        """Build SQL expressions that format the output of `apply` for display.

        Numeric features are aliased to their names, and ``indicators`` is a string of 0/1 digits.
        """
        indicator_exprs, offset = ["''"], len(self.scales)
        for slot, vocab in zip(self.slot_fields, self.categories.values()):
            prefix_expr = f"coalesce(repeat('0', {slot} - {offset}) || '1', '')"
            indicator_exprs.append(f"rpad({prefix_expr}, {len(vocab)}, '0')")
            offset += len(vocab)
        numeric_exprs = [
            f"{f} AS {sql.quote_identifier(name)}"
            for f, name in zip(self.value_fields, self.scales)
        ]
        return [*numeric_exprs, f"{' || '.join(indicator_exprs)} AS indicators"]

    def feature_records(self) -> list[tuple]:
        """Return each feature's index, name and kind, plus its fill value, centre and spread if any."""
        kinds = dict.fromkeys(self.scales, "ratio") | dict.fromkeys(self.fills, "input")
        numeric_records = [
            (name, kinds[name], self.fills.get(name), *s)
            for name, s in self.scales.items()
        ]
        indicator_records = [
            (n, "indicator", None, None, None)
            for n in self.feature_names[len(numeric_records) :]
        ]
        return [
            (index, *record)
            for index, record in enumerate(numeric_records + indicator_records)
        ]

    def to_record(self) -> dict[str, Any]:
        """Return a JSON-serialisable dict that includes the feature names in model order."""
        return {**vars(self), "features": self.feature_names}

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Preparation:
        """Deserialise a preparation from the output of `to_record`."""
        return cls(
            fills=dict(record["fills"]),
            ratios=tuple(Ratio(*ratio) for ratio in record["ratios"]),
            scales={
                name: Scale(*scale) for name, scale in dict(record["scales"]).items()
            },
            categories={
                name: tuple(vocab) for name, vocab in dict(record["categories"]).items()
            },
        )


def _compute_medians(
    df: DataFrame, buckets: Mapping[str, list[Summary]], rank_error: float = 0.0
) -> dict[str, float]:
    medians = quantiles(df, buckets, [0.5], rank_error)
    return {
        name: 0.0 if median is None else median for name, (median,) in medians.items()
    }


def _fill_missing_sql(name: str, fill_value: float) -> str:
    return f"coalesce({sql.finite(name)}, {sql.literal(fill_value)})"
