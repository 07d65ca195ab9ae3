"""Column statistics: counts, moments and exact quantiles.

Quantiles are computed by selection rather than sorting. The first scan builds a coarse histogram
of each column; each later scan subdivides only the buckets that contain a target rank. Millions
of rows take two scans and a trillion take four. Only bucket aggregates are shuffled or collected,
so skew adds no cost, even if a single value makes up a third of the table.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, var_pop, when

from plumbline.functions import sql
from plumbline.functions.columns import lookup_by_column_no, stack_expressions
from plumbline.functions.hashing import scramble_group_key
from plumbline.functions.numbers import round_to_significant_bits

QUARTILES = (0.25, 0.5, 0.75)
# Maximum rank error of approximate quantiles, as a fraction of the value count.
RANK_ERROR = 0.0005

# The first scan uses 128 buckets per power of two; later scans split a bucket into _BUCKET_PARTS.
_BUCKET_BITS = 8
_BUCKET_PARTS = 4096


@dataclass(frozen=True)
class Summary:
    """Statistics of the non-missing values in a column or bucket, using population variance."""

    n: int = 0
    mean: float | None = None
    variance: float | None = None
    lo: float | None = None
    hi: float | None = None

    @property
    def varies(self) -> bool:
        return self.n > 0 and self.lo < self.hi

    @property
    def sample_std(self) -> float | None:
        return math.sqrt(self.variance * self.n / (self.n - 1)) if self.n > 1 else None

    def transformed(self, factor: float, offset: float = 0.0) -> Summary:
        """Return the summary of ``factor * value + offset``."""
        lo, hi = sorted([factor * self.lo + offset, factor * self.hi + offset])
        return Summary(
            self.n, factor * self.mean + offset, factor * factor * self.variance, lo, hi
        )

    @classmethod
    def constant(cls, value: float, n: int) -> Summary:
        return cls(n, value, 0.0, value, value)

    @classmethod
    def merge(cls, parts: Sequence[Summary]) -> Summary:
        """Merge partial summaries into a single summary."""
        if not (parts := [part for part in parts if part.n]):
            return cls()
        n = sum(part.n for part in parts)
        lo = min(part.lo for part in parts)
        hi = max(part.hi for part in parts)
        if lo == hi:
            return cls(n, lo, 0.0, lo, hi)
        mean = sum(part.n * part.mean for part in parts) / n
        sum_of_squares = sum(
            p.n * (p.variance + (p.mean - mean) * (p.mean - mean)) for p in parts
        )
        return cls(n, mean, sum_of_squares / n, lo, hi)


@dataclass(frozen=True)
class FoldSummary(Summary):
    """Statistics of a bucket's values within a single fold."""

    fold: int | None = None


# Maps each column name to its non-empty buckets in ascending order.
Buckets = Mapping[str, list[Summary]]


def summarize(df: DataFrame, columns: Sequence[str]) -> dict[str, Summary]:
    """Compute the count, mean, variance and range of each column in one scan."""
    summaries = _summarize_buckets(df, list(map(sql.finite, columns)), lit(0.0))
    return {name: Summary.merge(parts) for name, parts in zip(columns, summaries)}


def value_buckets(
    df: DataFrame, columns: Sequence[str], n_folds: int = 0
) -> dict[str, list[Summary]]:
    """Compute each column's non-empty buckets in one scan, sorted in ascending order.

    If ``n_folds`` gives the number of distinct values in the ``fold`` column, each bucket is
    returned as one `FoldSummary` per fold. Buckets are then about ``n_folds`` times wider, so the
    aggregation state per task does not grow.
    """
    bits = max(_BUCKET_BITS - math.ceil(math.log2(n_folds or 1)), 2)
    expressions = list(map(sql.finite, columns))
    bucket = round_to_significant_bits("value", bits)
    return dict(zip(columns, _summarize_buckets(df, expressions, bucket, n_folds)))


def merge_other_folds(
    buckets: Sequence[FoldSummary], held_out_fold: int
) -> list[Summary]:
    """Merge a column's per-fold buckets across all folds except ``held_out_fold``."""
    return _merge_overlapping_buckets(
        bucket for bucket in buckets if bucket.fold != held_out_fold
    )


def refine_median_buckets(
    df: DataFrame, buckets: Buckets, folds: Sequence[int]
) -> Buckets:
    """Refine per-fold buckets until the median with any one fold held out is resolved.

    `quantiles` then needs no further scan for the median of a `merge_other_folds` result.
    """
    buckets = dict(buckets)
    while unresolved := [
        (name, bucket)
        for name, col_buckets in buckets.items()
        for bucket in _find_unresolved_median_buckets(col_buckets, folds)
    ]:
        for (name, bucket), sub_buckets in zip(
            unresolved, _split_buckets(df, unresolved, len(folds))
        ):
            other_buckets = [
                b for b in buckets[name] if not bucket.lo <= b.lo <= bucket.hi
            ]
            buckets[name] = sorted(other_buckets + sub_buckets, key=lambda b: b.lo)
    return buckets


def quantiles(
    df: DataFrame,
    buckets: Buckets,
    probabilities: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, list[float | None]]:
    """Compute exact quantiles from `value_buckets`, interpolating at position ``p * (n - 1)``.

    With a non-zero ``rank_error``, the search stops once it is within ``rank_error * n`` of the
    target rank. The number of scans then no longer grows with the table size.
    """
    counts = {
        name: sum(bucket.n for bucket in col_buckets)
        for name, col_buckets in buckets.items()
    }
    positions = {
        name: [p * (n - 1) for p in probabilities] for name, n in counts.items() if n
    }
    ranks = {
        name: {
            rank for pos in col_positions for rank in (math.floor(pos), math.ceil(pos))
        }
        for name, col_positions in positions.items()
    }
    tolerance = {name: int(rank_error * n) for name, n in counts.items()}
    rank_values = _select_ranks(df, buckets, ranks, tolerance)

    def interpolate(name: str, pos: float) -> float:
        lower = rank_values[name, math.floor(pos)]
        upper = rank_values[name, math.ceil(pos)]
        return lower + (upper - lower) * (pos % 1)

    nulls = [None] * len(probabilities)
    return {
        name: (
            [interpolate(name, pos) for pos in positions[name]]
            if counts[name]
            else nulls
        )
        for name in buckets
    }


def _select_ranks(
    df: DataFrame,
    buckets: Buckets,
    ranks: Mapping[str, set[int]],
    tolerance: Mapping[str, int],
) -> dict[tuple[str, int], float]:
    """Find each column's value at each target rank, to within ``tolerance`` ranks."""
    rank_values = {}
    searches = [
        (name, 0, buckets[name], sorted(targets)) for name, targets in ranks.items()
    ]
    while searches:
        unresolved: dict[tuple[str, int, Summary], list[int]] = {}
        for name, first_rank, sub_buckets, targets in searches:
            starts = list(accumulate((b.n for b in sub_buckets), initial=first_rank))
            for rank in targets:
                index = bisect_right(starts, rank) - 1
                bucket, start = sub_buckets[index], starts[index]
                if rank - start <= tolerance[name] or not bucket.varies:
                    rank_values[name, rank] = bucket.lo
                elif start + bucket.n - 1 - rank <= tolerance[name]:
                    rank_values[name, rank] = bucket.hi
                else:
                    unresolved.setdefault((name, start, bucket), []).append(rank)
        refined = _split_buckets(df, [(name, bucket) for name, _, bucket in unresolved])
        searches = [
            (name, start, sub_buckets, targets)
            for ((name, start, _), targets), sub_buckets in zip(
                unresolved.items(), refined
            )
        ]
    return rank_values


def _merge_overlapping_buckets(buckets: Iterable[Summary]) -> list[Summary]:
    """Merge buckets whose ranges overlap. ``buckets`` must be sorted by lower bound."""
    groups, max_hi = [], -math.inf
    for bucket in buckets:
        if bucket.lo > max_hi:
            groups.append([])
        groups[-1].append(bucket)
        max_hi = max(max_hi, bucket.hi)
    return [Summary.merge(group) for group in groups]


def _find_unresolved_median_buckets(
    buckets: Sequence[FoldSummary], folds: Sequence[int]
) -> list[Summary]:
    """Return the buckets, merged across folds, that hold an unresolved leave-one-fold-out median."""
    lower_bounds = []
    for fold in folds:
        train_buckets = merge_other_folds(buckets, fold)
        starts = list(accumulate((bucket.n for bucket in train_buckets), initial=0))
        ranks = (starts[-1] - 1) // 2, starts[-1] // 2
        for bucket, start in zip(train_buckets, starts):
            if bucket.varies and any(
                start < rank < start + bucket.n - 1 for rank in ranks
            ):
                lower_bounds.append(bucket.lo)
    return [
        merged
        for merged in _merge_overlapping_buckets(buckets)
        if any(merged.lo <= x <= merged.hi for x in lower_bounds)
    ]


def _split_buckets(
    df: DataFrame, buckets: Sequence[tuple[str, Summary]], n_folds: int = 0
) -> list[list[Summary]]:
    """Split each bucket into equal-width sub-buckets, or into distinct values if it is small."""
    if not buckets:
        return []

    def build_range_expr(name: str, bucket: Summary) -> str:
        value_sql, lo, hi = f"double({sql.quote_identifier(name)})", *map(
            sql.literal, (bucket.lo, bucket.hi)
        )
        return f"if({value_sql} >= {lo} AND {value_sql} <= {hi}, {value_sql}, NULL)"

    value = col("value")
    n_parts = max(_BUCKET_PARTS // (n_folds or 1), 2)
    lo = lookup_by_column_no(b.lo for _, b in buckets)
    width = lookup_by_column_no(b.hi - b.lo for _, b in buckets)
    is_small = lookup_by_column_no(b.n <= _BUCKET_PARTS for _, b in buckets)
    sub_bucket = when(is_small, value).otherwise(floor((value - lo) / width * n_parts))
    return _summarize_buckets(
        df, [build_range_expr(*bucket) for bucket in buckets], sub_bucket, n_folds
    )


def _summarize_buckets(
    df: DataFrame, expressions: Sequence[str], bucket: Column, n_folds: int = 0
) -> list[list[Summary]]:
    """Summarize each SQL expression grouped by ``bucket``, a monotonic function of ``value``."""
    if not expressions:
        return []
    summary_cls, group_cols = (FoldSummary, ["fold"]) if n_folds else (Summary, [])
    stats_df = (
        df.select(stack_expressions(expressions), *group_cols)
        .where("value IS NOT NULL")
        .groupBy("column_no", scramble_group_key(bucket), *group_cols)
        .agg(
            count("value"),
            avg("value"),
            var_pop("value"),
            F.min("value"),
            F.max("value"),
        )
    )
    columns = stats_df.toArrow().to_pydict().values()
    summaries: list[list[Summary]] = [[] for _ in expressions]
    for column_no, _, *fold, n, mean, variance, lo, hi in zip(*columns):
        summaries[column_no].append(summary_cls(n, mean, variance, lo, hi, *fold))
    return [sorted(col_buckets, key=lambda b: b.lo) for col_buckets in summaries]
