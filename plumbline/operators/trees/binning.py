"""Discretize features into one-byte bins whose edges are every tree's candidate split thresholds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from plumbline.operators.summary import Summary
from plumbline.operators.training_set import TrainingSet
from plumbline.operators.trees.ensemble import TreeEnsemble

MAX_BINS = 64

# Shifts cuts off simple fractions, where values cluster and rounding error would decide the bin.
_CUT_SCALE_FACTOR = 1 - math.pi * 1e-6


@dataclass(frozen=True, eq=False)
class Binning:
    """Per-feature bin boundaries. ``ends[feature, bin]`` is a bin's upper edge."""

    ends: np.ndarray

    @classmethod
    def fit(cls, data: TrainingSet, max_bins: int = MAX_BINS) -> Binning:
        """Fit at most ``max_bins`` approximately equal-frequency bins to each numeric feature."""
        if not 2 <= max_bins <= 256:
            raise ValueError("a feature can have 2 to 256 bins")
        edges = np.full((len(data.preparation.feature_names), max_bins), math.inf)
        edges[len(data.feature_buckets) :, 0] = 0.5
        for feature, buckets in enumerate(data.feature_buckets):
            cuts = _compute_quantile_cuts(buckets, max_bins)
            edges[feature, : len(cuts)] = cuts
        return cls(edges)

    @property
    def n_features(self) -> int:
        return self.ends.shape[0]

    @property
    def n_bins(self) -> int:
        return self.ends.shape[1]

    @property
    def sizes(self) -> list[int]:
        """Number of bins used by each feature."""
        return (np.isfinite(self.ends).sum(axis=1) + 1).tolist()

    def bins(self, matrix: np.ndarray) -> np.ndarray:
        """Return the bin index of each value in ``matrix[feature, row]``."""
        bins = np.empty(matrix.shape, np.uint8)
        for feature_bins, values, edges, size in zip(
            bins, matrix, self.ends, self.sizes
        ):
            # With so few edges, comparing against all of them is faster than a binary search.
            is_below = values <= edges[: size - 1, None]
            feature_bins[:] = (
                size - 1 - is_below.view(np.uint8).sum(axis=0, dtype=np.uint8)
            )
        return bins

    def restore(self, trees: TreeEnsemble) -> TreeEnsemble:
        """Convert the trees' split thresholds from bin indices back to feature values."""
        return replace(trees, threshold=self.ends[trees.feature, trees.threshold])


class BitPackedBins(NamedTuple):
    """``bins[feature, row]`` packed into ``lanes[lane, row]``; features with few bins share a byte.

    ``places`` holds each feature's lane index, bit offset and bit width.
    """

    lanes: np.ndarray
    places: list[tuple[int, int, int]]

    @classmethod
    def of(cls, bins: np.ndarray) -> BitPackedBins:
        lanes = np.zeros(bins.shape, np.uint8)
        used_bits = np.zeros(len(bins), int)
        layout = []
        for feature_bins in bins:
            width = max(1, int(feature_bins.max()).bit_length())
            lane = int(np.argmax(used_bits + width <= 8))
            layout.append((lane, used_bits.item(lane), width))
            lanes[lane] |= feature_bins << used_bits.item(lane)
            used_bits[lane] += width
        return cls(lanes[used_bits > 0], layout)

    def bins(self) -> np.ndarray:
        bins = np.empty((len(self.places), self.lanes.shape[1]), np.uint8)
        for feature_bins, (lane, offset, width) in zip(bins, self.places):
            shifted = (
                np.right_shift(self.lanes[lane], offset, feature_bins)
                if offset
                else self.lanes[lane]
            )
            np.bitwise_and(shifted, (1 << width) - 1, feature_bins)
        return bins


def _compute_quantile_cuts(buckets: Sequence[Summary], max_bins: int) -> list[float]:
    """Return cut points at evenly spaced ranks, interpolated within buckets.

    Low-cardinality features instead get a cut between each pair of adjacent distinct values.
    """
    cumulative_counts = np.cumsum([bucket.n for bucket in buckets])
    ranks = cumulative_counts
    if len(buckets) > max_bins or any(bucket.varies for bucket in buckets):
        ranks = cumulative_counts[-1] * np.arange(1, max_bins) / max_bins
    cuts = set()
    for rank, index in zip(ranks, cumulative_counts.searchsorted(ranks)):
        bucket = buckets[index]
        if bucket.varies:
            fraction = 1 - (cumulative_counts[index] - rank) / bucket.n
            cuts.add(bucket.lo + (bucket.hi - bucket.lo) * fraction * _CUT_SCALE_FACTOR)
        elif index + 1 < len(buckets):
            cuts.add(
                bucket.hi + (buckets[index + 1].lo - bucket.hi) / 2 * _CUT_SCALE_FACTOR
            )
    return sorted(cuts)
