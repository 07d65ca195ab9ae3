"""Find the best split for each node across all thresholds of its candidate features.

A histogram stores the sum of sample weights and the weighted label sum for each node, candidate
feature and bin. Histograms from different partitions are merged by addition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from plumbline.operators.trees.ensemble import gather

# Gains within this factor of the best tie and the first is chosen, so summation order has no effect.
_GAIN_TIE_FACTOR = 1 - 1e-9
# Left/right differences below this fraction of the node's label sum are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13
# Minimum number of rows per cell for features to share a joint histogram.
_ROWS_PER_JOINT_CELL = 3
# For nodes with at most this many rows, sorting is cheaper than building histograms.
_SORT_THRESHOLD_ROWS = 32


class Splits(NamedTuple):
    """Best split per node: squared error reduction, feature, last left bin and left child sums."""

    gain: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left_weight: np.ndarray
    left_total: np.ndarray


def add_to_histograms(
    histograms: np.ndarray,
    nodes: np.ndarray,
    bins: np.ndarray,
    weights: np.ndarray,
    weighted_labels: np.ndarray,
) -> None:
    """Accumulate rows into ``histograms[weight or label sum, node, candidate, bin]`` in place.

    ``bins`` is indexed as ``[candidate, row]``.
    """
    increments = np.zeros(histograms.shape[1:], np.complex128)
    pairs = _pack_as_complex(weights, weighted_labels)
    node_offsets = nodes * increments[0].size
    for candidate, candidate_bins in enumerate(bins):
        np.add.at(
            increments.ravel()[candidate * histograms.shape[3] :],
            node_offsets + candidate_bins,
            pairs,
        )
    histograms[0] += increments.real
    histograms[1] += increments.imag


def add_to_joint_histograms(
    histograms: np.ndarray,
    n_bins: Sequence[int],
    nodes: np.ndarray,
    bins: np.ndarray,
    weights: np.ndarray,
    weighted_labels: np.ndarray,
) -> None:
    """Accumulate rows into ``histograms[node, feature, bin, weight or label sum]`` in place.

    ``bins`` is indexed as ``[feature, row]`` and ``n_bins`` gives the number of bins per feature.
    With enough rows, several features are accumulated in one pass into a joint histogram, whose
    marginals are the per-feature histograms.
    """
    packed_histograms = histograms.view(np.complex128)[..., 0]
    pairs = _pack_as_complex(weights, weighted_labels)
    for group in _group_features(
        n_bins, len(nodes) // (_ROWS_PER_JOINT_CELL * len(histograms))
    ):
        joint = np.zeros(
            (len(histograms), *(n_bins[feature] for feature in group)), np.complex128
        )
        cells = nodes.astype(np.min_scalar_type(joint.size))
        for feature in group:
            cells *= n_bins[feature]
            cells += bins[feature]
        np.add.at(joint.ravel(), cells.astype(np.intp), pairs)
        for feature in group[:-1]:
            joint = joint.reshape(len(histograms), n_bins[feature], -1)
            packed_histograms[:, feature, : n_bins[feature]] += joint.sum(axis=2)
            joint = joint.sum(axis=1)
        packed_histograms[:, group[-1], : n_bins[group[-1]]] += joint


def _pack_as_complex(weights: np.ndarray, weighted_labels: np.ndarray) -> np.ndarray:
    """Pack weights (real) and weighted labels (imaginary) to gather or add both in one operation."""
    pairs = np.empty(len(weighted_labels), np.complex128)
    pairs.real, pairs.imag = weights, weighted_labels
    return pairs


def _group_features(n_bins: Sequence[int], max_cells: int) -> Iterator[range]:
    """Yield ranges of consecutive features whose joint histogram has at most ``max_cells`` cells.

    A feature that exceeds the limit by itself gets its own group.
    """
    group_start, n_cells = 0, 1
    for feature, size in enumerate(n_bins):
        if feature > group_start and n_cells * size > max_cells:
            yield range(group_start, feature)
            group_start, n_cells = feature, 1
        n_cells *= max(size, 2)
    yield range(group_start, len(n_bins))


def find_splits_from_histograms(histograms: np.ndarray, features: np.ndarray) -> Splits:
    """Return each node's best split among the candidates in ``features[candidate, node]``."""
    left_weight, left_label_sum = histograms.cumsum(axis=3).reshape(
        2, histograms.shape[1], -1
    )
    weight = left_weight[:, -1:]
    label_sum = left_label_sum[:, -1:]
    gains = _compute_split_gain(
        left_label_sum - left_weight * (label_sum / weight), left_weight, weight
    )
    best_cell = (gains >= gains.max(axis=1, keepdims=True) * _GAIN_TIE_FACTOR).argmax(
        axis=1
    )
    nodes, (candidate, threshold) = np.arange(len(best_cell)), np.divmod(
        best_cell, histograms.shape[3]
    )
    gain = _zero_negligible_gains(gains[nodes, best_cell], label_sum[:, 0])
    left_sums = left_weight[nodes, best_cell], left_label_sum[nodes, best_cell]
    return Splits(
        gain, features[candidate, nodes], threshold.astype(np.uint8), *left_sums
    )


def find_splits_from_rows(
    counts: np.ndarray,
    bins: np.ndarray,
    weights: np.ndarray,
    weighted_labels: np.ndarray,
    features: np.ndarray,
) -> Splits:
    """Find the same splits as `find_splits_from_histograms` from each node's ``counts`` rows."""
    return find_splits_from_lanes(
        counts, pack_lanes(bins), weights, weighted_labels, features
    )


def pack_lanes(bins: np.ndarray) -> np.ndarray:
    """Pack ``bins[feature, row]`` into uint64 ``lanes[lane, row]``.

    Each lane holds eight features, so eight bins are copied or compared in one operation.
    """
    lanes = np.zeros((-(-len(bins) // 8), bins.shape[1], 8), np.uint8)
    for feature, feature_bins in enumerate(bins):
        lanes[feature // 8, :, feature % 8] = feature_bins
    return lanes.view(np.uint64)[..., 0]


def gather_run_bins(
    lanes: np.ndarray, features: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Concatenate the bins of one feature per run of ``counts`` rows beginning at ``starts``."""
    base_offsets = 8 * (
        (features >> 3) * lanes.shape[1] + starts - counts_to_offsets(counts)
    ) + (features & 7)
    byte_indices = base_offsets.repeat(counts)
    byte_indices += np.arange(0, 8 * len(byte_indices), 8)
    return gather(lanes.ravel().view(np.uint8), byte_indices)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return counts.cumsum() - counts


def find_splits_from_lanes(
    counts: np.ndarray,
    lanes: np.ndarray,
    weights: np.ndarray,
    weighted_labels: np.ndarray,
    features: np.ndarray,
) -> Splits:
    """Find splits like `find_splits_from_rows`, using bins already packed by `pack_lanes`.

    Rows are aggregated by bin for large nodes and sorted for small nodes.
    """
    starts = counts_to_offsets(counts)
    weight = np.add.reduceat(weights, starts)
    label_sum = np.add.reduceat(weighted_labels, starts)
    mean = label_sum / weight
    pairs = _pack_as_complex(weights, weighted_labels - weights * mean.repeat(counts))
    nodes, candidate_features = _find_split_candidates(counts, lanes, features)

    feature = np.zeros(len(counts), np.intp)
    threshold = np.zeros(len(counts), np.uint8)
    left_sums = np.zeros(len(counts), np.complex128)
    is_large = gather(counts, nodes) > _SORT_THRESHOLD_ROWS
    for build_steps, mask in (_build_steps_by_histogram, is_large), (
        _build_steps_by_sorting,
        ~is_large,
    ):
        if len(candidates := np.flatnonzero(mask)):
            node_ids = gather(nodes, candidates)
            feature_ids = gather(candidate_features, candidates)
            runs = gather(starts, node_ids), gather(counts, node_ids)
            steps = build_steps(
                gather_run_bins(lanes, feature_ids, *runs), pairs, *runs
            )
            best, split_bins, sums = _select_best_steps(*steps, node_ids)
            split_nodes = gather(node_ids, best)
            feature[split_nodes], threshold[split_nodes], left_sums[split_nodes] = (
                gather(feature_ids, best),
                split_bins,
                sums,
            )
    gain = _zero_negligible_gains(
        _compute_split_gain(left_sums.imag, left_sums.real, weight), label_sum
    )
    return Splits(
        gain, feature, threshold, left_sums.real, left_sums.imag + left_sums.real * mean
    )


def _find_split_candidates(
    counts: np.ndarray, lanes: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (node, feature) pairs to evaluate, ordered by node and then candidate.

    Features that are constant within a node are skipped. In a two-row node every other feature
    produces the same split, so only the first is kept.
    """
    starts = counts_to_offsets(counts)
    row_diffs = np.empty_like(lanes)
    np.bitwise_xor(lanes[:, 1:], lanes[:, :-1], out=row_diffs[:, 1:])
    row_diffs[:, starts] = 0
    is_nonconstant = (
        np.bitwise_or.reduceat(row_diffs, starts, axis=1).T.ravel().view(np.uint8) != 0
    )
    features_by_node = np.ascontiguousarray(features.T)
    flat_indices = (
        features_by_node + np.arange(0, len(is_nonconstant), 8 * len(lanes))[:, None]
    )
    candidates = np.flatnonzero(gather(is_nonconstant, flat_indices))
    nodes = candidates // len(features)
    is_eligible = gather(counts > 2, nodes)
    is_eligible[:1] = True
    is_eligible[1:] |= nodes[1:] != nodes[:-1]
    return nodes[is_eligible], gather(features_by_node.ravel(), candidates[is_eligible])


def _build_steps_by_histogram(
    bins: np.ndarray, pairs: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one threshold scan step per non-empty bin of each (node, feature) candidate.

    Return the number of steps per candidate, and the bin and sums of each step.
    """
    n_bins = int(bins.max()) + 1
    row_indices = (starts - counts_to_offsets(counts)).repeat(counts)
    row_indices += np.arange(len(row_indices))
    sums = np.zeros(len(counts) * n_bins, np.complex128)
    cells = np.arange(0, len(sums), n_bins).repeat(counts)
    cells += bins
    np.add.at(sums, cells, gather(pairs, row_indices))
    nonempty = np.flatnonzero(sums.real > 0)
    candidates = nonempty // n_bins
    return (
        np.bincount(candidates),
        (nonempty - candidates * n_bins).astype(np.uint8),
        gather(sums, nonempty),
    )


def _build_steps_by_sorting(
    bins: np.ndarray, pairs: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one step per row, sorted by bin, in the format of `_build_steps_by_histogram`."""
    candidates = np.arange(len(counts)).repeat(counts)
    offsets = counts_to_offsets(counts)
    (order,), (sorted_bins,) = _sorted_within_nodes(
        bins[None], candidates, gather(offsets, candidates)
    )
    order += gather(starts - offsets, candidates)
    return counts, sorted_bins, gather(pairs, order)


def _select_best_steps(
    counts: np.ndarray, bins: np.ndarray, sums: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best candidate index, last left bin and left child sums.

    ``nodes`` and ``counts`` give each candidate's node and number of steps.
    """
    ends = counts.cumsum()
    sums.cumsum(out=sums)
    # Reset the cumulative sum per candidate so earlier rounding error cannot affect tie-breaking.
    sums[ends[0] :] -= gather(sums, ends[:-1] - 1).repeat(counts[1:])
    weight_product = gather(sums, ends - 1).real.repeat(counts)
    weight_product -= sums.real
    weight_product *= sums.real
    weight_product[ends - 1] = np.inf
    gains = np.square(sums.imag)
    gains /= weight_product
    gains[:-1] *= bins[:-1] != bins[1:]

    node_starts = gather(
        ends - counts, np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
    )
    tie_cutoff = np.maximum.reduceat(gains, node_starts) * _GAIN_TIE_FACTOR
    near_best = np.flatnonzero(
        gains >= tie_cutoff.repeat(np.append(node_starts[1:], len(gains)) - node_starts)
    )
    best_steps = gather(near_best, near_best.searchsorted(node_starts))
    return (
        ends.searchsorted(best_steps, "right"),
        gather(bins, best_steps),
        gather(sums, best_steps),
    )


def _sorted_within_nodes(
    bins: np.ndarray, node: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices sorted by (node, bin), and the sorted bins, for each candidate.

    ``start`` is the index of the node's first row. Using offsets relative to it usually keeps the
    sort keys within 32 bits, which sort twice as fast as 64-bit keys.
    """
    row_offsets = np.arange(len(node)) - start
    offset_bits, bin_bits = (
        int(values.max()).bit_length() for values in (row_offsets, bins)
    )
    dtype = (
        np.int32
        if int(node[-1]).bit_length() + bin_bits + offset_bits < 32
        else np.int64
    )
    keys = bins.astype(dtype) << offset_bits
    keys += ((node << (offset_bits + bin_bits)) + row_offsets).astype(dtype)
    keys.sort(axis=1)
    order = (keys & ((1 << offset_bits) - 1)).astype(np.intp)
    order += start
    return order, (keys >> offset_bits).astype(np.uint8) & ((1 << bin_bits) - 1)


def _compute_split_gain(
    left_residual_sum: np.ndarray, left_weight: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Return the reduction in squared error, or 0 if either child is empty.

    ``left_residual_sum`` is the left child's weighted sum of deviations from the node's mean label.
    """
    weight_product = weight - left_weight
    weight_product *= left_weight
    gains = np.square(left_residual_sum)
    gains *= weight
    gains *= weight_product > 0
    gains /= np.maximum(weight_product, 1, out=weight_product)
    return gains


def _zero_negligible_gains(gain: np.ndarray, label_sum: np.ndarray) -> np.ndarray:
    return np.where(gain > np.square(label_sum * _ROUNDING_TOLERANCE), gain, 0.0)
