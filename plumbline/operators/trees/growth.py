"""Level-wise tree construction."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from plumbline.operators.trees.draws import mix64
from plumbline.operators.trees.ensemble import TreeEnsemble, gather
from plumbline.operators.trees.splits import (
    Splits,
    pack_lanes,
    gather_run_bins,
    find_splits_from_lanes,
    counts_to_offsets,
)

# ``draw`` is a hash of the path to the node; random forests use it to sample the node's features.
NODE_DTYPE = np.dtype(
    [
        ("number", np.int64),
        ("tree", np.int32),
        ("depth", np.int32),
        ("draw", np.uint64),
        ("weight", np.float64),
        ("total", np.float64),
    ]
)


class WeightedSample(NamedTuple):
    """Weighted rows: ``bins[feature, row]``, each row's weight, and its weight times its label."""

    bins: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


class TreeBuilder:
    """Builds several trees at once. Node ``t`` is the root of tree ``t``."""

    def __init__(self, roots: np.ndarray) -> None:
        self.roots = roots.copy()
        self.roots["number"] = self.roots["tree"] = np.arange(len(roots))
        self.size = len(roots)
        self._generations = [self.roots]
        self._splits: list[tuple[np.ndarray, Splits]] = []

    def split(self, nodes: np.ndarray, splits: Splits) -> np.ndarray:
        """Split the ``nodes`` with positive gain. Return all left children, then all right children."""
        split_indices = np.flatnonzero(splits.gain > 0)
        splits = Splits(*(values.take(split_indices) for values in splits))
        self._splits.append((nodes["number"].take(split_indices), splits))
        children = nodes.take(np.concatenate([split_indices, split_indices]))
        children["number"] = np.arange(self.size, self.size + len(children))
        children["depth"] += 1
        left = children[: len(split_indices)]
        right = children[len(split_indices) :]
        left["weight"], left["total"] = splits.left_weight, splits.left_total
        right["weight"] -= splits.left_weight
        right["total"] -= splits.left_total
        right["draw"] += 1
        children["draw"] = mix64(children["draw"])
        self._generations.append(children)
        self.size += len(children)
        return children

    def of_nodes(self, field: str) -> np.ndarray:
        """Return one `NODE_DTYPE` field for all nodes, ordered by node number."""
        return np.concatenate([nodes[field] for nodes in self._generations])

    def where(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the nodes matching ``predicate``, ordered by node number."""
        return np.concatenate([nodes[predicate(nodes)] for nodes in self._generations])

    def means(self) -> np.ndarray:
        """Return the mean label of each node."""
        return self.of_nodes("total") / np.maximum(self.of_nodes("weight"), 1)

    def cut_at(self, depth: int, values: np.ndarray) -> np.ndarray:
        """Return node values as if pruned to ``depth``: deeper nodes inherit their parent's value."""
        values = values.copy()
        for (parents, _), children in zip(self._splits, self._generations[1:]):
            pruned = np.flatnonzero(children["depth"] > depth)
            values[children["number"].take(pruned)] = values.take(
                parents.take(pruned, mode="wrap")
            )
        return values

    def gains(self, n_features: int) -> np.ndarray:
        """Return the total split gain (reduction in squared error) per tree and feature."""
        gains = np.zeros((len(self.roots), n_features))
        tree_ids = self.of_nodes("tree")
        for parents, splits in self._splits:
            np.add.at(gains, (tree_ids.take(parents), splits.feature), splits.gain)
        return gains

    def trees(self, values: np.ndarray) -> TreeEnsemble:
        """Return the current trees as an ensemble with bin thresholds and the given node values."""
        feature = np.zeros(self.size, np.int32)
        threshold = np.zeros(self.size, np.uint8)
        children = np.arange(self.size, dtype=np.int32).repeat(2).reshape(-1, 2)
        for (parents, splits), child_nodes in zip(self._splits, self._generations[1:]):
            feature[parents], threshold[parents] = splits.feature, splits.threshold
            children[parents, 0], children[parents, 1] = child_nodes["number"].reshape(
                2, -1
            )
        return TreeEnsemble(
            np.arange(len(self.roots)), feature, threshold, children, values
        )

    def each_tree(
        self, values: np.ndarray, selected_trees: np.ndarray | None = None
    ) -> Iterator[TreeEnsemble]:
        """Yield each tree, or only ``selected_trees`` if given, with its nodes reindexed from 0."""
        ensemble = self.trees(values)
        tree_ids = self.of_nodes("tree")
        nodes = (
            np.arange(self.size)
            if selected_trees is None
            else np.flatnonzero(np.isin(tree_ids, selected_trees))
        )
        nodes = nodes[tree_ids[nodes].argsort(stable=True)]
        local_indices = np.empty(self.size, np.int32)
        for tree_nodes in np.split(nodes, np.flatnonzero(np.diff(tree_ids[nodes])) + 1):
            local_indices[tree_nodes] = np.arange(len(tree_nodes))
            structure = (
                ensemble.feature[tree_nodes],
                ensemble.threshold[tree_nodes],
                local_indices[ensemble.children[tree_nodes]],
            )
            yield TreeEnsemble(np.zeros(1, int), *structure, values[tree_nodes])


def grow_subtrees_locally(
    roots: np.ndarray,
    samples: list[WeightedSample],
    get_candidate_features: Callable[[np.ndarray], np.ndarray],
    max_depth: int,
) -> TreeBuilder:
    """Fully grow the subtrees at ``roots`` within a single task, each from its own sample.

    ``get_candidate_features`` returns ``features[candidate, node]`` for the given nodes.
    """
    bins, weights, totals = (np.concatenate(parts, axis=-1) for parts in zip(*samples))
    builder, lanes = TreeBuilder(roots), pack_lanes(bins)
    # Row indices of the active nodes, grouped by node.
    nodes, rows = builder.roots, np.arange(len(weights))
    counts = np.array([len(sample.weights) for sample in samples])
    while (is_splittable := (counts > 1) & (nodes["depth"] < max_depth)).any():
        rows = rows.compress(is_splittable.repeat(counts))
        nodes, counts = nodes.compress(is_splittable), counts.compress(is_splittable)
        lanes, weights, totals = (
            gather(values, rows) for values in (lanes, weights, totals)
        )
        splits = find_splits_from_lanes(
            counts, lanes, weights, totals, get_candidate_features(nodes)
        )

        offsets = counts_to_offsets(counts)
        feature_bins = gather_run_bins(lanes, splits.feature, offsets, counts)
        goes_left, has_gain = (
            feature_bins <= splits.threshold.repeat(counts),
            splits.gain > 0,
        )
        left_counts = np.add.reduceat(goes_left, offsets, dtype=np.intp)
        in_split_node = has_gain.repeat(counts)
        rows = np.concatenate(
            [
                np.flatnonzero(in_split_node & child_mask)
                for child_mask in (goes_left, ~goes_left)
            ]
        )
        counts = np.concatenate(
            [
                child_counts.compress(has_gain)
                for child_counts in (left_counts, counts - left_counts)
            ]
        )
        nodes = builder.split(nodes, splits)
    return builder
