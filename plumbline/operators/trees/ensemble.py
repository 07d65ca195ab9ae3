"""Regression trees stored as flat arrays and evaluated on batches of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Maximum number of nodes to hold in one process and broadcast (about 110 MB).
MAX_NODES = 4_000_000

STORED_NODE_DTYPE = np.dtype(
    [
        ("is_root", "?"),
        ("feature", "<i4"),
        ("threshold", "<f8"),
        ("children", "<i4", 2),
        ("value", "<f8"),
    ]
)

# Number of (tree, row) pairs evaluated per batch. Larger batches would not fit in the CPU cache.
_PAIRS_PER_STEP = 32_768
# Leaf masks need one bit per leaf and one mask per (node, tree) pair.
_MAX_MASK_DEPTH = 6
_MAX_MASKS = 16_000_000
# Maximum (row, threshold) or (row, tree) pairs held in memory while varying one feature.
_MAX_CURVE_POINTS = 4_000_000


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[..., indices]`` without the costly bounds check. Indices must be in range."""
    return values.take(indices, axis=-1, mode="wrap")


def build_feature_matrix(
    fields: Sequence[pa.Array | pa.ChunkedArray], n_features: int
) -> np.ndarray:
    """Build ``matrix[feature, row]`` from a preparation's fields, preserving their order."""
    matrix = np.zeros((n_features, len(fields[0])))
    for position, values in enumerate(fields):
        if pa.types.is_floating(values.type):
            matrix[position] = values.to_numpy()
        else:
            slots = values.fill_null(-1).to_numpy()
            matrix[slots[slots >= 0], slots >= 0] = 1.0
    return matrix


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """The nodes of one or more trees, stored as parallel arrays.

    A row goes to ``children[node, 0]`` if its ``feature`` is at most ``threshold``, otherwise to
    ``children[node, 1]``. Both children of a leaf point to the leaf itself.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def __len__(self) -> int:
        return len(self.value)

    @cached_property
    def is_leaf(self) -> np.ndarray:
        return self.children[:, 0] == np.arange(len(self))

    @cached_property
    def depth(self) -> int:
        levels, nodes = 0, self.roots
        while len(nodes := nodes[~self.is_leaf[nodes]]):
            reached = np.zeros(len(self), bool)
            reached[self.children[nodes]] = True
            levels = levels + 1
            nodes = np.flatnonzero(reached)
        return levels

    def leaves(self, matrix: np.ndarray, start_nodes: np.ndarray | int) -> np.ndarray:
        """Return the leaf each row reaches from a shared or per-row start node."""
        n_rows = matrix.shape[1]
        children = self.children.ravel()
        leaves = np.broadcast_to(start_nodes, n_rows).astype(np.intp)
        rows = np.arange(n_rows)
        nodes = np.atleast_1d(start_nodes)
        while len(rows):
            feature_values = matrix.take(
                self.feature.take(nodes) * np.intp(n_rows) + rows
            )
            goes_right = feature_values > self.threshold.take(nodes)
            nodes = children.take(2 * nodes + goes_right).astype(np.intp)
            at_leaf = self.is_leaf.take(nodes)
            if 2 * np.count_nonzero(at_leaf) > len(rows):
                leaves[rows] = nodes
                active = np.flatnonzero(~at_leaf)
                rows = rows.take(active)
                nodes = nodes.take(active)
        return leaves

    def leaves_in_step(self, matrix: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Find each row's leaf in its assigned tree by lockstep traversal. Best for shallow trees."""
        leaves = gather(self.roots, trees)
        flat_matrix = matrix.ravel()
        feature_offsets = self.feature * np.intp(matrix.shape[1])
        children = self.children.astype(np.intp).ravel()
        for start in range(0, len(leaves), _PAIRS_PER_STEP):
            nodes = leaves[start : start + _PAIRS_PER_STEP]
            rows = np.arange(start, start + len(nodes))
            for _ in range(self.depth):
                indices = gather(feature_offsets, nodes)
                indices += rows
                goes_right = gather(flat_matrix, indices) > gather(
                    self.threshold, nodes
                )
                nodes += nodes
                nodes += goes_right
                nodes = gather(children, nodes)
            leaves[start : start + len(nodes)] = nodes
        return leaves

    def below(self, root: int, values: np.ndarray) -> TreeEnsemble:
        """Extract the subtree at ``root`` with its entries of ``values``, reindexing nodes from 0."""
        levels = [np.array([root])]
        while len(internal_nodes := levels[-1][~self.is_leaf[levels[-1]]]):
            levels.append(self.children[internal_nodes].ravel())
        nodes = np.sort(np.concatenate(levels))
        splits = self.feature[nodes], self.threshold[nodes]
        children = nodes.searchsorted(self.children[nodes]).astype(np.int32)
        return TreeEnsemble(
            nodes.searchsorted([root]), *splits, children, values[nodes]
        )

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values. Identical rows get bitwise-identical predictions."""
        return self.predict_variants(matrix, 0, matrix[:1])[0]

    def predict_variants(
        self, matrix: np.ndarray, feature: int, values: np.ndarray
    ) -> np.ndarray:
        """Predict once per row of ``values``, substituting that row for ``feature``."""
        if self._masks is not None:
            return self._masks.predict_variants(matrix, feature, values)
        variant_matrix = matrix.copy()
        predictions = np.zeros(values.shape)
        for variant, prediction in zip(values, predictions):
            variant_matrix[feature] = variant
            for root in self.roots:
                prediction += self.value.take(self.leaves(variant_matrix, root))
        return predictions

    def changes(
        self, matrix: np.ndarray, variants: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield the prediction deltas from replacing each feature with ``values[variant, row]``."""
        if self._masks is not None:
            yield from self._masks.changes(matrix, variants)
            return
        baseline = self.predict(matrix)
        split_features = set(self.feature[~self.is_leaf].tolist())
        for feature, values in enumerate(variants):
            if feature in split_features:
                yield self.predict_variants(matrix, feature, values) - baseline
            else:
                yield np.zeros(values.shape)

    @classmethod
    def join(cls, parts: Sequence[TreeEnsemble]) -> TreeEnsemble:
        """Concatenate ensembles, reindexing their nodes consecutively."""
        offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        return cls(
            np.concatenate(
                [part.roots + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.feature for part in parts]),
            np.concatenate([part.threshold for part in parts]),
            np.concatenate(
                [part.children + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.value for part in parts]),
        )

    def graft(self, subtrees: Mapping[int, TreeEnsemble]) -> TreeEnsemble:
        """Return a copy with the given leaves replaced by subtrees, each offset by its leaf's value."""
        subtrees = {
            leaf: subtree for leaf, subtree in subtrees.items() if len(subtree) > 1
        }
        merged = TreeEnsemble.join([self, *subtrees.values()])
        leaves = list(subtrees)
        merged.value[len(self) :] += self.value[leaves].repeat(
            list(map(len, subtrees.values()))
        )
        arrays = merged.feature, merged.threshold, merged.children, merged.value
        for values in arrays:
            values[leaves] = values[merged.roots[len(self.roots) :]]
        return TreeEnsemble(self.roots, *arrays)

    def to_bytes(self) -> bytes:
        """Serialise the ensemble as one `STORED_NODE_DTYPE` record per node."""
        records = np.zeros(len(self), STORED_NODE_DTYPE)
        records["is_root"][self.roots] = True
        for name in STORED_NODE_DTYPE.names[1:]:
            records[name] = getattr(self, name)
        return records.tobytes()

    @classmethod
    def from_bytes(cls, content: bytes) -> TreeEnsemble:
        records = np.frombuffer(content, STORED_NODE_DTYPE)
        is_root, *arrays = (records[name].copy() for name in STORED_NODE_DTYPE.names)
        return cls(np.flatnonzero(is_root), *arrays)

    @cached_property
    def _masks(self) -> _LeafMasks | None:
        use_masks = (
            self.depth <= _MAX_MASK_DEPTH and len(self) * len(self.roots) <= _MAX_MASKS
        )
        return _LeafMasks(self) if use_masks else None


class _LeafMasks:
    """Traversal-free scoring of shallow trees, based on QuickScorer (Lucchese et al., SIGIR 2015).

    A value above a node's threshold excludes the leaves of its left subtree. One lookup per feature
    returns bitmasks of the excluded leaves for all trees. A row's leaf is the first not excluded.
    """

    def __init__(self, trees: TreeEnsemble) -> None:
        n_trees = len(trees.roots)
        bit_width = max(8, 1 << trees.depth)
        self._dtype = np.dtype(f"uint{bit_width}")
        self._values = np.zeros((n_trees, bit_width))
        splits_by_feature: dict[int, list[tuple[float, int, int]]] = {}

        def index_leaves(tree_id: int, node: int, first_leaf: int) -> int:
            if trees.is_leaf[node]:
                self._values[tree_id, first_leaf] = trees.value[node]
                return first_leaf + 1
            first_right_leaf = index_leaves(
                tree_id, trees.children[node, 0], first_leaf
            )
            split = (
                trees.threshold[node],
                tree_id,
                (1 << first_right_leaf) - (1 << first_leaf),
            )
            splits_by_feature.setdefault(int(trees.feature[node]), []).append(split)
            return index_leaves(tree_id, trees.children[node, 1], first_right_leaf)

        for tree_id, root in enumerate(trees.roots):
            index_leaves(tree_id, root, 0)
        self._tables = {
            feature: self._table(*zip(*splits))
            for feature, splits in splits_by_feature.items()
        }

    def predict_variants(
        self, matrix: np.ndarray, feature: int, values: np.ndarray
    ) -> np.ndarray:
        predictions = np.empty(values.shape)
        leaf_offsets = np.arange(len(self._values)) * self._values.shape[1] - 1
        for rows in self._slices(matrix.shape[1]):
            excluded_by_others = np.zeros(
                (len(matrix[0, rows]), len(self._values)), self._dtype
            )
            for other_feature in self._tables.keys() - {feature}:
                excluded_by_others |= self._ruled_out(
                    other_feature, matrix[other_feature, rows]
                )
            for variant, prediction in zip(values, predictions):
                excluded = excluded_by_others | self._ruled_out(feature, variant[rows])
                leaves = leaf_offsets + np.bitwise_count(excluded ^ (excluded + 1))
                prediction[rows] = self._values.take(leaves).sum(axis=1)
        return predictions

    def changes(
        self, matrix: np.ndarray, variants: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield prediction deltas by treating each row's prediction as a step function of each feature.

        Building the step functions evaluates a tree once per split, not once per feature and variant.
        """
        n_rows = matrix.shape[1]
        n_trees = len(self._values)
        excluded_by_any, excluded_by_multiple = np.zeros(
            (2, n_rows, n_trees), self._dtype
        )
        for feature in self._tables:
            excluded = self._ruled_out(feature, matrix[feature])
            excluded_by_multiple |= excluded_by_any & excluded
            excluded_by_any |= excluded

        for feature, values in enumerate(variants):
            deltas = np.zeros(values.shape)
            if feature in self._tables:
                thresholds, masks = self._tables[feature]
                batch_size = max(1, _MAX_CURVE_POINTS // max(len(masks), n_trees))
                for rows in (
                    slice(start, start + batch_size)
                    for start in range(0, n_rows, batch_size)
                ):
                    baseline_bins = thresholds.searchsorted(matrix[feature, rows])
                    curves = self._curves(
                        masks,
                        excluded_by_multiple[rows]
                        | (excluded_by_any[rows] ^ masks[baseline_bins]),
                    )
                    variant_bins = thresholds.searchsorted(values[:, rows])
                    row_indices = np.arange(len(baseline_bins))
                    deltas[:, rows] = (
                        curves[variant_bins, row_indices]
                        - curves[baseline_bins, row_indices]
                    )
            yield deltas

    def _curves(self, masks: np.ndarray, excluded_by_others: np.ndarray) -> np.ndarray:
        """Return ``curves[count, row]``, the prediction delta when a feature exceeds ``count`` thresholds."""
        excluded_by_others = np.ascontiguousarray(excluded_by_others.T)
        affected_trees = np.flatnonzero(masks[-1])
        threshold_indices, tree_ids = np.nonzero(masks[1:] != masks[:-1])
        previous_values = dict(
            zip(
                affected_trees.tolist(),
                self._leaf_values(
                    affected_trees, masks[0, affected_trees], excluded_by_others
                ),
            )
        )
        next_values = self._leaf_values(
            tree_ids, masks[threshold_indices + 1, tree_ids], excluded_by_others
        )
        curves = np.empty((len(masks), excluded_by_others.shape[1]))
        curves[0], running_total = 0.0, 0.0
        for threshold_index, tree_id, values in zip(
            threshold_indices.tolist(), tree_ids.tolist(), next_values
        ):
            running_total = np.add(
                running_total,
                values - previous_values[tree_id],
                out=curves[threshold_index + 1],
            )
            previous_values[tree_id] = values
        return curves

    def _leaf_values(
        self, trees: np.ndarray, masks: np.ndarray, excluded_by_others: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each tree's per-row leaf values after ORing its mask with ``excluded_by_others[tree, row]``."""
        batch_size = max(1, _PAIRS_PER_STEP // excluded_by_others.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(trees), batch_size)
        ):
            excluded = excluded_by_others.take(trees[batch], axis=0)
            excluded |= masks[batch, None]
            excluded ^= excluded + 1
            leaves = np.bitwise_count(excluded).astype(np.intp)
            leaves += trees[batch, None] * self._values.shape[1] - 1
            yield from map(self._values.take, leaves)

    def _slices(self, n_rows: int) -> Iterator[slice]:
        batch_size = max(1, _PAIRS_PER_STEP // len(self._values))
        return (
            slice(start, start + batch_size) for start in range(0, n_rows, batch_size)
        )

    def _ruled_out(self, feature: int, values: np.ndarray) -> np.ndarray | int:
        if feature not in self._tables:
            return 0
        thresholds, masks = self._tables[feature]
        return masks.take(thresholds.searchsorted(values), axis=0)

    def _table(
        self,
        thresholds: Sequence[float],
        trees: Sequence[int],
        split_masks: Sequence[int],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature's sorted thresholds and per-tree exclusion masks, indexed by thresholds exceeded."""
        unique_thresholds, threshold_indices = np.unique(
            thresholds, return_inverse=True
        )
        masks = np.zeros((len(unique_thresholds) + 1, len(self._values)), self._dtype)
        np.bitwise_or.at(
            masks, (threshold_indices + 1, trees), np.array(split_masks, self._dtype)
        )
        masks = np.bitwise_or.accumulate(masks)
        mask_changed = (masks[1:] != masks[:-1]).any(axis=1)
        return unique_thresholds[mask_changed], masks[np.append(True, mask_changed)]
