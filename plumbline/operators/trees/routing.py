"""Route a block of binned rows to the leaves of a single tree."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from plumbline.operators.trees.ensemble import TreeEnsemble, gather

# Comparing a byte column costs about 1% as much as moving its rows down one level, so for this
# many levels it is cheaper to evaluate every split on every row.
_COMPARED_LEVELS = 6

# Either an exit node index or a (feature, threshold, left subtree, right subtree) tuple.
type _Tests = int | tuple[int, int, _Tests, _Tests]


class TreeRouter:
    """Routes binned rows through a tree's top levels to exit nodes, then traverses the rest."""

    def __init__(self, tree: TreeEnsemble) -> None:
        exit_nodes = []

        def build_split_tests(node: int, remaining_levels: int) -> _Tests:
            if not remaining_levels or tree.is_leaf[node]:
                exit_nodes.append(node)
                return len(exit_nodes) - 1
            left, right = tree.children[node].tolist()
            split = tree.feature.item(node), tree.threshold.item(node)
            return (
                *split,
                build_split_tests(left, remaining_levels - 1),
                build_split_tests(right, remaining_levels - 1),
            )

        self._tests = build_split_tests(tree.roots.item(), _COMPARED_LEVELS)
        self._values = tree.value[exit_nodes]
        self._below = (
            None
            if tree.is_leaf[exit_nodes].all()
            else replace(tree, roots=np.array(exit_nodes))
        )

    def values(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of ``bins[feature, row]``."""
        exit_indices = np.empty(bins.shape[1], np.intp)
        exit_indices[:] = _compute_exit_indices(self._tests, bins)
        if self._below is None:
            return gather(self._values, exit_indices)
        return gather(self._below.value, self._below.leaves_in_step(bins, exit_indices))


def _compute_exit_indices(split_tests: _Tests, bins: np.ndarray) -> np.ndarray | int:
    if isinstance(split_tests, int):
        return split_tests
    feature, threshold, left_tests, right_tests = split_tests
    left = _compute_exit_indices(left_tests, bins)
    right = _compute_exit_indices(right_tests, bins)
    # uint8 arithmetic wraps around, so this selects ``right`` above the threshold, else ``left``.
    exit_indices = (bins[feature] > threshold).view(np.uint8)
    right -= left
    if not isinstance(right, int) or right != 1:
        exit_indices *= right
    exit_indices += left
    return exit_indices
