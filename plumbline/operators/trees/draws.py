"""Deterministic random forest sampling, based on hashes of the seed, tree and row or node.

Any task can recompute the draws, so bootstrap samples are never stored or shuffled. Trees are
reproducible regardless of where their nodes are grown or how often a task is retried.
"""

from __future__ import annotations

import math

import numpy as np

from plumbline.operators.trees.ensemble import gather

_POISSON_BITS = 16

# Maps uniform random bits to Poisson(1) counts, for bootstrapping a table of any size.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << _POISSON_BITS) + 0.5) / (1 << _POISSON_BITS),
).astype(np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class TreeSampler:
    """Row and feature sampler for ``n_trees`` trees. Adding trees does not change earlier trees' draws."""

    def __init__(self, seed: int, n_trees: int, n_features: int) -> None:
        rng = np.random.default_rng(seed % 2**64)
        self._of_features = rng.bit_generator.random_raw(n_features)
        self.of_roots = rng.bit_generator.random_raw(n_trees)

    def bootstrap(self, tree_id: int, row_keys: np.ndarray) -> np.ndarray:
        """Return the number of times each row appears in the tree's bootstrap sample."""
        hashes = mix64(row_keys ^ self.of_roots[tree_id]) >> (64 - _POISSON_BITS)
        return gather(_POISSON_LOOKUP, hashes.view(np.int64))

    def features(self, node_hashes: np.ndarray, n_candidates: int) -> np.ndarray:
        """Sample ``n_candidates`` distinct features per node, as ``features[candidate, node]``."""
        hashes = mix64(node_hashes[:, None] ^ self._of_features)
        # Sorting is faster than argsort, so store the feature index in the low bits of each hash.
        index_mask = np.uint64((1 << hashes.shape[1].bit_length()) - 1)
        hashes &= ~index_mask
        hashes |= np.arange(hashes.shape[1], dtype=np.uint64)
        hashes.sort(axis=1)
        return (hashes[:, :n_candidates] & index_mask).view(np.int64).T
