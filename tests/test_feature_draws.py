"""Test per-node sampling of candidate features in a random forest."""

import numpy as np
import pytest

from plumbline.operators.trees.draws import TreeSampler, mix64


@pytest.mark.parametrize("n_features", [4, 18, 32, 300])
def test_selects_lowest_hash_features_in_node_major_layout_to_avoid_copies(n_features):
    sampler = TreeSampler(42, 1, n_features)
    node_keys = np.random.default_rng(1).bit_generator.random_raw(500)
    expected = mix64(node_keys[:, None] ^ sampler._of_features).argsort(axis=1)[:, :3]
    actual = sampler.features(node_keys, 3).T
    np.testing.assert_array_equal(actual, expected)
    assert actual.flags.c_contiguous
