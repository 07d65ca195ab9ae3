"""Test split finding for small nodes: feature pruning and tie-breaking by sampling order."""

import numpy as np

from plumbline.operators.trees import splits


def test_pruned_features_are_not_sorted(monkeypatch):
    sort_sizes = []
    original_sort = splits._sorted_within_nodes

    def sort_spy(bins, *args):
        sort_sizes.append(bins.size)
        return original_sort(bins, *args)

    monkeypatch.setattr(splits, "_sorted_within_nodes", sort_spy)
    bins = np.array([[7, 7, 3, 3, 3], [5, 1, 0, 0, 0], [2, 4, 9, 1, 4]], np.uint8)
    labels = np.array([1.0, 2.0, 8.0, 1.0, 2.0])
    features = np.indices((3, 2))[0]
    actual = splits.find_splits_from_rows(
        np.array([2, 3]), bins, np.ones(5), labels, features
    )
    assert (actual.feature.tolist(), actual.threshold.tolist()) == ([1, 2], [1, 4])
    assert sort_sizes == [5]


def test_row_splits_match_histogram_splits_for_skewed_node_sizes():
    rng = np.random.default_rng(13)
    node_sizes = rng.choice([2, 3, 32, 33, 900], 200)
    bins_per_feature = np.c_[[256, 1, 64, *[2] * 8, 1, 5]]
    bins = rng.integers(0, bins_per_feature, (13, node_sizes.sum())).astype(np.uint8)
    weights = rng.integers(1, 4, node_sizes.sum()).astype(float)
    weighted_labels = weights * rng.normal(size=node_sizes.sum())
    features = rng.random((13, 200)).argsort(axis=0)[:4]
    histograms = np.zeros((2, 200, 13, 256))
    splits.add_to_histograms(
        histograms, np.arange(200).repeat(node_sizes), bins, weights, weighted_labels
    )
    expected = np.array(
        splits.find_splits_from_histograms(
            histograms[:, np.c_[:200], features.T], features
        )
    )
    actual = np.array(
        splits.find_splits_from_rows(
            node_sizes, bins, weights, weighted_labels, features
        )
    )
    np.testing.assert_allclose(
        actual * (actual[0] > 0), expected * (expected[0] > 0), atol=1e-9
    )
