"""Tests for forests and boosting: brute-force comparisons, code path parity and invariants."""

import pickle
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from plumbline.operators.scoring import predict
from plumbline.operators.training_set import TrainingSet
from plumbline.operators.trees import binned_rows, boosting, splits
from plumbline.operators.trees.binning import Binning
from plumbline.operators.trees.draws import TreeSampler
from plumbline.operators.trees.ensemble import TreeEnsemble, build_feature_matrix
from plumbline.operators.trees.in_place import _histograms
from plumbline.operators.trees.routing import TreeRouter
from plumbline.sources import files
from tests.brute_force import fit_predict_greedy_tree, rmse


def make_training_set(spark, pdf, partitions=3):
    df = spark.createDataFrame(pa.table(pdf.assign(id=pdf.index))).repartition(
        partitions
    )
    return TrainingSet.prepare(
        df.cache(), "y", [name for name in pdf if name != "y"], key="id"
    )


def predictions(model, data):
    return predict(model, data.rows).orderBy("id").toPandas()


@pytest.fixture(scope="module")
def coarse(spark):
    """Build a low-cardinality dataset in which every threshold is a split candidate."""
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(rng.integers(0, 8, (4000, 3)).astype(float), columns=list("abc"))
    pdf["y"] = pdf.a * pdf.b + 5 * np.sin(pdf.c) + rng.normal(size=len(pdf))
    return pdf, make_training_set(spark, pdf)


@pytest.fixture(scope="module")
def curved(spark):
    """Build a dataset with an interaction, a categorical feature, noise columns and missing values.

    A third of the rows are identical.
    """
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.uniform(-2, 2, (6000, 5)), columns=list("abcde"))
    pdf["kind"] = rng.choice(["x", "y", None], len(pdf))
    pdf["y"] = 3 * pdf.a * pdf.b + 4 * pdf.c**2 + 5 * (pdf.kind == "x")
    pdf.loc[::50, "e"] = np.nan
    pdf.iloc[:2000] = pdf.iloc[0].to_numpy()
    return make_training_set(spark, pdf)


@pytest.fixture(scope="module")
def wide(spark):
    """Build 20 informative features that interact in pairs; every threshold is a split candidate."""
    rng = np.random.default_rng(7)
    x = rng.integers(0, 12, (3000, 20)).astype(float)
    pdf = pd.DataFrame(x, columns=[f"x{feature}" for feature in range(20)])
    pdf["y"] = (x[:, :10] * x[:, 10:]).sum(axis=1) + rng.normal(size=len(x))
    return pdf, make_training_set(spark, pdf)


@pytest.mark.parametrize(
    "merged", [False, True], ids=["default", "merged by a shuffle"]
)
def test_boosting_matches_greedy_reference(wide, monkeypatch, merged):
    if merged:
        monkeypatch.setattr(binned_rows, "MAX_UNMERGED_CELLS", 0)
        monkeypatch.setattr(binned_rows, "_LEAST_WORK_PER_TASK", 1000)
    pdf, data = wide
    x = pdf.drop(columns="y").to_numpy()
    y = pdf.y.to_numpy()
    expected = np.full(len(y), y.mean())
    for _ in range(12):
        expected += 0.2 * fit_predict_greedy_tree(x, y - expected, np.ones(len(y)), 5)
    model = boosting.train_boosting(data, 0.2, 5, 12)
    np.testing.assert_allclose(
        predictions(model, data).prediction, expected, rtol=1e-12
    )
    assert model.gains.all()


def test_sort_based_splits_match_histogram_splits():
    rng = np.random.default_rng(8)
    counts = rng.integers(2, 30, 500)
    bins = rng.integers(0, [[1], [2], [64], [64]], (4, counts.sum()), np.uint8)
    weights = rng.integers(1, 4, counts.sum()).astype(float)
    totals = weights * rng.integers(1, 4, counts.sum())
    features = np.indices((4, 500))[0]
    histograms = np.zeros((2, 500, 4, 64))
    splits.add_to_histograms(
        histograms, np.arange(500).repeat(counts), bins, weights, totals
    )
    expected = np.array(splits.find_splits_from_histograms(histograms, features))
    actual = np.array(
        splits.find_splits_from_rows(counts, bins, weights, totals, features)
    )
    np.testing.assert_allclose(
        actual * (actual[0] > 0), expected * (expected[0] > 0), atol=1e-9
    )


def test_binning_resolves_narrow_range_with_large_offset(spark):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame({"stamp": 1.7e9 + rng.random(5000), "y": 1.0})
    pdf["rare"] = (pdf.index == 7).astype(float)
    data = make_training_set(spark, pdf)
    prepared = (
        data.preparation.apply(data.rows).select(data.preparation.fields).toArrow()
    )
    timestamp_bins, rare_bins = Binning.fit(data, 10).bins(
        build_feature_matrix(prepared.columns, 2)
    )
    np.testing.assert_allclose(np.bincount(timestamp_bins), [500] * 10, atol=75)
    assert np.bincount(rare_bins).tolist() == [4999, 1]


def test_bootstrap_and_feature_sampling_have_expected_distributions():
    sampler = TreeSampler(1, 2, 18)
    keys = np.arange(100_000, dtype=np.uint64)
    first = sampler.bootstrap(0, keys)
    second = sampler.bootstrap(1, keys)
    assert (first.mean(), first.var()) == pytest.approx((1, 1), abs=0.02)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02
    features = sampler.features(
        np.random.default_rng(0).bit_generator.random_raw(5000), 9
    )
    assert all(len(set(subset)) == 9 for subset in features.T)
    assert len(set(map(frozenset, features.T))) > 4500
    np.testing.assert_allclose(np.bincount(features.ravel()) / 5000, 0.5, atol=0.06)


def test_boosting_survives_cache_eviction_and_removes_temp_files(
    spark, coarse, monkeypatch
):
    _, data = coarse
    expected = boosting.train_boosting(data, 0.2, 2, 12)
    temp_dirs = []
    aggregate = binned_rows.CachedBlockTable.summed
    new_folder = binned_rows.new_folder

    def evict_and_aggregate(*args):
        spark.catalog.clearCache()
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist()
        return aggregate(*args)

    def spy_new_folder(*args):
        temp_dirs.append(new_folder(*args))
        return temp_dirs[-1]

    monkeypatch.setattr(binned_rows.CachedBlockTable, "summed", evict_and_aggregate)
    monkeypatch.setattr(binned_rows, "new_folder", spy_new_folder)
    assert (
        boosting.train_boosting(data, 0.2, 2, 12).trees.to_bytes()
        == expected.trees.to_bytes()
    )
    assert len(temp_dirs) == 3 and not any(
        files.exists(spark, path) for path in temp_dirs
    )


def test_held_out_labels_do_not_leak_into_boosting(curved):
    config = boosting.FitConfig(0.2, 4, held_out=3)
    corrupted_df = curved.rows.selectExpr("* EXCEPT (y)", "if(fold = 3, 0, y) AS y")
    baseline_trees, corrupted_trees = (
        boosting.boost(data, [config], 20)[config].model(20).trees
        for data in (curved, replace(curved, rows=corrupted_df))
    )
    np.testing.assert_array_equal(baseline_trees.value, corrupted_trees.value)


@pytest.mark.parametrize("depth", [0, 1, 3, 5, 6, 8])
def test_batch_prediction_matches_per_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    size = 2 ** (depth + 1) - 1

    def make_random_tree():
        nodes = np.arange(size)[:, None]
        is_split = (nodes < size // 2) & (rng.random((size, 1)) < 0.97)
        children = np.where(is_split, 2 * nodes + [1, 2], nodes)
        conditions = rng.integers(4, size=size), rng.integers(5, size=size) / 2
        return TreeEnsemble(
            np.zeros(1, int), *conditions, children, rng.normal(size=size)
        )

    def traverse(row, node):
        while not trees.is_leaf[node]:
            node = trees.children[
                node, int(row[trees.feature[node]] > trees.threshold[node])
            ]
        return trees.value[node]

    trees = TreeEnsemble.from_bytes(
        TreeEnsemble.join([make_random_tree() for _ in range(9)]).to_bytes()
    )
    matrix = rng.integers(6, size=(5, 300)) / 2
    actual = trees.predict_variants(matrix, 2, matrix[None, 2, ::-1])[0]
    matrix[2] = matrix[2, ::-1].copy()
    expected = [sum(traverse(row, root) for root in trees.roots) for row in matrix.T]
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    np.testing.assert_array_equal(trees.predict(matrix), actual)


@pytest.mark.parametrize("depth", [0, 1, 5, 6, 9])
def test_block_routing_matches_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    size = 2 ** (depth + 1) - 1
    nodes = np.arange(size)[:, None]
    is_split = (nodes < size // 2) & (nodes % 7 != 4)
    conditions = rng.integers(5, size=size), rng.integers(0, 255, size, np.uint8)
    children = np.where(is_split, 2 * nodes + [1, 2], nodes)
    tree = TreeEnsemble(np.zeros(1, int), *conditions, children, rng.normal(size=size))
    bins = rng.integers(0, 256, (5, 2000), np.uint8)
    np.testing.assert_array_equal(
        TreeRouter(tree).values(bins), tree.value[tree.leaves(bins, 0)]
    )


@pytest.mark.parametrize("n_rows", [0, 40, 200_000])
def test_joint_histogram_marginals_match_per_feature_histograms(n_rows):
    rng = np.random.default_rng(9)
    sizes = [256, 1, 64, 64, 7, 2, 2, 1]
    bins = rng.integers(0, np.c_[sizes], (len(sizes), n_rows)).astype(np.uint8)
    rows = rng.integers(3, size=n_rows), bins, *rng.random((2, n_rows))
    expected = np.zeros((2, 3, len(sizes), 256))
    actual = np.zeros((3, len(sizes), 256, 2))
    splits.add_to_histograms(expected, *rows)
    splits.add_to_joint_histograms(actual, sizes, *rows)
    np.testing.assert_allclose(np.moveaxis(actual, -1, 0), expected, rtol=1e-12)


def test_skewed_input_is_rebalanced_to_one_task_per_core(spark, coarse):
    _, data = coarse
    binned_df = binned_rows.bin_training_rows(data, Binning.fit(data)).repartition(
        50, "fold"
    )

    def count_by_size(block, acc):
        acc[len(block.keys)] += 1, len(block.keys)

    with binned_rows.CachedBlockTable(binned_df, 10**9) as table:
        block_counts, row_counts = table.summed((4001,), count_by_size)
    assert (block_counts.sum(), row_counts.sum()) == (
        spark.sparkContext.defaultParallelism,
        4000,
    )
    assert np.ptp(np.flatnonzero(block_counts)) <= 5


@pytest.mark.parametrize("depth", [0, 1, 3, 5, 6, 8])
def test_step_function_deltas_match_recomputed_predictions(depth, monkeypatch):
    monkeypatch.setattr("plumbline.operators.trees.ensemble._MAX_CURVE_POINTS", 1000)
    rng = np.random.default_rng(depth)
    size = 2 ** (depth + 1) - 1

    def make_random_tree():
        nodes = np.arange(size)[:, None]
        is_split = (nodes < size // 2) & (rng.random((size, 1)) < 0.9)
        children = np.where(is_split, 2 * nodes + [1, 2], nodes)
        conditions = rng.integers(4, size=size), rng.integers(20, size=size) / 2
        return TreeEnsemble(
            np.zeros(1, int), *conditions, children, rng.normal(size=size)
        )

    trees = TreeEnsemble.join([make_random_tree() for _ in range(9)])
    matrix, variants = (
        rng.integers(21, size=shape) / 2 for shape in [(5, 300), (5, 3, 300)]
    )
    actual = list(trees.changes(matrix, variants))
    baseline = trees.predict(matrix)
    expected = [
        trees.predict_variants(matrix, *args) - baseline for args in enumerate(variants)
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert not actual[4].any()


@pytest.mark.parametrize("largest", [5, 5000], ids=["narrow keys", "wide keys"])
def test_rows_sort_by_node_and_bin_for_any_key_width(largest):
    counts = np.array([largest, *[2] * 5000])
    node_ids = np.arange(len(counts)).repeat(counts)
    offsets = (counts.cumsum() - counts).repeat(counts)
    bins = np.random.default_rng(3).integers(0, 256, (2, len(node_ids)), np.uint8)
    order, sorted_bins = splits._sorted_within_nodes(bins, node_ids, offsets)
    np.testing.assert_array_equal(
        order, [np.lexsort((feature_bins, node_ids)) for feature_bins in bins]
    )
    np.testing.assert_array_equal(sorted_bins, np.take_along_axis(bins, order, axis=1))


def test_deep_tree_routing_matches_traversal_across_large_block_slices():
    rng = np.random.default_rng(10)
    nodes = np.arange(1023)[:, None]
    conditions = rng.integers(5, size=1023), rng.integers(0, 64, 1023, np.uint8)
    children = np.where(nodes < 511, 2 * nodes + [1, 2], nodes)
    tree = TreeEnsemble(np.zeros(1, int), *conditions, children, rng.normal(size=1023))
    bins = rng.integers(0, 64, (5, 70_000), np.uint8)
    np.testing.assert_array_equal(
        TreeRouter(tree).values(bins), tree.value[tree.leaves(bins, 0)]
    )


def test_training_rows_are_packed_losslessly_into_one_block_per_task(spark, coarse):
    _, data = coarse
    binned_df = binned_rows.bin_training_rows(data, Binning.fit(data))
    with binned_rows.CachedBlockTable(binned_df, 10**9) as table:
        stored = table.read(spark).toArrow()
    assert len(stored) == table.tasks
    actual = binned_rows.RowBlock.join(
        list(binned_rows.unpack_blocks(stored.to_batches()))
    ).batch()
    assert (
        actual.sort_by("key").to_pylist()
        == binned_df.toArrow().sort_by("key").to_pylist()
    )


@pytest.mark.parametrize("n_cuts", [0, 1, 63, 255])
def test_bin_assignment_uses_inclusive_upper_bounds(n_cuts):
    upper_bounds = np.append(np.arange(n_cuts), [np.inf] * (256 - n_cuts))
    values = np.append(np.arange(-2, 520) / 2, [-np.inf, np.inf])
    (actual,) = Binning(upper_bounds[None]).bins(values[None])
    np.testing.assert_array_equal(actual, upper_bounds.searchsorted(values))


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_incremental_root_histograms_match_full_recomputation(
    coarse, monkeypatch, depth
):
    _, data = coarse
    configs = [boosting.FitConfig(1.0, depth), boosting.FitConfig(0.3, 2, held_out=1)]
    aggregated_roots = []

    def spy_histograms(table, binning, growth, nodes, sample):
        aggregated_roots.extend(nodes["tree"][nodes["depth"] == 0])
        return _histograms(table, binning, growth, nodes, sample)

    monkeypatch.setattr(
        "plumbline.operators.trees.in_place._histograms", spy_histograms
    )
    incremental = boosting.boost(data, configs, 3)
    assert aggregated_roots == [0, 1]
    monkeypatch.setattr(boosting, "MAX_CELLS", 2 * Binning.fit(data).ends.size - 1)
    for config, expected in boosting.boost(data, configs, 3).items():
        actual_trees = incremental[config].model(3).trees
        expected_trees = expected.model(3).trees
        np.testing.assert_array_equal(actual_trees.threshold, expected_trees.threshold)
        np.testing.assert_allclose(actual_trees.value, expected_trees.value, 0, 1e-10)
    assert aggregated_roots == [0, 1] * 4


@pytest.mark.parametrize(("n_folds", "bytes_per_row"), [(5, 14), (300, 17)])
def test_cached_blocks_are_bit_packed_losslessly(n_folds, bytes_per_row):
    rng = np.random.default_rng(11)
    sizes = [256, 64, 64, 64, 1, 7, *[2] * 8]
    bins = rng.integers(0, np.c_[sizes], (len(sizes), 5000)).astype(np.uint8)
    folds = rng.integers(n_folds, size=5000, dtype=np.int32)
    block = boosting._ResidualBlock(folds, bins, rng.normal(size=(1, 5000)))
    serialized = pickle.dumps(block)
    assert len(serialized) // 5000 == bytes_per_row
    for actual, expected in zip(pickle.loads(serialized), block, strict=True):
        np.testing.assert_array_equal(actual, expected)


def test_cached_residuals_update_between_rewrites_and_survive_eviction(
    coarse, monkeypatch
):
    pdf, data = coarse
    calls = []
    update = binned_rows.CachedBlockTable.update
    rewrite = boosting._rewritten

    def update_and_evict(table, transform):
        update(table, transform)
        table._blocks.unpersist(blocking=True)
        calls.append("cache")

    def spy_rewrite(blocks, pending):
        calls.append(len(pending[0]))
        return rewrite(blocks, pending)

    monkeypatch.setattr(boosting, "_TREES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "_rewritten", spy_rewrite)
    monkeypatch.setattr(binned_rows.CachedBlockTable, "update", update_and_evict)
    model = boosting.train_boosting(data, 0.2, 2, 15)
    assert calls == [2, 2, "cache", 4, "cache", "cache", "cache"]
    x = pdf[list("abc")].to_numpy()
    y = pdf.y.to_numpy()
    expected = np.full(len(y), y.mean())
    for _ in range(15):
        expected += 0.2 * fit_predict_greedy_tree(x, y - expected, np.ones(len(y)), 2)
    np.testing.assert_allclose(predictions(model, data).prediction, expected, 0, 1e-10)


def test_fits_are_distributed_across_blocks_without_changing_block_length(
    coarse, monkeypatch
):
    _, data = coarse
    configs = [
        boosting.FitConfig(0.2, 3),
        boosting.FitConfig(0.5, 1, 0),
        boosting.FitConfig(0.1, 2, 4),
    ]
    monkeypatch.setattr(boosting, "_TREES_PER_UPDATE", 2)
    expected = boosting.boost(data, configs, 7)
    block_lengths = []
    stack_blocks = boosting._stacked

    def spy_stack_blocks(*args):
        block_lengths.extend(
            len(block.folds) // 4 for block in stack_blocks(*args).collect()
        )
        return stack_blocks(*args)

    monkeypatch.setattr(boosting, "_ERRORS_PER_BLOCK", 8000)
    monkeypatch.setattr(boosting, "_stacked", spy_stack_blocks)
    for config, actual in boosting.boost(data, configs, 7).items():
        assert (
            actual.model(7).trees.to_bytes()
            == expected[config].model(7).trees.to_bytes()
        )
        np.testing.assert_array_equal(actual.errors, expected[config].errors)
    assert block_lengths == [4000, 4000]
