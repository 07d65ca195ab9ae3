"""Test that the approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest

from plumbline import housing
from plumbline.plans import exploration, features, splitting
from tests import brute_force
from tests.brute_force import assert_near_rank
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module", params=["rough_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(data_dir):
    return brute_force.load_split_blocks(data_dir)


def test_approx_describe_is_within_error_bounds(spark, data_dir, rows):
    summary = exploration.approx_describe(spark, data_dir).collect()
    assert sorted(row.column_name for row in summary) == sorted(housing.NUMERIC_COLUMNS)
    for row in summary:
        values = rows[row.column_name].dropna()
        exact = len(values), values.mean(), values.std(), values.min(), values.max()
        assert (
            row.n,
            row.mean,
            row.std,
            row.min_value,
            row.max_value,
        ) == pytest.approx(exact)
        for estimate, p in (row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75):
            assert_near_rank(values, estimate, p)


def test_whiskers_are_exact_given_approximate_quartiles(spark, data_dir, rows):
    box_stats = exploration.approx_box_stats(spark, data_dir).collect()
    assert len(box_stats) == rows.ocean_proximity.nunique()
    for box in box_stats:
        values = rows[housing.LABEL][rows.ocean_proximity == box.ocean_proximity]
        for estimate, p in (box.q1, 0.25), (box.median, 0.5), (box.q3, 0.75):
            assert_near_rank(values, estimate, p)
        margin = 1.5 * (box.q3 - box.q1)
        inliers = values[values.between(box.q1 - margin, box.q3 + margin)]
        assert (box.n, box.n_outliers) == (len(values), len(values) - len(inliers))
        assert (box.whisker_lo, box.whisker_hi) == (inliers.min(), inliers.max())


def test_approx_kde_is_close_to_exact_density(spark, data_dir, rows):
    densities = exploration.approx_kde(spark, data_dir).toPandas().sort_values("point")
    assert len(densities) == 200 * len(housing.NUMERIC_COLUMNS)
    for column_name, curve in densities.groupby("column_name"):
        values = rows[column_name].dropna()
        grid = np.linspace(values.min(), values.max(), 200)
        exact = brute_force.density(values, grid)
        np.testing.assert_allclose(curve.x, grid, atol=1e-9)
        np.testing.assert_allclose(curve.density, exact, atol=0.001 * exact.max())
        assert (curve.density >= 0).all()


def test_imputes_missing_values_with_approximate_medians(
    spark, data_dir, rows, tmp_path
):
    imputation_stats = features.approx_impute_median(
        spark, data_dir, str(tmp_path)
    ).collect()
    for row in imputation_stats:
        train_values = rows[row.column_name][~rows.is_test].dropna()
        assert (row.n, row.n_filled) == (
            len(train_values),
            rows[row.column_name].isna().sum(),
        )
        assert_near_rank(train_values, row.fill_value, 0.5)
    expected = rows.fillna(
        {row.column_name: row.fill_value for row in imputation_stats}
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/filled"), expected, rtol=0)


def test_stable_split_holds_out_about_20_percent_of_each_group(spark, data_dir, rows):
    split = splitting.approx_stable_split(spark, data_dir).toPandas()
    assignments = split.merge(rows[["block_id", "stratum", "county_code"]]).assign(
        whole=1
    )
    assert len(assignments) == len(rows) == len(split)
    for group_col in "whole", "stratum", "county_code":
        counts = assignments.groupby(group_col).is_test.agg(["sum", "size"])
        assert (
            (counts["sum"] - counts["size"] / 5).abs() <= 2 * counts["size"] ** 0.5 + 2
        ).all()


def test_split_assignment_is_stable_when_table_changes(spark, small_dir, rough_dir):
    original_split = splitting.approx_stable_split(spark, small_dir).toPandas()
    dirty_split = splitting.approx_stable_split(spark, rough_dir).toPandas()
    joined = original_split.merge(dirty_split, on="block_id")
    assert (
        len(original_split) != len(dirty_split)
        and (joined.stratum_x != joined.stratum_y).any()
    )
    assert (joined.is_test_x == joined.is_test_y).all()
