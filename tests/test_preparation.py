"""Tests for imputation, ratios, scaling, one-hot encoding and linear solvers on small datasets."""

import json
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.operators.categories import Vocabulary
from plumbline.operators.linear import (
    solve_elastic_net,
    solve_least_squares,
    train_linear,
)
from plumbline.operators.moments import Moments
from plumbline.operators.preparation import (
    Preparation,
    Ratio,
    Scale,
    fit_medians,
    fit_preparation,
)
from plumbline.operators.scoring import predict
from plumbline.operators.training_set import TrainingSet
from plumbline.plans.features import ratio_features
from plumbline.sources.tables import create_small_df
from tests import brute_force

SCHEMA = "y double, rooms double, homes int, flat double, void double, kind string"
INPUTS = ["rooms", "homes", "flat", "void", "kind"]


@pytest.fixture(scope="module")
def fitted(spark):
    records = [
        (1.0, 2.0, 1, 0.1, None, "b"),
        (2.0, 8.0, 2, 0.1, math.nan, "B"),
        (3.0, math.inf, 0, 0.1, None, None),
    ]
    df = create_small_df(spark, records, SCHEMA)
    return fit_preparation(df, "y", INPUTS, [Ratio("per_home", "rooms", "homes")])[0]


def test_median_of_even_count_averages_middle_values(spark):
    values = [1.0, 2.0, 3.0, 10.0, None, math.nan]
    assert fit_medians(create_small_df(spark, zip(values), "x double"), ["x"]) == {
        "x": 2.5
    }


def test_fit_learns_fill_values_scales_and_feature_names(fitted):
    assert fitted.fills == {"rooms": 5.0, "homes": 1.0, "flat": 0.1, "void": 0.0}
    assert fitted.scales["rooms"] == pytest.approx(Scale(5.0, math.sqrt(6)))
    assert fitted.scales["flat"] == Scale(0.1, 1.0)
    assert fitted.scales["per_home"] == Scale(3.0, 1.0)
    assert fitted.feature_names == [*INPUTS[:4], "per_home", "kind_B", "kind_b"]
    assert Preparation.from_record(json.loads(json.dumps(fitted.to_record()))) == fitted


def test_apply_handles_nulls_zeros_and_unseen_categories(spark, fitted):
    records = [(None, None, None, None, None, "b"), (None, 5.0, 0, 1.1, 2.0, "b ")]
    prepared_df = fitted.apply(create_small_df(spark, records, SCHEMA))
    first, second = prepared_df.selectExpr(*fitted.readable_features()).collect()
    assert tuple(first) == (0.0, 0.0, 0.0, 0.0, 2.0, "01")
    assert tuple(second)[2:] == (1.0, 2.0, 0.0, "00")


def test_apply_reports_missing_input_column(spark, fitted):
    with pytest.raises(ValueError, match="lacks the column.*homes"):
        fitted.apply(create_small_df(spark, [], SCHEMA).drop("homes"))


def test_bedrooms_per_room_ratio_can_be_disabled(spark, small_dir):
    actual = ratio_features(spark, small_dir, add_bedrooms_per_room=False)
    assert actual.columns == [
        "block_id",
        "rooms_per_household",
        "population_per_household",
    ]


def test_large_vocabulary_indexes_values_in_sorted_order(spark):
    df = spark.range(5000, numPartitions=6).selectExpr(
        "id", "lpad(id, 4, '0') AS a", "'x' AS b"
    )
    vocabulary = Vocabulary.fit(df.where("id < 4000"), ["a", "b"])
    encoded_df = vocabulary.encode(df, {"a": "first", "b": "second"})
    assert vocabulary.size == 4001
    assert (
        encoded_df.where("first <=> if(id < 4000, id, NULL) AND second = 4000").count()
        == 5000
    )


def test_supports_special_column_names_and_mixed_types(spark):
    df = spark.range(40).selectExpr(
        "decimal(id) AS `a.b`",
        "id % 2 = 0 AS `is ``even```",
        "3 * id + 10 * (id % 2) AS `the y`",
    )
    model = train_linear(TrainingSet.prepare(df, "the y", ["a.b", "is `even`"]))
    assert predict(model, df).where("abs(prediction - `the y`) < 1e-9").count() == 40


def test_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="no labelled rows"):
        TrainingSet.prepare(create_small_df(spark, [], SCHEMA), "y", INPUTS)


def make_collinear_dataset(seed, n):
    """Generate a dataset with a duplicate feature, a constant and a full one-hot encoding."""
    rng = np.random.default_rng(seed)
    numeric = rng.normal(size=(n, 3))
    one_hot = np.eye(3)[rng.integers(3, size=n)]
    x = np.column_stack([numeric, numeric[:, 0], np.ones(n), one_hot])
    y = x @ rng.normal(size=8) + rng.normal(size=n)
    z = np.column_stack([np.ones(n), y - 1, x])
    return x, y, Moments(z.T @ z, 1.0)


@settings(database=None, deadline=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(1, 40))
def test_least_squares_returns_minimum_norm_solution(seed, n):
    x, y, moments = make_collinear_dataset(seed, n)
    expected, (intercept, weights) = brute_force.fit_least_squares(
        x, y
    ), solve_least_squares(moments)
    assert intercept == pytest.approx(expected.intercept, abs=1e-6)
    assert weights == pytest.approx(expected.weights, abs=1e-6)
    expected_rmse = brute_force.rmse(expected(x) - y)
    assert moments.rmse(intercept, weights) == pytest.approx(expected_rmse, abs=1e-5)


@settings(database=None, deadline=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(1, 40), st.floats(0.01, 3), st.floats(0, 1))
def test_elastic_net_satisfies_kkt_conditions(seed, n, alpha, l1_ratio):
    x, y, moments = make_collinear_dataset(seed, n)
    intercept, weights = solve_elastic_net(moments, alpha, l1_ratio)
    residuals = y - intercept - x @ weights
    neg_gradient = x.T @ residuals / n - alpha * (1 - l1_ratio) * weights
    assert residuals.mean() == pytest.approx(0, abs=1e-9)
    assert (np.abs(neg_gradient) <= alpha * l1_ratio + 1e-7).all()
    np.testing.assert_allclose(
        neg_gradient * np.sign(weights), alpha * l1_ratio * (weights != 0), 0, 1e-7
    )
