"""Tests for the accuracy of tree-based jobs on held-out data."""

import json

import numpy as np
import pandas as pd
import pytest

from plumbline import housing
from plumbline.plans import fitting
from tests import brute_force
from tests.brute_force import fit_least_squares, prepare, rmse


@pytest.fixture(scope="module")
def sides(medium_dir):
    pdf = brute_force.load_split_blocks(medium_dir)
    return pdf[~pdf.is_test], pdf[pdf.is_test]


@pytest.fixture(scope="module")
def linear(sides):
    train_pdf, _ = sides
    model = fit_least_squares(prepare(train_pdf, train_pdf), train_pdf[housing.LABEL])
    return lambda pdf: model(prepare(train_pdf, pdf))


@pytest.fixture(scope="module")
def bar(sides, linear):
    """Return the RMSE threshold for tree models: 15% below the least-squares baseline."""
    return 0.85 * rmse(linear(sides[1]) - sides[1][housing.LABEL])


def test_random_forest_outperforms_linear_baseline(spark, medium_dir, sides, bar):
    scored_pdf = fitting.fit_random_forest(spark, medium_dir).toPandas()
    assert sorted(scored_pdf.block_id) == sorted(sides[1].block_id)
    assert scored_pdf.prediction.between(
        *sides[0][housing.LABEL].agg(["min", "max"])
    ).all()
    assert rmse(scored_pdf.prediction - scored_pdf.actual) < bar
