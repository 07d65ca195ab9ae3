"""Tests for the operators on a non-housing dataset, following the README usage."""

import json

import pytest

from plumbline.operators import categories
from plumbline.operators.cleaning import filter_valid_labels
from plumbline.operators.evaluation import score
from plumbline.operators.model import BOOSTING, ELASTIC_NET, FOREST, LINEAR
from plumbline.operators.split import split_by_key
from plumbline.operators.training_set import TrainingSet

INPUTS = ["size", "age", "town"]
GRIDS = {
    LINEAR: {},
    ELASTIC_NET: {"alpha": [0.1, 1.0], "l1_ratio": [0.5]},
    FOREST: {"max_depth": [2, 8], "max_features": [0.7], "n_estimators": [10]},
    BOOSTING: {"learning_rate": [0.3], "max_depth": [1, 4], "n_estimators": [5, 20]},
}


@pytest.fixture(scope="module")
def rows(spark):
    offers_df = spark.range(3000).selectExpr(
        "'offer-' || id AS id",
        "pmod(hash(id), 100) AS size",
        "if(id % 40 = 0, NULL, float(id % 17)) AS age",
        "array('north', 'south', 'east')[int(id % 3)] AS town",
    )
    labelled_df = offers_df.selectExpr(
        "*", "pow(size - 50, 2) + if(town = 'east', 60 * age, 0) AS price"
    )
    return split_by_key(filter_valid_labels(labelled_df, "price"), key="id", seed=42)


def test_rejects_high_cardinality_categorical_column(rows, monkeypatch):
    monkeypatch.setattr(categories, "MAX_LISTED_CATEGORIES", 1000)
    with pytest.raises(ValueError, match="too many categories"):
        TrainingSet.prepare(rows, "price", ["size", "id"])
