"""Folds that share scans produce the same preprocessing and errors as folds run separately."""

import hashlib
import math
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col
from plumbline.operators.preparation import Ratio
from plumbline.operators.summary import (
    refine_median_buckets,
    quantiles,
    value_buckets,
    merge_other_folds,
)
from plumbline.operators.training_set import DEFAULT_SEED
from plumbline.sources.tables import create_small_df

SCHEMA = "id bigint, y double, rooms double, homes int, flag double, town string"
INPUTS = ["rooms", "homes", "flag", "town"]
RATIOS = [Ratio("per_home", "rooms", "homes")]
FOLDS = 3


def expected_fold(key):
    return (
        int(hashlib.md5(f"{DEFAULT_SEED}:{key}".encode()).hexdigest()[:8], 16) % FOLDS
    )


def make_edge_case_records():
    """Generate records with missing values, duplicate ids, and a flag and town unique to fold 1."""
    rng, records = np.random.default_rng(3), []
    for key in range(240):
        rooms = rng.uniform(5, 50)
        homes = int(rng.integers(0, 6))
        y = None if key == 7 else 3 * rooms + rng.normal()
        is_rare = expected_fold(key) == 1 and key % 4 == 0
        rooms = {0: None, 1: math.nan, 2: -math.inf}.get(key % 19, rooms)
        town = "Isle" if is_rare else [None, "", "Åby", "Zell", "Zell"][key % 5]
        records.append(
            (key, y, rooms, homes if key % 23 else None, 1e9 if is_rare else 0.1, town)
        )
    return [*records, *records[:20], (999, None, None, None, None, None)]


TABLES = {
    "odd rows": make_edge_case_records(),
    "an overflowing square": [
        *make_edge_case_records(),
        (1000, 50.0, 20.0, 2, 1e200, "Zell"),
    ],
    "many categories": [
        (key, key % 7.0, key % 11.0, key % 5, 0.1, f"town {key % 400}")
        for key in range(900)
    ],
    "an empty fold": [
        (
            key,
            key % 7.0,
            0.3 + expected_fold(key),
            expected_fold(key),
            None if key % 2 else 0.7,
            None,
        )
        for key in range(40)
        if expected_fold(key) != 1
    ],
}


@pytest.fixture
def actions(spark, monkeypatch):
    """Record each DataFrame on which collect() or toArrow() is called."""
    df_class, collected_dfs = type(spark.range(0)), []

    def make_spy(action):
        return lambda df: collected_dfs.append(df) or action(df)

    for name in "collect", "toArrow":
        monkeypatch.setattr(df_class, name, make_spy(getattr(df_class, name)))
    return collected_dfs


def test_out_of_fold_medians_are_exact_without_extra_scans(spark, actions):
    rng, n = np.random.default_rng(1), 20_001
    folds = rng.integers(0, FOLDS, n)
    columns = {
        "apart": rng.normal(size=n) + 3 * folds,
        "crowded": 1e9 + rng.random(n) ** 20,
        "hot": np.where(rng.random(n) < 1 / 3, 0.5, rng.random(n)),
        "zeros": rng.choice([0.0, -0.0, 5e-324], n),
    }
    schema = "fold int, " + ", ".join(f"{name} double" for name in columns)
    df = create_small_df(spark, zip(folds, *columns.values()), schema)
    buckets = value_buckets(df, list(columns), FOLDS)
    buckets = refine_median_buckets(df, buckets, range(FOLDS))
    actions.clear()
    for fold in range(FOLDS):
        train_buckets = {
            name: merge_other_folds(parts, fold) for name, parts in buckets.items()
        }
        for name, actual in quantiles(
            df.where(col("fold") != fold), train_buckets, [0.5]
        ).items():
            np.testing.assert_allclose(
                actual, np.median(columns[name][folds != fold]), rtol=1e-15
            )
    assert not actions
