"""Tests for quantiles, histograms, densities and correlations on edge-case distributions."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from plumbline.operators.summary import RANK_ERROR, quantiles, value_buckets
from plumbline.sources.tables import create_small_df
from tests import brute_force


def make_single_column_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "x double")


def test_quantiles_are_exact_across_distributions(spark):
    rng, n = np.random.default_rng(1), 40_000
    columns = {
        "normal": rng.normal(size=n),
        "many magnitudes": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-99, 99, n),
        "crowded": 1e9 + rng.random(n) ** 20,
        "a.hot `value`": np.where(rng.random(n) < 1 / 3, 0.5, rng.random(n)),
        "ids": np.arange(n) + 70_000_000_000,
        "zeros": rng.choice([0.0, -0.0, 5e-324], n),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(5)
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    buckets = value_buckets(df, list(columns))
    exact, approx = (
        quantiles(df, buckets, probabilities, error) for error in (0.0, RANK_ERROR)
    )
    for name, values in columns.items():
        np.testing.assert_allclose(
            exact[name], np.quantile(values, probabilities), rtol=1e-12
        )
        for estimate, p in zip(approx[name], probabilities):
            brute_force.assert_near_rank(values, estimate, p)
