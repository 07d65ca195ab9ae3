"""Tests for stratified splitting: strata, exact quotas and independence from row order."""

import hashlib
import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.operators.split import TEST_FRACTION, split_by_strata, stratum_quotas
from plumbline.plans.inputs import TrainTestSplit, income_category
from plumbline.sources.tables import create_small_df


def test_income_category_upper_bounds_are_inclusive(spark):
    incomes = [-1.0, 0.0, 1.5, 1.6, 3.0, 6.0, 6.1, None, math.nan, math.inf]
    df = create_small_df(
        spark, [(income,) for income in incomes], "median_income double"
    )
    actual = [category for (category,) in df.select(income_category()).collect()]
    assert actual == [None, None, 1, 2, 2, 4, 5, None, None, None]


@settings(database=None)
@given(st.dictionaries(st.integers(0, 9), st.integers(1, 10**13), min_size=1))
def test_quotas_sum_to_test_size_and_are_proportional_within_one_row(sizes):
    quotas = stratum_quotas(sizes, TEST_FRACTION)
    total = sum(sizes.values())
    n_test = -(-total // 5)
    assert sum(quotas.values()) == n_test
    assert all(
        abs(quotas[stratum] * total - n * n_test) < total
        for stratum, n in sizes.items()
    )


def test_quota_ties_are_broken_by_lowest_stratum_key():
    assert stratum_quotas({3: 2, 1: 2}, TEST_FRACTION) == {1: 1, 3: 0}


@pytest.mark.parametrize(
    ("n", "partitions"), [(0, 1), (1, 1), (7, 4), (30_011, 1), (30_011, 13)]
)
def test_split_selects_lowest_hashes_per_stratum(spark, n, partitions):
    df = spark.range(n, numPartitions=partitions).selectExpr(
        "id", "int(id * id % 7) AS stratum"
    )
    actual = {
        row.id
        for row in split_by_strata(df, "id", "stratum", 5).where("is_test").collect()
    }

    quotas = stratum_quotas(Counter(key * key % 7 for key in range(n)), TEST_FRACTION)
    expected = set()
    for key in sorted(
        range(n), key=lambda key: hashlib.md5(f"5:{key}".encode()).hexdigest()
    ):
        if quotas[key * key % 7]:
            quotas[key * key % 7] -= 1
            expected.add(key)
    assert actual == expected


def test_split_drops_helper_columns_and_rejects_label_as_input(spark, small_dir):
    split = TrainTestSplit.read(spark, small_dir)
    assert not {"stratum", "is_test"} & {*split.train.columns, *split.test.columns}
    with pytest.raises(ValueError, match="cannot also be an input"):
        split.prepare(inputs=["median_house_value"], ratios=())
