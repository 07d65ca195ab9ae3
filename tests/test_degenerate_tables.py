"""Test degenerate tables with constant columns or no usable training values."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from plumbline.plans import features, features_sql
from tests.comparing import assert_same_rows, run_sql
from tests.rough_tables import add_file

CONSTANTS = {
    "ocean_proximity": None,
    "longitude": None,
    "latitude": 0.1,
    "households": 0.0,
    "median_income": math.nan,
    "median_house_value": 123456.7,
}


@pytest.fixture
def blocks(small_dir):
    return pq.read_table(f"{small_dir}/housing_blocks.parquet")[:150]


@pytest.fixture
def flat_dir(blocks, tmp_path):
    rows = [row | CONSTANTS for row in blocks.to_pylist()]
    add_file(tmp_path, "housing_blocks", pa.Table.from_pylist(rows, blocks.schema))
    return str(tmp_path)


def test_prepare_features_handles_null_and_constant_columns(spark, flat_dir):
    expected = run_sql(features_sql.PREPARE_FEATURES, flat_dir)
    assert_same_rows(features.prepare_features(spark, flat_dir), expected, atol=1e-12)
