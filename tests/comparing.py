"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(path.stem)
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual_df: DataFrame,
    expected: pa.Table | pd.DataFrame,
    rtol: float = 1e-9,
    atol: float = 0.0,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats may differ by ``atol`` plus ``rtol`` times the expected column's largest absolute value.
    """
    actual = actual_df.toArrow()
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, actual.schema, preserve_index=False)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            actual_col = actual_col.fill_null(0).to_numpy()
            expected_col = expected_col.fill_null(0).to_numpy()
            tolerance = atol + rtol * np.abs(expected_col).max(initial=0)
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                0,
                tolerance,
                equal_nan=False,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name
