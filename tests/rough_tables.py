"""Copy the sample tables, injecting synthetic edge-case values and data skew for testing."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    None,
    "",
    " INLAND",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\U0001f30a",
    "it's `a.b` \\ ${env:HOME}",
    'x,"y"|z',
]
EDGE_CASE_NUMBERS = [None, np.nan, np.inf, -np.inf, 0.0, -0.0]

# Table name -> (key column that identifies duplicates, columns to leave unchanged).
_TABLE_SPECS = {
    "housing_blocks": ("block_id", ()),
    "block_updates": ("update_id", ("received_at",)),
    "new_blocks": ("request_id", ("received_at",)),
    "lineitem": (None, ("l_orderkey",)),
}


def write_dirty_tables(source_dir: str, target_dir: Path) -> None:
    for table_name in [
        *_TABLE_SPECS,
        "block_csv_lines",
        "new_csv_lines",
        "saved_models",
    ]:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        if table_name in _TABLE_SPECS:
            table = _inject_edge_cases(table, *_TABLE_SPECS[table_name])
        for part in range(3):
            add_file(target_dir, table_name, table.take(np.arange(part, len(table), 3)))


def add_file(data_dir: Path, table_name: str, rows: pa.Table) -> Path:
    """Write rows to a new Parquet part file in the table's directory and return its path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(rows, path)
    return path


def _inject_edge_cases(
    table: pa.Table, key_col: str | None, preserved_cols: tuple[str, ...]
) -> pa.Table:
    rng, rows, first_row_by_key = np.random.default_rng(7), table.to_pylist(), {}
    mutable_fields = [
        field for field in table.schema if field.name not in (key_col, *preserved_cols)
    ]
    skew_values = {
        field.name: rows[len(rows) // 2][field.name] for field in mutable_fields
    }
    for row in rows:
        if rng.random() < 1 / 3:
            row.update(skew_values)
        for field in mutable_fields:
            edge_cases = {
                pa.float64(): EDGE_CASE_NUMBERS,
                pa.string(): EDGE_CASE_STRINGS,
            }.get(field.type)
            if edge_cases and rng.random() < 0.04:
                row[field.name] = edge_cases[rng.integers(len(edge_cases))]
    if key_col:
        rows = [first_row_by_key.setdefault(row[key_col], row) for row in rows]
    return pa.Table.from_pylist(rows, table.schema)
