"""End-to-end tests for the user workflow, from CSV files to a saved model and predictions."""

import re
from pathlib import Path

import pandas as pd
import pytest

from plumbline import cli
from plumbline.plans.scoring_sql import PREDICT_CSV, PREDICT_SAVED_MODEL

CHARTS = (
    *("numeric_distributions", "geographic_prices", "correlation_matrix"),
    *("income_vs_price", "target_distribution", "ocean_proximity_boxplot"),
)


def write_files(table_path: str, output_dir: Path) -> str:
    output_dir.mkdir()
    for name, lines in (
        pd.read_parquet(table_path).sort_values("line_no").groupby("file_name")
    ):
        (output_dir / name).write_bytes("".join(lines.line_text + "\n").encode())
    return str(output_dir)


def test_predicting_before_training_fails(spark, tmp_path, caplog):
    assert cli.main(["predict", *[str(tmp_path)] * 3]) == 1
    assert "train one first" in caplog.text


def test_cli_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "describe_numeric" in capsys.readouterr().out
    arguments = [
        "run",
        "describe_numeric",
        small_dir,
        str(tmp_path),
        "--set",
        "table=new_blocks",
    ]
    assert cli.main(arguments) == 0
    assert "request_id" in set(
        pd.read_parquet(tmp_path / "results/describe_numeric").column_name
    )
