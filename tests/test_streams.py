"""Streaming jobs produce the same tables regardless of batch boundaries, restarts and replays."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from plumbline.plans.inputs_sql import build_cleaning_query, build_prediction_ctes
from plumbline.streaming import (
    monitoring,
    monitoring_sql,
    scoring,
    scoring_sql,
)
from tests.brute_force import fit_least_squares
from tests.comparing import assert_same_rows, run_sql
from tests.rough_tables import add_file


def backdate_file(path):
    """Set the file's timestamps to 30 days ago to simulate a late-arriving file."""
    mtime = time.time() - 30 * 24 * 3600
    os.utime(path, (mtime, mtime))


def run_with_restart(spark, job, table_name, source_dir, work_dir):
    """Run the job on half the rows, simulate a crash before the batch commits, then restart it.

    The remaining rows arrive in a backdated file. A newer model is also published before the
    restart, and the resumed stream must not switch to it.
    """
    rows, models = (
        pq.read_table(f"{source_dir}/{table}.parquet")
        for table in (table_name, "saved_models")
    )
    data_dir = work_dir / "data"
    output_dir = work_dir / "output"
    midpoint = len(rows) // 2
    add_file(data_dir, "saved_models", models)
    add_file(data_dir, table_name, rows[midpoint:])
    assert not job(spark, str(data_dir), str(output_dir)).isEmpty()

    (commits_dir,) = output_dir.glob("*.progress/commits")
    for commit_file in commits_dir.iterdir():
        commit_file.unlink()
    linear_model = next(
        row for row in models.to_pylist() if row["features"] and not row["trees"]
    )
    newer_model = linear_model | {"model_id": 999, "training_date": "20990101_000000"}
    add_file(data_dir, "saved_models", models.from_pylist([newer_model], models.schema))
    n_duplicates = 0 if table_name == "block_csv_lines" else 40
    backdate_file(add_file(data_dir, table_name, rows[: midpoint + n_duplicates]))
    return job(spark, str(data_dir), str(output_dir))


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (scoring.stream_predict, "new_blocks", scoring_sql.STREAM_PREDICT),
        (
            scoring.stream_latest_predictions,
            "new_blocks",
            scoring_sql.STREAM_LATEST_PREDICTIONS,
        ),
        (
            monitoring.stream_daily_profile,
            "new_blocks",
            monitoring_sql.STREAM_DAILY_PROFILE,
        ),
        (
            monitoring.stream_model_metrics,
            "block_updates",
            monitoring_sql.STREAM_MODEL_METRICS,
        ),
    ],
    ids=["answers", "current_values", "daily_profile", "daily_metrics"],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, small_dir, tmp_path, job, table, statement
):
    actual = run_with_restart(spark, job, table, small_dir, tmp_path)
    assert_same_rows(actual, run_sql(statement, small_dir))


def test_incremental_fit_matches_batch_fit(spark, rough_dir, tmp_path):
    dedup_sql = f"SELECT DISTINCT ON (update_id) * FROM ({build_cleaning_query('block_updates')})"
    statement = f"""WITH RECURSIVE {build_prediction_ctes(f"({dedup_sql} WHERE median_house_value <= 500000)")}
        SELECT list(x ORDER BY feature_index) AS x, list(feature ORDER BY feature_index) AS names,
            median_house_value AS y
        FROM inputs JOIN numbered USING (row_no) JOIN terms USING (feature_index) GROUP BY row_no, y
    """
    pdf = run_sql(statement, rough_dir).to_pandas()
    expected = (
        fit_least_squares(np.stack(pdf.x), pdf.y).terms(pdf.names[0]).assign(n=len(pdf))
    )
    job = monitoring.stream_refit_linear
    assert_same_rows(
        run_with_restart(spark, job, "block_updates", rough_dir, tmp_path), expected
    )


def test_streams_single_file_and_restores_session_state(spark, small_dir, tmp_path):
    original_conf = spark.conf.getAll
    actual = scoring.stream_predict(spark, small_dir, str(tmp_path))
    assert_same_rows(actual, run_sql(scoring_sql.STREAM_PREDICT, small_dir))
    assert spark.conf.getAll == original_conf and not spark.streams.active
    assert "RocksDB" in (tmp_path / "answers.progress/offsets/0").read_text()
