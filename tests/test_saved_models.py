"""Tests for saving, loading and explaining stored models. File corruption is simulated."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from plumbline.operators.evaluation import score
from plumbline.operators.model import LINEAR, Model, ModelError
from plumbline.operators.preparation import Preparation, Scale
from plumbline.operators.scoring import predict
from plumbline.plans.fitting import fit_gbt
from plumbline.plans.inputs import new_blocks, saved_models
from plumbline.plans.scoring import predict_csv, predict_saved_model
from plumbline.sources.model_store import (
    load_model,
    load_latest_model,
    save_model,
    try_load_model,
)
from plumbline.streaming.scoring import stream_predict
from tests.rough_tables import add_file

PREPARATION = Preparation(
    {"x": 0.1}, (), {"x": Scale(1 / 3, 2.0)}, {"kind": ("", "ü|")}
)
MODEL = Model(LINEAR, PREPARATION, 1.5, np.array([0.1, 0.0, -1e-300]))


def test_saved_model_round_trips_exactly(spark, tmp_path):
    info = save_model(spark, MODEL, str(tmp_path), cv_rmse=2.5, test_rmse=3.0)
    loaded, loaded_info = load_model(spark, info.folder)
    assert loaded_info == info and info.features == ["x", "kind_", "kind_ü|"]
    assert (loaded.family, loaded.intercept, loaded.preparation) == (
        LINEAR,
        1.5,
        PREPARATION,
    )
    assert loaded.weights.tolist() == MODEL.weights.tolist()
    assert json.loads(Path(info.preparation_file).read_text())["fills"] == {"x": 0.1}


def test_runs_saved_in_same_second_do_not_overwrite_each_other(spark, tmp_path):
    runs = [
        save_model(spark, replace(MODEL, intercept=k), str(tmp_path), 1.0)
        for k in range(3)
    ]
    assert len({run.training_date for run in runs}) == 3
    assert [load_model(spark, run.folder)[0].intercept for run in runs] == [0, 1, 2]
    assert load_latest_model(spark, str(tmp_path))[0].intercept == 2


@pytest.mark.parametrize("name", ["info.json", "model.json", "preparation.json"])
@pytest.mark.parametrize("content", [None, "", "{}", '{"cut'])
def test_corrupt_run_is_logged_and_skipped(spark, tmp_path, caplog, name, content):
    older, newer = (save_model(spark, MODEL, str(tmp_path), 1.0) for _ in range(2))
    Path(newer.folder, f".{name}.crc").unlink()
    Path(newer.folder, name).unlink()
    if content is not None:
        Path(newer.folder, name).write_text(content)
    assert try_load_model(spark, newer.folder) is None
    assert "cannot load" in caplog.text
    assert load_latest_model(spark, str(tmp_path))[1] == older


@pytest.mark.parametrize("job", [predict_saved_model, predict_csv, stream_predict])
def test_scoring_fails_fast_without_complete_saved_model(
    spark, small_dir, tmp_path, job
):
    table = pq.read_table(f"{small_dir}/saved_models.parquet")
    add_file(tmp_path, "saved_models", table.filter(table["features"].is_null()))
    with pytest.raises(ModelError, match="no complete saved model"):
        job(spark, str(tmp_path))


def test_scoring_reports_missing_input_column(spark, small_dir):
    _, model = saved_models(spark, small_dir).newest()
    with pytest.raises(ValueError, match="households"):
        predict(model, new_blocks(spark, small_dir).drop("households"))


@pytest.mark.parametrize("nodes", [0, 10**6], ids=["as tables", "in memory"])
def test_breaks_date_ties_by_highest_id_and_rejects_cyclic_tree(
    spark, small_dir, tmp_path, limit_tree_nodes, nodes
):
    limit_tree_nodes(nodes)
    table = pq.read_table(f"{small_dir}/saved_models.parquet")
    valid_row = next(row for row in table.to_pylist() if row["features"])
    cyclic_node = {
        "feature_index": 0,
        "threshold": 0.0,
        "left_node": 0,
        "right_node": 0,
    }
    cyclic_overrides = {
        "model_id": 1,
        "trees": [{"weight": 1.0, "nodes": [cyclic_node]}],
    }
    rows = [
        valid_row | {"model_id": 2},
        valid_row | {"model_id": 3},
        valid_row | cyclic_overrides,
    ]
    add_file(tmp_path, "saved_models", pa.Table.from_pylist(rows, table.schema))
    models = saved_models(spark, str(tmp_path))
    assert models.newest()[0] == 3
    assert sorted(models.load([1, 2, 3])) == [2, 3]


def test_model_with_mismatched_features_cannot_be_published(spark, small_dir):
    with pytest.raises(ModelError, match="features"):
        saved_models(spark, small_dir).new_row(MODEL)
