"""Tests for the query plan properties that performance at scale depends on."""

import re

import pytest
from plumbline.operators.scoring import predict
from plumbline.plans import exploration, features, splitting
from plumbline.plans.inputs import new_blocks, saved_models

# The JVM interprets longer methods instead of compiling them, which is several times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, explain):
    plan = explain(exploration.ols_line(spark, small_dir))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(median_house_value,500000", plan
    )
    assert "ReadSchema: struct<median_income:double,median_house_value:double>" in plan


@pytest.mark.parametrize(
    "job",
    [
        splitting.stratified_split,
        splitting.kfold_assign,
        features.prepare_features,
    ],
)
def test_splitting_and_preprocessing_avoid_shuffles_sorts_and_udfs(
    spark, small_dir, explain, job
):
    assert not re.search(
        "Exchange|Window|Sort|Python|Arrow", explain(job(spark, small_dir))
    )


def test_tree_scoring_avoids_shuffle(spark, small_dir, explain):
    _, model = saved_models(spark, small_dir).newest()
    plan = explain(predict(model, new_blocks(spark, small_dir)))
    assert "ArrowEvalPython" in plan and "Exchange" not in plan
