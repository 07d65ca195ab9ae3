"""Tests for upserts, versioned tables, skewed joins and the shared directory."""

from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from plumbline.operators.lookup import join_lookup
from plumbline.operators.merge import with_merge_columns, upsert
from plumbline.session import get_shared_dir
from plumbline.sources.tables import create_small_df
from plumbline.sources.versions import UpsertTable, VersionedTable
from tests.comparing import assert_same_rows


def test_upsert_replaces_entire_row_with_latest_update(spark):
    timestamp = datetime(2026, 3, 1)
    order_cols = ["at", "update_id"]
    updates_df = create_small_df(
        spark,
        [
            (1, "undated", None, 9),
            (1, "tied", timestamp, 1),
            (1, None, timestamp, 2),
            (3, "new", None, 4),
        ],
        "id int, value string, at timestamp_ntz, update_id int",
    )
    target_df = create_small_df(spark, [(1, "a"), (2, "b")], "id int, value string")
    merged_df = upsert(
        with_merge_columns(target_df, updates_df, order_cols),
        updates_df,
        "id",
        order_cols,
    )
    assert sorted(map(tuple, merged_df.collect())) == [
        (1, None, timestamp, 2, "updated"),
        (2, "b", None, None, "unchanged"),
        (3, "new", None, 4, "inserted"),
    ]


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.commit(spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        table.commit(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert table.read().count() == 3
    table.commit(spark.range(5))
    assert table.read().count() == 5


def test_cleanup_only_removes_versions_from_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").commit(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.commit(spark.range(2))
    table.commit(spark.range(3))
    table.retire_before(2)
    assert list(table.versions()) == [0, 2]


def test_upsert_table_keeps_latest_rows_across_snapshots_and_replays(spark, tmp_path):
    schema, latest = "key int, at int", {}
    table = UpsertTable(
        spark, str(tmp_path), schema, "key", ["at"], batches_per_snapshot=2
    )
    for batch_id, updates in enumerate(
        [{1: 5}, {1: 4, 2: 1}, {2: 3}, {3: 1}, {1: 2, 3: 2}]
    ):
        for _ in range(2):
            table.upsert(create_small_df(spark, updates.items(), schema), batch_id)
        latest |= {key: max(ts, latest.get(key, ts)) for key, ts in updates.items()}
        assert sorted(map(tuple, table.read().collect())) == sorted(latest.items())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_above_broadcast_threshold_matches_plain_join(spark, how):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "if(id % 3 = 0, 8, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(0, 60_000, 2).selectExpr("id AS key", "-id AS found")
    expected = skewed_df.join(lookup_df, "key", how).toArrow()
    assert_same_rows(
        join_lookup(skewed_df, lookup_df, "key", how, broadcast_bytes=0), expected
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_retention_keeps_only_latest_versions_of_current_run(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").commit(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), "id bigint", keep_versions=2)
    for n_rows in range(2, 6):
        table.commit(spark.range(n_rows))
    assert list(table.versions()) == [0, 3, 4] and table.read().count() == 5
