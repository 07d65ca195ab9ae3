"""Tests for exact deduplication, covering parity with the reference SQL and edge cases."""

import hashlib

from pyspark.sql.functions import length

from plumbline.llm import jobs, jobs_sql
from plumbline.llm.__main__ import main
from plumbline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, documents, to_sorted_tuples

LONG_TEXT = "word " * 400_000
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, "Ab"),
        (4, "aB"),
        (None, "ab"),
        (5, "ab "),
        (6, "Éa"),
        (7, "éa"),
    ],
    *[
        (8, "éA"),
        (9, "twice"),
        (9, "twice"),
        (9, "same id"),
        (None, "no id"),
        (None, "No id"),
    ],
    *[(10, LONG_TEXT), (11, LONG_TEXT.upper()), (12, LONG_TEXT + "x")],
]


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_sql(jobs_sql.EXACT_COPIES, medium_dir)
    assert_same_rows(jobs.exact_copies(spark, medium_dir), expected)


def test_job_runs_from_cli(spark, small_dir, tmp_path):
    main(["exact_copies", small_dir, str(tmp_path)])
    output_df = spark.read.parquet(f"{tmp_path}/results/exact_copies")
    assert_same_rows(output_df, run_sql(jobs_sql.EXACT_COPIES, small_dir))


def test_handles_edge_case_rows(spark):
    actual = find_exact_duplicates(documents(spark, EDGE_CASE_ROWS)).collect()
    assert to_sorted_tuples(row[:4] for row in actual) == [
        *[(None, None, 2, False), (None, None, 2, True), (None, 4, 3, False)],
        *[
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 4, 3, False),
            (4, 4, 3, True),
            (5, 5, 1, True),
        ],
        *[(6, 6, 1, True), (7, 8, 2, False), (8, 8, 2, True)],
        *[(9, 9, 1, True), (9, 9, 2, False), (9, 9, 2, True)],
        *[(10, 11, 2, False), (11, 11, 2, True), (12, 12, 1, True)],
    ]
    digests = {row.doc_id: row.digest for row in actual}
    assert digests[1] == hashlib.sha256(b"").hexdigest()
    assert digests[6] == hashlib.sha256("Éa".encode()).hexdigest()


def test_deduplication_keeps_one_full_row_per_text(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs)
    rows = deduped_df.collect()
    assert deduped_df.dtypes == docs.dtypes and {row[2:] for row in rows} == {
        CONFLICTING_COLUMN_NAMES
    }
    assert [row[0] for row in to_sorted_tuples(rows)] == [
        None,
        2,
        4,
        5,
        6,
        8,
        9,
        9,
        11,
        12,
    ]


def test_handles_hash_collisions_and_skew_across_partitions(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"t{i % 100:02}") for i in range(900)]
    actual = find_exact_duplicates(documents(spark, rows, 20), digest=length).collect()
    groups = [[i for i, other_text in rows if other_text == text] for _, text in rows]
    expected = [
        (i, max(ids), len(ids), i == max(ids), 3) for i, ids in enumerate(groups)
    ]
    assert to_sorted_tuples(actual) == expected


def test_handles_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
