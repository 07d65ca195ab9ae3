"""Test the pipeline end to end on synthetic documents with one test case per stage."""

import random

import pytest

import corpus_pipeline
from plumbline.llm.tables import materialize
from tests.llm.corpora import table, vocabulary

SCHEMA = "doc_id long, text string, lang string, source string"


def write_tables(spark, data_dir, document_rows, benchmark_rows):
    table(spark, document_rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(8)
    words = {
        "aa": vocabulary(900, "abcdefghijklm"),
        "bb": vocabulary(900, "nopqrstuvwxyz"),
    }
    languages = ["aa", "bb"] * 20
    texts = [" ".join(rng.choices(words[language], k=150)) for language in languages]
    benchmark_text, long_text = (
        " ".join(rng.choices(words["aa"], k=k)) for k in (25, 100_000)
    )
    rows = [(i, texts[i], languages[i], f"s{i % 7}") for i in range(38)]
    rows += [rows[5], (None, texts[39], None, None), (40, long_text, "aa", None)]
    rows += [(50, None, "aa", "s0"), (51, "", None, None), (52, "1 2 3", "bb", "s0")]
    rows += [(60, texts[0].upper(), "aa", "s1"), (70, f"{texts[1]} more", "bb", "s2")]
    rows += [(80, f"{texts[38]} {benchmark_text}", "aa", "s3")]
    return write_tables(
        spark, tmp_path_factory.mktemp("planted"), rows, [(1, benchmark_text)]
    )


def test_each_stage_drops_only_expected_documents(spark, planted):
    docs_df, dropped_ids = spark.read.parquet(f"{planted}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, planted))
        assert (
            filtered_df.schema == docs_df.schema
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        dropped_ids.append(
            sorted(row.doc_id for row in docs_df.exceptAll(filtered_df).collect())
        )
        docs_df = filtered_df
    assert dropped_ids == [[50, 51, 52], [0, 5], [70], [80]]


def test_packs_all_retained_documents(spark, planted):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, planted).collect()}
    assert packed_ids == {None, *range(1, 38), 40, 60}


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
