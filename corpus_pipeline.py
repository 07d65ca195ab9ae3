"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. The first
four are filters that preserve the input schema; see the underlying operators for how nulls, ties
and duplicate rows are handled. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    packing,
)
from plumbline.llm.tables import drop_materialized, materialize
from plumbline.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles from the labels; drop texts with no letters or no dominant language."""
    return language_id.filter_by_language_score(docs, language_id.fit_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
