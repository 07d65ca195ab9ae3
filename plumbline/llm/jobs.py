"""Corpus processing jobs, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from plumbline.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    language_model,
    licenses,
    packing,
    segmentation,
    substring_dedup,
    url_filter,
    warc,
)
from plumbline.llm.tables import materialize
from plumbline.session import resolve_output_dir
from plumbline.sources.tables import read_table, spread

URL_RULES = (
    url_filter.UrlRule(url_filter.BLOCK, "net", "/"),
    url_filter.UrlRule(url_filter.ALLOW, "example.net", "/en/"),
    url_filter.UrlRule(url_filter.BLOCK, "example.com", "/de/"),
    url_filter.UrlRule(url_filter.ALLOW, "org", "/fr/"),
)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which items it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        _read_documents(spark, data_dir), benchmark
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with profiles trained on 80% of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    profiles = language_id.fit_profiles(docs.where(~held_out))
    prediction = language_id.detect_language(spark, profiles, col("text"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.mixture"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join.similarity_components(_read_documents(spark, data_dir))


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, then read back the record metadata."""
    warc_dir = f"{resolve_output_dir(spark, output_dir)}/warc"
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(spark, warc_dir)
    page_id = col("headers")[warc.PAGE_ID].cast("long")
    index = materialize(
        records.withColumn("page_id", page_id).drop("url", "headers", "payload")
    )
    return warc.resolve_revisits(index).selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "error",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document quotes or references."""
    return licenses.license_report(read_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, separating sources and near duplicates."""
    docs = _read_documents(spark, data_dir)
    return packing.pack_documents(
        docs, components=jaccard_join.similarity_components(docs)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, using word counts from the pages for word segmentation."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(url_filter.strip_html_tags(col("html")).alias("text"))
    return url_filter.classify_urls(pages, segmentation.count_words(texts), URL_RULES)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and flag the document to keep in each group."""
    groups = exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six of seven folds."""
    return language_model.score_documents(
        _read_documents(spark, data_dir), _in_fold(2, of=7)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans from the documents, keeping the first occurrence."""
    return substring_dedup.remove_repeated_spans(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
