"""Maximum-likelihood word segmentation for names written without spaces."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    left,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    xxhash64,
)

from plumbline.llm import text
from plumbline.llm.tables import salted_join

MAX_WORD_LENGTH = 24

# An out-of-vocabulary (OOV) word has the probability of a word seen once, divided by 10 per letter.
_LETTER_COST = math.log(10)


def extract_letter_runs(content: Column) -> Column:
    """Lowercase the text and extract its runs of consecutive letters."""
    return regexp_extract_all(lower(content), lit(r"\p{L}+"), 0)


def count_words(texts: DataFrame) -> DataFrame:
    """Return each ``word`` (run of letters) in the ``text`` column with its count ``n``."""
    words = texts.select(explode(extract_letter_runs(col("text"))).alias("word"))
    return words.groupBy("word").agg(count("*").alias("n"))


def segment(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each ``name`` into ``words``. ``names`` must be distinct and non-empty.

    The words are the most likely sequence under the unigram model of ``word_counts``, which has
    one row per ``word`` with its count ``n``. Neither table is broadcast: name substrings are
    joined with the vocabulary, and the Viterbi algorithm runs on the matches.
    """
    (total_count,) = word_counts.agg(F.sum("n")).first()
    word_cost = math.log((total_count or 0) + 2)
    windows = regexp_extract_all("name", lit(f"(?s)(?=(.{{1,{MAX_WORD_LENGTH}}}))."), 1)
    substrings = (
        names.select(xxhash64("name").alias("key"), windows.alias("windows"))
        .select("key", posexplode("windows").alias("start", "window"))
        .withColumn("length", explode(sequence(lit(1), F.length("window"))))
        .select("key", "start", "length", left("window", "length").alias("word"))
    )
    matched_words = (
        substrings.groupBy("word").count().join(word_counts.where("n > 0"), "word")
    )
    edge = struct("start", "length", (word_cost - log("n")).alias("cost"))
    lattices = (
        salted_join(
            substrings, matched_words, ["word"], weight="count", spread_by="key"
        )
        .groupBy("key")
        .agg(array_sort(collect_list(edge)).alias("edges"))
    )
    text.configure_python_workers(names.sparkSession)

    @arrow_udf("array<string>")
    def segment_names(name: pa.Array, edges: pa.Array) -> pa.Array:
        edge_lists = (
            [edge.values() for edge in lattice or ()] for lattice in edges.to_pylist()
        )
        paths = [
            viterbi(*pair, word_cost)
            for pair in zip(name.to_pylist(), edge_lists, strict=True)
        ]
        return pa.array(paths, pa.list_(pa.string()))

    joined = names.join(lattices, xxhash64("name") == col("key"), "left")
    return joined.select("name", segment_names("name", "edges").alias("words"))


def viterbi(
    name: str, edges: Iterable[tuple[int, int, float]], word_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation of ``name``.

    ``edges`` holds the (start, length, cost) of each in-vocabulary word. Any other substring costs
    ``word_cost`` plus a per-letter penalty, so the best OOV word ending at a position either
    extends the previous one or starts a new word.
    """
    edges_by_end = [[] for _ in range(len(name) + 1)]
    for start, length, cost in edges:
        edges_by_end[start + length].append((start, cost))
    best, best_oov = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        oov_cost, oov_start = min(best_oov, (best[-1][0] + word_cost, end - 1))
        best_oov = (oov_cost + _LETTER_COST, oov_start)
        best.append(
            min(
                [
                    best_oov,
                    *((best[pos][0] + cost, pos) for pos, cost in edges_by_end[end]),
                ]
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
