"""URL filtering with explicit allow/block rules and a word-based classifier as the fallback.

The host and path are segmented into words and scored by a multinomial naive Bayes model. No
labeled pages are needed: URLs whose host contains a word from a short blocklist are the positive
examples, all others are negative, and the model learns which other words indicate each class.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    lit,
    log,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    try_url_decode,
    when,
    xxhash64,
)

from plumbline.llm.segmentation import extract_letter_runs, segment
from plumbline.llm.tables import drop_materialized, salted_join, materialize
from plumbline.llm.text import ascii_lower
from plumbline.sources.tables import create_small_df

ALLOW, BLOCK = "allow", "block"

# Words that flag a host for adult content, gambling, drug sales, advertising or abuse.
BLOCKED_WORDS = (
    *("adult", "escort", "escorts", "porn", "xxx"),
    *("bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "popunder"),
    *("malware", "phishing", "spam", "warez"),
)

# Pseudo-count added to the segmentation vocabulary for each blocklist word.
_BLOCKLIST_WORD_COUNT = 100
# Each class is smoothed with this many words from the pooled distribution of both. Add-one
# smoothing would swamp the few blocked examples and turn common words into evidence for allowing.
_SMOOTHING = 10.0
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[UrlRule] = (),
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each input row.

    The longest matching rule applies; ties go to the longer host, then to blocking. If no rule
    matches, the URL is blocked when the model's ``log_odds`` for its ``words`` are positive. Both
    columns are also returned. ``word_counts`` (``word``, ``n``) is the segmentation vocabulary.

    A null URL, or one without ``://``, has an empty host and path. A URL with no words has null
    odds and is allowed by the model. IDs are passed through. URLs differing only in non-letters
    form one training example, so neither duplicate rows nor a large site bias the model.
    """
    spark = pages.sparkSession
    url = coalesce(col("url").cast("string"), lit(""))
    parsed = (
        pages.select(
            "page_id",
            ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        )
        .withColumn("host_names", extract_letter_runs(col("host")))
        .withColumn(
            "path_names", extract_letter_runs(coalesce(try_url_decode("path"), "path"))
        )
        .withColumn("address", xxhash64("host_names", lit("/"), "path_names"))
    )
    blocklist = create_small_df(
        spark,
        [(word, _BLOCKLIST_WORD_COUNT) for word in set(blocked_words)],
        "word string, n long",
    )
    examples = _build_training_examples(
        parsed, word_counts.select("word", "n").union(blocklist), blocked_words
    )
    scored = score_naive_bayes(examples, blocklist)
    drop_materialized(examples)

    joined = salted_join(
        parsed.drop("host_names", "path_names"),
        scored,
        ["address"],
        weight="pages",
        spread_by="page_id",
        how="left",
    ).withColumn("fitting", _longest_matching_rule(rules))
    model_verdict = when(col("log_odds") > 0, BLOCK).otherwise(ALLOW)
    verdict = coalesce("fitting.verdict", model_verdict).alias("verdict")
    return joined.select(
        "page_id", "host", "path", "fitting.rule", verdict, "log_odds", "words"
    )


def score_naive_bayes(examples: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Fit on and score materialized ``examples`` (``address``, ``words``, ``blocked``).

    The result is materialized with ``log_odds`` added. Each ``blocklist`` word gets one extra
    count in the blocked class, and the class prior uses add-one smoothing.
    """
    tokens = examples.select("address", "blocked", explode("words").alias("word"))
    by_class = tokens.selectExpr(
        "word", "bigint(blocked) AS bad", "bigint(NOT blocked) AS good"
    )
    counts = materialize(
        by_class.union(blocklist.selectExpr("word", "1L", "0L"))
        .groupBy("word")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    )
    totals = counts.selectExpr("sum(bad) AS bad", "sum(good) AS good").fillna(1).first()
    n_blocked, n_allowed = examples.agg(
        count_if("blocked"), count_if(~col("blocked"))
    ).first()
    n = col("bad") + col("good")
    p_given_blocked, p_given_allowed = (
        (col(name) + _SMOOTHING * n / sum(totals)) / (totals[name] + _SMOOTHING)
        for name in ("bad", "good")
    )
    weights = counts.select(
        "word", log(p_given_blocked / p_given_allowed).alias("evidence"), n.alias("n")
    )
    log_odds = (
        salted_join(tokens, weights, ["word"], weight="n", spread_by="address")
        .groupBy("address")
        .agg(
            (F.sum("evidence") + math.log((n_blocked + 1) / (n_allowed + 1))).alias(
                "log_odds"
            )
        )
    )
    scored = materialize(examples.join(log_odds, "address"))
    drop_materialized(counts)
    return scored


def strip_html_tags(html: Column) -> Column:
    """Replace HTML tags with spaces. This is approximate, but sufficient for word counts."""
    return regexp_replace(html.cast("string"), "<[^<>]*>", " ")


def _build_training_examples(
    parsed: DataFrame, word_counts: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Materialize each distinct address that has words, with its ``pages``, ``words`` and label."""
    addresses = materialize(
        parsed.groupBy("address", "host_names", "path_names").agg(
            count("*").alias("pages")
        )
    )
    occurrences = addresses.select(
        "address",
        "pages",
        size("host_names").alias("n_in_host"),
        posexplode(concat("host_names", "path_names")).alias("place", "name"),
    )
    name_counts = materialize(occurrences.groupBy("name").agg(count("*").alias("uses")))
    vocabulary = materialize(word_counts.groupBy("word").agg(F.sum("n").alias("n")))
    segmented = materialize(segment(name_counts, vocabulary).join(name_counts, "name"))

    blocklist = lit(list(blocked_words)).cast("array<string>")
    is_blocked_host = (col("place") < col("n_in_host")) & arrays_overlap(
        "words", blocklist
    )
    sorted_segments = array_sort(collect_list(struct("place", "words")))
    examples = materialize(
        salted_join(
            occurrences, segmented, ["name"], weight="uses", spread_by="address"
        )
        .groupBy("address", "pages")
        .agg(
            flatten(sorted_segments["words"]).alias("words"),
            bool_or(is_blocked_host).alias("blocked"),
        )
    )
    drop_materialized(addresses, name_counts, vocabulary, segmented)
    return examples


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule matching ``host`` and ``path``, or null."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")

    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def match_rule(rule: UrlRule) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_struct = struct(name.alias("rule"), verdict.alias("verdict"))
        return when(in_domain & col("path").startswith(rule.path), rule_struct)

    no_match = lit(None).cast("struct<rule string, verdict string>")
    return coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_match
    )
