"""License detection using the Dice coefficient of word bigrams, with built-in functions only.

A coefficient of at least t requires each set to be between ``t / (2 - t)`` and ``(2 - t) / t``
times the size of the other. Each template is therefore exploded into its allowed sizes, and an
equi-join on size compares each candidate span only with the templates it could match.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_sort,
    arrays_overlap,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from plumbline.llm.license_templates import standard_templates
from plumbline.llm.tables import left_join_to_doc_ids

# Templates are broadcast, so cap their size. The limit fits all license texts in the SPDX list.
MAX_TEMPLATE_CHARS = 8 << 20

_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
# Paragraph, line and sentence delimiters.
_SEPARATORS = (_PARAGRAPH_BREAK, r"\n", r"\n|[.!?]\s")
_ROUNDING_TOLERANCE = 1e-9
_RUNS_SCHEMA = "array<struct<first int, last int, anchored boolean, bigrams array<string>, before int>>"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Return ``doc_id``, ``license`` and the best ``similarity`` for each detected license.

    ``templates`` are (license name, license text) pairs and default to `standard_templates`. They
    are compared with the full text, each paragraph, line and sentence, and each run of consecutive
    paragraphs, so notices embedded in long texts are detected. Each span is assigned only its most
    similar license, with ties broken by ascending name. A run is dropped if it is subsumed by a
    longer run that matches another license. Matching ignores case and punctuation and normalizes
    "licence" to "license". Null texts and texts with fewer than two words never match. Rows with
    the same ID, including null, are treated as one document.
    """
    templates = standard_templates() if templates is None else templates
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    if sum(len(license_text) for _, license_text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_CHARS} characters")
    size_ratio = threshold / (2 - threshold)
    template_pairs = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    templates_df = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(explode(template_pairs).alias("pair"))
        .select(
            col("pair")[0].alias("license"), _tokenize(col("pair")[1]).alias("words")
        )
        .withColumn("wanted", _distinct_bigrams(col("words")))
        .where(size("wanted") > 0)
        .select(
            xxhash64("license", "wanted").alias("template"),
            "license",
            "wanted",
            ceil(size("wanted") * size_ratio - _ROUNDING_TOLERANCE)
            .cast("int")
            .alias("smallest"),
            floor(size("wanted") / size_ratio + _ROUNDING_TOLERANCE)
            .cast("int")
            .alias("largest"),
        )
    )
    templates_by_size = templates_df.select(
        "template", explode(sequence("smallest", "largest")).alias("size")
    )

    max_bigrams = templates_df.agg(F.max("largest")).first()[0] or 0
    matches = (
        _extract_candidate_spans(docs, _select_anchor_words(templates_df), max_bigrams)
        .join(broadcast(templates_by_size), "size")
        .join(broadcast(templates_df), "template")
        .withColumn("shared", array_intersect("bigrams", "wanted"))
        .withColumn("similarity", 2 * size("shared") / (col("size") + size("wanted")))
        .where(col("similarity") >= threshold - _ROUNDING_TOLERANCE)
    )
    best_matches = (
        matches.groupBy("doc_id", "text_hash", "first", "last", xxhash64("bigrams"))
        .agg(F.min(_ranking_key().withField("shared", col("shared"))).alias("best"))
        .select("doc_id", "text_hash", "first", "last", "best.*")
    )
    filtered_matches = _drop_subsumed_matches(best_matches, threshold)
    return filtered_matches.groupBy("doc_id", "license").agg(
        F.max("similarity").alias("similarity")
    )


def license_report(docs: DataFrame, **kwargs) -> DataFrame:
    """Return ``doc_id`` and the best ``license`` and ``similarity`` (or nulls) per input row.

    ``licenses`` lists every license detected by `find_licenses`, best match first.
    """
    ranked_matches = array_sort(collect_list(_ranking_key())).alias("found")
    matches_by_doc = find_licenses(docs, **kwargs).groupBy("doc_id").agg(ranked_matches)
    return left_join_to_doc_ids(docs, matches_by_doc).selectExpr(
        "doc_id",
        "found[0].license AS license",
        "found[0].similarity AS similarity",
        "coalesce(found.license, array()) AS licenses",
    )


def _ranking_key() -> Column:
    return struct((-col("similarity")).alias("rank"), "license", "similarity")


def _drop_subsumed_matches(matches: DataFrame, threshold: float) -> DataFrame:
    """Drop paragraph runs that are subsumed by a longer, enclosing match of another license.

    For example, the first clauses of BSD-3-Clause make up the entire grant of BSD-2-Clause.
    """

    def is_subsumed(run: Column, outer: Column) -> Column:
        overlap = size(array_intersect(run["shared"], outer["shared"]))
        return (
            (outer["first"] <= run["first"])
            & (outer["last"] >= run["last"])
            & (outer["license"] != run["license"])
            & (size(outer["shared"]) > size(run["shared"]))
            & (overlap >= threshold * size(run["shared"]))
        )

    def should_keep(match: Column) -> Column:
        return match["first"].isNull() | ~exists(
            "runs", lambda outer: is_subsumed(match, outer)
        )

    match = struct("first", "last", "license", "similarity", "shared")
    run = when(col("first").isNotNull(), match)
    return (
        matches.groupBy("doc_id", "text_hash")
        .agg(collect_list(match).alias("matches"), collect_list(run).alias("runs"))
        .select("doc_id", inline(F.filter("matches", should_keep)))
    )


def _tokenize(content: Column) -> Column:
    normalized = replace(lower(content), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _distinct_bigrams(words: Column) -> Column:
    n = greatest(size(words) - 1, lit(0))
    left_words = F.slice(words, 1, n)
    right_words = F.slice(words, 2, n)
    return array_distinct(
        zip_with(left_words, right_words, lambda a, b: concat_ws(" ", a, b))
    )


def _select_anchor_words(templates_df: DataFrame) -> list[str]:
    """Select long words for prefiltering; any text matching a template contains at least one.

    A match shares at least ``smallest`` bigrams with its template, so it must contain one of any
    ``size - smallest + 1`` template bigrams. The bigrams with the longest words are selected.
    """

    def get_longer_word(bigram: Column) -> Column:
        by_length = transform(
            split(bigram, " "), lambda word: struct(-length(word), word)
        )
        return array_min(by_length.cast("array<struct<rank int, word string>>"))

    ranked_words = array_sort(transform("wanted", get_longer_word))
    anchors = F.slice(ranked_words, 1, size("wanted") - col("smallest") + 1)["word"]
    return sorted(
        {word for (words,) in templates_df.select(anchors).collect() for word in words}
    )


def _extract_candidate_spans(
    docs: DataFrame, anchors: list[str], max_bigrams: int
) -> DataFrame:
    """Return the bigrams and bigram count of each text span that contains an anchor word.

    Paragraph runs also include the indexes of their ``first`` and ``last`` paragraphs.
    """
    anchor_array = split(lit(" ".join(anchors)), " ")
    content = col("text").cast("string")
    null_index = lit(None).cast("int")

    def build_span(
        bigrams: Column, first: Column = null_index, last: Column = null_index
    ) -> Column:
        return _struct(bigrams=bigrams, first=first, last=last)

    segments = concat(
        array(content), *(split(content, pattern) for pattern in _SEPARATORS)
    )
    tokenized = transform(array_distinct(segments), _tokenize)
    candidates = F.filter(tokenized, lambda words: arrays_overlap(words, anchor_array))
    runs = _paragraph_runs(content, anchor_array, max_bigrams)
    spans = concat(
        transform(candidates, lambda words: build_span(_distinct_bigrams(words))),
        transform(
            runs, lambda run: build_span(run["bigrams"], run["first"], run["last"])
        ),
    )
    return (
        docs.where(arrays_overlap(_tokenize(content), anchor_array))
        .select("doc_id", "text", xxhash64(content).alias("text_hash"))
        .select("doc_id", "text_hash", inline(spans))
        .withColumn("size", size("bigrams"))
    )


def _paragraph_runs(content: Column, anchors: Column, max_bigrams: int) -> Column:
    """Return multi-paragraph runs with an anchor word and at most ``max_bigrams`` bigrams.

    A single pass appends each paragraph to all open runs. Open runs are nested, so runs of equal
    size have identical bigrams and can be deduplicated. A run is emitted whenever it grows.
    """

    def count_bigrams(run: Column) -> Column:
        return size(run["bigrams"])

    def prune_runs(runs: Column) -> Column:
        def should_keep(run: Column, i: Column) -> Column:
            return (count_bigrams(run) <= max_bigrams) & (
                (i == 0) | (count_bigrams(run) != count_bigrams(get(runs, i - 1)))
            )

        return F.filter(runs, should_keep)

    def emit_runs(state: Column) -> Column:
        def should_emit(run: Column) -> Column:
            return (
                run["anchored"]
                & (run["first"] < run["last"])
                & (count_bigrams(run) > run["before"])
            )

        return concat(state["listed"], F.filter(prune_runs(state["open"]), should_emit))

    def add_paragraph(state: Column, paragraph: Column) -> Column:
        index = state["place"]
        words = paragraph["words"]
        bigrams = paragraph["bigrams"]
        boundary_bigram = array(concat_ws(" ", state["last_word"], words[0]))

        def extend_run(run: Column) -> Column:
            return _struct(
                first=run["first"],
                last=index,
                anchored=run["anchored"] | paragraph["anchored"],
                bigrams=array_distinct(
                    concat(run["bigrams"], boundary_bigram, bigrams)
                ),
                before=count_bigrams(run),
            )

        new_run = _struct(
            first=index,
            last=index,
            anchored=paragraph["anchored"],
            bigrams=bigrams,
            before=lit(0),
        )
        return _struct(
            place=index + 1,
            last_word=element_at(words, -1),
            open=concat(
                transform(prune_runs(state["open"]), extend_run), array(new_run)
            ),
            listed=emit_runs(state),
        )

    def build_paragraph(words: Column) -> Column:
        has_anchor = arrays_overlap(words, anchors)
        return _struct(
            words=words, bigrams=_distinct_bigrams(words), anchored=has_anchor
        )

    tokenized = transform(split(content, _PARAGRAPH_BREAK), _tokenize)
    paragraphs = transform(
        F.filter(tokenized, lambda words: size(words) > 0), build_paragraph
    )
    empty_runs = array().cast(_RUNS_SCHEMA)
    initial_state = _struct(
        place=lit(0), last_word=lit(""), open=empty_runs, listed=empty_runs
    )
    return aggregate(paragraphs, initial_state, add_paragraph, emit_runs)


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
