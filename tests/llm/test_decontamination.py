"""Tests for benchmark decontamination against brute-force alignment of all passage-text pairs."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from plumbline.llm import jobs
from plumbline.llm.decontamination import (
    MatchRule,
    contamination_report,
    drop_contaminated,
    find_passages,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    to_sorted_tuples,
    table,
    vocabulary,
)

# Synthetic benchmark item written for these tests.
QUESTION = "Which river flows through Zürich, and into which larger river does it empty? (3 points)"


def items(spark, rows):
    return table(spark, rows, "item_id long, text string")


def min_edit_distance(passage, text):
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in passage:
        costs = np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character)))
        row = np.minimum.accumulate(np.append(row[0] + 1, costs) - offsets) + offsets
    return row.min()


@pytest.mark.parametrize(
    ("letters", "rule", "block_chars"),
    [("abcdefghijkl", MatchRule(), 10**6), ("abc", MatchRule(64, 20, 0.2), 400)],
)
def test_candidate_filter_has_no_false_negatives(spark, letters, rule, block_chars):
    rng = random.Random(4)

    def random_text(length):
        return "".join(rng.choices(letters, k=length))

    passages = [
        random_text(rng.randint(rule.min_chars, rule.passage_chars)) for _ in range(12)
    ]
    texts = []
    for passage in passages * 8:
        edits = rng.randrange(3 * rule.budget(len(passage)))
        mutated = "".join(apply_random_edits(passage, edits, rng, letters))
        texts.append(
            random_text(rng.choice([0, 90]))
            + mutated
            + random_text(rng.choice([0, 40]))
        )
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, text)) <= rule.budget(len(passage))
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = items(spark, enumerate(passages))
    matches = find_passages(docs, benchmark, rule, block_chars).collect()
    assert 30 < len(expected) and len({doc_id for doc_id, *_ in expected}) < len(texts)
    assert (
        to_sorted_tuples((row.doc_id, row.item_id, row.edits) for row in matches)
        == expected
    )
    for row in matches:
        matched_text = texts[row.doc_id][row.start : row.end]
        assert min_edit_distance(passages[row.item_id], matched_text) == row.edits


def test_finds_verbatim_excerpts_at_every_offset(spark):
    essay = " ".join(vocabulary(90))
    filler = " ".join(vocabulary(20, seed=1))
    excerpts = [
        essay[i : i + n] for n in (50, 80, 135) for i in range(len(essay) - n + 1)
    ]
    rows = [
        (-1, filler),
        *enumerate(f"{filler} {excerpt} {filler}" for excerpt in excerpts),
    ]
    docs = documents(spark, rows)
    benchmark = items(spark, [(7, essay)])
    assert to_sorted_tuples(contamination_report(docs, benchmark).collect()) == [
        (-1, False, 0, [], None),
        *[(doc_id, True, 1, [7], 0) for doc_id in range(len(excerpts))],
    ]
    assert [row.doc_id for row in drop_contaminated(docs, benchmark).collect()] == [-1]


@pytest.mark.parametrize(
    ("letters", "rule"),
    [("abcdefghijkl", MatchRule()), ("abc", MatchRule(40, 20, 0.2, 25))],
)
def test_edited_excerpts_match_brute_force_alignment(spark, letters, rule):
    rng = random.Random(5)
    item = "".join(rng.choices(letters, k=rule.section_chars + 30))
    windows = [item[i : i + n] for n in rule.spans for i in range(len(item) - n + 1)]
    # Synthetic excerpts corrupted with random edits.
    texts = [
        "".join(
            apply_random_edits(window, rng.randrange(len(window) // 2), rng, letters)
        )
        for window in rng.choices(windows, k=24)
    ]

    def best_match_distance(text):
        distances = [
            n
            for w in windows
            if (n := min_edit_distance(w, text)) <= rule.budget(len(w))
        ]
        return min(distances, default=None)

    expected = [*map(best_match_distance, texts)]
    docs = documents(spark, enumerate(texts))
    benchmark = items(spark, [(7, item)])
    report = contamination_report(docs, benchmark, rule=rule).select("doc_id", "edits")
    assert None in expected and any(expected)
    assert to_sorted_tuples(report.collect()) == [*enumerate(expected)]


def test_finds_passage_at_every_offset_when_no_short_excerpt_matches(spark):
    item = "".join(vocabulary(80))
    # Synthetic corruption: 12 edits, with at least 6 in every 50-character window.
    passages = [item[i : i + 128] for i in range(len(item) - 127)]
    texts = [f"{p[:39]}000000{p[45:83]}000000{p[89:]}" for p in passages]
    report = contamination_report(
        documents(spark, enumerate(texts)), items(spark, [(7, item)])
    )
    assert [row.edits for row in report.collect()] == [12] * len(texts)


def test_job_flags_documents_containing_benchmark_items(spark, medium_dir):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    benchmark = pd.read_parquet(f"{medium_dir}/benchmark.parquet")
    expected_ids = docs.doc_id[
        docs.text.str.contains("|".join(map(re.escape, benchmark.text)))
    ]
    report = jobs.benchmark_leaks(spark, medium_dir).toPandas()
    assert len(report) == len(docs)
    assert set(report.doc_id[report.contaminated]) == set(expected_ids) != set()


def test_match_offsets_refer_to_original_text(spark):
    reformatted = QUESTION.upper().replace(" ", " \n ")
    text = f"😀 Homework ... {reformatted} -- good luck"
    docs = documents(spark, [(1, "an earlier text"), (2, text)], partitions=1)
    (match,) = find_passages(docs, items(spark, [(7, QUESTION)])).collect()
    assert (
        match[:4] == (2, 7, 0, 0) and text[match.start : match.end] == reformatted[:-1]
    )


def test_handles_edge_case_rows(spark):
    essay = " ".join(vocabulary(300))
    item_rows = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (3, None),
        (4, ""),
        (5, "Yes"),
    ]
    benchmark = items(spark, [*item_rows, (6, essay), (None, "z" * 60)])
    clean = [(1, None), (2, ""), (3, "Yes"), (4, QUESTION[:45]), (5, QUESTION[45:])]
    contaminated = [
        (6, "filler " * 300_000 + QUESTION),
        (7, essay[700:900]),
        (7, essay[700:900]),
    ]
    contaminated += [(None, QUESTION), (8, "z" * 30_000)]
    docs = documents(spark, clean + contaminated, partitions=1)
    assert to_sorted_tuples(contamination_report(docs, benchmark).collect()) == [
        (None, True, 2, [1, 2], 0),
        *[(doc_id, False, 0, [], None) for doc_id, _ in clean],
        *[
            (6, True, 2, [1, 2], 0),
            (7, True, 1, [6], 0),
            (7, True, 1, [6], 0),
            (8, True, 0, [], 0),
        ],
    ]
    assert to_sorted_tuples(drop_contaminated(docs, benchmark).collect()) == [
        r + CONFLICTING_COLUMN_NAMES for r in clean
    ]


def test_handles_empty_tables(spark):
    assert (
        contamination_report(
            documents(spark, []), items(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, [(1, QUESTION)]), items(spark, [])).count()
        == 1
    )
