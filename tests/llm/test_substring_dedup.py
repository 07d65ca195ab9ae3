"""Test substring deduplication against a brute-force search of all sentence spans."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm.substring_dedup import (
    SpanRule,
    remove_repeated_spans,
    split_sentences,
)
from tests.llm.corpora import documents, to_sorted_tuples, vocabulary

WORDS = vocabulary(2000)


def sentences(rng, count, max_words=14):
    lengths = (rng.randint(1, max_words) for _ in range(count))
    return [" ".join(rng.choices(WORDS, k=length)) + ". " for length in lengths]


def remove_repeats_brute_force(texts, rule):
    """Remove sentences of any length within a previously seen span of the rule's minimum size or more."""
    seen_spans = set()
    for doc_sentences in map(split_sentences, texts):
        words, duplicate_indices = [
            tuple(sentence.lower().split()) for sentence in doc_sentences
        ], set()
        for start in range(len(doc_sentences)):
            for end in range(start + 1, len(doc_sentences) + 1):
                span = tuple(words[start:end])
                n_words = sum(map(len, span))
                if n_words >= (
                    rule.min_words if len(span) >= rule.sentences else rule.enough_words
                ):
                    duplicate_indices.update(
                        range(start, end) if span in seen_spans else ()
                    )
                    seen_spans.add(span)
        yield "".join(
            sentence
            for index, sentence in enumerate(doc_sentences)
            if index not in duplicate_indices
        )


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(3, 1, 10**9)])
def test_span_removal_matches_brute_force(spark, rule):
    rng = random.Random(3)
    passages = [sentences(rng, 12, max_words) for max_words in (3, 8, 14, 25, 40)]
    texts = []
    for _ in range(150):
        parts = []
        for passage in rng.choices(passages, k=rng.randrange(3)):
            offset = rng.randrange(12)
            parts += sentences(rng, rng.randrange(3)) + passage[offset : offset + 6]
        text = "".join(parts + sentences(rng, 2))
        texts.append(rng.choice([text, text.upper(), text.replace(". ", ".\n\n")]))

    actual = to_sorted_tuples(
        remove_repeated_spans(documents(spark, enumerate(texts)), rule).collect()
    )
    assert [row[1] for row in actual] == list(remove_repeats_brute_force(texts, rule))
    assert 30 < sum(row[3] > 0 for row in actual) < 120
    for (_, remaining, _, _, removed_chars, removed_spans), original in zip(
        actual, texts, strict=True
    ):
        assert len(remaining) + removed_chars == len(original)
        for start, end in reversed(removed_spans):
            original = original[:start] + original[end:]
        assert original == remaining


def test_detects_duplicate_passages_without_sentence_boundaries(spark):
    rng, texts = random.Random(4), []
    passages = [" ".join(rng.choices(WORDS, k=51)) for _ in range(100)]
    for passage in passages * 2:
        prefix, suffix = (
            " ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in "ab"
        )
        texts.append(f"{prefix} {passage} {suffix}")

    actual = to_sorted_tuples(
        remove_repeated_spans(documents(spark, enumerate(texts))).collect()
    )
    assert [row[1] for row in actual[:100]] == texts[:100]
    for row, original, passage in zip(actual[100:], texts[100:], passages, strict=True):
        ((start, end),) = row[-1]
        removed_text = original[start:end].strip()
        assert (
            removed_text in passage
            and len(removed_text.split()) >= SpanRule().min_words
        )


def test_removes_duplicate_span_within_one_document(spark):
    passage = " ".join(WORDS[:35]) + ". "
    (actual,) = remove_repeated_spans(
        documents(spark, [(1, f"{passage}So. {passage}")])
    ).collect()
    assert actual.text == f"{passage}So. "


def test_handles_edge_case_rows(spark):
    passage, other_passage = (
        " ".join(WORDS[start : start + 35]) + ". " for start in (0, 50)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, passage),
        (4, passage),
        (5, passage),
        (5, other_passage),
    ]
    rows += [
        (None, passage * 2),
        (6, f"  {passage * 20_000}End"),
        (7, "Yes. No. So. " * 2),
    ]
    actual = remove_repeated_spans(documents(spark, rows)).collect()
    assert to_sorted_tuples(row[:4] for row in actual) == [
        *[(None, passage, 2, 1), (1, None, 0, 0), (2, "", 0, 0), (3, " \n", 0, 0)],
        *[
            (4, passage, 1, 0),
            (4, passage, 1, 0),
            (5, "", 1, 1),
            (5, other_passage, 1, 0),
        ],
        *[(6, "  End", 20_001, 20_000), (7, "Yes. No. So. " * 2, 6, 0)],
    ]


def test_handles_empty_table(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_detects_sentence_boundaries():
    expected = [
        "Pi is 3.14. ",
        '"Really?!" ',
        "A heading\n\n",
        "是的。",
        "Yes... ",
        "e.g.this",
    ]
    assert split_sentences(" " + "".join(expected)) == expected


@given(st.text('a .!\n"。'))
def test_sentence_splitting_preserves_text(text):
    actual = split_sentences(text)
    assert "".join(actual) == text.lstrip() and all(
        sentence.split() for sentence in actual
    )


@given(
    st.lists(
        st.sampled_from(["a ", "A\t", "b  ", "c\u00a0", "d| "]),
        min_size=51,
        max_size=200,
    )
)
def test_phrase_splitting_preserves_text_and_ignores_case_and_whitespace(words):
    text = "".join(words)
    phrases = split_sentences(text)
    normalised_phrases = split_sentences(" ".join(text.lower().split()))
    assert "".join(phrases) == text
    assert [phrase.lower().split() for phrase in phrases] == [
        phrase.split() for phrase in normalised_phrases
    ]
