"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from plumbline.llm import jobs, jobs_sql
from plumbline.llm.jaccard_join import (
    SimilarityRule,
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from plumbline.llm.prefix_filter import Tile
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    ascii_words,
    documents,
    apply_random_edits,
    to_sorted_tuples,
    vocabulary,
)

WORDS = vocabulary(3000)


def build_shingle_sets(texts, shingle_size):
    return [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in map(ascii_words, texts)
    ]


def brute_force_similar_pairs(shingle_sets, threshold):
    return [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right)
    ]


def make_near_duplicate_texts(seed):
    """Generate near-threshold duplicates, overlapping windows and texts with shared prefixes."""
    rng = random.Random(seed)
    passage, texts = rng.choices(WORDS, k=40), []
    for size, n_copies in (60, 120), (25, 30), (150, 20), (7, 10):
        original = rng.choices(WORDS, k=size)
        texts += [
            apply_random_edits(original, rng.randrange(4), rng, WORDS[:3])
            for _ in range(n_copies)
        ]
    chain = rng.choices(WORDS, k=120)
    texts += [chain[start : start + 44] for start in range(0, 76, 4)]
    texts += [passage[:size] for size in range(1, 40, 2)]
    texts += [passage + rng.choices(WORDS, k=rng.randrange(20)) for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityRule(),
        SimilarityRule(block_shingles=2500, chunk_bytes=9000),
        SimilarityRule(2, 0.9, 6, 1500),
    ],
)
def test_components_match_brute_force_across_block_sizes(spark, rule):
    texts = make_near_duplicate_texts(rule.block_shingles)
    shingle_sets, component_ids = build_shingle_sets(texts, rule.words), list(
        range(len(texts))
    )
    for a, b, _ in brute_force_similar_pairs(shingle_sets, rule.threshold):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]
    components_df = similarity_components(documents(spark, enumerate(texts)), rule)
    assert to_sorted_tuples(components_df.collect()) == [
        (i, len(shingles), component_ids[i]) for i, shingles in enumerate(shingle_sets)
    ]


def test_similar_pairs_cover_distinct_sets_and_link_each_duplicate_once(spark):
    texts = make_near_duplicate_texts(1)
    shingle_sets = build_shingle_sets(texts, 5)
    canonical_ids = set(map(shingle_sets.index, shingle_sets))
    all_pairs = brute_force_similar_pairs(shingle_sets, 0.8)
    expected = [
        (a, b, jaccard)
        for a, b, jaccard in all_pairs
        if a in canonical_ids and (b in canonical_ids or jaccard == 1)
    ]
    pairs_df = similar_pairs(
        documents(spark, enumerate(texts)), SimilarityRule(block_shingles=4000)
    )
    assert to_sorted_tuples(pairs_df.collect()) == expected and 300 < len(
        expected
    ) < len(all_pairs)


def test_additional_shingle_orderings_prune_candidate_pairs(monkeypatch):
    rng = np.random.default_rng(0)
    # Forty sets that share only their first shingle.
    shared_shingles = [[7, *rng.integers(2**62, size=99)] for _ in range(40)]
    block_columns = dict.fromkeys(("block", "low", "high"), [0] * 40)
    rows = pa.table(
        {
            **block_columns,
            "node": range(40),
            "size": [100] * 40,
            "shared": shared_shingles,
        }
    )
    monkeypatch.setattr(Tile, "_verified", lambda *_: 1.0)
    one_order_pairs, three_order_pairs = (
        list(Tile(rows, Fraction(4, 5), n).similar_pairs()) for n in (1, 3)
    )
    assert len(one_order_pairs) == 40 * 39 / 2 and len(three_order_pairs) < 40


def test_near_duplicates_job_matches_sql(spark, medium_dir):
    expected = run_sql(jobs_sql.NEAR_DUPLICATES, medium_dir)
    assert_same_rows(jobs.near_duplicates(spark, medium_dir), expected)


def test_handles_edge_case_rows(spark):
    long_doc_words = [f"w{i}" for i in range(200_000)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two\tWORDS "),
        (6, "words two"),
    ]
    rows += [
        (None, "two words"),
        (7, "É"),
        (8, "é"),
        (9, "again"),
        (9, "again"),
        (10, "a " * 99),
    ]
    rows += [
        (11, "a a a a a"),
        (12, "a a a a"),
        (14, " ".join(long_doc_words)),
        (13, " ".join(long_doc_words[9:])),
    ]
    # Exactly on the threshold: four of five shingles are shared.
    rows += [(15, "a b c d e f g h"), (16, "a b c d e f g h i")]
    assert to_sorted_tuples(
        similarity_components(documents(spark, rows)).collect()
    ) == [
        *[
            (None, 1, None),
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
        ],
        *[
            (7, 1, 7),
            (8, 1, 8),
            (9, 1, 9),
            (9, 1, 9),
            (10, 1, 10),
            (11, 1, 10),
            (12, 1, 12),
        ],
        *[(13, 199_987, 13), (14, 199_996, 13), (15, 4, 15), (16, 5, 15)],
    ]


def test_deduplication_keeps_smallest_id_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(2, "a b"), (1, "A b"), (3, "c"), (None, "c"), (4, None)]
    )
    expected = [(None, "c"), (1, "A b"), (3, "c"), (4, None)]
    assert to_sorted_tuples(drop_near_duplicates(docs_df).collect()) == [
        row + CONFLICTING_COLUMN_NAMES for row in expected
    ]


def test_handles_empty_table(spark):
    assert similarity_components(documents(spark, [])).collect() == []
