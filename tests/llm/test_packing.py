"""Test sequence packing against a brute-force bin search and check its output invariants."""

import base64
import os
import random
from pathlib import Path

import pandas as pd
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import jobs, token_counts
from plumbline.llm.packing import best_fit, pack_documents, pack_items
from tests.llm.corpora import to_sorted_tuples, table, vocabulary

ITEMS_SCHEMA = "doc_id long, source string, cluster long, n_tokens long"
LABELS = st.none() | st.integers(0, 5)


@pytest.fixture(scope="module")
def n_tokens():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], token_counts.DEFAULT_RANKS)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test",
        pat_str=token_counts.DEFAULT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: len(encoding.encode_ordinary(text or "")) + 1


def assert_valid_packing(segments, capacity):
    for group_col, offset_col in ("sequence_id", "sequence_offset"), (
        "doc_id",
        "token_offset",
    ):
        sorted_segments = segments.sort_values([group_col, offset_col])
        end_offsets = sorted_segments.groupby(group_col, dropna=False).n_tokens.cumsum()
        assert sorted_segments[offset_col].equals(
            end_offsets - sorted_segments.n_tokens
        )
    assert (segments.sequence_offset + segments.n_tokens).max() <= capacity
    for label_col in "source", "cluster":
        assert (
            not segments.dropna(subset=label_col)
            .duplicated(["sequence_id", label_col])
            .any()
        )


@given(st.lists(st.tuples(st.integers(1, 20), LABELS, LABELS), max_size=60))
def test_best_fit_selects_fullest_compatible_bin(segments):
    bins, expected = [], []
    for size, *labels in segments:
        candidate_bins = [
            (-used, bin_index)
            for bin_index, contents in enumerate([*bins, []])
            if (used := sum(segment[0] for segment in contents)) + size <= 20
            and not any(
                a == b is not None
                for segment in contents
                for a, b in zip(segment[1:], labels)
            )
        ]
        used, bin_index = min(candidate_bins)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((size, *labels))
        expected.append((bin_index, -used))
    assert list(best_fit(segments, 20)) == expected


def test_packs_skewed_source_and_cluster_across_shards(spark):
    rng = random.Random(7)
    rows = [
        (
            i,
            "hot" if i % 3 == 0 else f"s{i % 41}",
            0 if i % 3 == 1 else i,
            rng.randint(1, 130),
        )
        for i in range(3000)
    ]
    items_df = spark.createDataFrame(rows, ITEMS_SCHEMA)
    packed_df = pack_items(items_df, 100, shard_items=500)
    segments = packed_df.toPandas()
    assert_valid_packing(segments, 100)
    assert segments.groupby("doc_id").n_tokens.sum().tolist() == [
        row[3] for row in rows
    ]
    assert segments.groupby("doc_id").size().tolist() == [
        1 + (row[3] > 100) for row in rows
    ]
    assert segments.n_tokens.sum() > 0.9 * 100 * segments.sequence_id.nunique()
    repacked_df = pack_items(items_df.repartition(5), 100, shard_items=500)
    assert to_sorted_tuples(repacked_df.collect()) == to_sorted_tuples(
        packed_df.collect()
    )


def test_job_packs_every_token_exactly_once(spark, medium_dir, n_tokens):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet").set_index("doc_id")
    segments = jobs.training_sequences(spark, medium_dir).toPandas()
    assert_valid_packing(segments, 2048)
    assert (
        segments.groupby("doc_id").n_tokens.sum().to_dict()
        == docs.text.map(n_tokens).to_dict()
    )
    assert segments.n_tokens.sum() > 0.95 * 2048 * segments.sequence_id.nunique()


def test_job_packs_near_duplicates_into_separate_sequences(spark, tmp_path):
    page, other_page = (" ".join(vocabulary(60, seed=seed)) for seed in (1, 2))
    texts = {
        1: page,
        2: f"{page} more",
        3: f"also {page}",
        None: page,
        4: other_page,
        5: "",
        6: None,
    }
    rows = [(doc_id, text, f"s{doc_id}") for doc_id, text in texts.items()]
    docs_df = table(spark, rows, "doc_id long, text string, source string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    segments = (
        jobs.training_sequences(spark, str(tmp_path)).toPandas().fillna({"doc_id": 0})
    )
    assert_valid_packing(segments, 2048)
    assert segments.sequence_id[segments.doc_id < 4].nunique() == 4
    assert segments.sort_values("doc_id").cluster.tolist() == [1, 1, 1, 1, 4, 5, 5]


def test_handles_edge_case_rows(spark, n_tokens):
    long_text = "  \n".join(" ".join(vocabulary(900, seed=seed)) for seed in range(50))
    rows = [
        (1, None, None),
        (2, "", None),
        (3, "A copy", "x"),
        (4, "a copy", "y"),
        (5, long_text, "x"),
    ]
    rows += [(None, "<|endoftext|>", "z"), (6, "twice", None), (6, "twice", None)]
    schema = "doc_id long, text string, source string"
    segments = pack_documents(
        table(spark, [*rows, (7, " " * 2_000_000, "x")], schema)
    ).toPandas()
    assert_valid_packing(segments, 2048)
    expected = {doc_id or 0: n_tokens(text) for doc_id, text, _ in rows} | {
        7: 2_000_001
    }
    assert (
        segments.groupby(segments.doc_id.fillna(0)).n_tokens.sum().to_dict() == expected
    )


def test_handles_empty_table_and_items_without_tokens(spark):
    for rows in [], [(1, "x", 1, None), (2, "x", 1, 0)]:
        assert pack_items(spark.createDataFrame(rows, ITEMS_SCHEMA), 10).collect() == []


@pytest.fixture(scope="module")
def encoding():
    return token_counts._read_encoding(None, token_counts.DEFAULT_PATTERN)


def test_cached_token_counts_match_full_text_tokenisation(
    encoding, n_tokens, monkeypatch
):
    monkeypatch.setattr(token_counts, "_SLOT_BITS", 6)
    rng = random.Random(3)
    counter = token_counts._CachedTokenCounter(encoding)
    # Synthetic fragments covering the cases that affect token boundaries.
    fragments = [
        *"   \n\t\0\x1c\x85\xa0\u1680\u2003\u3000's1.aZé«—語",
        "'ll",
        "a ",
        "international",
    ]
    for max_fragments in [0, 1, *[40] * 20]:
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(200)
        ]
        assert counter.of_texts(texts).tolist() == [
            n_tokens(text) - 1 for text in texts
        ]


def test_repeated_words_are_tokenised_once(encoding, monkeypatch):
    counter = token_counts._CachedTokenCounter(encoding)
    tokenised_words = []
    original_tokenise = counter._tokenised

    def tokenise_spy(words):
        tokenised_words.extend(words.to_pylist())
        return original_tokenise(words)

    monkeypatch.setattr(counter, "_tokenised", tokenise_spy)
    for _ in range(2):
        assert counter.of_texts(["to be, to be", "", " to"]).tolist() == [5, 0, 1]
    assert tokenised_words == ["to", " be", ",", " to"]


def test_cluster_defaults_to_hash_of_ascii_lowercased_text(spark):
    rows = [(1, "Été Z", "x"), (2, None, "y")]
    docs_df = table(spark, rows, "doc_id long, text string, source string")
    expected = spark.sql("SELECT xxhash64('Été z'), xxhash64('')").first()
    assert pack_documents(docs_df).toPandas().sort_values(
        "doc_id"
    ).cluster.tolist() == list(expected)


def test_pattern_without_lookahead_gives_same_token_counts(n_tokens):
    plain_encoding = token_counts._read_encoding(None, token_counts._PLAIN_PATTERN)
    rng = random.Random(4)
    counter = token_counts._CachedTokenCounter(plain_encoding)
    # Synthetic fragments: every whitespace character and the kinds of character that may follow.
    fragments = [
        *filter(str.isspace, map(chr, range(0x3001))),
        *"\u180e\u200b\ufeff's1.aé語",
    ]
    fragments += " \n" * 12
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(5000)]
    assert counter.of_texts(texts).tolist() == [n_tokens(text) - 1 for text in texts]
