"""Text scoring with an n-gram language model smoothed by deleted interpolation.

A token's probability is defined recursively by order, starting from the uniform distribution:

    P[n] = w * count(n-gram) / count(context) + (1 - w) * P[n - 1]

The weight ``w`` depends on the order and on the log2 bucket of the context count. The weights
are fitted by expectation-maximisation (EM) on leave-one-out counts: each tuning document is
predicted from the training counts minus its own.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    log,
    pmod,
    size,
    when,
    xxhash64,
)

from plumbline.llm import ngram_counts, text
from plumbline.llm.tables import drop_materialized, materialize

NUM_BUCKETS = 64

_TRAINING, _TUNING, _HELD_OUT = range(3)
# Words never contain whitespace, so none can be mistaken for the end-of-text token.
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


class _CorpusStats(NamedTuple):
    """Document count, token count and vocabulary size of the training corpus."""

    documents: int
    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    tuning_folds: int = 10,
    max_iterations: int = 20,
    tolerance: float = 1e-4,
    chunk_bytes: int = ngram_counts.CHUNK_BYTES,
) -> DataFrame:
    """Train on all rows that are not ``held_out`` and score every row.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. The
    weights are tuned on one of ``tuning_folds`` folds of the training rows, until the relative
    log-likelihood improvement is at most ``tolerance``. N-grams are not pruned.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (in-vocabulary tokens), ``train_tokens``, ``base_score`` (log10 probability under an add-one
    unigram model), ``score`` (under the interpolated model) and ``perplexity``. A null text is
    treated as empty and has only the end token; a null ``held_out`` is treated as false. Ids are
    passed through, and rows are not deduplicated. With no training rows, both scores are 0.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    is_tuning = pmod(xxhash64("doc_id"), lit(tuning_folds)) == 0
    split = when(held_out, _HELD_OUT).when(is_tuning, _TUNING).otherwise(_TRAINING)
    splits = [
        docs.where(split == split_id) for split_id in (_TRAINING, _TUNING, _HELD_OUT)
    ]
    chunks = ngram_counts.build_chunk_table(splits, chunk_bytes)
    # The highest order has the largest shuffle, so count it first, while storage use is lowest.
    counts = [_count_ngrams(chunks, n) for n in range(order, 0, -1)][::-1]
    stats = _compute_corpus_stats(chunks, counts[0])

    events = materialize(_leave_one_out_events(chunks, counts, stats))
    weights = fit_interpolation_weights(
        events, order, 1 / (stats.vocabulary + 1), max_iterations, tolerance
    )
    drop_materialized(events)

    scores = materialize(_score_chunks(chunks, counts, stats, weights))
    drop_materialized(chunks, *counts)
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def fit_interpolation_weights(
    events: DataFrame,
    order: int,
    uniform_prob: float,
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Fit weights per order and bucket to maximise the likelihood of held-out ``events``.

    Each event has ``occurrences`` and, for each order n, an ``estimate_n`` and a ``bucket_n``.
    Bucket 0 holds unseen contexts and has zero weight. A pseudocount of one per outcome keeps
    the other weights strictly between 0 and 1. Each EM iteration runs one aggregation.
    """
    weights = np.full((order, NUM_BUCKETS), 0.5)
    weights[:, 0] = 0
    prev_log_likelihood = -np.inf
    for _ in range(max_iterations):
        used_counts = np.ones_like(weights)
        reached_counts = np.full_like(weights, 2)
        log_likelihood = 0.0
        for row in _compute_expected_counts(events, weights, uniform_prob).collect():
            log_likelihood += row.likelihood
            used_counts[range(order), row.buckets] += row.used
            reached_counts[range(order), row.buckets] += row.reached
        weights[:, 1:] = used_counts[:, 1:] / reached_counts[:, 1:]
        if log_likelihood - prev_log_likelihood <= tolerance * abs(log_likelihood):
            break
        prev_log_likelihood = log_likelihood
    return weights


def _compute_expected_counts(
    events: DataFrame, weights: np.ndarray, uniform_prob: float
) -> DataFrame:
    """E-step: compute how many events are expected to reach and use each order, by bucket tuple."""
    orders = range(1, len(weights) + 1)
    bucket_cols = [f"bucket_{n}" for n in orders]
    interpolated = events.withColumn("mixed_0", lit(uniform_prob))
    for n, bucket_weights in zip(orders, weights, strict=True):
        weights_sql = ", ".join(f"{weight!r}D" for weight in bucket_weights.tolist())
        interpolated = interpolated.selectExpr(
            "*", f"array({weights_sql})[bucket_{n}] AS weight_{n}"
        ).selectExpr(
            "*",
            f"weight_{n} * estimate_{n} + (1 - weight_{n}) * mixed_{n - 1} AS mixed_{n}",
        )
    probability = col(f"mixed_{orders[-1]}")
    scale = col("occurrences") / probability
    used_counts = []
    reached_counts = []
    for n in reversed(orders):
        used_counts.insert(0, F.sum(scale * col(f"weight_{n}") * col(f"estimate_{n}")))
        reached_counts.insert(0, F.sum(scale * col(f"mixed_{n}")))
        scale *= 1 - col(f"weight_{n}")
    return interpolated.groupBy(bucket_cols).agg(
        array(*bucket_cols).alias("buckets"),
        array(*used_counts).alias("used"),
        array(*reached_counts).alias("reached"),
        F.sum(col("occurrences") * log(probability)).alias("likelihood"),
    )


def _to_token_hashes(texts: text.TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.insert(texts.hashes(), np.cumsum(texts.lengths), _END_TOKEN_HASH),
        texts.lengths + 1,
    )


def _count_ngrams(chunks: DataFrame, n: int) -> DataFrame:
    def extract_keys(texts: text.TokenizedTexts) -> np.ndarray:
        return next(
            itertools.islice(
                ngram_counts.ngram_keys(*_to_token_hashes(texts)), n - 1, None
            )
        )

    return ngram_counts.corpus_counts(chunks, extract_keys, (_TRAINING, _TUNING))


def _compute_corpus_stats(chunks: DataFrame, unigrams: DataFrame) -> _CorpusStats:
    (n_docs,) = (
        chunks.where(col("part") != _HELD_OUT).agg(F.sum(size("doc_ids"))).first()
    )
    n_tokens, vocab_size = unigrams.agg(
        F.sum("occurrences"), F.sum("distinct_keys")
    ).first()
    return _CorpusStats(n_docs or 0, n_tokens or 0, vocab_size or 0)


def _iter_mle_estimates(
    counts: Iterator[np.ndarray],
    lengths: np.ndarray,
    n_docs: int,
    total_tokens: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-token maximum-likelihood estimates and context buckets for each order.

    An n-gram's context count is the count of the preceding (n - 1)-gram, or the training document
    count ``n_docs`` at the start of a text. For unigrams it is the training ``total_tokens``.
    """
    starts = text.lengths_to_offsets(lengths)[:-1]
    context_counts = total_tokens
    for order_counts in counts:
        yield order_counts / np.maximum(context_counts, 1), np.frexp(context_counts)[1]
        context_counts = np.roll(order_counts, 1)
        context_counts[starts] = n_docs


def _leave_one_out_events(
    chunks: DataFrame, counts: list[DataFrame], stats: _CorpusStats
) -> DataFrame:
    """Compute estimates for each tuning token, excluding the counts from its own document."""

    def build_events(chunk: ngram_counts.Chunk) -> dict:
        tokens, lengths = _to_token_hashes(chunk.words)
        doc_idx = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)

        def subtract_doc_counts(sums: np.ndarray, keys: np.ndarray) -> np.ndarray:
            doc_ngram_ids = ngram_counts.dense_ranks(
                ngram_counts.scramble_keys(keys + doc_idx)
            )
            return (
                ngram_counts.per_occurrence(sums, keys)
                - np.bincount(doc_ngram_ids)[doc_ngram_ids]
            )

        loo_counts = map(
            subtract_doc_counts, chunk.sums, ngram_counts.ngram_keys(tokens, lengths)
        )
        loo_totals = np.repeat(stats.tokens - lengths, lengths)
        columns = {}
        for n, result in enumerate(
            _iter_mle_estimates(loo_counts, lengths, stats.documents - 1, loo_totals)
        ):
            columns[f"estimate_{n + 1}"], columns[f"bucket_{n + 1}"] = result
        return columns

    orders = range(1, len(counts) + 1)
    schema = ", ".join(f"estimate_{n} double, bucket_{n} int" for n in orders)
    is_tuning = col("part") == _TUNING
    tuning_counts = [order_counts.where(is_tuning) for order_counts in counts]
    events = ngram_counts.map_with_counts(
        chunks.where(is_tuning), tuning_counts, build_events, schema
    )
    return events.groupBy(events.columns).agg(count("*").alias("occurrences"))


def _score_chunks(
    chunks: DataFrame, counts: list[DataFrame], stats: _CorpusStats, weights: np.ndarray
) -> DataFrame:
    def score_chunk(chunk: ngram_counts.Chunk) -> dict:
        tokens, lengths = _to_token_hashes(chunk.words)
        starts = text.lengths_to_offsets(lengths)[:-1]
        keys = ngram_counts.ngram_keys(tokens, lengths)
        counts_iter = map(ngram_counts.per_occurrence, chunk.sums, keys)
        unigram_counts = next(counts_iter)
        total_tokens = np.broadcast_to(stats.tokens, len(tokens))
        probs = np.full(len(tokens), 1 / (stats.vocabulary + 1))
        counts_by_order = itertools.chain([unigram_counts], counts_iter)
        estimates = _iter_mle_estimates(
            counts_by_order, lengths, stats.documents, total_tokens
        )
        for bucket_weights, (estimate, bucket) in zip(weights, estimates, strict=True):
            probs += bucket_weights[bucket] * (estimate - probs)
        add_one_probs = (unigram_counts + 1) / (stats.tokens + stats.vocabulary + 1)
        return {
            "doc_id": chunk.doc_ids,
            "held_out": np.full(len(lengths), chunk.part == _HELD_OUT),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(unigram_counts > 0, starts),
            "train_tokens": np.full(len(lengths), stats.tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
            "score": np.add.reduceat(np.log10(probs), starts),
        }

    return ngram_counts.map_with_counts(chunks, counts, score_chunk, _SCORES_SCHEMA)
