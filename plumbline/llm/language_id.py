"""Language identification for multilingual documents using a mixture model.

Each language is a distribution over the character n-grams of words. Each word in a document is
drawn from one of the document's languages. Expectation-maximisation (EM) estimates the mixture
weights, and a language is selected only if it improves the log likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from plumbline.llm import text

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256

# N-grams are hashed to 2 ** 17 slots, so a model takes 512 kB per language at any corpus size.
_SLOT_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Smoothing: the probability mass each language reserves for unseen n-grams, spread uniformly.
_UNSEEN_SHARE = 1e-3
# Cap on the per-word log-likelihood ratio, in nats, so an outlier such as a name cannot dominate.
_MAX_EVIDENCE = 8.0
_EM_ITERATIONS = 12
_RESULT_SCHEMA = (
    "lang string, score double, mixture array<struct<lang string, share double>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Alphabetically sorted languages and their log probabilities for each n-gram slot."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_profiles(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Fit n-gram profiles on the full ``text`` of every row with a non-null ``lang``.

    Counts are pre-aggregated per task. To bound the model size, more than ``max_languages`` labels
    raise a ValueError. Null texts contribute no counts, and rows are not deduplicated.
    """
    labelled = docs.selectExpr("string(lang) AS lang", "string(text) AS text").dropna(
        subset="lang"
    )
    distinct_langs = labelled.select("lang").distinct().limit(max_languages + 1)
    languages = sorted(row.lang for row in distinct_langs.collect())
    if len(languages) > max_languages:
        raise ValueError(f"more than {max_languages} languages; raise max_languages")
    shape = (len(languages), 1 << _SLOT_BITS)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64).ravel()
        for batch in batches:
            labels = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.intp)
            )
            for part in text.slice_by_bytes(batch["text"]):
                ngrams = _CharNgrams(batch["text"][part])
                lang_offsets = np.repeat(
                    labels[part] << _SLOT_BITS, ngrams.letters_per_text
                )
                for slots in ngrams.slots:
                    np.add.at(counts, lang_offsets + slots, 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    text.configure_python_workers(docs.sparkSession)
    partial_counts = labelled.mapInArrow(count_ngrams, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape, np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    counts *= (1 - _UNSEEN_SHARE) / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return LanguageProfiles(languages, np.log(counts + _UNSEEN_SHARE / shape[1]))


def detect_language(
    spark: SparkSession,
    profiles: LanguageProfiles,
    content: Column,
    penalty: float = 2.0,
) -> Column:
    """Return a struct column with the primary ``lang``, ``score`` and ``mixture`` of a full text.

    The mixture lists the selected languages by descending share of words. Each additional language
    must improve the log likelihood by ``penalty`` times the log of the word count. The score is
    the primary language's share, discounted by the probability that an unselected language fits
    as well. Ties are broken alphabetically. The result is `UNDETERMINED_LANGUAGE` with score 0 if
    the text is null or has no letters, or if ``profiles`` has no languages.
    """
    text.configure_python_workers(spark)
    profiles_bc = spark.sparkContext.broadcast(profiles)
    result_type = pa.struct(text.arrow_schema(_RESULT_SCHEMA))

    @arrow_udf(f"struct<{_RESULT_SCHEMA}>")
    def predict_udf(texts: pa.Array) -> pa.Array:
        batches = (
            _predict_mixtures(profiles_bc.value, texts[part], penalty)
            for part in text.slice_by_bytes(texts)
        )
        return pa.array([result for batch in batches for result in batch], result_type)

    return predict_udf(content.cast("string"))


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose primary language is identified with a score of at least ``min_score``."""
    prediction = detect_language(docs.sparkSession, profiles, col("text"))
    return docs.where(
        (prediction["lang"] != UNDETERMINED_LANGUAGE)
        & (prediction["score"] >= min_score)
    )


class _CharNgrams:
    """Hashed n-grams for each letter in a text batch: unigram, forward bigram, centred trigram."""

    def __init__(self, texts: pa.Array) -> None:
        codes, offsets, _ = text.fold(texts, digits=False)
        letter_idx = np.flatnonzero(codes > text.SPACE)
        prev_codes = codes.take(letter_idx - 1)
        hashes = np.zeros(len(letter_idx), np.uint32)
        self.slots = []
        for characters in (
            codes.take(letter_idx),
            codes.take(letter_idx + 1),
            prev_codes,
        ):
            hashes += characters
            hashes *= _HASH_MULTIPLIER
            self.slots.append((hashes >> np.uint32(32 - _SLOT_BITS)).astype(np.intp))
        self.starts = np.flatnonzero(prev_codes == text.SPACE)
        letter_offsets = np.searchsorted(letter_idx, offsets)
        self.letters_per_text = np.diff(letter_offsets)
        self.per_text = np.diff(np.searchsorted(self.starts, letter_offsets))

    def likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return a (languages, words) likelihood matrix, relative to each word's best language."""
        by_letter = (
            sum(table.take(slots) for slots in self.slots)
            for table in log_probabilities
        )
        by_word = np.array(
            [np.add.reduceat(log_probs, self.starts) for log_probs in by_letter]
        )
        log_ratios = (by_word - by_word.max(axis=0)) / len(self.slots)
        return np.exp(np.maximum(log_ratios, -_MAX_EVIDENCE))


def _predict_mixtures(
    profiles: LanguageProfiles, texts: pa.Array, penalty: float
) -> list[tuple]:
    results = [(UNDETERMINED_LANGUAGE, 0.0, [])] * len(texts)
    ngrams = _CharNgrams(texts)
    nonempty_idx = np.flatnonzero(ngrams.per_text)
    if not (profiles.languages and len(nonempty_idx)):
        return results
    likelihoods = ngrams.likelihoods(profiles.log_probabilities)
    lengths = ngrams.per_text[nonempty_idx]
    weights = _select_languages(likelihoods, lengths, penalty)

    monolingual_ll = np.add.reduceat(
        np.log(likelihoods), text.lengths_to_offsets(lengths)[:-1], axis=1, dtype=float
    )
    log_ratios = (
        monolingual_ll - monolingual_ll[weights.argmax(axis=0), np.arange(len(lengths))]
    )
    unselected_odds = (np.exp(np.minimum(log_ratios, 0)) * (weights == 0)).sum(axis=0)
    for doc, doc_weights, odds in zip(
        nonempty_idx, weights.T.tolist(), unselected_odds.tolist(), strict=True
    ):
        selected = (
            pair
            for pair in zip(profiles.languages, doc_weights, strict=True)
            if pair[1] > 0
        )
        mixture = sorted(selected, key=lambda pair: -pair[1])
        results[doc] = (mixture[0][0], mixture[0][1] / (1 + odds), mixture)
    return results


def _select_languages(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Select languages by penalised log likelihood and return a (languages, texts) weight matrix.

    Languages are added in descending order of their weight in the full mixture. The search stops
    once even the full mixture's log likelihood could not offset the penalty for another language.
    """
    full_weights, upper_bound = _fit_mixture_weights(likelihoods, lengths)
    ranking = np.argsort(-full_weights, axis=0, kind="stable")
    lang_penalty = penalty * np.log(lengths + 1)
    weights = np.zeros(full_weights.shape)
    best_scores = np.full(len(lengths), -np.inf)
    for n_extra in range(len(ranking)):
        is_active = upper_bound - n_extra * lang_penalty > best_scores
        if not is_active.any():
            break
        text_idx = np.flatnonzero(is_active)
        word_idx = np.flatnonzero(np.repeat(is_active, lengths))
        lang_idx = ranking[: n_extra + 1, text_idx]
        subset_likelihoods = likelihoods[
            np.repeat(lang_idx, lengths[text_idx], axis=1), word_idx
        ]
        subset_weights, log_likelihood = _fit_mixture_weights(
            subset_likelihoods, lengths[text_idx]
        )
        scores = log_likelihood - n_extra * lang_penalty[text_idx]
        improved = scores > best_scores[text_idx]
        best_scores[text_idx[improved]] = scores[improved]
        weights[lang_idx[:, improved], text_idx[improved]] = subset_weights[:, improved]
    return weights / weights.sum(axis=0)


def _fit_mixture_weights(
    likelihoods: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on texts of ``lengths`` words and return their mixture weights and log likelihoods."""
    starts = text.lengths_to_offsets(lengths)[:-1]
    joint = likelihoods.copy()
    for _ in range(_EM_ITERATIONS if len(likelihoods) > 1 else 1):
        joint /= joint.sum(axis=0)
        # Clamp near-zero weights to avoid slow subnormal arithmetic.
        weights = np.maximum(np.add.reduceat(joint, starts, axis=1) / lengths, 1e-12)
        joint = np.repeat(weights.astype(np.float32), lengths, axis=1)
        joint *= likelihoods
    return weights, np.add.reduceat(np.log(joint.sum(axis=0)), starts, dtype=float)
