"""Test the interpolated n-gram model against a pure-Python reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from plumbline.llm import jobs
from plumbline.llm.language_model import score_documents
from tests.llm.corpora import ascii_words, documents, to_sorted_tuples, vocabulary


def ngrams(text, order):
    """Return the n-grams ending at each token, ordered from shortest to longest."""
    padded = ["<s>"] * order + ascii_words(text) + ["</s>"]
    ends = range(order + 1, len(padded) + 1)
    return [[tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends]


class ReferenceModel:
    def __init__(self, train_texts, tuning_texts, order, iterations):
        self.order = order
        self.weights = defaultdict(lambda: 0.5)
        self.counts = sum((self.count(text) for text in train_texts), Counter())
        self.vocabulary = len(
            {grams[0] for text in train_texts for grams in ngrams(text, order)}
        )
        events = []
        for text in tuning_texts:
            leave_one_out_counts = self.counts - self.count(text)
            events += [
                self.estimates(grams, leave_one_out_counts)
                for grams in ngrams(text, order)
            ]
        for _ in range(iterations):
            posterior_mass, cumulative_mass = Counter(), Counter()
            for event in events:
                terms = self.terms(event)
                for index, (bucket, _) in enumerate(event, start=1):
                    posterior_mass[bucket] += terms[index] / sum(terms)
                    cumulative_mass[bucket] += sum(terms[: index + 1]) / sum(terms)
            self.weights.update(
                {
                    key: (posterior_mass[key] + 1) / (cumulative_mass[key] + 2)
                    for key in cumulative_mass
                }
            )

    def count(self, text):
        grams = [gram for grams in ngrams(text, self.order) for gram in grams]
        return Counter(grams) + Counter((*gram[:-1], "<any>") for gram in grams)

    def estimates(self, grams, counts):
        context_counts = [(gram, counts[*gram[:-1], "<any>"]) for gram in grams]
        return [
            ((len(gram), n.bit_length()), counts[gram] / n)
            for gram, n in context_counts
            if n
        ]

    def terms(self, event):
        terms = [1 / (self.vocabulary + 1)]
        for bucket, estimate in event:
            weight = self.weights[bucket]
            terms = [*(term * (1 - weight) for term in terms), weight * estimate]
        return terms

    def score(self, text):
        token_ngrams = ngrams(text, self.order)
        n_train_tokens = self.counts["<any>",]
        unigram_counts = [self.counts[grams[0]] for grams in token_ngrams]
        base_score = sum(
            math.log10((n + 1) / (n_train_tokens + self.vocabulary + 1))
            for n in unigram_counts
        )
        interpolated_probs = [
            sum(self.terms(self.estimates(grams, self.counts)))
            for grams in token_ngrams
        ]
        return (
            len(token_ngrams),
            sum(map(bool, unigram_counts)),
            n_train_tokens,
            base_score,
            sum(map(math.log10, interpolated_probs)),
        )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(spark, order):
    rng, words = random.Random(order), vocabulary(150)
    phrases = [" ".join(rng.choices(words, k=rng.randint(1, 4))) for _ in range(120)]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(12))) for _ in range(120)]
    texts += [
        None,
        "",
        " \n",
        "The THE the\tthe " * 50,
        "É é",
        texts[0],
        "never seen before",
    ]
    docs_df = documents(spark, enumerate(texts))
    tuning_ids = {
        row.doc_id for row in docs_df.where("pmod(xxhash64(doc_id), 3) = 0").collect()
    }
    train_texts = {i: text for i, text in enumerate(texts) if i % 6}
    model = ReferenceModel(
        train_texts.values(),
        [train_texts[i] for i in tuning_ids & {*train_texts}],
        order,
        4,
    )

    scores_df = score_documents(
        docs_df, col("doc_id") % 6 == 0, order, 3, 4, 0.0, chunk_bytes=1500
    )
    for i, row in enumerate(to_sorted_tuples(scores_df.collect())):
        assert row[:2] == (i, i not in train_texts)
        assert row[2:7] == pytest.approx(model.score(texts[i]), rel=1e-9)
    assert i == len(texts) - 1


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scores = jobs.document_likelihoods(spark, medium_dir).toPandas()
    held_out = scores[scores.held_out]
    training = scores[~scores.held_out]
    assert set(scores.train_tokens) == {training.n_tokens.sum()}
    assert training.n_known.equals(training.n_tokens) and (scores.score < 0).all()
    assert held_out.score.sum() > 0.97 * held_out.base_score.sum()


def test_handles_null_ids_duplicate_rows_and_long_text(spark):
    docs_df = documents(
        spark, [(None, "a b"), (1, "a"), (1, "a"), (2, "b c " * 300_000)]
    )
    scores = score_documents(docs_df, col("doc_id") == 2, order=2).collect()
    assert to_sorted_tuples(row[:5] for row in scores) == [
        (None, False, 3, 3, 7),
        (1, False, 2, 2, 7),
        (1, False, 2, 2, 7),
        (2, True, 600_001, 300_001, 7),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_handles_empty_training_set(spark, rows):
    scores = score_documents(documents(spark, rows), lit(True), order=2).collect()
    assert to_sorted_tuples(scores) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)] * len(rows)
