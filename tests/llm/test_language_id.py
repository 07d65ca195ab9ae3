"""Test language detection and mixture estimation on held-out texts."""

import random

import pandas as pd
import pytest
from pyspark.sql.functions import col

from plumbline.llm import jobs
from plumbline.llm.language_id import (
    fit_profiles,
    detect_language,
    filter_by_language_score,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    to_sorted_tuples,
    table,
    vocabulary,
)

# Synthetic languages. The first two share half of their letters.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}
WORDS = {language: vocabulary(2000, letters) for language, letters in ALPHABETS.items()}
SCHEMA = "doc_id long, text string, lang string"


def make_unseen_text(language, n_words):
    return (
        " ".join(random.Random(n_words).choices(WORDS[language][1000:], k=n_words))
        + " "
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(1, " ".join(words[:1000]), language) for language, words in WORDS.items()]
    return fit_profiles(
        table(spark, [*rows, (None, None, "aa"), (2, "xyz", None)], SCHEMA)
    )


def predict_languages(spark, profiles, texts, **kwargs):
    prediction_col = detect_language(spark, profiles, col("text"), **kwargs)
    docs_df = documents(spark, enumerate(texts))
    return [
        prediction
        for _, prediction in sorted(docs_df.select("doc_id", prediction_col).collect())
    ]


def test_held_out_accuracy(spark, medium_dir):
    predictions = jobs.document_languages(spark, medium_dir).toPandas()
    predictions = predictions.merge(
        pd.read_parquet(f"{medium_dir}/documents.parquet"), validate="1:1"
    )
    assert (
        predictions.score.between(0, 1).all()
        and 0.15 < predictions.held_out.mean() < 0.25
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_estimates_language_proportions_in_mixed_texts(spark, profiles):
    mixtures = [{"bb": 300}, {"aa": 210, "bb": 90}, {"cc": 150, "aa": 100, "bb": 50}]
    mixtures.append({"cc": 60_000, "aa": 240_000})
    texts = [
        "".join(make_unseen_text(*part) for part in word_counts.items())
        for word_counts in mixtures
    ]
    for word_counts, prediction in zip(
        mixtures, predict_languages(spark, profiles, texts), strict=True
    ):
        proportions = {
            language: count / sum(word_counts.values())
            for language, count in word_counts.items()
        }
        assert dict(prediction.mixture) == pytest.approx(proportions, abs=0.03)
        assert prediction.lang == max(proportions, key=proportions.get)
        assert prediction.score == pytest.approx(max(proportions.values()), abs=0.03)


def test_penalty_prevents_single_foreign_word_from_adding_language(spark, profiles):
    texts = [make_unseen_text("aa", 300) + make_unseen_text("cc", 1)]
    assert dict(predict_languages(spark, profiles, texts)[0].mixture) == {"aa": 1.0}
    assert dict(
        predict_languages(spark, profiles, texts, penalty=0.01)[0].mixture
    ).keys() == {"aa", "cc"}


def test_handles_edge_case_texts(spark, profiles):
    *undetermined, tie, uppercase = predict_languages(
        spark, profiles, [None, "", "12 ... ½ 😀", "語", "АБВГ"]
    )
    assert [tuple(prediction) for prediction in undetermined] == [("und", 0.0, [])] * 3
    assert (tie.lang, tie.score) == (
        "aa",
        pytest.approx(1 / 3),
    ) and uppercase.lang == "cc"


def test_filter_keeps_only_texts_with_dominant_language(spark, profiles):
    high_score_rows = [
        (None, make_unseen_text("bb", 20)),
        (1, make_unseen_text("aa", 50)),
        (1, make_unseen_text("aa", 50)),
    ]
    low_score_rows = [
        (2, None),
        (3, "404"),
        (4, "".join(make_unseen_text(language, 70) for language in WORDS)),
    ]
    filtered_df = filter_by_language_score(
        documents(spark, high_score_rows + low_score_rows), profiles
    )
    assert to_sorted_tuples(filtered_df.collect()) == [
        row + CONFLICTING_COLUMN_NAMES for row in high_score_rows
    ]


def test_fit_profiles_accepts_empty_input_and_rejects_too_many_languages(spark):
    (prediction,) = predict_languages(
        spark, fit_profiles(table(spark, [], SCHEMA)), ["abc"]
    )
    assert prediction.lang == "und"
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_profiles(
            table(spark, [(1, "a", label) for label in "xyz"], SCHEMA), max_languages=2
        )
