"""Tests for language identification with rank-order n-gram profiles."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.builders import frame
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_edge_case_documents,
    documents,
    prose,
)
from tollbook.llm.language import (
    fit_profiles,
    identify_languages,
    filter_known_languages,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (language, prose(seed, 200, language))
        for language in SYLLABLES
        for seed in range(20)
    ]
    rows += [(None, prose(0, 9)), ("north", None), ("digits", "123")]
    return fit_profiles(
        frame(spark, rows, LABELLED_SCHEMA).withColumn("gram", lit("clash"))
    )


def test_identifies_language_of_short_unseen_texts(spark, profiles):
    languages = [*SYLLABLES] * 20
    texts = [
        prose(100 + n, 4 + n, language).upper() for n, language in enumerate(languages)
    ]
    predictions = sorted(
        identify_languages(documents(spark, texts), profiles).collect()
    )
    assert [row.lang_pred for row in predictions] == languages


def test_profile_ranks_each_ngram_of_padded_words_once(spark):
    text = "Abba, abc É-é 42 abba"
    padded_words = [f"_{word}_" for word in re.findall(r"[^\W\d]+", text.lower())]
    ngrams = {
        word[i : i + n]
        for word in padded_words
        for i in range(len(word))
        for n in (1, 2, 3, 4)
    }
    identical_profiles = fit_profiles(
        frame(spark, [("b", text), ("a", text)], LABELLED_SCHEMA)
    )
    assert len(identical_profiles.grams) == len(ngrams - {"_"})
    predictions_df = identify_languages(
        documents(spark, [text, "xyz"]), identical_profiles
    )
    assert sorted(predictions_df.collect()) == [(0, "a", 1.0), (1, "a", 0.0)]


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark, profiles):
    texts = [*EDGE_CASE_TEXTS, f"{prose(1, 3_000, 'south')} {LONG_TEXT}"]
    predictions = identify_languages(
        make_edge_case_documents(spark, texts, "score", "lang_pred"), profiles
    ).collect()
    assert len(predictions) == len(texts) + 2 and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = Counter(row.doc_id for row in predictions if row[1:] == ("und", 0))
    assert undetermined == Counter([0, 0, None, 1, 2, 4])
    assert (len(EDGE_CASE_TEXTS), "north") in [row[:2] for row in predictions]


def test_filter_keeps_known_languages_and_drops_others(spark, profiles):
    texts = [prose(7, 3, language) for language in SYLLABLES] + [
        "ελληνικό κείμενο",
        "42",
        None,
    ]
    filtered_df = filter_known_languages(documents(spark, texts), profiles)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1, 2]


def test_handles_empty_training_data_and_empty_input(spark, profiles):
    empty_profiles = fit_profiles(frame(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, ["text"])
    assert identify_languages(docs, empty_profiles).collect() == [(0, "und", 0)]
    assert filter_known_languages(docs, empty_profiles).count() == 1
    assert identify_languages(documents(spark, []), profiles).isEmpty()
