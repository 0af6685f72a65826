"""Tests for the boosted-tree classifier and quality rules, using held-out data and reference counts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.builders import frame
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    make_labelled_documents,
    prose,
)
from tollbook.llm.boosting import fit_forest
from tollbook.llm.labelled import sample_labelled_documents
from tollbook.llm.quality_classifier import (
    fit_quality_trees,
    filter_by_quality,
    score_quality,
)
from tollbook.llm.quality_rules import apply_quality_rules, fit_ngram_model
from tollbook.llm.text_statistics import compute_text_counts


def plain_counts(text: str | None) -> tuple[int, ...]:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def trees(spark):
    return fit_quality_trees(*make_labelled_documents(spark, 200))


@pytest.fixture(scope="module")
def ngrams(spark):
    return fit_ngram_model(*make_labelled_documents(spark, 200))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a a a ", "é", "\n", "\r", "#\xa0"])),
        min_size=1,
    )
)
def test_text_counts_match_reference_for_any_batch(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    counts = compute_text_counts(pa.array(texts))
    metric_names = (
        "words",
        "word_characters",
        "symbols",
        "duplicate_lines",
        "repeat_words",
    )
    assert list(zip(*(counts[name] for name in metric_names))) == list(
        map(plain_counts, texts)
    )


def test_forest_learns_feature_interaction_and_matches_manual_traversal():
    samples = np.random.default_rng(0).random((3_000, 4))
    labels = ((samples[:, 0] > 0.3) ^ (samples[:, 1] > 0.6)).astype(int)
    forest = fit_forest(samples[:2_000], labels[:2_000])
    scores = forest.probabilities(samples[2_000:])
    assert ((scores >= 0.5) == labels[2_000:]).mean() > 0.98
    margin = forest.bias
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + 1 + (samples[2_000, features[node]] > thresholds[node])
        margin += leaves[node - len(features)]
    assert scores[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_both_models_classify_held_out_documents_correctly(spark, trees, ngrams):
    docs, _ = make_labelled_documents(spark, 120, first_seed=1_000)
    predictions = score_quality(docs, trees).collect()
    assert all(row.predicted == (row.doc_id % 4 > 0) for row in predictions)
    rule_results = apply_quality_rules(docs, ngrams).collect()
    assert all(row.kept == (row.doc_id % 4 > 0) for row in rule_results)
    assert np.mean([row.probability for row in rule_results]) == pytest.approx(
        0.75, abs=0.03
    )


def test_scores_every_edge_case_row_using_only_its_text(spark, trees):
    docs = make_edge_case_documents(
        spark, [*EDGE_CASE_TEXTS, LONG_TEXT], "score", "predicted", "features"
    )
    predictions = score_quality(docs, trees).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert len({row.score for row in predictions if row.doc_id in (0, 1, None)}) == 1
    filtered_df = filter_by_quality(docs, trees)
    assert filtered_df.columns == docs.columns
    accepted_ids = Counter(row.doc_id for row in predictions if row.predicted)
    assert Counter(row.doc_id for row in filtered_df.collect()) == accepted_ids


def test_rule_counts_match_reference_on_edge_case_rows(spark, ngrams):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    rule_results = apply_quality_rules(
        make_edge_case_documents(spark, texts, "kept", "n_words"), ngrams
    ).collect()
    assert len(rule_results) == len(texts) + 2
    for row in rule_results:
        assert row[1:6] == plain_counts(texts[row.doc_id or 0])
        assert row.kept == (row.doc_id == len(EDGE_CASE_TEXTS)) != row.base_failed


def test_base_rule_thresholds_are_inclusive(spark, ngrams):
    def make_text(num_repeated: int, num_unique: int) -> str:
        words = [f"w{number}" for number in range(num_repeated + num_unique)]
        return " ".join(words + words[:num_repeated])

    docs = documents(
        spark,
        [make_text(0, 19), make_text(0, 20), make_text(15, 70), make_text(15, 69)],
    )
    rule_results = sorted(
        apply_quality_rules(docs, ngrams, min_probability=0).collect()
    )
    assert [row.kept for row in rule_results] == [False, True, True, False]


def test_models_trained_on_empty_data_return_neutral_scores(spark):
    empty_dataset = make_labelled_documents(spark, 0)
    docs = documents(spark, [prose(1, 50)])
    forest = fit_quality_trees(*empty_dataset)
    ngram_model = fit_ngram_model(*empty_dataset)
    assert score_quality(docs, forest).collect() == [(0, 0.5, 1)]
    assert apply_quality_rules(docs, ngram_model).first()[-2:] == (True, 0.5)
    assert score_quality(empty_dataset[0], forest).isEmpty()
    assert apply_quality_rules(empty_dataset[0], ngram_model).isEmpty()


def test_sample_respects_size_limit_and_ignores_invalid_labels(spark):
    rows = [(0, 1), (0, 0), (1, None), (2, 7), (3, 1), (9, 1), (None, 1)]
    labels_df = frame(spark, rows, "doc_id bigint, quality int").withColumn(
        "text", lit("clash")
    )
    docs = make_edge_case_documents(spark, ["a", "b", "c", None], "quality", "lot")
    sample_df = sample_labelled_documents(docs, labels_df, 10).select("text", "quality")
    assert sorted(sample_df.collect()) == [("", 1), ("a", 0)]
    assert sample_labelled_documents(docs, labels_df, 1).count() == 1
