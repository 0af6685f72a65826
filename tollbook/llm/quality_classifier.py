"""Score document quality with gradient-boosted trees trained on text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tollbook.llm.arrays import from_list_array, to_list_array
from tollbook.llm.boosting import Forest, fit_forest
from tollbook.llm.labelled import sample_labelled_documents
from tollbook.llm.text_statistics import compute_text_counts
from tollbook.llm.texts import filter_texts, map_texts

MIN_SCORE = 0.5

# Ratio features, as (numerator, denominator) pairs of count names.
_RATIO_FEATURES = (
    ("lower", "word_characters"),
    ("upper", "word_characters"),
    ("digits", "word_characters"),
    ("non_ascii", "word_characters"),
    ("symbols", "word_characters"),
    ("other_marks", "word_characters"),
    ("spaces", "characters"),
    ("word_characters", "words"),
    ("symbols", "words"),
    ("stops", "words"),
    ("exclamations", "words"),
    ("short_words", "words"),
    ("long_words", "words"),
    ("distinct_words", "words"),
    ("stutters", "words"),
    ("repeat_words", "words"),
    ("words", "lines"),
    ("duplicate_lines", "lines"),
)
_SIZE_FEATURES = ("words", "lines")
_NUM_FEATURES = len(_RATIO_FEATURES) + len(_SIZE_FEATURES)


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = compute_text_counts(texts)
    ratios = [
        counts[numer] / np.maximum(counts[denom], 1) for numer, denom in _RATIO_FEATURES
    ]
    return np.column_stack(ratios + [counts[name] for name in _SIZE_FEATURES])


def fit_quality_trees(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int = 30_000
) -> Forest:
    """Fit trees that predict `quality` from the statistics of up to `max_rows` labelled documents."""

    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            to_list_array(
                _extract_features(texts).ravel(),
                np.arange(len(texts) + 1) * _NUM_FEATURES,
            )
        ]

    sample_df = sample_labelled_documents(docs_df, labels_df, max_rows)
    features_df = map_texts(
        sample_df, featurize_batch, "features array<double>", ["lot", "quality"]
    )
    table = features_df.orderBy("lot", "features").limit(max_rows).toArrow()
    feature_matrix = from_list_array(table["features"])[0].reshape(-1, _NUM_FEATURES)
    return fit_forest(feature_matrix, table["quality"].to_numpy())


def score_quality(docs_df: DataFrame, model: Forest) -> DataFrame:
    """Return `doc_id`, `score` (the probability of label 1) and the `predicted` label for each row.

    The score depends only on the full text, so duplicate rows and rows with a null id are scored
    normally. Null or empty text is scored with all counts set to zero. A model trained without
    labels returns 0.5, and a score of exactly 0.5 predicts 1.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.probabilities(_extract_features(texts))]

    scored_df = map_texts(docs_df, score_batch, "score double")
    return scored_df.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def filter_by_quality(docs_df: DataFrame, model: Forest) -> DataFrame:
    """Return the rows of `docs_df`, unchanged, for which `score_quality` predicts 1."""
    return filter_texts(
        docs_df,
        lambda texts: model.probabilities(_extract_features(texts)) >= MIN_SCORE,
    )
