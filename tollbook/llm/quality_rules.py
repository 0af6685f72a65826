"""Filter documents with heuristic rules and a calibrated logistic regression on hashed n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from tollbook.llm.arrays import (
    from_list_array,
    mix64,
    offsets_to_sequence_ids,
    find_run_offsets,
    sigmoid,
    sum_by_sequence,
    compute_window_hashes,
)
from tollbook.llm.labelled import sample_labelled_documents
from tollbook.llm.text_statistics import compute_text_counts
from tollbook.llm.texts import Texts, split_batches_by_size, to_code_points, map_texts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_PROBABILITY = 0.5

_WORD_ORDERS = (1, 2)
_CHARACTER_ORDERS = (1, 2, 3)
_HASH_BITS = 18
_SHARD_ROWS = 1_000
_FOLDS, _EPOCHS, _RATE = 4, 6, 2.0


class NgramModel(NamedTuple):
    """Logistic regression weights per hash bucket, with a Platt scaling slope and intercept."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of label 1 for each text."""
        buckets, values, offsets = _vectorize_texts(texts)
        return sigmoid(
            self.slope * sum_by_sequence(self.weights[buckets] * values, offsets)
            + self.intercept
        )


def _compute_ngram_keys(
    hashes: np.ndarray, offsets: np.ndarray, orders: tuple[int, ...]
) -> list[np.ndarray]:
    """Return a key per n-gram: the text index in the high bits, the hash bucket in the low bits."""
    text_bits = offsets_to_sequence_ids(offsets).astype(np.uint64) << _HASH_BITS
    keys = []
    for order in orders:
        buckets = compute_window_hashes(hashes, order) >> (64 - _HASH_BITS)
        start_text_bits = text_bits[: len(buckets)]
        keys.append(
            (start_text_bits | buckets)[start_text_bits == text_bits[order - 1 :]]
        )
    return keys


def _vectorize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse vectors in CSR form, as (buckets, values, offsets).

    Each value is the square root of the bucket's relative frequency among the text's n-grams.
    """
    words, word_offsets = Texts.of(texts).words()
    code_points, character_offsets = to_code_points(texts)
    keys = np.concatenate(
        _compute_ngram_keys(words.hashes(), word_offsets, _WORD_ORDERS)
        + _compute_ngram_keys(mix64(~code_points), character_offsets, _CHARACTER_ORDERS)
    )
    keys.sort()
    run_offsets = find_run_offsets(keys)
    unique_keys = keys[run_offsets[:-1]].astype(np.int64)
    counts = np.diff(run_offsets)
    offsets = np.searchsorted(unique_keys, np.arange(len(texts) + 1) << _HASH_BITS)
    values = np.sqrt(
        counts / sum_by_sequence(counts, offsets)[unique_keys >> _HASH_BITS]
    )
    return unique_keys & (2**_HASH_BITS - 1), values, offsets


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Fit one model per cross-validation fold with SGD, training each on the other folds.

    Return the mean weights and each row's out-of-fold margin and label.
    """
    shard = shard.sort_by([("lot", "ascending"), ("text", "ascending")])
    vectors = []
    for batch in split_batches_by_size(shard.to_batches()):
        buckets, values, offsets = _vectorize_texts(batch["text"])
        vectors += zip(
            np.split(buckets, offsets[1:-1]), np.split(values, offsets[1:-1])
        )
    labels = shard["quality"].to_numpy()
    folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    learning_rates = _RATE * (folds[:, None] != np.arange(_FOLDS))
    weights = np.zeros((2**_HASH_BITS, _FOLDS))
    for _ in range(_EPOCHS):
        for (buckets, values), label, learning_rate in zip(
            vectors, labels, learning_rates
        ):
            active_weights = weights.take(buckets, axis=0)
            step = learning_rate * (label - sigmoid(values @ active_weights))
            weights[buckets] = active_weights + values[:, None] * step
    margins = [
        values @ weights[buckets, fold]
        for (buckets, values), fold in zip(vectors, folds)
    ]
    return pa.table(
        {
            "weights": [weights.mean(axis=1)],
            "margins": [margins],
            "classes": [labels * 1.0],
        }
    )


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling. Smoothed targets keep the slope finite when the classes are separable."""
    num_pos = labels.sum()
    num_neg = len(labels) - labels.sum()
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    # Use an upper bound on the Hessian of the loss so that updates cannot overshoot.
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + 1e-6 * np.eye(2))
    for _ in range(1_000):
        coefs += inv_hessian_bound @ (inputs.T @ (targets - sigmoid(inputs @ coefs)))
    return float(coefs[0]), float(coefs[1])


def fit_ngram_model(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int = 12_000
) -> NgramModel:
    """Fit an n-gram model that predicts `quality`, using up to `max_rows` labelled documents.

    Shards of about 1,000 documents are fitted in parallel and their weights are averaged
    (Zinkevich et al., 2010). A model trained without labels returns 0.5 for every text.
    """
    num_labelled = min(max_rows, labels_df.count())
    shard = pmod("lot", lit(max(1, round(num_labelled / _SHARD_ROWS))))
    shards = (
        sample_labelled_documents(docs_df, labels_df, max_rows)
        .withColumn("shard", shard)
        .groupBy("shard")
    )
    schema = "weights array<double>, margins array<double>, classes array<double>"
    shard_results = shards.applyInArrow(_fit_shard, schema).toArrow()
    weights, margins, labels = (
        from_list_array(column)[0] for column in shard_results.columns
    )
    mean_weights = weights.reshape(-1, 2**_HASH_BITS).sum(axis=0) / max(
        len(shard_results), 1
    )
    return NgramModel(mean_weights, *_calibrate(margins, labels))


def apply_quality_rules(
    docs_df: DataFrame, model: NgramModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return each row's `doc_id`, text counts, `base_failed`, `kept` and model `probability`.

    A text fails the base rules if it has fewer than 20 words or more than 30% of its words are in
    repeated word 8-grams. Otherwise it is kept if its probability is at least `min_probability`.
    Null or empty text has no words, so it fails. Duplicate rows and rows with a null id are
    evaluated normally.
    """

    def compute_metrics(texts: pa.Array) -> list[np.ndarray]:
        counts = compute_text_counts(texts)
        names = "words", "word_characters", "symbols", "duplicate_lines", "repeat_words"
        return [*(counts[name] for name in names), model.probabilities(texts)]

    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    schema = "".join(f"{name} long, " for name in count_cols) + "probability double"
    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )
    is_kept = ~base_failed & (col("probability") >= min_probability)
    return map_texts(docs_df, compute_metrics, schema).select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "probability",
    )
