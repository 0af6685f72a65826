"""Identify languages by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of a text or a language. The out-of-place distance from a
text to a language sums the rank differences of the text's n-grams between the two profiles.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, desc, struct

from tollbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    expand_ranges,
    find_run_offsets,
    sum_by_sequence,
)
from tollbook.llm.texts import (
    split_batches_by_size,
    to_code_points,
    filter_texts,
    map_batches,
    map_texts,
    sanitize_text,
)
from tollbook.operators.relational import top_n_per_key

UNDETERMINED = "und"
MIN_SCORE = 0.1

_MAX_NGRAM_LENGTH = 4
_TEXT_PROFILE, _LANGUAGE_PROFILE = 300, 2_000
_MAX_LANGUAGES = 500
# Number of partial counts a task buffers before aggregating them and emitting them to Spark.
_COUNT_BUFFER = 1_000_000


class LanguageProfiles(NamedTuple):
    """A shared n-gram vocabulary and each language's indices into it, ordered by rank."""

    languages: list[str]
    grams: pd.Index
    members: list[np.ndarray]

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's nearest language and its score, 1 - distance / maximum distance."""
        ngrams, text_ranks, offsets = _build_text_profiles(texts)
        vocab_indices = self.grams.get_indexer(ngrams)
        profile_sizes = np.diff(offsets)
        predictions = np.full(len(texts), UNDETERMINED, object)
        best_scores = np.where(profile_sizes > 0, -1.0, np.inf)
        for language, profile_indices in zip(self.languages, self.members):
            # The extra last entry handles out-of-vocabulary n-grams, which have index -1.
            language_ranks = np.full(
                len(self.grams) + 1, _LANGUAGE_PROFILE + _TEXT_PROFILE
            )
            language_ranks[profile_indices] = np.arange(len(profile_indices))
            distances = sum_by_sequence(
                np.minimum(
                    abs(language_ranks[vocab_indices] - text_ranks), _LANGUAGE_PROFILE
                ),
                offsets,
            )
            scores = 1 - distances / (np.maximum(profile_sizes, 1) * _LANGUAGE_PROFILE)
            predictions[scores > best_scores] = language
            best_scores = np.maximum(best_scores, scores)
        return predictions, np.where(profile_sizes > 0, np.maximum(best_scores, 0), 0)


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points and the text index of each.

    A single zero marks the boundary before, between and after words.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    code_points, offsets = to_code_points(padded)
    alphabet = np.arange(code_points.max() + 1, dtype="<u4")
    is_letter = np.strings.isalpha(alphabet.view("<U1"))[code_points]
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = True
    return (code_points * is_letter)[keep_mask], offsets_to_sequence_ids(offsets)[
        keep_mask
    ]


def _iter_ngram_keys(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each n, yield the n-grams of padded words, packed as `text_id << 32 | 32-bit hash`."""
    letters, text_ids = _extract_letters(texts)
    is_letter = letters != 0
    high_bits = text_ids.astype(np.uint64) << 32
    hashes = (letters + np.uint64(1)) * GOLDEN_GAMMA
    yield (high_bits | hashes >> 32)[is_letter]
    within_word = np.ones(len(letters), bool)
    for last_offset in range(1, _MAX_NGRAM_LENGTH):
        hashes = ((hashes[:-1] >> 21) + letters[last_offset:]) * GOLDEN_GAMMA
        num_ngrams = len(hashes)
        is_valid = (
            is_letter[:-1] | is_letter[1:]
            if last_offset == 1
            else within_word[:num_ngrams]
        )
        yield (high_bits[:num_ngrams] | hashes >> 32)[is_valid]
        within_word = within_word[:num_ngrams] & is_letter[last_offset:]


def _count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values.sort()
    run_offsets = find_run_offsets(values)
    return values[run_offsets[:-1]].astype(np.int64), np.diff(run_offsets)


def _build_text_profiles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's top n-grams, their ranks and per-text offsets, breaking ties by hash."""
    keys, counts = map(
        np.concatenate, zip(*map(_count_values, _iter_ngram_keys(texts)))
    )
    text_ids = keys >> 32
    # Subtracting counts from each text's cumulative total sorts by text, then by descending count.
    cumulative_counts = lengths_to_offsets(np.bincount(text_ids, counts, len(texts)))[
        1:
    ]
    sorted_keys = np.sort(
        (cumulative_counts[text_ids] - counts) << 32 | keys & 0xFFFFFFFF
    )
    distinct_counts = np.bincount(text_ids, minlength=len(texts))
    profile_sizes = np.minimum(distinct_counts, _TEXT_PROFILE)
    ngrams = (
        sorted_keys[
            expand_ranges(lengths_to_offsets(distinct_counts)[:-1], profile_sizes)
        ]
        & 0xFFFFFFFF
    )
    return (
        ngrams,
        expand_ranges(np.zeros_like(profile_sizes), profile_sizes),
        lengths_to_offsets(profile_sizes),
    )


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    def aggregate_counts(tables: list[pa.Table]) -> list[pa.Array]:
        groups = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        totals = groups.aggregate([("count", "sum")])
        return [totals[name].combine_chunks() for name in ("lang", "gram", "count_sum")]

    buffer: list[pa.Table] = []
    for batch in split_batches_by_size(batches):
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = _count_values(
                np.concatenate([*_iter_ngram_keys(texts)]).astype(np.uint32)
            )
            languages = pa.repeat(language, len(ngrams))
            buffer.append(
                pa.table({"lang": languages, "gram": ngrams, "count": counts})
            )
        if sum(map(len, buffer)) >= _COUNT_BUFFER:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def fit_profiles(docs: DataFrame) -> LanguageProfiles:
    """Build a ranked n-gram profile from the texts of each non-null `lang`.

    Only the 2,000 most frequent n-grams per language are collected to the driver. Raises
    `ValueError` if there are more than 500 languages.
    """
    labelled = docs.where(col("lang").isNotNull()).select("lang", sanitize_text())
    partial_counts = map_batches(
        labelled, _count_grams, "lang string, gram long, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_ngrams = top_n_per_key(
        totals, ["lang"], [desc("count"), "gram"], _LANGUAGE_PROFILE
    )
    ngrams_by_rank = array_sort(collect_list(struct("place", "gram")))["gram"]
    rows = (
        top_ngrams.groupBy("lang")
        .agg(ngrams_by_rank)
        .orderBy("lang")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(rows) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    vocab = pd.Index(
        sorted({ngram for _, profile in rows for ngram in profile}), dtype=np.int64
    )
    profile_indices = [vocab.get_indexer(profile) for _, profile in rows]
    return LanguageProfiles([language for language, _ in rows], vocab, profile_indices)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred` and a `score` in [0, 1] for each row.

    The full text is used. The result is `und` with score 0 if the text is null or has no letters,
    or if `profiles` has no languages. Ties are broken by language name. Duplicate rows and rows
    with a null ID are scored like any other.
    """
    return map_texts(docs, profiles.identify, "lang_pred string, score double")


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter `docs` to the rows that score at least `min_score` for a language in `profiles`.

    Rows are not modified. If there are no languages to score against, all rows are returned.
    """
    if not profiles.languages:
        return docs
    return filter_texts(docs, lambda texts: profiles.identify(texts)[1] >= min_score)
