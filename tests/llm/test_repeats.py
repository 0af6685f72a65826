"""Test suffix-array deduplication against brute-force substring counting."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import compress, groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    prose,
)
from tollbook.llm.queries import suffix_array_dedup
from tollbook.llm.repeats import remove_repeats, repeat_groups, strip_repeated_passages
from tollbook.llm.segments import split_segments
from tollbook.llm.suffix_array import find_maximal_repeats
from tollbook.llm.texts import Texts

SHORT_TEXTS = st.lists(st.text("ab", max_size=40), min_size=1, max_size=5)


def assert_matches_brute_force(docs_df, window_size: int, **options) -> None:
    rows = [(row.doc_id, (row.text or "").encode()) for row in docs_df.collect()]

    def hash_windows(text: bytes) -> list[int]:
        return [
            hash(text[i : i + window_size]) for i in range(len(text) - window_size + 1)
        ]

    hash_counts = Counter(h for _, text in rows for h in hash_windows(text))
    expected = Counter()
    for doc_id, text in rows:
        keep_mask = [True] * len(text)
        for start, window_hash in enumerate(hash_windows(text)):
            if hash_counts[window_hash] > 1:
                keep_mask[start : start + window_size] = [False] * window_size
        span_count = sum(not keep for keep, _ in groupby(keep_mask))
        expected[doc_id, len(text), span_count, bytes(compress(text, keep_mask))] += 1
    actual = remove_repeats(docs_df, window_size, **options).collect()
    assert (
        Counter((*row[:2], len(row.spans), bytes(row.kept)) for row in actual)
        == expected
    )


@settings(deadline=None, database=None)
@given(SHORT_TEXTS, st.integers(1, 5))
def test_interval_tree_finds_all_maximal_repeats_and_occurrences(texts, min_length):
    batch = Texts.of(pa.array(texts))
    occurrences = defaultdict(list)
    for text_id, (text, offset) in enumerate(zip(texts, batch.offsets)):
        padded = [text_id, *text, text_id]
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].append(
                    (offset + start, padded[start], padded[end + 1])
                )
    expected = []
    for substring, matches in occurrences.items():
        starts, prev_chars, next_chars = zip(*matches)
        if len(set(prev_chars)) > 1 and len(set(next_chars)) > 1:
            expected.append((len(substring), sorted(starts)))
    repeats = find_maximal_repeats(batch, np.zeros(len(texts), bool), min_length)
    assert sorted((length, sorted(starts)) for length, starts in repeats) == sorted(
        expected
    )


@settings(deadline=None, database=None)
@given(SHORT_TEXTS, st.integers(1, 8))
def test_each_window_is_in_one_segment_and_duplicates_share_an_anchor(
    texts, anchor_bytes
):
    batch = Texts.of(pa.array(texts))
    content = "".join(texts)
    anchors = {}
    starts = []
    for segments in split_segments(batch, 8, anchor_bytes):
        for _, segment_start, length, anchor, may_repeat in zip(*segments):
            window_starts = range(segment_start, segment_start + length - 7)
            windows = {content[start : start + 8] for start in window_starts}
            assert all(
                anchors.setdefault(window, anchor) == anchor for window in windows
            )
            assert may_repeat or len(windows) == len(window_starts)
            starts += window_starts
    assert starts == [
        offset + i
        for text, offset in zip(texts, batch.offsets)
        for i in range(len(text) - 7)
    ]


def test_removes_exactly_the_repeated_bytes_from_edge_case_rows(spark):
    passage = prose(1, 200)[:400]
    short = prose(2, 200)[:399]
    texts = [prose(3, 100), *EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT[2**20 - 300 :][:600]]
    texts += [
        f"<{passage}>",
        f"({passage})",
        f"<{short}>",
        f"({short})",
        "é" * 201,
        "é" * 199,
    ]
    texts += [
        passage[:200],
        passage[200:],
        f"{prose(4, 90)}|{prose(5, 90)}|{prose(4, 90)}",
    ]
    assert_matches_brute_force(
        make_edge_case_documents(spark, texts, "source", "spans", "kept", "row"), 400
    )


@pytest.mark.parametrize("max_crowd", [512, 2])
def test_frequent_passage_is_deduplicated_exactly_regardless_of_splitting(
    spark, max_crowd
):
    rng = Random(0)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(60)))

    common = "abbabaabbbaaabababbbbaabaaab"
    texts = [
        generate_noise() + common[rng.randrange(9) :] + generate_noise()
        for _ in range(300)
    ]
    assert_matches_brute_force(
        documents(spark, texts + texts[:5]), 24, max_crowd=max_crowd
    )


def test_long_repeat_forms_one_group_with_all_occurrences(spark):
    passage = prose(1, 900)[:3_000]
    texts = [
        f"<{passage}>",
        f"(({passage})",
        f"{passage}|{passage}",
        passage[:500],
        prose(2, 900),
    ]
    texts.append(passage[900:2_600])
    groups = defaultdict(set)
    for row in repeat_groups(documents(spark, texts)).collect():
        groups[row.length, row.occurrences, row.group_id].add((row.doc_id, row.start))
    full_matches = {(0, 1), (1, 2), (2, 0), (2, 3_001)}
    assert [(*key[:2], positions) for key, positions in sorted(groups.items())] == [
        (500, 5, full_matches | {(3, 0)}),
        (
            1_700,
            5,
            {(doc_id, start + 900) for doc_id, start in full_matches} | {(5, 0)},
        ),
        (3_000, 4, full_matches),
    ]


def test_strips_long_passages_at_character_boundaries(spark):
    above_min = " ".join(map(str, range(1000, 1051)))
    below_min = " ".join(map(str, range(2000, 2050)))
    texts = [
        f"é{above_min}é",
        f"ĩ{above_min}è",
        f"<{below_min}>",
        f"({below_min})",
        f" {above_min}\n",
        None,
        "",
    ]
    docs_df = make_edge_case_documents(
        spark, ["short", *texts], "row", "spans", "cuts", "source"
    )
    stripped_df = strip_repeated_passages(docs_df)
    assert stripped_df.columns == docs_df.columns
    expected = ["short"] * 3 + ["éé", "ĩè", *texts[2:4], None, ""]
    assert Counter(row.text for row in stripped_df.collect()) == Counter(expected)


def test_job_counts_passages_too_short_to_remove(spark, tmp_path):
    above_min = " ".join(map(str, range(1000, 1051)))
    below_min = " ".join(map(str, range(2000, 2050)))
    long = " ".join(map(str, range(3000, 3100)))
    texts = [
        f"<{above_min}>",
        f"({above_min})",
        f"<{below_min}>",
        f"({below_min})",
        f"<{long}>",
        f"({long})",
        None,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(suffix_array_dedup(spark, str(tmp_path)).collect())
    passage_stats = [(254, 1)] * 2 + [(0, 0)] * 2 + [(499, 1)] * 2 + [(0, 0)]
    assert [(row.n_passage_bytes, row.n_passages) for row in rows] == passage_stats
    assert [(row.n_removed, row.n_spans) for row in rows] == [
        (0, 0)
    ] * 4 + passage_stats[4:]
    expected_hashes = [
        sha256(text.encode()).hexdigest() for text in (*texts[:4], "<>", "()", "")
    ]
    assert [row.kept_sha256 for row in rows] == expected_hashes


def test_empty_table_has_no_repeats(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
