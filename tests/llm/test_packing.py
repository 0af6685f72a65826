"""Tests for harmonic bin packing, using per-document tokenization as the reference."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    prose,
)
from tollbook.llm.packing import assemble_sequences, pack_documents
from tollbook.llm.queries import BYTE_LEVEL_TOKENIZER, get_tokenizer_path


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(BYTE_LEVEL_TOKENIZER)


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def group_by_sequence(segments: list) -> list[list]:
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    return list(sequences.values())


def test_packs_every_token_exactly_once_with_little_padding(spark, path):
    rng = np.random.default_rng(0)
    alphabet = [*"  \n\t\xa0 'sé1.<", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *(prose(seed, 5 * seed) for seed in range(200)),
    ]
    texts += ["".join(rng.choice(alphabet, 30)) for _ in range(500)]
    segments = pack_documents(documents(spark, texts).repartition(3), path).collect()
    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(path)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.length) == (
            len(tokens_by_doc[segment.doc_id]),
            len(unpack_token_ids(segment)),
        )
        tokens_by_doc[segment.doc_id] += unpack_token_ids(segment)
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    assert all(
        segment.doc_tokens == len(tokens_by_doc[segment.doc_id]) for segment in segments
    )
    sequence_lengths = [
        sum(segment.length for segment in sequence)
        for sequence in group_by_sequence(segments)
    ]
    assert max(sequence_lengths) == 2048 and np.mean(sequence_lengths) > 0.98 * 2048


def test_sequence_of_size_class_k_holds_exactly_k_whole_documents(spark, path):
    lengths = [60, 51, 50, 34, 33, 30, 26] * 2 + [10] * 10
    docs = documents(spark, [" a" * (length - 1) for length in lengths]).coalesce(1)
    segments = pack_documents(docs, path, capacity=100, max_waste=1).collect()
    layout_counts = Counter(
        tuple(segment.length for segment in sequence)
        for sequence in group_by_sequence(segments)
    )
    assert layout_counts == {
        (60,): 2,
        (51,): 2,
        (50, 34): 2,
        (33, 30, 26): 2,
        (10,) * 10: 1,
    }


def test_packing_is_independent_of_row_order_within_partition(spark, path):
    docs = documents(spark, [prose(seed, 40 + seed) for seed in range(60)]).coalesce(1)
    reversed_df = spark.createDataFrame(docs.collect()[::-1], docs.schema).coalesce(1)
    assert (
        pack_documents(docs, path).collect()
        == pack_documents(reversed_df, path).collect()
    )


def test_packs_duplicate_rows_and_pads_sequences(spark, path):
    docs = make_edge_case_documents(
        spark, ["a", None], "ids", "offset", "length"
    ).coalesce(1)
    [sequence] = assemble_sequences(
        pack_documents(docs, path, 9), 9, pad_id=7
    ).collect()
    assert unpack_token_ids(sequence) == [64, 1, 64, 1, 64, 1, 1, 7, 7]
    assert sum(sequence.lengths) == 7 and set(sequence.doc_ids) == {None, 0, 1}


def test_handles_empty_input_and_rejects_non_byte_level_tokenizers(spark, path):
    assert pack_documents(documents(spark, []), path).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))
