"""Pack tokenized documents into fixed-length sequences by harmonic bin packing (Lee and Lee, 1985).

A piece longer than capacity / (k + 1) and at most capacity / k belongs to size class k, and a
sequence of that class holds exactly k pieces. Each task packs its own sequences to avoid a shuffle.

Packing whole documents leaves about a quarter of each sequence empty. To reduce padding, a piece
that would waste more than `max_waste` of its slot is split to fit the next class exactly, and the
remainder is packed separately.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)
from tokenizers import Tokenizer, pre_tokenizers

from tollbook.llm.arrays import lengths_to_offsets, to_list_array
from tollbook.llm.texts import (
    Texts,
    split_batches_by_size,
    get_fields_ddl,
    map_batches,
    sanitize_text,
)
from tollbook.llm.word_cache import TOKENIZER_BATCH_BYTES, WordCache

CAPACITY = 2048
END_OF_DOCUMENT = 1

_ID_BYTES = 4
_WORDS_PER_CALL = 256
_SEQUENCES_PER_TASK = 1 << 32


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, offset: int, length: int) -> "_Piece":
        ids = self.ids[offset * _ID_BYTES : (offset + length) * _ID_BYTES]
        return _Piece(self.doc_id, self.doc_tokens, self.start + offset, ids)


class _HarmonicBins:
    """Keeps one open sequence per size class. There are fewer than 2 * sqrt(capacity) classes."""

    def __init__(self, capacity: int, max_waste: float):
        self._capacity = capacity
        self._max_waste = max_waste
        self._open: dict[int, list[_Piece]] = defaultdict(list)

    def _next_length(self, remaining: int) -> int:
        num_slots, waste = divmod(self._capacity, remaining)
        fits = num_slots > 0 and waste <= self._max_waste * self._capacity
        return remaining if fits else self._capacity // (num_slots + 1)

    def add(self, document: _Piece) -> Iterator[list[_Piece]]:
        """Pack a document and yield any sequences it completes."""
        offset = 0
        while offset < document.length:
            length = self._next_length(document.length - offset)
            num_slots = self._capacity // length
            self._open[num_slots].append(document.part(offset, length))
            offset += length
            if len(self._open[num_slots]) == num_slots:
                yield self._open.pop(num_slots)

    def close(self) -> Iterator[list[_Piece]]:
        """Flush the open sequences, concatenating their pieces so at most one is underfilled."""
        sequence, remaining_capacity = [], self._capacity
        for piece in chain.from_iterable(
            pieces for _, pieces in sorted(self._open.items())
        ):
            if piece.length >= remaining_capacity:
                yield [*sequence, piece.part(0, remaining_capacity)]
                sequence, remaining_capacity, piece = (
                    [],
                    self._capacity,
                    piece.part(remaining_capacity, piece.length - remaining_capacity),
                )
            if piece.length:
                sequence.append(piece)
                remaining_capacity -= piece.length
        if sequence:
            yield sequence


def _make_byte_level_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function encoding words as token IDs. Words must align with pre-token boundaries."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A byte-level vocabulary uses one character per byte, so these are lengths in bytes.
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_words(words: pa.Array) -> pa.ListArray:
        # Per-call overhead dominates, so concatenate words wherever the tokenizer will split them again.
        data, offsets = Texts.of(words)
        merge_with_previous = _find_word_starts(data)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        merge_with_previous[::_WORDS_PER_CALL] = False
        chunks = (
            Texts(data, offsets[np.append(~merge_with_previous, True)])
            .to_arrow()
            .cast(pa.large_string())
        )
        ids = np.fromiter(
            chain.from_iterable(map(encode_text, chunks.to_pylist())), np.int32
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )

    return encode_words


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that start a byte-level pre-token regardless of context.

    These are the spaces followed by neither whitespace nor the `<` of a special token. All
    non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    """
    is_word_byte = (
        (data > 0x20)
        & (data != ord("<"))
        & (data != 0xC2)
        & ((data < 0xE1) | (data > 0xE3))
    )
    is_word_start = data == 0x20
    is_word_start[:-1] &= is_word_byte[1:]
    is_word_start[-1:] = False
    return is_word_start


def _tokenize_documents(
    batch: pa.RecordBatch, cache: WordCache, eos_id: int
) -> Iterator[_Piece]:
    texts = Texts.of(batch["text"])
    is_word_start = _find_word_starts(texts.data)
    is_word_start[texts.offsets[texts.offsets > 0] - 1] = False
    ids, offsets = cache.ids(*texts.split(is_word_start))
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")
    for doc_id, token_ids in zip(
        batch["doc_id"].to_pylist(), np.split(ids.astype("<u4"), offsets[1:-1])
    ):
        yield _Piece(doc_id, len(token_ids) + 1, 0, token_ids.tobytes() + eos_bytes)


def _read_byte_level_tokenizer(path: str) -> str:
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and tokenizer.normalizer is None
    )
    if (
        not is_plain_byte_level
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return tokenizer_json


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_id: int = END_OF_DOCUMENT,
    max_waste: float = 1 / 32,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and return one row per packed piece.

    Each row has `doc_id`, `doc_tokens`, the piece's `start` in its document, its `length`, its
    `ids` as little-endian 32-bit integers, its `sequence_id`, and its `offset` in that sequence.
    Sequence IDs are unique but not consecutive. With `max_waste=1`, only documents longer than
    `capacity` and each task's leftover pieces are split.

    A null or empty text yields only `eos_id`, and a long text spans as many sequences as needed.
    Duplicate rows and rows with a null ID are all packed. Empty input produces no rows.
    """
    tokenizer_json = _read_byte_level_tokenizer(tokenizer_path)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterable]:
        cache = WordCache(_make_byte_level_encoder(tokenizer_json))
        bins = _HarmonicBins(capacity, max_waste)
        sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_TASK)

        def to_columns(sequences: Iterable[list[_Piece]]) -> Iterator[Iterable]:
            rows = []
            for pieces, sequence_id in zip(sequences, sequence_ids):
                offset = 0
                for piece in pieces:
                    rows.append((*piece, piece.length, sequence_id, offset))
                    offset += piece.length
            if rows:
                yield map(list, zip(*rows))

        for batch in split_batches_by_size(batches, limit=TOKENIZER_BATCH_BYTES):
            yield from to_columns(
                chain.from_iterable(
                    map(bins.add, _tokenize_documents(batch, cache, eos_id))
                )
            )
        yield from to_columns(bins.close())

    # Sort so that a retried task produces the same sequences regardless of input row order.
    sorted_docs = docs.select("doc_id", sanitize_text()).sortWithinPartitions(
        "doc_id", "text"
    )
    fields_ddl = "doc_tokens long, start long, ids binary, length long, sequence_id long, offset long"
    return map_batches(
        sorted_docs, pack_partition, f"{get_fields_ddl(docs, 'doc_id')}, {fields_ddl}"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded `ids` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, capacity * _ID_BYTES, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
