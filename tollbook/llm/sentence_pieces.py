"""Encode documents as SentencePiece ids, and decode ids to text.

Each task concatenates a batch's uncached words and builds their suffix array. Two binary searches
find all occurrences of a piece (see `lattice`), and the edges are sorted by position and relaxed
(see `piece_model`). No shuffle is required.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tollbook.llm.arrays import to_list_array
from tollbook.llm.piece_model import PieceModel
from tollbook.llm.texts import (
    split_batches_by_size,
    get_fields_ddl,
    map_batches,
    sanitize_text,
)
from tollbook.llm.word_cache import TOKENIZER_BATCH_BYTES, WordCache

_DECODE_BATCH_ROWS = 256


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each document and return its `doc_id`, token `ids` and a `round_trip` flag.

    The ids decode to the original text unless it contains U+2581, which SentencePiece treats as a
    space. No BOS or EOS id is added. Null or empty text produces no ids. Duplicate rows and rows
    with a null `doc_id` are encoded normally.
    """

    def segment_words(words: pa.Array) -> pa.ListArray:
        batches = split_batches_by_size(
            [pa.record_batch({"text": words})], limit=TOKENIZER_BATCH_BYTES // 4
        )
        return pa.concat_arrays([model.segment(batch["text"]) for batch in batches])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        cache = WordCache(segment_words)
        for batch in split_batches_by_size(batches, limit=TOKENIZER_BATCH_BYTES):
            ids = to_list_array(*cache.ids(*model.words(batch["text"])))
            yield batch["doc_id"], ids, pc.equal(
                model.decode(ids), batch["text"].cast(pa.binary())
            )

    fields = f"{get_fields_ddl(docs, 'doc_id')}, ids array<int>, round_trip boolean"
    return map_batches(docs.select("doc_id", sanitize_text()), encode, fields)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode (`doc_id`, `ids`) rows into (`doc_id`, `text`) rows.

    Null lists and control ids produce no text. Unknown, null or invalid ids decode to U+2047, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                chunk = batch.slice(start, _DECODE_BATCH_ROWS)
                yield chunk["doc_id"], model.decode(chunk["ids"])

    fields = f"{get_fields_ddl(encoded, 'doc_id')}, text binary"
    decoded = map_batches(encoded.select("doc_id", "ids"), decode, fields)
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))
