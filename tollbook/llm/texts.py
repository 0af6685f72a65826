"""Batches of texts as flat byte arrays, and the Spark step that feeds them to NumPy code."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tollbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    expand_ranges,
    sum_by_sequence,
)

# Array code needs tens of bytes per byte of text. This much text keeps a worker small, and most
# of its arrays in the processor's cache.
BATCH_BYTES = 1 << 18


class Texts(NamedTuple):
    """UTF-8 texts laid end to end."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """View an Arrow column of strings or bytes that has no nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def size(self) -> int:
        """The number of texts."""
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """The texts as an Arrow column of bytes."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)

    def split(self, cuts: np.ndarray) -> tuple["Texts", np.ndarray]:
        """Cut before each marked byte. Gives the parts, and the offsets of each text's parts."""
        cuts = np.append(cuts, True)
        cuts[self.offsets] = True
        bounds = np.flatnonzero(cuts)
        return Texts(self.data, bounds), np.searchsorted(bounds, self.offsets)

    def words(self) -> tuple["Texts", np.ndarray]:
        """The runs between ASCII white space, and the offsets of each text's words."""
        inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.offsets] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        words = Texts(self.data[inside], lengths_to_offsets(ends - starts))
        return words, np.searchsorted(starts, self.offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each text. Made for words: repeated texts are hashed only once."""
        coded = pc.dictionary_encode(self.to_arrow())
        data, offsets = Texts.of(coded.dictionary)
        places = expand_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
        return sum_by_sequence(mix64(places << 8 | data), offsets)[
            coded.indices.to_numpy()
        ]


def to_code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of an Arrow column of strings as numbers, and the offsets of each string."""
    characters = Texts.of(column).data.tobytes().decode().encode("utf-32-le")
    return np.frombuffer(characters, "<u4"), lengths_to_offsets(
        pc.utf8_length(column).to_numpy()
    )


def sanitize_text(name: str = "text") -> Column:
    """A text column with null as the empty text, and U+FFFD for bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(name, lit(""))).alias(name)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds at most `limit` bytes of `column`, or a single row."""
    for batch in batches:
        # Every row counts for a little, so that empty texts do not make a batch endless.
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 16)
        start = 0
        while start < len(batch):
            end = max(
                start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
            )
            yield batch.slice(start, end - start)
            start = end


def _release_memory() -> None:
    """Give freed memory back. Workers outlive their tasks, and allocators would keep each peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterable[pa.RecordBatch]], Iterable[Sequence]],
    fields: str,
) -> DataFrame:
    """Like `mapInArrow`, but `compute` yields plain lists of columns, typed by the DDL `fields`."""
    schema = StructType.fromDDL(fields)
    layout = to_arrow_schema(schema)

    def typed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from (
            pa.record_batch(list(columns), schema=layout)
            for columns in compute(batches)
        )
        _release_memory()

    typed.__name__ = compute.__name__
    return rows.mapInArrow(typed, schema)


def get_fields_ddl(rows: DataFrame, *names: str) -> str:
    """The DDL of some columns of `rows`."""
    return ", ".join(f"`{name}` {kind}" for name, kind in rows.select(*names).dtypes)


def map_texts(
    rows: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    fields: str,
    carry: Sequence[str] = ("doc_id",),
    column: str = "text",
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Per row, the `carry` columns and the `fields` that `compute` gives for a batch of texts."""

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in split_batches_by_size(batches, column, limit):
            yield *batch.columns[:-1], *compute(batch[column])

    per_batch.__name__ = compute.__name__
    selected = rows.select(*carry, sanitize_text(column))
    return map_batches(selected, per_batch, f"{get_fields_ddl(rows, *carry)}, {fields}")


def filter_texts(
    docs: DataFrame, accept: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """The rows of `docs`, with all their columns, whose `text` is marked by `accept`."""

    @arrow_udf("boolean")
    def accepted(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        return pa.array(np.concatenate([accept(batch["text"]) for batch in batches]))

    return docs.where(accepted(sanitize_text()))
