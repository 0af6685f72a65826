"""An append-only Parquet table of numbered batches, each written exactly once."""

import sys
import uuid
from collections.abc import Callable, Sequence, Set
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tollbook import files
from tollbook.operators.dedup import deduplicate_events
from tollbook.operators.relational import last_per_key, prefilter

BATCH = "batch"


class _Part(NamedTuple):
    """A folder holding batches `first` through `last`, compacted `level` times."""

    first: int
    last: int
    level: int
    name: str

    @classmethod
    def named(cls, name: str) -> "_Part":
        return cls(*map(int, name.split("_")[1:4]), name)


class BatchLog:
    """A job's output table. Supports one writer at a time.

    A batch becomes visible once its folder is committed, and rewriting it is a no-op. A job that
    reads only the batches before its own is therefore idempotent on retry.

    To limit the folder count, every `merge_width` folders are compacted into one, and `compact` is
    applied to drop obsolete rows. If set, `flush_rows` caps the number of rows per file when
    writing a new batch.
    """

    merge_width = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
        flush_rows: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._compact = compact
        self._flush_rows = flush_rows
        self._written_here: set[str] = set()

    def next_number(self) -> int:
        """Return the number following the last committed batch, or 0 if the log is empty."""
        return max((part.last + 1 for part in self._parts()), default=0)

    def read(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read the batches from `since` (inclusive) to `before` (exclusive, if set)."""
        return self.read_numbered(before, since).drop(BATCH)

    def read_numbered(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Like `read`, but include each row's batch number in the `batch` column."""
        last_batch = sys.maxsize if before is None else before - 1
        parts = [
            part
            for part in self._parts()
            if part.last >= since and part.first <= last_batch
        ]
        df = self._scan(parts)
        needs_filter = parts and (parts[0].first < since or parts[-1].last > last_batch)
        return df.filter(col(BATCH).between(since, last_batch)) if needs_filter else df

    def read_batch(self, batch_number: int) -> DataFrame:
        """Read a single batch."""
        return self.read(before=batch_number + 1, since=batch_number)

    def write(self, batch_number: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return the stored rows."""
        parts = self._parts()
        if parts and batch_number == parts[-1].last:
            return self.read_batch(batch_number)
        if parts and batch_number < parts[-1].last:
            raise ValueError(
                f"{self.path} is past batch {batch_number}. Was the job's checkpoint lost?"
            )
        self._merge(parts)
        cast_exprs = (
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self.schema
        )
        batch_df = df.selectExpr(*cast_exprs, f"{batch_number}L AS {BATCH}")
        return self._scan(
            [self._store(batch_df, batch_number, batch_number, level=0)]
        ).drop(BATCH)

    def _remove_own_parts(self, keep: Set[str]) -> None:
        """Delete folders this instance wrote, except `keep`. Never touches those of earlier runs."""
        for name in self._written_here - keep:
            files.remove_own_folder(self.spark, f"{self.path}/{name}")
            self._written_here.remove(name)

    def _parts(self) -> list[_Part]:
        """List the committed folders that cover each batch exactly once, oldest first."""
        committed = map(
            _Part.named,
            files.list_committed_folders(self.spark, self.path, "batches_*"),
        )
        parts: list[_Part] = []
        for part in sorted(
            committed, key=lambda part: (part.first, -part.last, part.name)
        ):
            if not parts or part.first > parts[-1].last:
                parts.append(part)
        return parts

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        read_schema = StructType([*self.schema.fields, StructField(BATCH, LongType())])
        paths = (f"{self.path}/{part.name}" for part in parts)
        df = self.spark.read.schema(read_schema).parquet(*paths)
        return df if parts else df.filter(lit(False))

    def _store(
        self, df: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> _Part:
        name = f"batches_{first_batch}_{last_batch}_{level}_{uuid.uuid4().hex}"
        size_options = (
            {"maxRecordsPerFile": self._flush_rows}
            if self._flush_rows and not level
            else {}
        )
        df.write.options(**files.SUCCESS_MARKER_OPTIONS, **size_options).parquet(
            f"{self.path}/{name}"
        )
        self._written_here.add(name)
        return _Part(first_batch, last_batch, level, name)

    def _merge(self, parts: list[_Part]) -> None:
        width = self.merge_width

        def needs_compaction() -> bool:
            return len(parts) >= width and parts[-width].level == parts[-1].level

        if needs_compaction():
            # Folders replaced by the previous compaction were kept until now for in-flight readers.
            self._remove_own_parts(keep={part.name for part in parts})
        while needs_compaction():
            oldest, newest = parts[-width], parts[-1]
            compacted_df = self._compact(self._scan(parts[-width:])).select(
                *self.schema.names, BATCH
            )
            parts[-width:] = [
                self._store(compacted_df, oldest.first, newest.last, newest.level + 1)
            ]


class UpdateLog(BatchLog):
    """A log with upsert semantics: each row supersedes earlier rows with the same key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema, compact=self._newest)
        self.keys = keys

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return last_per_key(versions_df, self.keys, BATCH)

    def current(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.read_numbered(before)).select(*self.schema.names)


class EventLog(BatchLog):
    """A log that deduplicates events by key, keeping the first to arrive."""

    def add(self, batch_number: int, events_df: DataFrame) -> DataFrame:
        """Write the events with previously unseen keys as one batch, and return them."""
        new_df = deduplicate_events(events_df)
        if self.next_number():
            existing_df = prefilter(
                self.read(before=batch_number), events_df, ["event_key"]
            )
            new_df = new_df.join(existing_df, "event_key", "left_anti")
        return self.write(batch_number, new_df)
