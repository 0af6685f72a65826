"""Sessionize each buyer's purchases incrementally, allowing for out-of-order arrival.

Purchases are bucketed into time *slots* as long as the session gap. All purchases in a slot belong
to the same session, so sessions are built from per-slot aggregates, whose number is bounded by
elapsed time rather than purchase volume. An *item* (a transaction or root publication) is counted
only in the first slot where it occurs in a session. A first stage, sharded by item, therefore finds
the previous slot of each occurrence, and only its partial aggregates are shuffled to the
collector's task.
"""

from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues

from tollbook.functions.dates import floor_div
from tollbook.scratch import new_scratch_path
from tollbook.sinks.log import UpdateLog
from tollbook.sources.tables import Tables
from tollbook.streaming.job import LoggingJob
from tollbook.streaming.processors import Rows, grouped, stored
from tollbook.streaming.replay import replay
from tollbook.streaming.state import combine_in_tasks, new_events, process_shards

SESSION_GAP = 1_800
# Burst thresholds: minimum number of collects, and maximum average seconds per collect.
BURST_COLLECTS, BURST_PACE = 10, 10

_COUNTS_SCHEMA = "collects bigint, transactions bigint, publications bigint"
_SESSION_SCHEMA = (
    f"collector string, session_start bigint, session_end bigint, {_COUNTS_SCHEMA}"
)
_CELLS_SCHEMA = "cells array<array<long>>"
_MIN_TIMESTAMP = -(2**63)
_PAGE_SLOTS = 8


class _Tally(NamedTuple):
    session_start: int = 2**63 - 1
    session_end: int = _MIN_TIMESTAMP
    collects: int = 0
    transactions: int = 0
    publications: int = 0

    def plus(self, other: "_Tally") -> "_Tally":
        starts, ends, *counts = zip(self, other)
        return _Tally(min(starts), max(ends), *map(sum, counts))


# Partial aggregates keyed by (slot, the item's previous slot). Time bounds and collect counts use
# `_MIN_TIMESTAMP` as the previous slot, the sentinel for no previous occurrence.
_Cells = dict[tuple[int, int], _Tally]


class _OccurrenceProcessor(StatefulProcessor):
    """Tracks the slots in which each collector's items occur, and emits deltas for their cells."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._slots = handle.getMapState(
            "items", "collector string, item string", "slots array<long>"
        )

    def handleInputRows(self, key: tuple, rows: Rows, timers: TimerValues) -> Rows:
        for collector, collector_rows in grouped(rows, "collector").items():
            cells: _Cells = defaultdict(_Tally)
            for item, occurrences in grouped(collector_rows, "item").items():
                (old_slots,) = stored(self._slots, collector, item) or ([],)
                new_slots = sorted({*old_slots, *(row.slot for row in occurrences)})
                self._slots.updateValue((collector, item), (new_slots,))
                old_pairs, new_pairs = (
                    set(pairwise([_MIN_TIMESTAMP, *slots]))
                    for slots in (old_slots, new_slots)
                )
                for prev_slot, slot in old_pairs ^ new_pairs:
                    delta = {
                        occurrences[0].kind: 1 if (prev_slot, slot) in new_pairs else -1
                    }
                    cells[slot, prev_slot] = cells[slot, prev_slot].plus(
                        _Tally(**delta)
                    )
            for row in collector_rows:
                purchase_stats = _Tally(row.first, row.last, row.collects)
                cells[row.slot, _MIN_TIMESTAMP] = cells[row.slot, _MIN_TIMESTAMP].plus(
                    purchase_stats
                )
            yield Row(collector=collector, cells=_serialize_cells(cells))


def _serialize_cells(cells: _Cells) -> list[list[int]]:
    return [
        [*cell_key, *stats] for cell_key, stats in cells.items() if stats != _Tally()
    ]


def _sessions(pages: Iterable[_Cells], gap_seconds: int) -> dict[int, _Tally]:
    sessions, start_slot = [], _MIN_TIMESTAMP
    for (slot, prev_slot), stats in sorted(
        cell for page in pages for cell in page.items()
    ):
        if (
            not sessions
            or stats.collects
            and stats.session_start - sessions[-1].session_end > gap_seconds
        ):
            sessions.append(_Tally())
            start_slot = slot
        if prev_slot < start_slot:
            sessions[-1] = sessions[-1].plus(stats)
    return {session.session_start: session for session in sessions}


class _SessionProcessor(StatefulProcessor):
    """Applies cell deltas and emits changed sessions, with key-only tombstones for deleted ones.

    Cells are stored in pages of slots. Only pages connected to a changed slot through adjacent
    slots are loaded.
    """

    def __init__(self, gap_seconds: int):
        self._gap = gap_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._pages = handle.getMapState(
            "cells", "collector string, page long", _CELLS_SCHEMA
        )

    def _linked_pages(self, collector: str, slots: set[int]) -> dict[int, _Cells]:
        pages: dict[int, _Cells] = {}
        while slots:
            adjacent_pages = {
                (slot + offset) // _PAGE_SLOTS for slot in slots for offset in (-1, 1)
            }
            slots = set()
            for page in adjacent_pages - pages.keys():
                (cells,) = stored(self._pages, collector, page) or ([],)
                pages[page] = {
                    (slot, prev_slot): _Tally(*stats)
                    for slot, prev_slot, *stats in cells
                }
                slots |= {slot for slot, _ in pages[page]}
        return pages

    def handleInputRows(self, key: tuple, rows: Rows, timers: TimerValues) -> Rows:
        for collector, collector_rows in grouped(rows, "collector").items():
            deltas = [cell for row in collector_rows for cell in row.cells]
            changed_slots = {slot for slot, *_ in deltas}
            pages = self._linked_pages(collector, changed_slots)
            old_sessions = _sessions(pages.values(), self._gap)
            for slot, prev_slot, *delta in deltas:
                cells = pages[slot // _PAGE_SLOTS]
                cells[slot, prev_slot] = cells.get((slot, prev_slot), _Tally()).plus(
                    _Tally(*delta)
                )
            for page in {slot // _PAGE_SLOTS for slot in changed_slots}:
                self._pages.updateValue(
                    (collector, page), (_serialize_cells(pages[page]),)
                )
            tombstones = {
                start: _Tally(start, None, None, None, None) for start in old_sessions
            }
            for start, session in (
                tombstones | _sessions(pages.values(), self._gap)
            ).items():
                if session != old_sessions.get(start):
                    yield Row(collector=collector, **session._asdict())


class CollectorSessions(LoggingJob):
    """Maintains a sessions table from a stream of archived collects.

    A session is a sequence of a collector's purchases at most `gap_seconds` apart. When a late row
    shifts a session's start or merges it into another, the old session is marked as deleted by a
    tombstone with null counts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP
    ):
        keys = ["collector", "session_start"]
        self._sessions = UpdateLog(
            spark, f"{folder}/sessions", f"{_SESSION_SCHEMA}, burst boolean", keys
        )
        self._gap = gap_seconds
        super().__init__(spark, folder, self._sessions)

    def sessions(self) -> DataFrame:
        """Return the current sessions, including each collector's most recent one."""
        return self._sessions.current().filter(col("collects").isNotNull())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        keyed_df = stream_df.filter(col("collector").isNotNull()).selectExpr(
            "transaction_hash || ':' || string(log_index) AS event_key",
            "lower(collector) AS collector",
            "block_time",
            "transaction_hash",
            "string(root_profile_id) || ':' || string(root_pub_id) AS root",
        )
        purchases_df = new_events(keyed_df, self.layout, "block_time")
        items_df = purchases_df.withColumn(
            "slot", floor_div(col("block_time"), self._gap)
        ).selectExpr(
            "collector",
            "slot",
            "block_time AS first",
            "block_time AS last",
            "stack(2, 'transactions', '#' || transaction_hash, 1L, 'publications', root, 0L)"
            " AS (kind, item, collects)",
        )
        items_df = combine_in_tasks(items_df, first="min", last="max", collects="sum")
        by_item_df = self.layout.by_key(items_df, struct("collector", "item"))
        deltas_df = process_shards(
            by_item_df, _OccurrenceProcessor(), f"collector string, {_CELLS_SCHEMA}"
        )
        by_collector_df = self.layout.by_key(deltas_df, "collector")
        updates_df = process_shards(
            by_collector_df, _SessionProcessor(self._gap), _SESSION_SCHEMA
        )
        collects = col("collects")
        duration = col("session_end") - col("session_start")
        is_burst = (collects >= BURST_COLLECTS) & (duration <= BURST_PACE * collects)
        return updates_df.withColumn("burst", is_burst)


def collector_sessions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each buyer's archived purchases and flag bot-like bursts."""
    make_job = partial(
        CollectorSessions, spark, output or new_scratch_path(spark, "sessions")
    )
    return replay(make_job, Tables(spark, data_dir).collects, order="row_id").sessions()
