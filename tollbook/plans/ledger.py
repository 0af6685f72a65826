"""Rebuild the fee ledger from the topic in batch, and load ledger rows into its targets."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tollbook.operators.dedup import deduplicate_by_key
from tollbook.operators.envelopes import union_snapshots_and_messages
from tollbook.operators.events import validate_events, drop_raw_columns
from tollbook.operators.pricing import ledger_rows, price, unpriced_rejects
from tollbook.operators.relational import first_per_key
from tollbook.operators.routed import RoutedEvents
from tollbook.operators.terms import FeeModules
from tollbook.parallel import run_concurrently
from tollbook.plans.archive import archive_ledger
from tollbook.schemas import LEDGER_COLUMNS, LEDGER_KEY
from tollbook.scratch import materialize, new_scratch_path
from tollbook.sinks.editions import publish
from tollbook.sinks.targets import InsertOnlyTarget, ParquetTarget, Target, UpsertTarget
from tollbook.sources.tables import Snapshots, Tables
from tollbook.sources.topic import from_start

# 2023-10-02 00:00 UTC in epoch milliseconds.
DEFAULT_REWIND_START = 1_696_204_800_000


def deduplicate_ledger(sales: DataFrame) -> DataFrame:
    """Deduplicate materialized ledger rows by ledger key, keeping the row with the lowest `seq`.

    Duplicates can occur when two events format the same log index differently.
    """
    keep_earliest = partial(first_per_key, keys=LEDGER_KEY, order="seq")
    return deduplicate_by_key(sales, LEDGER_KEY, keep_earliest).select(*LEDGER_COLUMNS)


def backfill(
    messages: DataFrame, snapshots: Snapshots, fee_modules: FeeModules, output: str
) -> DataFrame:
    """Price each collect once using the full settings history, and return the ledger.

    Publishes `<output>/ledger`, and `<output>/rejects` for invalid events and unpriceable collects.
    """
    events = validate_events(
        union_snapshots_and_messages(snapshots, messages), fee_modules
    )
    routed = RoutedEvents(drop_raw_columns(events))
    priced = materialize(price(routed.sales(), routed.settings))
    rejects = routed.rejects.unionByName(unpriced_rejects(priced))
    ledger, _ = run_concurrently(
        messages.sparkSession,
        lambda: publish(
            deduplicate_ledger(ledger_rows(priced, "seq")), f"{output}/ledger"
        ),
        lambda: publish(rejects, f"{output}/rejects"),
    )
    return ledger


def fee_ledger_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshots: Snapshots | None = None,
) -> DataFrame:
    """Rebuild the fee ledger in one batch from all messages and the snapshots."""
    tables = Tables(spark, data_dir, snapshots)
    output = output or new_scratch_path(spark, "backfill")
    return backfill(tables.messages, tables.snapshots(), tables.fee_modules, output)


def _load_into_ledger(
    tables: Tables,
    compute_rows: Callable[[], DataFrame],
    target: Target | None,
    default_target: ParquetTarget,
) -> DataFrame:
    """Load rows into `target` if given, else into `default_target` seeded from the stored ledger."""
    df, resolved_target = run_concurrently(
        tables.spark, compute_rows, lambda: target or default_target.seed(tables.ledger)
    )
    return resolved_target.load(df)


def fee_ledger_rewind(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: int | None = DEFAULT_REWIND_START,
    snapshots: Snapshots | None = None,
    upsert: Target | None = None,
) -> DataFrame:
    """Replay the topic from a start position and upsert the recomputed rows into the ledger.

    `start` is -1 or None for the earliest message, 0 for the latest, or epoch milliseconds. The
    `upsert` target defaults to `<output>/target`, seeded from the stored ledger.
    """
    tables = Tables(spark, data_dir, snapshots)
    output = output or new_scratch_path(spark, "rewind")
    messages = from_start(tables.messages, start)
    recompute = partial(
        backfill, messages, tables.snapshots(), tables.fee_modules, output
    )
    return _load_into_ledger(
        tables, recompute, upsert, UpsertTarget(spark, f"{output}/target")
    )


def _materialize_archive_ledger(tables: Tables) -> DataFrame:
    return materialize(
        archive_ledger(tables.collects, tables.offers, tables.settings())
    )


def ledger_insert_ignore(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshots: Snapshots | None = None,
    insert_only: Target | None = None,
) -> DataFrame:
    """Insert the priced archive into the ledger, ignoring existing keys (first write wins)."""
    tables = Tables(spark, data_dir, snapshots)
    default_target = InsertOnlyTarget(
        spark, output or new_scratch_path(spark, "insert_only")
    )
    return _load_into_ledger(
        tables,
        partial(_materialize_archive_ledger, tables),
        insert_only,
        default_target,
    )


def ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshots: Snapshots | None = None,
    upsert: Target | None = None,
) -> DataFrame:
    """Upsert the priced archive into the ledger (last write wins)."""
    tables = Tables(spark, data_dir, snapshots)
    default_target = UpsertTarget(spark, output or new_scratch_path(spark, "upsert"))
    return _load_into_ledger(
        tables, partial(_materialize_archive_ledger, tables), upsert, default_target
    )
