"""Streaming alerts on the live topic, each emitted exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from tollbook import wire
from tollbook.functions.dates import HOUR, MICROS_PER_SECOND
from tollbook.operators.envelopes import parse_messages, snapshots_to_envelopes
from tollbook.operators.events import is_valid_log_event, root_id_strings, root_key
from tollbook.operators.relational import union_all, with_column_once
from tollbook.operators.terms import FeeModules
from tollbook.schemas import SEQ_DDL
from tollbook.scratch import new_scratch_path
from tollbook.sinks.log import BatchLog
from tollbook.sources.tables import Tables, cast_seq_columns
from tollbook.streaming.job import LoggingJob
from tollbook.streaming.matching import match_unique_collects
from tollbook.streaming.processors import LastCopySold, ReportOverdue
from tollbook.streaming.replay import replay
from tollbook.streaming.state import (
    bundle_shards,
    firsts_of_tasks,
    new_events,
    process_bundles,
    process_shards,
)

_MIN_SEQ = -(2**63)


class SelloutAlerts(LoggingJob):
    """Appends to `alerts` as soon as a limited edition from the topic is detected as sold out."""

    def __init__(self, spark: SparkSession, folder: str, fee_modules: FeeModules):
        self.alerts = BatchLog(
            spark,
            f"{folder}/alerts",
            "profile_id string, pub_id string, collect_limit bigint, closing_hash string, "
            f"alert_seq {SEQ_DDL}",
        )
        self._fee_modules = fee_modules
        super().__init__(spark, folder, self.alerts)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        limited_df = match_unique_collects(
            stream_df, self._fee_modules, self.layout
        ).filter("collect_limit > 0")
        sales_df = limited_df.select(
            "root_key", "collect_limit", "seq", "hash", "released_seq"
        )
        sales_df = firsts_of_tasks(sales_df, ["root_key"], "seq", limit="collect_limit")
        return process_shards(
            self.layout.by_key(sales_df, "root_key"), LastCopySold()
        ).select(
            *root_id_strings("profile_id", "pub_id"),
            "collect_limit",
            col("hash").alias("closing_hash"),
            col("released_seq").alias("alert_seq"),
        )


def sellout_alerts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert for each newly published limited edition that sells out."""
    tables = Tables(spark, data_dir)
    folder = output or new_scratch_path(spark, "sellouts")
    job = replay(
        partial(SelloutAlerts, spark, folder, tables.fee_modules), tables.messages
    )
    return cast_seq_columns(job.alerts.read())


class OverdueCollects(LoggingJob):
    """Appends to `alerts` each collect whose root is still unknown `timeout_seconds` after arrival.

    Any well-formed publication marks its root as known, even a free or invalid one. The timeout is
    measured against the arrival time of the latest message of any type.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        publications: DataFrame,
        timeout_seconds: int = HOUR,
    ):
        self.alerts = BatchLog(
            spark,
            f"{folder}/alerts",
            f"seq {SEQ_DDL}, transaction_hash string, root_profile_id string, root_pub_id string",
        )
        self._snapshot = {"publications": publications}
        self._patience = timeout_seconds
        super().__init__(spark, folder, self.alerts)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_keyed_publication = (col("event_type") == wire.PUBLICATION) & col(
            "event_key"
        ).isNotNull()
        kind = when(
            is_keyed_publication | is_valid_log_event(wire.COLLECT), col("event_type")
        )
        is_collect = col("kind") == wire.COLLECT
        alert = struct(
            "seq", "data.transactionHash", "data.rootProfileId", "data.rootPubId"
        )
        events_df = (
            with_column_once(parse_messages(stream_df), "kind", kind)
            .filter(col("kind").isNotNull())
            .select(
                "event_key",
                "seq",
                "arrived_us",
                when(is_collect, root_key())
                .otherwise(col("event_key"))
                .alias("root_key"),
                when(is_collect, to_json(alert.cast(self.alerts.schema))).alias(
                    "alert"
                ),
            )
        )
        known_roots_df = snapshots_to_envelopes(self._snapshot).select(
            col("event_key").alias("root_key"), lit(_MIN_SEQ).alias("arrived_us")
        )
        seeded_df = union_all(
            [new_events(events_df, self.layout), self.seed_stream(known_roots_df)]
        )
        sharded_df = self.layout.by_root(seeded_df, to_all_lanes=col("alert").isNull())
        bundles_df = bundle_shards(
            sharded_df.drop("event_key", "seq"), "root_key", "arrived_us", "alert"
        )
        input_df = union_all([bundles_df, self.layout.clock(stream_df, "max")])
        overdue_df = process_bundles(
            input_df, ReportOverdue(self._patience * MICROS_PER_SECOND), "alert string"
        )
        return overdue_df.select(inline(array(from_json("alert", self.alerts.schema))))


def overdue_collects_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on live collects whose publication is still unknown an hour after they arrived."""
    tables = Tables(spark, data_dir)
    folder = output or new_scratch_path(spark, "overdue")
    job = replay(
        partial(OverdueCollects, spark, folder, tables.publications), tables.messages
    )
    return cast_seq_columns(job.alerts.read())
