"""Parse raw messages and snapshot rows into typed, deduplicated events."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    to_json,
    try_multiply,
    when,
)

from tollbook import wire
from tollbook.functions.dates import MICROS_PER_SECOND, floor_div
from tollbook.operators.dedup import (
    KEY_TTL,
    deduplicate_with_ttl,
    deduplicate_events,
    join_duplicates,
    key_expiry,
)
from tollbook.operators.envelopes import (
    extract_data_json,
    parse_messages,
    snapshots_to_envelopes,
)
from tollbook.operators.events import (
    filter_rejected_events,
    route_collects,
    route_publications,
    route_settings,
    parse_valid_collects,
    filter_valid_events,
)
from tollbook.operators.terms import FeeModules, is_paid
from tollbook.parallel import run_concurrently
from tollbook.schemas import ARRIVAL_COLUMNS
from tollbook.scratch import materialize, new_scratch_path
from tollbook.sinks.editions import publish
from tollbook.sources.tables import Tables

_SETTING_COLUMNS = {
    wire.CURRENCY: ("block_time", "currency", "decimals"),
    wire.TREASURY: ("block_time", "blk_num", "idx", "treasury"),
    wire.TREASURY_FEE: ("block_time", "blk_num", "idx", "rate"),
}


def encode_snapshots(
    snapshots: Mapping[str, DataFrame], fee_modules: FeeModules
) -> DataFrame:
    """Serialize all snapshot settings and paid publications as JSON events, including invalid ones."""
    is_setting = col("event_type") != wire.PUBLICATION
    payload = to_json(
        struct(col("event_type").alias("type"), "data"), {"ignoreNullFields": "true"}
    )
    return (
        snapshots_to_envelopes(snapshots)
        .filter(is_setting | is_paid(col("data.collectModule"), fee_modules))
        .select(
            "event_type",
            col("record_id").alias("row_id"),
            "event_key",
            payload.alias("payload"),
        )
    )


def snapshot_envelopes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the snapshots as JSON events to a directory usable as a streaming source."""
    tables = Tables(spark, data_dir)
    events = encode_snapshots(tables.snapshots(), tables.fee_modules)
    return publish(events, output or new_scratch_path(spark, "snapshot_events"))


def extract_envelope_fields(messages: DataFrame) -> DataFrame:
    """Extract the event type, timestamp (ms), event key and JSON data of each well-formed message."""
    return (
        parse_messages(messages)
        .filter(col("event_type").isNotNull())
        .select(
            "seq",
            "event_type",
            try_multiply("envelope_time", lit(1000)).alias("envelope_ms"),
            "event_key",
            extract_data_json().alias("data"),
        )
    )


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages into events, including duplicates and unknown event types."""
    return extract_envelope_fields(Tables(spark, data_dir).messages)


def event_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid messages and snapshot rows with a reason and the data needed for replay."""
    rejects = filter_rejected_events(Tables(spark, data_dir).events())
    return publish(rejects, output or new_scratch_path(spark, "rejects"))


def split_by_event_type(valid_events: DataFrame) -> dict[str, DataFrame]:
    """Split valid events into one typed DataFrame per event type."""
    settings = route_settings(valid_events)
    return {
        wire.COLLECT: route_collects(valid_events),
        wire.PUBLICATION: route_publications(valid_events),
        **{
            name: settings.filter(col("setting") == name).select(
                *ARRIVAL_COLUMNS, *columns
            )
            for name, columns in _SETTING_COLUMNS.items()
        },
    }


def write_routed_events(events: DataFrame, output: str) -> DataFrame:
    """Write each valid event's first occurrence to `<output>/<event type>` and return its lineage."""
    deduplicated = deduplicate_events(filter_valid_events(events), copies=count("*"))
    deduplicated = materialize(deduplicated, partition_by="event_type")
    tables = split_by_event_type(deduplicated)
    run_concurrently(
        events.sparkSession,
        *(partial(publish, df, f"{output}/{name}") for name, df in tables.items()),
    )
    event_type = col("event_type")
    route = when(event_type.isin(*wire.SETTING_TYPES), "settings").otherwise(event_type)
    return deduplicated.select(
        "event_key", "event_type", route.alias("route"), "source", "record_id", "copies"
    )


def route_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union snapshot and live events, deduplicate them, and split them into typed tables."""
    return write_routed_events(
        Tables(spark, data_dir).events(), output or new_scratch_path(spark, "routes")
    )


def explain_admissions(
    valid_events: DataFrame, ttl_seconds: int = KEY_TTL
) -> DataFrame:
    """Report whether each valid live event passes TTL deduplication, and which occurrence is kept."""
    arrivals = materialize(valid_events.select("event_key", "seq", "arrived_us"))
    # A TTL window overlaps two TTL-sized time buckets, so each event joins at most two windows.
    time_bucket = floor_div(col("arrived_us"), ttl_seconds * MICROS_PER_SECOND)
    ttl_windows = deduplicate_with_ttl(arrivals, ttl_seconds).select(
        "event_key",
        col("seq").alias("admitted_seq"),
        key_expiry(ttl_seconds),
        explode(array(time_bucket, time_bucket + 1)).alias("span"),
    )
    return (
        join_duplicates(arrivals.withColumn("span", time_bucket), ttl_windows, "span")
        .filter("admitted_seq <= seq AND arrived_us < expires_us")
        .selectExpr(
            "seq", "event_key", "seq = admitted_seq AS admitted", "admitted_seq"
        )
    )


def dedup_events_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay deduplication with a seven-day TTL over the topic in batch."""
    return explain_admissions(filter_valid_events(Tables(spark, data_dir).live_events))


def collect_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deduplicated purchases from the topic, classified as direct or through a mirror."""
    return deduplicate_events(
        parse_valid_collects(Tables(spark, data_dir).messages).drop("root_key")
    ).select(
        "seq",
        "collector",
        "pro_id",
        "pub_id",
        "root_pro_id",
        "root_pub_id",
        "recipient_type",
        "blk_num",
        "hash",
        "log_idx",
        "idx",
        "mirr_addr",
        "block_time",
    )
