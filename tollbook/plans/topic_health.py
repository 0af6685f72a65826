"""Event topic monitoring: outcomes, backlog, conflicts, schema drift, lag, gaps and hot keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    lead,
    lit,
    lower,
    map_entries,
    max_by,
    min_by,
    schema_of_variant,
    shiftright,
    struct,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from tollbook import wire
from tollbook.functions.dates import MICROS_PER_SECOND, floor_div, utc_day
from tollbook.functions.values import (
    is_distinct_from,
    concat_matching_names,
    parse_integer,
)
from tollbook.operators.dedup import deduplicate_events, join_duplicates
from tollbook.operators.envelopes import parse_messages
from tollbook.operators.events import (
    FREE,
    VALID,
    root_id_strings,
    route_collects,
    parse_valid_collects,
    filter_valid_events,
)
from tollbook.operators.ordered import (
    percentile_rank,
    quantile_buckets,
    values_at_ranks,
    with_running_aggregate,
)
from tollbook.operators.pricing import unpriceable_reason
from tollbook.operators.relational import skew_join, union_all
from tollbook.operators.routed import RoutedEvents
from tollbook.operators.terms import term_columns
from tollbook.schemas import ARRIVAL_COLUMNS
from tollbook.scratch import materialize, materialize_measured
from tollbook.sources.tables import Tables

_COLLECT_CONTENT_FIELDS = (
    "blockNumber",
    "collector",
    "profileId",
    "pubId",
    "referral",
    "rootProfileId",
    "rootPubId",
    "timestamp",
    "transactionIndex",
)
# Maps a variant type's two-letter prefix to its JSON type. All other types are numbers.
_JSON_TYPES = {
    "ST": "string",
    "OB": "object",
    "AR": "array",
    "BO": "boolean",
    "VO": "null",
}
_LATEST_PLAUSIBLE_TIME = 2**40
_OFFSET_BLOCK_BITS = 16


def _arrival_second() -> Column:
    return floor_div(col("arrived_us"), MICROS_PER_SECOND)


def _arrival_day() -> Column:
    return utc_day(_arrival_second()).alias("arrival_day")


def count_outcomes(routed: RoutedEvents) -> DataFrame:
    """Count messages by arrival day, event type and processing outcome.

    Every valid message is initially counted as a duplicate. Each first occurrence then moves one
    count to its actual outcome, which avoids joining duplicates to their first occurrence.
    """
    status = col("status")
    event_type = col("event_type")
    received = routed.events.select(
        "arrived_us",
        when(event_type.isin(*wire.EVENT_FIELDS), event_type)
        .otherwise("other")
        .alias("type"),
        when(status == FREE, "free")
        .when(status == VALID, "duplicate")
        .otherwise("invalid")
        .alias("outcome"),
    )
    sale_outcome = (
        when(col("fee_type").isNull(), "waiting")
        .when(unpriceable_reason().isNotNull(), "unpriceable")
        .otherwise("priced")
    )
    sales = routed.settings.with_rate(
        routed.settings.with_decimals(routed.sales("left"))
    )
    first_occurrences = union_all(
        df.select("arrived_us", type_col.alias("type"), outcome.alias("final"))
        for df, type_col, outcome in (
            (sales, lit(wire.COLLECT), sale_outcome),
            (routed.publications, lit(wire.PUBLICATION), lit("stored")),
            (routed.setting_changes, col("setting"), lit("stored")),
        )
    )
    adjustments = expr("stack(2, 'duplicate', -1, final, 1) AS (outcome, change)")
    return (
        received.withColumn("change", lit(1))
        .unionByName(first_occurrences.select("arrived_us", "type", adjustments))
        .filter(col("arrived_us").isNotNull())
        .groupBy(_arrival_day(), col("type").alias("event_type"), "outcome")
        .agg(F.sum("change").alias("messages"))
        .filter(col("messages") > 0)
    )


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by outcome: free, invalid, duplicate, stored, waiting, unpriceable, priced."""
    return count_outcomes(RoutedEvents(Tables(spark, data_dir).events()))


def find_backlog(events: DataFrame) -> DataFrame:
    """Count collects for each root whose publication is invalid, free or missing."""
    events = materialize(events)
    collects = route_collects(filter_valid_events(events)).select(
        *ARRIVAL_COLUMNS, "root_key"
    )
    collects_per_root = (
        deduplicate_events(collects)
        .groupBy("root_key")
        .agg(
            count("*").alias("collects"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    publication_status = (
        events.filter(col("event_type") == wire.PUBLICATION)
        .groupBy(col("event_key").alias("root_key"))
        .agg(
            bool_or(col("status") == VALID).alias("valid"),
            bool_or(col("status") != FREE).alias("paid"),
        )
    )
    cause = when(col("paid"), "invalid").when(~col("paid"), "free").otherwise("unknown")
    return (
        collects_per_root.join(publication_status, "root_key", "left")
        .filter("valid IS NOT TRUE")
        .select(
            *root_id_strings(),
            cause.alias("cause"),
            "collects",
            "first_seq",
            "last_seq",
        )
    )


def waiting_collects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog of collects with no matching paid publication, including the cause."""
    return find_backlog(Tables(spark, data_dir).events("publications"))


def find_conflicts(events: DataFrame) -> DataFrame:
    """Find duplicate collects and publications that differ from the original, and in which fields."""
    is_collect = col("event_type") == wire.COLLECT
    is_publication = col("event_type") == wire.PUBLICATION
    publication_content = {
        "collectModule": col("data.collectModule"),
        "type": lower("data.type"),
        "amount": col("raw_amount"),
        "currency": col("currency"),
        "recipient": col("recipient"),
        "referralFee": col("referral_fee"),
    }
    fields = {
        name: when(is_collect, col("data")[name]) for name in _COLLECT_CONTENT_FIELDS
    }
    fields |= {
        name: when(is_publication, value) for name, value in publication_content.items()
    }
    content = struct(*(value.alias(name) for name, value in fields.items()))
    valid_events = materialize(
        filter_valid_events(events)
        .filter(is_collect | is_publication)
        .select("*", *term_columns())
        .select("event_key", "record_id", "seq", content.alias("content"))
    )
    originals = (
        deduplicate_events(valid_events, copies=count("*"))
        .filter(col("copies") > 1)
        .select(
            "event_key", col("seq").alias("first_seq"), col("content").alias("original")
        )
    )
    changed = {
        name: is_distinct_from(col("content")[name], col("original")[name])
        for name in fields
    }
    return (
        join_duplicates(valid_events, originals)
        .filter(col("content") != col("original"))
        .select(
            "seq",
            "event_key",
            "first_seq",
            concat_matching_names(changed).alias("differing"),
        )
    )


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events resent with different content, which deduplication silently drops."""
    return find_conflicts(Tables(spark, data_dir).events("publications"))


def profile_fields(messages: DataFrame) -> DataFrame:
    """Compute the frequency and `seq` range of each `data` field per event type and JSON type."""
    data = try_variant_get(try_parse_json("payload"), "$.data", "map<string, variant>")
    type_prefix = substring(
        coalesce(schema_of_variant("entry.value"), lit("VOID")), 1, 2
    )
    type_map = create_map(*(lit(text) for pair in _JSON_TYPES.items() for text in pair))
    json_type = coalesce(try_element_at(type_map, type_prefix), lit("number"))
    # Append a null entry to each message so the same aggregation also counts messages per type.
    entries = array_append(map_entries(data), None)
    counts = materialize(
        parse_messages(messages)
        .filter(col("event_type").isNotNull())
        .select("event_type", "seq", explode(entries).alias("entry"))
        .groupBy("event_type", col("entry.key").alias("field"), json_type.alias("kind"))
        .agg(
            count("*").alias("messages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    totals = counts.filter("field IS NULL").select(
        "event_type", col("messages").alias("total")
    )
    return (
        counts.filter("field IS NOT NULL")
        .join(totals, "event_type")
        .withColumn("share", col("messages") / col("total"))
        .drop("total")
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift on the topic."""
    return profile_fields(Tables(spark, data_dir).messages)


def profile_lag(messages: DataFrame) -> DataFrame:
    """Compute exact lag percentiles and out-of-order counts per arrival day and event type."""
    group_cols = ["arrival_day", "event_type"]
    with_lag = materialize(
        parse_messages(messages)
        .withColumn("happened", parse_integer(col("data.timestamp")))
        .filter(col("event_type").isin(*wire.EVENT_FIELDS))
        .filter(col("happened").between(0, _LATEST_PLAUSIBLE_TIME))
        .withColumn("lag", _arrival_second() - col("happened"))
        .select(_arrival_day(), "event_type", "seq", "happened", "lag")
    )
    with_max_event_time = with_running_aggregate(
        with_lag,
        "newest",
        F.max,
        "happened",
        keys=["event_type"],
        order=["seq"],
        slices=quantile_buckets(with_lag, col("seq")),
    )
    histogram = materialize(
        with_max_event_time.groupBy(*group_cols, col("lag").alias("value")).agg(
            count("*").alias("count"),
            count_if(col("newest") > col("happened")).alias("out_of_order"),
        )
    )
    totals = histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("messages"),
        F.sum("out_of_order").alias("out_of_order"),
        F.max("value").alias("lag_max"),
    )
    ranks = {
        f"lag_p{percent}": percentile_rank(col("messages"), percent)
        for percent in (50, 99)
    }
    profile = values_at_ranks(histogram, totals, group_cols, ranks)
    return profile.select(*group_cols, "messages", "out_of_order", *ranks, "lag_max")


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival lag and out-of-order delivery on the topic."""
    return profile_lag(Tables(spark, data_dir).messages)


def _find_gaps_between_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Find gaps between consecutive [`low`, `high`] offset ranges with the same `keys`."""
    window = Window.partitionBy(*keys).orderBy("low")
    return (
        ranges.withColumns(
            {
                "next": lead("low").over(window),
                "seq_after": lead("low_seq").over(window),
            }
        )
        .filter("next - 1 > high")
        .selectExpr(
            "partition_no",
            "high + 1 AS first_missing",
            "next - 1 AS last_missing",
            "next - 1 - high AS missing",
            "high_seq AS seq_before",
            "seq_after",
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition.

    Offsets are pre-aggregated into fixed-size blocks. Only messages in blocks with gaps are sorted.
    """
    block_keys = ["partition_no", "block"]
    bucketed = messages.withColumn("block", shiftright("offset_no", _OFFSET_BLOCK_BITS))
    blocks = bucketed.groupBy(*block_keys).agg(
        F.min("offset_no").alias("low"),
        F.max("offset_no").alias("high"),
        min_by("seq", "offset_no").alias("low_seq"),
        max_by("seq", "offset_no").alias("high_seq"),
        count("*").alias("messages"),
    )
    gap_block_messages = skew_join(
        bucketed, blocks.filter("messages <= high - low"), block_keys, "left_semi"
    )
    message_ranges = gap_block_messages.selectExpr(
        *block_keys,
        "offset_no AS low",
        "offset_no AS high",
        "seq AS low_seq",
        "seq AS high_seq",
    )
    return _find_gaps_between_ranges(blocks, "partition_no").unionByName(
        _find_gaps_between_ranges(message_ranges, *block_keys)
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that need to be refetched."""
    return find_offset_gaps(Tables(spark, data_dir).read("topic_messages"))


def find_hot_roots(messages: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find roots referenced by at least 1/`inverse_support` of valid collects, including resends.

    A frequent-items sketch yields at most `inverse_support + 1` candidates. Only those are counted.
    """
    roots, total = materialize_measured(
        parse_valid_collects(messages).select("root_key")
    )
    sketch = roots.freqItems(["root_key"], support=1 / (inverse_support + 1))
    candidates = sketch.select(explode("root_key_freqItems").alias("root_key"))
    return (
        roots.join(broadcast(candidates), "root_key")
        .groupBy("root_key")
        .agg(count("*").alias("messages"))
        .filter(col("messages") * inverse_support >= total)
        .select(
            *root_id_strings(), "messages", lit(total).cast("bigint").alias("total")
        )
    )


def hot_publications_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the publications that dominate the topic's traffic."""
    return find_hot_roots(Tables(spark, data_dir).messages)
