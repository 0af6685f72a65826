"""Deduplicate resent events, either permanently or within a per-key TTL."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    get,
    struct,
    when,
    xxhash64,
)

from tollbook.functions.dates import HOUR, MICROS_PER_SECOND, WEEK, floor_div
from tollbook.operators.envelopes import arrival_order
from tollbook.operators.ordered import with_running_aggregate
from tollbook.operators.relational import (
    broadcast_if_small,
    first_per_key,
    find_hot_keys,
    salted_join,
    skew_join,
    top_n_per_key,
    union_all,
)
from tollbook.scratch import materialize, materialize_measured

KEY_TTL = WEEK
_COPIES_PER_PASS = 64


def deduplicate_events(events: DataFrame, **extras: Column) -> DataFrame:
    """Return the earliest row per event key, with the `extras` aggregated over all its rows."""
    return first_per_key(events, ["event_key"], arrival_order(), **extras)


def join_duplicates(
    copies: DataFrame, per_event: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join materialized duplicates of live events to per-event rows, salting hot keys."""
    keys = ["event_key", *extra_keys]
    return salted_join(
        copies, per_event, keys, hot=find_hot_keys(copies, keys), identity=["seq"]
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce a materialized table with few duplicate keys to one row per key.

    Duplicate keys are found by shuffling key hashes. Only their rows are passed to `deduplicate`.
    """
    hashed = df.withColumn("_key", xxhash64(*keys))
    duplicate_keys, duplicate_key_count = materialize_measured(
        hashed.groupBy("_key").count().filter(col("count") > 1).drop("count")
    )
    if not duplicate_key_count:
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys, duplicate_key_count)
    unique_rows, duplicate_rows = (
        skew_join(hashed, duplicate_keys, ["_key"], how).drop("_key")
        for how in ("anti", "semi")
    )
    return unique_rows.unionByName(deduplicate(duplicate_rows))


def key_expiry(ttl: int = KEY_TTL) -> Column:
    """Return `expires_us`, the time at which an admitted event stops suppressing duplicates."""
    return (col("arrived_us") + ttl * MICROS_PER_SECOND).alias("expires_us")


def _admit_earliest_copies(events: DataFrame, ttl: int, copies: int) -> DataFrame:
    """Return each key's first `copies` rows, with `place` and the last `admitted` row so far."""
    # Sorting by a hash first is much faster than sorting by keys with a common prefix.
    keys = ["_hash", "event_key"]
    window = (
        Window.partitionBy(*keys)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def admit_next(last: Column, current: Column) -> Column:
        return when(current["arrived_us"] >= last["expires_us"], current).otherwise(
            last
        )

    arrival = struct("seq", "arrived_us", key_expiry(ttl))
    return (
        top_n_per_key(
            events.withColumn("_hash", xxhash64("event_key")), keys, ["seq"], copies
        )
        .withColumn("_arrivals", collect_list(arrival).over(window))
        .withColumn("admitted", aggregate("_arrivals", get("_arrivals", 0), admit_next))
        .drop("_hash", "_arrivals")
    )


def _find_successors(arrivals: DataFrame, ttl: int) -> DataFrame:
    """Map each arrival's `seq` to `next`, the first arrival of its key once its TTL has expired."""
    candidates = arrivals.selectExpr("event_key", "arrived_us AS time", "seq AS offer")
    expiries = arrivals.select("event_key", key_expiry(ttl).alias("time"), "seq")
    successors = with_running_aggregate(
        union_all([candidates, expiries]),
        "next",
        F.min,
        "offer",
        keys=["event_key"],
        order=["time", "offer"],
        slices=floor_div(col("time"), HOUR * MICROS_PER_SECOND),
        descending=True,
    )
    return successors.select("seq", "next").dropna()


def _resolve_expiry_chains(copies: DataFrame, ttl: int) -> DataFrame:
    """Return the `seq` of each key's first row, the first row after that one expires, and so on.

    Uses pointer jumping: each iteration doubles the number of TTL periods that a link spans, so a
    year takes six iterations.
    """
    min_seq = F.min("seq").alias("seq")
    arrivals = materialize(copies.groupBy("event_key", "arrived_us").agg(min_seq))
    links = materialize(_find_successors(arrivals, ttl))
    reached = [arrivals.groupBy("event_key").agg(min_seq).select("seq")]
    while True:
        newly_reached = union_all(reached).join(links, "seq").selectExpr("next AS seq")
        newly_reached, count = materialize_measured(newly_reached)
        if not count:
            return union_all(reached)
        reached.append(newly_reached)
        join_sides = links.withColumnRenamed("next", "via"), links.withColumnRenamed(
            "seq", "via"
        )
        links = materialize(skew_join(*join_sides, ["via"]).drop("via"))


def deduplicate_with_ttl(
    events: DataFrame, ttl: int = KEY_TTL, copies_per_pass: int = _COPIES_PER_PASS
) -> DataFrame:
    """Keep events that are new or arrive at least `ttl` seconds after their key was last admitted.

    Dropped duplicates do not extend the TTL, so each admission depends on the previous one. A
    single pass handles each key's earliest rows, which fully covers almost every key. Any later
    rows are linked to their successors, and the chain is resolved by pointer jumping. This
    accounts for every row without sending all duplicates of a hot key to one task.
    """
    at_limit = col("place") == copies_per_pass
    first_pass = _admit_earliest_copies(events, ttl, copies_per_pass)
    first_pass, pending_key_count = materialize_measured(first_pass, count_if(at_limit))
    admitted = first_pass.filter("admitted.seq = seq").select(*events.columns)
    if not pending_key_count:
        return admitted
    expiries = first_pass.filter(at_limit).select("event_key", "admitted.expires_us")
    with_expiry = skew_join(
        events, broadcast_if_small(expiries, pending_key_count), ["event_key"]
    )
    pending = materialize(
        with_expiry.filter("arrived_us >= expires_us").select(*events.columns)
    )
    return admitted.unionByName(
        pending.join(_resolve_expiry_chains(pending, ttl), "seq", "left_semi")
    )
