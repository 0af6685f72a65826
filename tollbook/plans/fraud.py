"""Wash trading and bot detection signals."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lower,
    struct,
    when,
)

from tollbook.functions.dates import WEEK, floor_div
from tollbook.functions.money import is_mirror_sale
from tollbook.operators.flows import earliest_exposure
from tollbook.operators.ordered import range_buckets, with_running_aggregate
from tollbook.operators.overlap import (
    group_identical_sets,
    find_similar_representatives,
    find_similar_sets,
)
from tollbook.operators.relational import semi_join, skew_join
from tollbook.operators.sales import (
    ROOT_COLUMNS,
    deduplicate_archived_collects,
    payments,
    with_buyer,
)
from tollbook.parallel import run_concurrently
from tollbook.plans.network import find_rings
from tollbook.scratch import materialize
from tollbook.sources.tables import Tables

LOOKALIKE_MIN_ROOTS = 5
LOOKALIKE_SIMILARITY = Fraction(3, 5)

# Burst threshold: this many purchases in one tumbling window is too fast for manual browsing.
_BURST_PURCHASES, _BURST_SECONDS = 5, 60
# Probability that a wallet is automated when the given signal is 1 and all others are 0.
_SIGNAL_WEIGHTS = {
    "burst_share": 0.9,
    "self_share": 0.9,
    "returned_share": 0.9,
    "circle_share": 0.8,
    "likeness": 0.8,
}
# Purchase count at which a wallet's signals get half weight. More purchases raise the weight.
_EVIDENCE_HALF_SATURATION = 3


def find_self_dealers(ledger: DataFrame) -> DataFrame:
    """Sum spent and returned amounts per wallet and currency with a self-paid or self-referred sale."""
    self_paid = col("buyer") == lower("origin_addr")
    self_referred = is_mirror_sale() & (col("buyer") == lower("mirr_addr"))
    author_amount = when(self_paid, col("origin_amount")).otherwise(0.0)
    referral_amount = when(self_referred, col("mirr_amount")).otherwise(0.0)
    return (
        with_buyer(ledger)
        .groupBy(col("buyer").alias("wallet"), "currency")
        .agg(
            count("*").alias("purchases"),
            count_if(self_paid).alias("self_paid"),
            count_if(self_referred).alias("self_referred"),
            F.sum("amount").alias("spent"),
            F.sum(author_amount + referral_amount).alias("returned"),
        )
        .filter("self_paid > 0 OR self_referred > 0")
    )


def self_dealing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallets that buy from themselves or refer their own purchases."""
    return find_self_dealers(Tables(spark, data_dir).ledger)


def find_returned_payments(
    ledger: DataFrame, max_delay_seconds: int = WEEK
) -> DataFrame:
    """Per payer and payee, count payments followed by a reverse payment within `max_delay_seconds`."""
    pair_keys = ["payer", "payee"]
    payments_per_second = materialize(
        payments(ledger)
        .filter("payer != payee")
        .groupBy(*pair_keys, "block_time")
        .count()
    )
    reciprocal = semi_join(
        payments_per_second,
        payments_per_second.selectExpr("payee AS payer", "payer AS payee"),
        pair_keys,
    )
    # Emit each payment twice: for its own pair, and as a reverse payment for the opposite pair.
    timelines = materialize(
        reciprocal.selectExpr(
            "stack(2, payer, payee, false, payee, payer, true) AS (payer, payee, is_answer)",
            "block_time",
            "count",
        )
    )
    with_next_reverse_time = with_running_aggregate(
        timelines,
        "answered",
        F.min,
        when(col("is_answer"), col("block_time")),
        keys=pair_keys,
        order=["block_time", "is_answer"],
        slices=range_buckets("block_time"),
        descending=True,
    )
    delay = col("answered") - col("block_time")
    return (
        with_next_reverse_time.filter(~col("is_answer"))
        .groupBy(*pair_keys)
        .agg(
            F.sum("count").alias("payments"),
            F.sum(when(delay <= max_delay_seconds, col("count"))).alias("returned"),
            F.min(delay).alias("fastest_seconds"),
        )
        .filter(col("returned") > 0)
    )


def round_trip_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases where the seller buys from the buyer within the following week."""
    return find_returned_payments(Tables(spark, data_dir).ledger)


def trace_funds(ledger: DataFrame) -> DataFrame:
    """Return the wallets reachable by funds from self-payers, with their earliest exposure time."""
    edges = payments(ledger).toDF("src", "dst", "time")
    sources = (
        edges.filter("src = dst")
        .groupBy(col("src").alias("node"))
        .agg(F.min("time").alias("since"))
    )
    return (
        earliest_exposure(sources, edges)
        .join(sources.selectExpr("node", "true AS is_source"), "node", "left")
        .selectExpr(
            "node AS wallet", "since AS exposed_since", "is_source IS TRUE AS is_source"
        )
    )


def self_dealer_fund_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from self-dealers through subsequent payments in chronological order."""
    return trace_funds(Tables(spark, data_dir).ledger)


def _build_baskets(purchases: DataFrame) -> DataFrame:
    """Return the distinct pairs of buyer (`set`) and purchased root publication (`member`)."""
    buyer_roots = purchases.select("buyer", *ROOT_COLUMNS).distinct()
    return materialize(
        buyer_roots.select(
            col("buyer").alias("set"), struct(*ROOT_COLUMNS).alias("member")
        )
    )


def find_lookalikes(
    ledger: DataFrame,
    min_roots: int = LOOKALIKE_MIN_ROOTS,
    min_similarity: Fraction = LOOKALIKE_SIMILARITY,
) -> DataFrame:
    """Find wallet pairs that bought similar sets of root publications, with no false negatives."""
    pairs = find_similar_sets(
        _build_baskets(with_buyer(ledger)), min_roots, min_similarity
    )
    return pairs.withColumnsRenamed({"set_a": "wallet_a", "set_b": "wallet_b"})


def lookalike_wallets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallet pairs with similar purchases, which suggests a shared operator."""
    return find_lookalikes(Tables(spark, data_dir).ledger)


def _compute_burst_signal(purchases: DataFrame) -> DataFrame:
    burst_purchases = F.sum(
        when(col("count") >= _BURST_PURCHASES, col("count")).otherwise(0)
    )
    return (
        purchases.groupBy("buyer", floor_div(col("block_time"), _BURST_SECONDS))
        .count()
        .groupBy("buyer")
        .agg(
            F.sum("count").alias("purchases"),
            (burst_purchases / F.sum("count")).alias("burst_share"),
        )
    )


def _compute_counterparty_signals(ledger: DataFrame) -> DataFrame:
    is_self_payment = col("buyer").isin(lower("origin_addr"), lower("mirr_addr"))
    payment_counts = (
        with_buyer(ledger)
        .groupBy("buyer")
        .agg(count("*").alias("paid"), count_if(is_self_payment).alias("to_self"))
    )
    returned_counts = (
        find_returned_payments(ledger)
        .groupBy(col("payer").alias("buyer"))
        .agg(F.sum("returned").alias("returned"))
    )
    return payment_counts.join(returned_counts, "buyer", "left").selectExpr(
        "buyer", "to_self / paid AS self_share", "returned / paid AS returned_share"
    )


def _compute_ring_signal(ledger: DataFrame) -> DataFrame:
    """Compute each buyer's share of in-ring payments, weighted by how isolated the ring is.

    A legitimate market also forms a ring, but most of its members' payments involve outside wallets.
    """
    received_counts = payments(ledger).groupBy(col("payee").alias("wallet")).count()
    members = materialize(find_rings(ledger).join(received_counts, "wallet"))
    internal_ratio = expr(
        "sum(inside_payments) / sum(count + outside_payments) AS closedness"
    )
    inside_share_sql = "inside_payments / (inside_payments + outside_payments)"
    return skew_join(
        members, members.groupBy("ring").agg(internal_ratio), ["ring"]
    ).selectExpr(
        "wallet AS buyer", f"pow(closedness, 2) * {inside_share_sql} AS circle_share"
    )


def _compute_similarity_signal(purchases: DataFrame) -> DataFrame:
    """Compute each buyer's highest lookalike similarity without enumerating identical-basket pairs."""
    baskets = _build_baskets(purchases)
    groups = materialize(group_identical_sets(baskets, LOOKALIKE_MIN_ROOTS))
    max_similarities = (
        find_similar_representatives(baskets, groups, LOOKALIKE_SIMILARITY)
        .select(explode(array("set_a", "set_b")).alias("model"), "similarity")
        .groupBy("model")
        .agg(F.max("similarity").alias("similarity"))
    )
    return skew_join(groups, max_similarities, ["model"], "left").selectExpr(
        "set AS buyer", "if(copies > 1, 1D, similarity) AS likeness"
    )


def score_bots(collects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each buyer's bot `score` from 0 to 1 and its five underlying signals.

    The signals are the shares of burst, self-paid, round-trip and in-ring purchases, plus similarity
    to another wallet. They are combined as independent probabilities (noisy-OR), so one strong
    signal is enough for a high score. Signals are down-weighted for buyers with few purchases.
    """
    columns = ("collector", *ROOT_COLUMNS, "block_time")
    all_sales = deduplicate_archived_collects(collects, *columns).unionByName(
        ledger.select("hash", "log_idx", *columns)
    )
    purchases = with_buyer(all_sales).drop("collector").distinct()
    purchases = materialize(purchases.drop("hash", "log_idx"))
    counterparty_signals, ring_signal, similarity_signal = run_concurrently(
        ledger.sparkSession,
        lambda: _compute_counterparty_signals(ledger),
        lambda: _compute_ring_signal(ledger),
        lambda: _compute_similarity_signal(purchases),
    )
    evidence = col("purchases") / (col("purchases") + _EVIDENCE_HALF_SATURATION)
    probabilities = (
        weight * evidence * col(signal) for signal, weight in _SIGNAL_WEIGHTS.items()
    )
    return (
        _compute_burst_signal(purchases)
        .join(counterparty_signals, "buyer", "left")
        .join(ring_signal, "buyer", "left")
        .join(similarity_signal, "buyer", "left")
        .fillna(0.0, list(_SIGNAL_WEIGHTS))
        .withColumn(
            "score", 1 - math.prod(1 - probability for probability in probabilities)
        )
        .select(col("buyer").alias("wallet"), "score", "purchases", *_SIGNAL_WEIGHTS)
    )


def bot_wallet_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each wallet is to be a bot or a wash trader."""
    tables = Tables(spark, data_dir)
    return score_bots(tables.collects, tables.ledger)
