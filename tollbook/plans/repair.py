"""Find and correct ledger rows that were priced with stale settings or later corrupted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    expr,
    pmod,
    struct,
    when,
)

from tollbook.functions.money import MONEY_TOLERANCE, compute_fee_split, to_token_amount
from tollbook.functions.values import is_distinct_from, concat_matching_names
from tollbook.operators.dedup import deduplicate_with_ttl
from tollbook.operators.ordered import range_buckets, with_running_aggregate
from tollbook.operators.pricing import ledger_rows, price, unpriceable_reason
from tollbook.operators.relational import (
    first_per_key,
    prefilter,
    skew_join,
    union_all,
    with_column_once,
)
from tollbook.operators.routed import RoutedEvents
from tollbook.operators.sales import ROOT_COLUMNS, join_terms, has_valid_position
from tollbook.operators.settings import Settings
from tollbook.parallel import run_concurrently
from tollbook.plans.ledger import deduplicate_ledger
from tollbook.schemas import LEDGER_COLUMNS, LEDGER_KEY, LEDGER_MONEY
from tollbook.scratch import materialize, new_scratch_path
from tollbook.sinks.editions import publish
from tollbook.sinks.targets import Target, UpsertTarget
from tollbook.sources.tables import Snapshots, Tables

_LOOKUP_COLUMNS = ("decimals", "pform_addr", "pform_rate")
_OLD_COLUMN_NAMES = {name: f"old_{name}" for name in _LOOKUP_COLUMNS}
_EXACT_MATCH_COLUMNS = [
    name for name in LEDGER_COLUMNS if name not in (*LEDGER_KEY, *LEDGER_MONEY)
]


def _settings_changed() -> Column:
    return struct(*_LOOKUP_COLUMNS) != struct(
        *(col(old).alias(new) for new, old in _OLD_COLUMN_NAMES.items())
    )


def compute_late_corrections(routed: RoutedEvents) -> DataFrame:
    """Recompute collects that a streaming job mispriced or rejected due to late-arriving settings.

    `action` is 'insert' for a rejected collect and 'update' for a mispriced one. The `old_` columns
    hold the settings known at processing time. Two collects can format the same ledger key
    differently, so `is_last` marks the final row for that key in the upsert target.
    """
    action = when(unpriceable_reason().isNotNull(), "insert").otherwise("update")
    with_old_settings = (
        routed.settings.with_all(routed.sales(), known_before=col("released_seq"))
        .withColumn("action", action)
        .withColumnsRenamed(_OLD_COLUMN_NAMES)
    )
    repriced = ledger_rows(
        price(with_old_settings, routed.settings),
        "seq",
        "action",
        *_OLD_COLUMN_NAMES.values(),
    )
    # For correctly priced collects, keep only the ledger key and `seq`.
    value_columns = [
        name for name in repriced.columns if name not in (*LEDGER_KEY, "seq")
    ]
    correction = when(_settings_changed(), struct(*value_columns)).alias("correction")
    sales = materialize(repriced.select(*LEDGER_KEY, "seq", correction))
    corrections = sales.filter("correction IS NOT NULL").select(
        *LEDGER_KEY, "seq", "correction.*"
    )
    latest_seqs = (
        prefilter(sales, corrections, LEDGER_KEY)
        .groupBy(*LEDGER_KEY)
        .agg(F.max("seq").alias("last"))
    )
    return corrections.join(latest_seqs, list(LEDGER_KEY)).selectExpr(
        *repriced.columns, "seq = last AS is_last"
    )


def ledger_late_settings_repair(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshots: Snapshots | None = None,
    upsert: Target | None = None,
) -> DataFrame:
    """Return the corrections for late-arriving settings and publish them as a merge source.

    The published table has one row per ledger key. It is merged into `upsert` if provided.
    """
    routed = RoutedEvents(Tables(spark, data_dir, snapshots).events())
    corrections = materialize(compute_late_corrections(routed))
    latest_corrections = corrections.filter("is_last").drop("is_last")
    published = publish(
        latest_corrections, output or new_scratch_path(spark, "corrections")
    )
    if upsert:
        upsert.merge(published)
    return corrections.drop("is_last")


def find_diverging_keys(routed: RoutedEvents) -> DataFrame:
    """Find the keys whose first and last streaming writes differ, ignoring amount columns."""
    sales = join_terms(
        deduplicate_with_ttl(routed.collect_copies), routed.publications, routed.popular
    )
    writes = ledger_rows(
        price(sales, routed.settings, known_before=col("released_seq")), "seq"
    )
    first_and_last_writes = first_per_key(
        writes.drop(*LEDGER_MONEY),
        LEDGER_KEY,
        "seq",
        last=F.max(struct("seq", *_EXACT_MATCH_COLUMNS)),
        writes=count("*"),
    )
    changed = {
        name: is_distinct_from(col(name), col("last")[name])
        for name in _EXACT_MATCH_COLUMNS
    }
    return first_and_last_writes.select(
        *LEDGER_KEY,
        col("seq").alias("first_seq"),
        col("last.seq").alias("last_seq"),
        "writes",
        concat_matching_names(changed).alias("differing"),
    ).filter("writes > 1 AND differing != ''")


def sink_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys whose rows differ between the insert-only and upsert ledger sinks."""
    return find_diverging_keys(RoutedEvents(Tables(spark, data_dir).events()))


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the keys that are 'missing', 'extra' or 'different' in the stored ledger.

    Missing and extra rows are reported only within the time range that both ledgers cover.
    """
    period_start = recomputed.agg(F.min("block_time")).first()[0]
    period_end = stored.agg(F.max("block_time")).first()[0]
    old, new = col("old"), col("new")
    values = struct(*_EXACT_MATCH_COLUMNS, *LEDGER_MONEY)
    joined = stored.select(*LEDGER_KEY, values.alias("old")).join(
        recomputed.select(*LEDGER_KEY, values.alias("new")), list(LEDGER_KEY), "full"
    )
    tolerance = MONEY_TOLERANCE * new["amount"]
    differing = concat_matching_names(
        {name: is_distinct_from(old[name], new[name]) for name in _EXACT_MATCH_COLUMNS}
        | {name: F.abs(old[name] - new[name]) > tolerance for name in LEDGER_MONEY}
    )
    status = (
        when(
            old.isNull() & new["block_time"].between(period_start, period_end),
            "missing",
        )
        .when(
            new.isNull() & old["block_time"].between(period_start, period_end), "extra"
        )
        .when(col("differing") != "", "different")
    )
    return (
        with_column_once(
            joined, "differing", when(old.isNotNull() & new.isNotNull(), differing)
        )
        .select(
            *LEDGER_KEY,
            status.alias("status"),
            "differing",
            old["plt_amount"].alias("stored_plt_amount"),
            new["plt_amount"].alias("recomputed_plt_amount"),
        )
        .filter(col("status").isNotNull())
    )


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored ledger with one recomputed from the topic."""
    tables = Tables(spark, data_dir)
    routed = RoutedEvents(tables.events())
    sales = materialize(ledger_rows(price(routed.sales(), routed.settings), "seq"))
    return reconcile(tables.ledger, deduplicate_ledger(sales))


def restate_sales(
    ledger: DataFrame, offers: DataFrame, settings: Settings
) -> DataFrame:
    """Reprice sales with stale decimals, treasury or rate, and return them with `old_plt_amount`.

    Falls back to the stored value when the settings provide no valid replacement.
    """

    def resolve_setting(name: str) -> Column:
        return coalesce(when(has_valid_position(), col(name)), _OLD_COLUMN_NAMES[name])

    stored = ledger.withColumnsRenamed(
        {**_OLD_COLUMN_NAMES, "plt_amount": "old_plt_amount"}
    )
    candidates = settings.with_all(stored).withColumns(
        {
            "pform_addr": resolve_setting("pform_addr"),
            "pform_rate": resolve_setting("pform_rate"),
            "decimals": expr("if(decimals >= 0, decimals, old_decimals)"),
        }
    )
    with_terms = skew_join(
        candidates.filter(_settings_changed()),
        offers.select(*ROOT_COLUMNS, "raw_amount"),
        ROOT_COLUMNS,
        "left",
    )
    should_rescale = expr("raw_amount IS NOT NULL AND decimals != old_decimals")
    rescaled_amount = to_token_amount(col("raw_amount"), col("decimals"))
    return (
        with_terms.withColumns(
            {
                "amount": when(should_rescale, rescaled_amount).otherwise(
                    col("amount")
                ),
                "decimals": when(should_rescale, col("decimals")).otherwise(
                    col("old_decimals")
                ),
            }
        )
        .filter(_settings_changed())
        .withColumns(compute_fee_split())
        .select(*LEDGER_COLUMNS, "old_plt_amount")
    )


def ledger_restatement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    snapshots: Snapshots | None = None,
    upsert: Target | None = None,
) -> DataFrame:
    """Reprice stale sales in `upsert` or in a copy of the ledger, and return the corrections."""
    tables = Tables(spark, data_dir, snapshots)
    default_target = UpsertTarget(spark, output or new_scratch_path(spark, "restated"))
    settings, target = run_concurrently(
        spark, tables.settings, lambda: upsert or default_target.seed(tables.ledger)
    )
    corrections = materialize(restate_sales(target.read(), tables.offers, settings))
    target.merge(corrections)
    return corrections.select(
        *LEDGER_KEY, *_LOOKUP_COLUMNS, *LEDGER_MONEY, "old_plt_amount"
    )


def _with_nearest_anchors(block_times: DataFrame) -> DataFrame:
    """Forward-fill known (`block_time`, `block`) pairs as `before`, and backward-fill as `after`."""
    anchor = when(col("block").isNotNull(), struct("block_time", "block"))
    window_kwargs = {
        "keys": [],
        "order": ["block_time"],
        "slices": range_buckets("block_time"),
    }
    forward_filled = with_running_aggregate(
        block_times, "before", F.max, anchor, **window_kwargs
    )
    return with_running_aggregate(
        forward_filled, "after", F.min, anchor, descending=True, **window_kwargs
    )


def recover_block_numbers(ledger: DataFrame, *reference_dfs: DataFrame) -> DataFrame:
    """Recover the block number of each sale whose `blk_num` was overwritten with its log index.

    Anchors are the uncorrupted sales and the (`block_time`, `block_number`) pairs in `reference_dfs`.
    `basis` is 'same_time' if an anchor has the same timestamp, 'interpolated' if the number is
    interpolated between two anchors, or 'unknown' (number unchanged) if either side has no anchor.
    """
    is_corrupted = col("blk_num") == col("log_idx")
    sales = ledger.select(
        "block_time", when(~is_corrupted, col("blk_num")).alias("block_number")
    )
    observations = union_all(
        [sales, *(df.select(*sales.columns) for df in reference_dfs)]
    )
    block_times = materialize(
        observations.groupBy("block_time").agg(F.min("block_number").alias("block"))
    )

    def offset_from_previous(column: str, anchor_field: str) -> Column:
        return col(column).cast("decimal(20, 0)") - col("before")[anchor_field]

    numerator = offset_from_previous("after.block", "block") * offset_from_previous(
        "block_time", "block_time"
    )
    time_span = offset_from_previous("after.block_time", "block_time")
    interpolated = col("before.block") + call_function(
        "div", numerator - pmod(numerator, time_span), time_span
    )
    block = (
        when(time_span == 0, col("block"))
        .when(time_span > 0, interpolated)
        .otherwise(col("blk_num"))
    )
    basis = (
        when(time_span == 0, "same_time")
        .when(time_span > 0, "interpolated")
        .otherwise("unknown")
    )
    return skew_join(
        ledger.filter(is_corrupted), _with_nearest_anchors(block_times), ["block_time"]
    ).select(
        *LEDGER_KEY,
        block.alias("blk_num"),
        basis.alias("basis"),
        col("before.block").alias("block_before"),
        col("after.block").alias("block_after"),
    )


def ledger_block_repair(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    upsert: Target | None = None,
) -> DataFrame:
    """Recover block numbers that were overwritten with the log index, and return the corrections.

    Corrections are written to `<output>/corrections` and merged into `upsert` if provided,
    otherwise into a copy of the stored ledger in `<output>/target`.
    """
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "block_repair")
    ledger = upsert.read() if upsert else tables.ledger
    recovered = recover_block_numbers(ledger, tables.collects, tables.publications)
    corrections = publish(recovered, f"{output}/corrections")
    resolved = corrections.filter("basis != 'unknown'").select(*LEDGER_KEY, "blk_num")
    target = upsert or UpsertTarget(spark, f"{output}/target").seed(ledger)
    target.merge(
        ledger.filter("blk_num = log_idx")
        .drop("blk_num")
        .join(resolved, list(LEDGER_KEY))
    )
    return corrections
