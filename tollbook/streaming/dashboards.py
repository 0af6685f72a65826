"""Live dashboard tables. Late data is never dropped, and updates write only the affected keys."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    try_subtract,
    when,
)

from tollbook.functions.dates import DAY, HOUR, floor_to_multiple
from tollbook.functions.money import is_mirror_sale
from tollbook.operators.events import parse_valid_collects
from tollbook.operators.relational import last_per_key, top_n_per_key
from tollbook.operators.sales import ROOT_COLUMNS, shares
from tollbook.scratch import new_scratch_path
from tollbook.sinks.log import BATCH, BatchLog, UpdateLog
from tollbook.sources.tables import Tables
from tollbook.streaming.job import LoggingJob
from tollbook.streaming.replay import replay
from tollbook.streaming.state import new_events


class HourlyCollects(LoggingJob):
    """Maintains `hours`: purchase counts and exact distinct buyer counts per hour of block time."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        schema = "hour_start bigint, collects bigint, mirror_collects bigint, collectors bigint"
        self.hours = UpdateLog(spark, f"{folder}/hours", schema, keys=["hour_start"])
        super().__init__(spark, folder, self.hours)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_start = floor_to_multiple(col("block_time"), HOUR).alias("hour_start")
        collects_df = parse_valid_collects(stream_df)
        projected_df = collects_df.select(
            "event_key", "seq", hour_start, "recipient_type", "collector"
        )
        # Streaming queries don't support distinct counts, so emit an extra buyer row per collect
        # and deduplicate those rows within each hour.
        stacked_df = new_events(projected_df, self.layout).selectExpr(
            "hour_start",
            "recipient_type",
            "stack(2, false, event_key, true, lower(collector)) AS (is_buyer, mark)",
        )
        is_buyer = col("is_buyer")
        return (
            stacked_df.filter(col("mark").isNotNull())
            .dropDuplicates(["hour_start", "is_buyer", "mark"])
            .groupBy("hour_start")
            .agg(
                count_if(~is_buyer).alias("collects"),
                count_if(~is_buyer & is_mirror_sale()).alias("mirror_collects"),
                count_if(is_buyer).alias("collectors"),
            )
        )


def hourly_collects_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly purchase and buyer counts, handling duplicate and late messages."""
    make_job = partial(
        HourlyCollects, spark, output or new_scratch_path(spark, "hourly")
    )
    return replay(make_job, Tables(spark, data_dir).messages).hours.current()


class WindowedRanking(BatchLog):
    """The top N root publications per window, based on monotonically increasing counts.

    A root can be in a window's top N only if it was in the top N of the last batch that updated its
    count. Each batch therefore stores only its own top N and never needs to read the table.
    """

    def __init__(self, spark: SparkSession, path: str, places: int):
        schema = "window_start bigint, root_pro_id bigint, root_pub_id bigint, collects bigint"
        super().__init__(spark, path, schema, compact=self._standings)
        self._places = places

    def _leaders(self, counts_df: DataFrame) -> DataFrame:
        return top_n_per_key(
            counts_df, ["window_start"], [desc("collects"), *ROOT_COLUMNS], self._places
        )

    def _standings(self, versions_df: DataFrame) -> DataFrame:
        return self._leaders(
            last_per_key(versions_df, ["window_start", *ROOT_COLUMNS], BATCH)
        )

    def write(self, batch_number: int, df: DataFrame) -> DataFrame:
        return super().write(batch_number, self._leaders(df))

    def current(self) -> DataFrame:
        """Return the current top N for each window, with the 1-based rank in `place`."""
        ranked_df = self._standings(self.read_numbered())
        return ranked_df.select("window_start", "place", *ROOT_COLUMNS, "collects")


class TrendingPublications(LoggingJob):
    """Maintains `ranking`: the most collected root publications per sliding window of block time.

    Windows last `window_seconds` and start at every multiple of `slide_seconds`, which must divide
    `window_seconds` evenly.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = DAY,
        slide_seconds: int = 6 * HOUR,
        places: int = 5,
    ):
        self.ranking = WindowedRanking(spark, f"{folder}/ranking", places)
        self._length = window_seconds
        self._slide = slide_seconds
        super().__init__(spark, folder, self.ranking)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        slot = floor_to_multiple(col("block_time"), self._slide).alias("slot")
        collects_df = parse_valid_collects(stream_df).select(
            "event_key", "seq", slot, *ROOT_COLUMNS
        )
        return (
            new_events(collects_df, self.layout)
            .withColumn("age", explode(lit(list(range(0, self._length, self._slide)))))
            .withColumn("window_start", try_subtract("slot", "age"))
            .filter(col("window_start").isNotNull())
            .groupBy("window_start", *ROOT_COLUMNS)
            .agg(count("*").alias("collects"))
        )


def trending_publications_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the five most collected publications over a one-day sliding window."""
    make_job = partial(
        TrendingPublications, spark, output or new_scratch_path(spark, "trending")
    )
    return replay(make_job, Tables(spark, data_dir).messages).ranking.current()


class PayeeBalances(LoggingJob):
    """Maintains `balances`: each payee's lifetime earnings per currency, from a stream of sales.

    Running totals are kept in Spark's state store. The job writes totals rather than deltas, so a
    retried batch is never double-counted.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.balances = UpdateLog(
            spark,
            f"{folder}/balances",
            "payee string, currency string, shares bigint, as_author double, as_referrer double, "
            "as_platform double, last_block_time bigint",
            keys=["payee", "currency"],
        )
        super().__init__(spark, folder, self.balances)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        earnings_by_role = (
            F.sum(when(col("role") == role, col("share")).otherwise(0.0)).alias(
                f"as_{role}"
            )
            for role in ("author", "referrer", "platform")
        )
        last_block_time = F.max("block_time").alias("last_block_time")
        shares_by_payee = shares(stream_df).groupBy(*self.balances.keys)
        return shares_by_payee.agg(
            count("*").alias("shares"), *earnings_by_role, last_block_time
        )


def payee_balances_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each payee's lifetime earnings as ledger rows arrive."""
    make_job = partial(
        PayeeBalances, spark, output or new_scratch_path(spark, "balances")
    )
    return replay(
        make_job, Tables(spark, data_dir).ledger, order="block_time"
    ).balances.current()
