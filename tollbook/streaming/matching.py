"""Join live collects to their publications, which may arrive at any time or not at all."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from tollbook import wire
from tollbook.operators.envelopes import parse_messages, snapshots_to_envelopes
from tollbook.operators.events import (
    validate_events,
    root_id_strings,
    filter_valid_events,
    drop_raw_columns,
)
from tollbook.operators.terms import FeeModules
from tollbook.schemas import SEQ_DDL
from tollbook.scratch import new_scratch_path
from tollbook.sinks.log import BatchLog
from tollbook.sources.tables import Tables, cast_seq_columns
from tollbook.streaming.job import LoggingJob
from tollbook.streaming.replay import replay
from tollbook.streaming.state import Layout, PublicationJoin, new_events


def _filter_sale_events(envelopes_df: DataFrame, fee_modules: FeeModules) -> DataFrame:
    valid_df = filter_valid_events(
        drop_raw_columns(validate_events(envelopes_df, fee_modules))
    )
    return valid_df.filter(col("event_type").isin(wire.COLLECT, wire.PUBLICATION))


def match_unique_collects(
    messages_df: DataFrame,
    fee_modules: FeeModules,
    layout: Layout,
    *seed_dfs: DataFrame,
) -> DataFrame:
    """Emit each collect once, with its terms, when its publication arrives or is in `seed_dfs`."""
    events_df = _filter_sale_events(parse_messages(messages_df), fee_modules)
    join = PublicationJoin(events_df, layout)
    keyed_df = join.packed(events_df).withColumn(
        "event_key", coalesce("event_key", "root_key")
    )
    return join.sales(join.match(new_events(keyed_df, layout), *seed_dfs))


class CollectMatcher(LoggingJob):
    """Appends each collect to `matches` with its terms and the time spent waiting for them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fee_modules: FeeModules,
        publications: DataFrame,
    ):
        self.matches = BatchLog(
            spark,
            f"{folder}/matches",
            f"seq {SEQ_DDL}, transaction_hash string, root_profile_id string, root_pub_id string, "
            f"fee_type int, currency string, raw_amount string, released_seq {SEQ_DDL}, "
            "wait_ms bigint",
        )
        self._fee_modules = fee_modules
        self._snapshot = {"publications": publications}
        super().__init__(spark, folder, self.matches)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        offers_df = _filter_sale_events(
            snapshots_to_envelopes(self._snapshot), self._fee_modules
        )
        seed_df = self.seed_stream(PublicationJoin.packed(offers_df))
        return match_unique_collects(
            stream_df, self._fee_modules, self.layout, seed_df
        ).select(
            "seq",
            col("hash").alias("transaction_hash"),
            *root_id_strings(),
            "fee_type",
            "currency",
            "raw_amount",
            "released_seq",
            expr("(released_us - arrived_us) div 1000").alias("wait_ms"),
        )


def late_publication_join_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Buffer each live collect until its publication arrives, then emit it once with the terms."""
    tables = Tables(spark, data_dir)
    folder = output or new_scratch_path(spark, "matches")
    make_job = partial(
        CollectMatcher, spark, folder, tables.fee_modules, tables.publications
    )
    return cast_seq_columns(replay(make_job, tables.messages).matches.read())
