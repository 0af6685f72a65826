"""Base classes for streaming jobs: startup, seeding and idempotent micro-batch handling."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tollbook import files
from tollbook.parallel import run_concurrently
from tollbook.scratch import materialize, scratch_scope
from tollbook.session import STATE_STORE_CONF
from tollbook.sinks.editions import is_published, latest_version_path, publish
from tollbook.sinks.log import BatchLog
from tollbook.streaming.buckets import BUCKET
from tollbook.streaming.state import Layout

SEED_BATCH_ID = 0
LANES_CONF_KEY = "spark.tollbook.lanes"

_SHARDS_PER_PARTITION = 8
_ROWS_PER_TASK = 25_000


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and output in one shared `folder`.

    A new instance using the same folder resumes from that checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def layout(self) -> Layout:
        """The state sharding layout, permanently fixed by the configuration of the first run."""
        if not files.list_matching_paths(self.spark, self.folder, "layout_*"):
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            num_lanes = int(
                self.spark.conf.get(LANES_CONF_KEY, str(num_partitions.bit_length()))
            )
            num_shards = max(_SHARDS_PER_PARTITION * num_partitions, num_lanes)
            files.create_marker(
                self.spark, f"{self.folder}/layout_{num_shards}_{num_lanes}"
            )
        [marker] = files.list_matching_paths(self.spark, self.folder, "layout_*")
        return Layout(*map(int, marker.split("_")[1:]))

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""

    def seed_stream(self, df: DataFrame) -> DataFrame:
        """Convert a static DataFrame to a stream that emits it only in the first micro-batch."""
        path = f"{self.folder}/seed"
        if not is_published(self.spark, path):
            publish(df, path)
        version_path = files.escape_glob(latest_version_path(self.spark, path))
        return self.spark.readStream.schema(df.schema).parquet(f"{version_path}/part-*")

    def start(
        self, stream_df: DataFrame, trigger_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query. If `trigger_seconds` is None, process the available input and stop."""
        for name, value in STATE_STORE_CONF.items():
            if self.spark.conf.get(name, None) is None:
                self.spark.conf.set(name, value)
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        if trigger_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()

    def stored_state(self, name: str) -> DataFrame:
        """Read a processor's map state as of the last batch, as `key` and `value` columns."""
        checkpoint_path = f"{self.folder}/checkpoint"
        metadata_df = self.spark.read.format("state-metadata").load(checkpoint_path)
        operator = metadata_df.filter(
            col("operatorProperties").contains(f'"{name}"')
        ).first()
        reader = self.spark.read.options(
            operatorId=operator.operatorId, stateVarName=name
        )
        entries_df = reader.format("statestore").load(checkpoint_path)
        entries_df = entries_df.selectExpr(
            "user_map_key AS key", "user_map_value AS value"
        )
        if entries_df.select("key.*").columns != [BUCKET]:
            return entries_df
        buckets_df = entries_df.select("value.*")
        key_col, *value_cols = buckets_df.columns
        exploded_df = buckets_df.select(inline(arrays_zip(key_col, *value_cols)))
        return exploded_df.select(
            struct(key_col).alias("key"), struct(*value_cols).alias("value")
        )


class LoggingJob(StreamJob):
    """A job that writes each micro-batch of its streaming query as one batch of a `BatchLog`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, log: BatchLog):
        super().__init__(spark, folder)
        self._log = log

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming query. It ends in an aggregation if `output_mode` is 'update'."""

    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        """Write one micro-batch, unless an earlier attempt already committed it."""
        if batch_number < self._log.next_number():
            # Force evaluation: a retried micro-batch commits its state only if it is recomputed.
            batch_df.write.format("noop").mode("append").save()
        self._log.write(batch_number, batch_df)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(
            lambda df, batch_id: self.process(df, SEED_BATCH_ID + 1 + batch_id)
        )


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch with batch operators and multiple writes.

    Micro-batches are numbered from 1, after `SEED_BATCH_ID`. Spark retries incomplete
    micro-batches, so all writes in `process` must be idempotent.
    """

    def seed(self) -> None:
        """Write the initial data. Runs concurrently with `prepare` on every start."""

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        """Update the outputs with the prepared rows of one micro-batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def run_seed() -> None:
            with scratch_scope(self.spark):
                self.seed()

        _, prepared_df = run_concurrently(
            self.spark, run_seed, lambda: self.prepare(stream_df)
        )
        return prepared_df.writeStream.foreachBatch(self._handle)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution, including skew handling, in a stateful stream's
        # session. Reading the rows back in the job's own session restores it.
        with scratch_scope(self.spark):
            materialized_df = materialize(batch_df, reader=self.spark)
            # Coalesce so that writes don't produce one small file per state partition.
            num_partitions = materialized_df.count() // _ROWS_PER_TASK + 1
            self.process(
                materialized_df.coalesce(num_partitions), SEED_BATCH_ID + 1 + batch_id
            )
