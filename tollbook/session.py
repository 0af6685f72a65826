"""Spark session setup, with defaults tuned for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Use RocksDB because the event keys held in streaming state do not fit on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on a popular publication or wallet rely on adaptive execution to split the hot key.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Concurrent writers avoid a sort when writing to a small number of partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    **STATE_STORE_CONF,
    # Micro-batches reuse generated classes, and a single batch exceeds the default cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column slows each micro-batch's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tollbook", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session, with `conf` overriding the tuned defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_CONF | dict(conf or {}))
        .getOrCreate()
    )
    sc = spark.sparkContext
    # Spark's default of 200 would give one machine 200 state stores to commit per micro-batch.
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark
