"""Start the streaming ledger job from its config. See `conf/ledger.example.toml` for the format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tollbook.config import (
    Config,
    build_write_policy,
    load_configured_snapshots,
    build_target,
)
from tollbook.sinks.policy import WritePolicy
from tollbook.sources.topic import folder_topic, kafka_topic, without_type_prefix
from tollbook.streaming.ledger import LedgerStream


def _read_message_stream(
    spark: SparkSession, config: Config, policy: WritePolicy
) -> DataFrame:
    topic = config["topic"]
    start = topic.get("start")
    options = topic.get("options", {})
    if "folder" in topic:
        start_marker_path = f"{config['state']}/start"
        messages_df = folder_topic(
            spark, topic["folder"], start, start_marker_path, **options
        )
    else:
        messages_df = kafka_topic(
            spark, topic["brokers"], topic["name"], start, policy, **options
        )
    prefix = topic.get("type_prefix")
    return without_type_prefix(messages_df, prefix) if prefix else messages_df


def start_ledger(
    spark: SparkSession, config: Config, once: bool = False
) -> StreamingQuery:
    """Start or resume the job. If `once` is set, stop after catching up with the topic."""
    policy = build_write_policy(config)
    snapshots = load_configured_snapshots(spark, config)
    targets = [build_target(spark, config, name) for name in ("insert_only", "upsert")]
    job = LedgerStream(
        spark, config["state"], snapshots, config["fee_modules"], targets
    )
    # The Kafka source already delays each micro-batch until its row or time threshold is reached.
    trigger_seconds = policy.seconds if "folder" in config["topic"] else 1
    return job.start(
        _read_message_stream(spark, config, policy), None if once else trigger_seconds
    )
