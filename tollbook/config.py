"""Build sources and targets from a config file. See `conf/ledger.example.toml`."""

import os
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tollbook.database import Database
from tollbook.sinks.jdbc import JdbcTarget
from tollbook.sinks.policy import WritePolicy
from tollbook.sinks.targets import InsertOnlyTarget, Target, UpsertTarget
from tollbook.sources.jdbc import read_snapshots
from tollbook.sources.tables import Tables

Config = Mapping[str, Any]


def _given(section: Config, *keys: str) -> dict[str, Any]:
    return {key: section[key] for key in keys if key in section}


def _build_database(section: Config) -> Database:
    properties = section.get("properties", {})
    expanded = {name: os.path.expandvars(value) for name, value in properties.items()}
    return Database(section["url"], expanded, **_given(section, "connections"))


def build_write_policy(config: Config) -> WritePolicy:
    """Build the write policy from the `writes` section, falling back to defaults."""
    return WritePolicy(**config.get("writes", {}))


def load_configured_snapshots(
    spark: SparkSession, config: Config
) -> dict[str, DataFrame]:
    """Load the four snapshots from the directory or database set in the `snapshots` section."""
    source = config["snapshots"]
    if "folder" in source:
        return Tables(spark, source["folder"]).snapshots()
    table_options = _given(source, "table_prefix", "row_id")
    return read_snapshots(
        spark, _build_database(source), config["fee_modules"], **table_options
    )


def build_target(spark: SparkSession, config: Config, name: str) -> Target:
    """Build a file-based or JDBC target from the `insert_only` or `upsert` section."""
    section = config[name]
    is_upsert = name == "upsert"
    policy = build_write_policy(config)
    if "folder" in section:
        return (UpsertTarget if is_upsert else InsertOnlyTarget)(
            spark, section["folder"], policy
        )
    column_names = section.get("column_names", {})
    return JdbcTarget(
        spark,
        _build_database(section),
        section["table"],
        is_upsert,
        column_names,
        policy,
    )
