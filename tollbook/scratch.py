"""Intermediate tables in the cluster's shared scratch directory.

Results that are reused, or that feed the next iteration of a loop, are written as Parquet under
`spark.checkpoint.dir`. This truncates their lineage, protects against executor loss, and gives
the planner accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tollbook import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tollbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_scope.get() or get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def _use_scratch_dir(folder: str) -> Iterator[None]:
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created within this context on exit.

    Tables created outside a scope are kept, like Spark's own checkpoints, because lazily evaluated
    results may still read them.
    """
    scope_dir = new_scratch_path(spark, "scope")
    try:
        with _use_scratch_dir(scope_dir):
            yield
    finally:
        files.remove_own_folder(spark, scope_dir)


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to scratch storage and read them back, using the `reader` session if given.

    `partition_by` enables partition pruning on that column, which must have low cardinality.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, measure: Column | None = None
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute one aggregate (the row count by default) in the same pass."""
    observation = Observation()
    measure = count("*") if measure is None else measure
    materialized = materialize(rows.observe(observation, measure.alias("value")))
    return materialized, observation.get["value"]


class IterationCheckpointer:
    """Checkpoints a DataFrame across iterations, keeping only the latest version on disk."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def store(
        self, rows: DataFrame, measure: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """Run `materialize_measured`, then delete the previous checkpoint, making it unreadable."""
        spark = rows.sparkSession
        previous_dir = self._folder
        self._folder = new_scratch_path(spark, "pass")
        with _use_scratch_dir(self._folder):
            result = materialize_measured(rows, measure)
        if previous_dir:
            files.remove_own_folder(spark, previous_dir)
        return result
