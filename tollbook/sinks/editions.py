"""Versioned output tables for batch jobs.

Each run writes plain Parquet to a new `edition=<n>` directory, and readers use the latest committed
version. A rerun therefore replaces the output atomically, and a failed run leaves it unchanged.
Cleanup of older versions is left to the storage retention policy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollbook import files

_VERSION_GLOB = "edition=*"
# A version that overwrites only some partitions lists them as markers in this directory.
_REPLACES_MARKER = "_replaces"


def _parse_version_number(edition: str) -> int:
    return int(edition.partition("=")[2])


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    names = sorted(
        files.list_committed_folders(spark, path, _VERSION_GLOB),
        key=_parse_version_number,
    )
    return [f"{path}/{name}" for name in names]


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether the table has a committed version."""
    return bool(_list_versions(spark, path))


def latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the table's latest committed version."""
    versions = _list_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published at {path}.")
    return versions[-1]


def publish(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    only: Sequence[object] = (),
) -> DataFrame:
    """Write `rows` as a new table version and read the table back.

    The output is partitioned by `partition_by`, if set. If `only` lists partition values, just those
    partitions are overwritten, including any for which `rows` has no data.
    """
    spark = rows.sparkSession
    version = (
        max(
            map(
                _parse_version_number,
                files.list_matching_paths(spark, path, _VERSION_GLOB),
            ),
            default=0,
        )
        + 1
    )
    version_path = f"{path}/edition={version}"
    for value in only:
        files.create_marker(
            spark, f"{version_path}/{_REPLACES_MARKER}/{partition_by}={value}"
        )
    writer = rows.write.options(**files.SUCCESS_MARKER_OPTIONS).mode(
        "append" if only else "error"
    )
    writer.parquet(version_path, partitionBy=partition_by)
    return read_published(spark, path, rows.schema).select(*rows.columns)


def _current_partitions(spark: SparkSession, path: str) -> list[str]:
    """List active partition paths, from the latest version back to the last full snapshot."""
    partition_paths, superseded = [], set()
    for version_path in reversed(_list_versions(spark, path)):
        names = files.list_matching_paths(spark, version_path, "*=*")
        partition_paths += [
            f"{version_path}/{name}" for name in names if name not in superseded
        ]
        replaced = files.list_matching_paths(
            spark, f"{version_path}/{_REPLACES_MARKER}", "*"
        )
        if not replaced:
            break
        superseded.update(replaced)
    return partition_paths


def read_published(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the table's current contents."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    if partitions := _current_partitions(spark, path):
        return reader.option("basePath", path).parquet(*partitions).drop("edition")
    return reader.parquet(latest_version_path(spark, path))
