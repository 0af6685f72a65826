"""Joins and per-key row selection that stay balanced under data skew."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

# A key is hot if its row count, estimated from a sample, reaches this threshold. Beyond the top
# few hundred, no key can dominate a table, and adaptive query execution (AQE) handles the rest.
_HOT_ROWS = 20_000
_HOT_SAMPLE = 0.01
_MAX_HOT_KEYS = 256
_SALTS_PER_PARTITION = 8

# Safe broadcast limits, for eight-byte key hashes and for narrow rows respectively.
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_ROWS = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_if_small(rows: DataFrame, partition_key: Column | str) -> DataFrame:
    """Repartition a small materialized table before costly per-row work. Large ones are unchanged.

    A Parquet row group is read by one task, and a small table may have fewer row groups than cores.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, partition_key)
        if rows.rdd.getNumPartitions() <= cores
        else rows
    )


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is computed once per row.

    With a plain `withColumn`, the optimizer would inline the expression into each filter on it.
    """
    return rows.withColumn(name, explode(array(value)))


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to narrow rows if `count` is within the limit. Otherwise joins shuffle."""
    return broadcast(rows) if count <= MAX_BROADCAST_ROWS else rows


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `rows` to `lookup`, splitting hot keys in `rows` across tasks.

    AQE splits a skewed join only if both sides come directly from a shuffle, which is not the case
    for a lookup that was just grouped by the same keys. Adding the key hash to the join keys
    forces a separate shuffle. Spark still broadcasts a side that it measures to be small.
    The keys must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    hashed_rows, hashed_lookup = (
        side.withColumn("_route", key_hash) for side in (rows, lookup)
    )
    return hashed_rows.join(hashed_lookup, ["_route", *keys], how).drop("_route")


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of hot keys, estimated by sampling, for `salted_join`. Scans the keys once.

    The estimate affects only how a join's work is distributed, never its result.
    """
    sampled = rows.select(xxhash64(*keys).alias("key")).sample(_HOT_SAMPLE, seed=0)
    frequent = (
        sampled.groupBy("key").count().filter(col("count") >= _HOT_ROWS * _HOT_SAMPLE)
    )
    return [row.key for row in frequent.orderBy(desc("count")).take(_MAX_HOT_KEYS)]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: Sequence[int],
    identity: Sequence[str],
) -> DataFrame:
    """Join like `skew_join`, but spread `hot` keys evenly regardless of the session's thresholds.

    Their rows are salted by a hash of `identity`, and their lookup rows are replicated per salt.
    """
    if not hot:
        return skew_join(rows, lookup, keys, how)
    num_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salts_per_key = when(xxhash64(*keys).isin(*hot), num_salts).otherwise(1)
    salted = rows.withColumn("_salt", pmod(F.hash(*identity), salts_per_key))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return skew_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def semi_join(table: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `table` whose key occurs in `lookup`."""
    return skew_join(table, lookup.select(*keys).distinct(), keys, "left_semi")


def prefilter(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large table before joining it to a materialized batch. False positives may remain.

    If the batch's row count is small, its key hashes are broadcast so that the table is scanned
    without a shuffle.
    """
    if batch.count() > MAX_BROADCAST_KEYS:
        return semi_join(table, batch, keys)
    hashes = batch.select(xxhash64(*keys).alias("_hash")).distinct()
    return table.join(broadcast(hashes), xxhash64(*keys) == col("_hash"), "left_semi")


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    selector: Callable[[Column, Column | str], Column],
    order: Column | str,
    extras: Mapping[str, Column],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    aggregates = [aggregate.alias(name) for name, aggregate in extras.items()]
    # This aggregate sorts by its keys, and a leading hash sorts much faster than similar strings.
    groups = rows.groupBy(xxhash64(*keys), *keys)
    selected = groups.agg(selector(values, order).alias("_row"), *aggregates)
    return selected.select(*keys, "_row.*", *extras).select(*rows.columns, *extras)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str, **extras: Column
) -> DataFrame:
    """Return the row with the minimum `order` per key, plus the aggregates in `extras`.

    Partial aggregation runs before the shuffle, so even a hot key shuffles only one row per task.
    """
    return _select_row_per_key(rows, keys, min_by, order, extras)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str, **extras: Column
) -> DataFrame:
    """Return the row with the maximum `order` per key, plus the aggregates in `extras`."""
    return _select_row_per_key(rows, keys, max_by, order, extras)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the first `places` rows per key by `order`, with a 1-based row number in `place`.

    Spark applies the limit within each task before the shuffle, so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= places)
