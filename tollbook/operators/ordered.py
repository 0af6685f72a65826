"""Running aggregates and exact ranks over groups that are too large for one task.

A plain window sorts each group in a single task. Here the sort range is split into buckets
(`slices`): one window runs within each bucket, and a second window over the bucket totals supplies
the aggregate of all preceding buckets.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    greatest,
    least,
    lit,
    percentile_approx,
    shiftright,
    to_json,
    when,
)

from tollbook.functions.values import bisect
from tollbook.operators.relational import skew_join

_BUCKETS_PER_PARTITION = 4
_MAX_BUCKETS = 8192


def range_buckets(value: Column | str) -> Column:
    """Bucket integers into ranges of 65,536. Intended for rows unique by group and value."""
    return shiftright(value, 16)


def quantile_buckets(rows: DataFrame, value: Column) -> Column:
    """Bucket a numeric column into ranges with roughly equal row counts. Scans `rows` once."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(num_partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
    fractions = expr(
        f"array({', '.join(f'{i / num_buckets}D' for i in range(1, num_buckets))})"
    )
    number = value.cast("double")
    quantiles = percentile_approx(number, fractions, 10 * num_buckets)
    bounds = rows.agg(to_json(quantiles)).first()[0] or "[]"
    return bisect(
        from_json(lit(bounds), "array<double>"),
        num_buckets,
        lambda bound: bound < number,
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


_COMBINERS = {F.sum: _null_safe_add, F.max: greatest, F.min: least}


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    aggregate: Callable[[Column | str], Column],
    value: Column | str,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slices: Column,
    descending: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add the running `F.sum`, `F.max` or `F.min` of `value` within each key.

    `slices` must be non-decreasing in `order`, and neither it nor the keys may be null. If
    `inclusive` is false, the current row is excluded. `rows` is read twice.
    """
    direction = desc if descending else asc
    bucketed = rows.withColumn("_slice", slices)
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = (
        bucketed.groupBy(*keys, "_slice")
        .agg(aggregate(value).alias("_total"))
        .select(
            *keys,
            "_slice",
            aggregate("_total").over(preceding_buckets).alias("_carried"),
        )
    )
    within_bucket = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    running = _COMBINERS[aggregate](
        col("_carried"), aggregate(value).over(within_bucket)
    )
    joined = bucketed.join(prefix_totals, [*keys, "_slice"], "left")
    return joined.withColumn(name, running).drop("_slice", "_carried")


def values_at_ranks(
    histogram: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, Column],
    slices: Column | None = None,
) -> DataFrame:
    """Add to `targets` the exact value at each of the ascending `ranks`, or null if there is none.

    `histogram` has one row per key and `value`, with its `count`. `targets` has one row per key,
    and `ranks` are 1-based expressions over its columns.
    """
    slices = range_buckets("value") if slices is None else slices
    cumulative = with_running_aggregate(
        histogram.select(*keys, "value", "count"),
        "_through",
        F.sum,
        "count",
        keys=keys,
        order=["value"],
        slices=slices,
    )
    min_rank = col("_through") - col("count") + 1
    max_rank = col("_through")
    aggregates = [
        F.min(when(rank.between(min_rank, max_rank), col("value"))).alias(name)
        for name, rank in ranks.items()
    ]
    rank_values = skew_join(cumulative, targets, keys).groupBy(*keys).agg(*aggregates)
    return targets.join(rank_values, list(keys), "left")


def percentile_rank(count: Column, percent: int) -> Column:
    """Compute the rank ceil(count * percent / 100) using exact integer arithmetic."""
    return call_function("div", count * percent + 99, lit(100))
