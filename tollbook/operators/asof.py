"""As-of lookups: find the latest change at or before a position, among those visible to a row.

A *change* is a struct whose leading fields define its sort order:

- `position`: a struct whose first field is numeric
- `precedence`: tie-breaker for changes at the same position; the highest wins
- `seq`: the sequence number at which it became visible; null if always visible

Both lookups add the matching change as a struct column, or null if there is no match. If
`known_before` is given, only changes with a lower `seq` are visible to a row.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    sort_array,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tollbook.functions.values import bisect, evaluate_once
from tollbook.operators.ordered import quantile_buckets, with_running_aggregate
from tollbook.operators.relational import skew_join, union_all, with_column_once
from tollbook.schemas import SEQ_TYPE
from tollbook.scratch import materialize

_SEQ_BITS = 126


def _is_late_arrival(change: Column, known_before: Column) -> Column:
    return coalesce(change["seq"] >= known_before, lit(False))


def search_history(
    df: DataFrame,
    output_col: str,
    changes: Sequence[str],
    change_type: StructType,
    position: Column,
    known_before: Column | None = None,
) -> DataFrame:
    """Look up changes in a short history of JSON strings by binary search, without a shuffle."""
    history = sort_array(
        from_json(lit(f"[{','.join(changes)}]"), ArrayType(change_type))
    )

    def find_upper_bound(target: Column) -> Column:
        return bisect(
            history, len(changes), lambda change: change["position"] <= target
        )

    def get_latest_visible(upper_bound: Column) -> Column:
        nearest = get(history, upper_bound - 1)
        if known_before is None:
            return nearest
        preceding = F.slice(history, 1, upper_bound)
        visible = F.filter(
            preceding, lambda change: ~_is_late_arrival(change, known_before)
        )
        fallback = try_element_at(visible, lit(-1))
        return when(_is_late_arrival(nearest, known_before), fallback).otherwise(
            nearest
        )

    return with_column_once(
        df,
        output_col,
        evaluate_once(evaluate_once(position, find_upper_bound), get_latest_visible),
    )


def _forward_fill(probes: DataFrame, changes: DataFrame) -> DataFrame:
    """Fill each probe with the latest `change` in its `group` at or before its `position`."""
    merged = materialize(
        union_all(
            [probes, changes.select("group", "change.position", "change")]
        ).withColumn("is_probe", col("change").isNull())
    )
    leading_field = col("position")[merged.schema["position"].dataType.names[0]]
    filled = with_running_aggregate(
        merged,
        "found",
        F.max,
        "change",
        keys=["group"],
        order=["position", "is_probe"],
        slices=quantile_buckets(merged, leading_field),
    )
    return filled.filter("is_probe").select(*probes.columns, "found")


def _seq_ranges(seq: Column, above: bool) -> Column:
    """Return group keys that match a change to exactly the probes with a greater `seq`.

    Keys are midpoints of dyadic ranges. The greater of two numbers is in the upper half of the
    smallest such range containing both, so probes use the ranges where they fall in the upper half,
    and changes those where they fall in the lower half.
    """
    unsigned = seq.cast(SEQ_TYPE) + lit(Decimal(2**63))
    half_widths = expr(f"array({', '.join(f'{2**bit}BD' for bit in range(_SEQ_BITS))})")
    matching_half_widths = F.filter(
        half_widths, lambda half: (unsigned % (2 * half) >= half) == above
    )
    return transform(
        matching_half_widths, lambda half: unsigned - unsigned % (2 * half) + half
    )


def join_history(
    df: DataFrame,
    output_col: str,
    changes: DataFrame,
    position: Column,
    known_before: Column | None = None,
) -> DataFrame:
    """As-of join a history of any size, given as a `change` column, by sort and forward fill."""
    global_group = lit(0).cast("bigint")
    positioned = materialize(df.withColumn("position", position))
    probes = positioned.select("position").distinct().withColumn("group", global_group)
    latest = _forward_fill(probes, changes.withColumn("group", global_group))
    joined = skew_join(
        positioned, latest.select("position", "found"), ["position"], "left"
    )
    if known_before is not None:
        joined = materialize(joined.withColumn("known_before", known_before))
        is_late = _is_late_arrival(col("found"), col("known_before"))
        corrected = _resolve_from_earlier_changes(
            joined.filter(is_late).drop("found"), changes
        )
        joined = joined.filter(~is_late).unionByName(corrected).drop("known_before")
    return joined.withColumnRenamed("found", output_col).drop("position")


def _resolve_from_earlier_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the latest visible change as `found` to rows whose nearest change arrived late."""
    probe_keys = ["position", "known_before"]
    # No range has midpoint 0, so that group is reserved for changes that are always visible.
    always_visible = array(lit(0).cast("bigint"))
    seq = col("change.seq")
    probe_groups = concat(always_visible, _seq_ranges(col("known_before"), above=True))
    change_groups = when(seq.isNull(), always_visible).otherwise(
        _seq_ranges(seq, above=False)
    )
    candidates = _forward_fill(
        df.select(*probe_keys).distinct().withColumn("group", explode(probe_groups)),
        changes.withColumn("group", explode(change_groups)),
    )
    latest = candidates.groupBy(*probe_keys).agg(F.max("found").alias("found"))
    return skew_join(df, latest, probe_keys, "left")
