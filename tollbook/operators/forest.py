"""Traverse hierarchies of any depth in which each `node` has at most one `parent`.

A parent is null or references another row's node. Pointer jumping doubles the distance covered in
each iteration, so a depth of a million takes twenty iterations. Finished rows are not rewritten.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from tollbook.operators.components import connected_components
from tollbook.operators.relational import skew_join, union_all
from tollbook.scratch import materialize, materialize_measured


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each node with its root's `label` as `top`, and its `depth`.

    Both are null for a node whose ancestor chain enters a cycle. Other columns are preserved.
    """
    passthrough_columns = [name for name in nodes.columns if name != "label"]
    count_unresolved = count("above")
    paths, unresolved_count = materialize_measured(
        nodes.selectExpr(
            *passthrough_columns,
            "parent AS above",
            "if(parent IS NULL, label, NULL) AS top",
            "if(parent IS NULL, 0L, 1L) AS depth",
        ),
        count_unresolved,
    )
    finished, previous_count = [], None
    # If an iteration resolves no paths, all remaining paths lead into cycles.
    while unresolved_count and unresolved_count != previous_count:
        ancestors = union_all([*finished, paths]).selectExpr(
            "node AS above", "struct(above, top, depth) AS onward"
        )
        finished.append(paths.filter("above IS NULL"))
        extended = skew_join(
            paths.filter("above IS NOT NULL"), ancestors, ["above"]
        ).selectExpr(
            *passthrough_columns,
            "onward.above AS above",
            "onward.top AS top",
            "depth + onward.depth AS depth",
        )
        previous_count = unresolved_count
        paths, unresolved_count = materialize_measured(extended, count_unresolved)
    return union_all([*finished, paths]).selectExpr(
        *passthrough_columns, "top", "if(above IS NULL, depth, NULL) AS depth"
    )


def sum_subtrees(nodes: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum the `weights` columns over each node and all its descendants.

    In iteration k, each node sends its partial sums to its ancestor 2^k levels up.
    """
    sums = [F.sum(name).alias(name) for name in weights]
    active = nodes.select("node", col("parent").alias("above"), *weights)
    finished, previous_count = [], None
    while True:
        senders = active.filter("above IS NOT NULL")
        ancestors = active.selectExpr("node AS above", "above AS onward")
        parts = [
            active.select("node", *weights),
            senders.selectExpr("above AS node", *weights, "true AS received"),
            skew_join(senders, ancestors, ["above"]).selectExpr(
                "node", "onward AS above"
            ),
        ]
        aggregated, receiver_count = materialize_measured(
            union_all(parts)
            .groupBy("node")
            .agg(
                F.max("above").alias("above"),
                (count("received") > 0).alias("received"),
                *sums,
            ),
            count_if("received"),
        )
        # The receiver count decreases in each iteration until only nodes on cycles remain.
        if receiver_count in (0, previous_count):
            break
        previous_count = receiver_count
        finished.append(aggregated.filter("above IS NULL AND NOT received"))
        active = aggregated.filter("above IS NOT NULL OR received")
    totals = union_all([*finished, aggregated.filter("NOT received")]).select(
        "node", *weights
    )
    if not receiver_count:
        return totals
    cycle_nodes = materialize(
        nodes.join(aggregated.filter("received"), "node", "left_semi")
    )
    subtrees = totals.join(nodes.select("node", "parent"), "node")
    return totals.unionByName(_sum_cycle_components(cycle_nodes, subtrees, weights))


def _sum_cycle_components(
    cycle_nodes: DataFrame, subtrees: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """For each cycle node, sum `weights` over its entire cycle and all attached subtrees."""
    labels = connected_components(
        cycle_nodes.selectExpr("node AS src", "parent AS dst")
    )
    members = cycle_nodes.join(labels, "node", "left").select(
        "node", coalesce("component", "node").alias("cycle")
    )
    children = union_all(
        df.select("parent", *weights) for df in (cycle_nodes, subtrees)
    )
    cycle_totals = (
        skew_join(children, members.withColumnRenamed("node", "parent"), ["parent"])
        .groupBy("cycle")
        .agg(*(F.sum(name).alias(name) for name in weights))
    )
    return skew_join(members, cycle_totals, ["cycle"]).drop("cycle")
