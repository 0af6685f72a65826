"""Connected and strongly connected components of a graph of (`src`, `dst`) edges.

Both algorithms iteratively contract nodes in a changing random order, so the graph shrinks and a
long chain does not need one iteration per edge. Both return `node` and a `component` label for the
nodes that may share a component; any omitted node is a singleton component.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from tollbook.operators.relational import semi_join, skew_join, union_all
from tollbook.scratch import IterationCheckpointer, materialize

# Propagate labels for up to this many iterations before contracting with the partial result.
_MAX_PROPAGATION_ITERATIONS = 16
# Keep trimming dead ends while each iteration retains at most this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.85


def _random_priority(node_col: str, draw: int) -> Column:
    """Return a node's pseudorandom sort key, seeded by `draw`."""
    return struct(
        xxhash64(lit(draw), node_col).alias("lot"), col(node_col).alias("node")
    )


def _join_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge endpoint with a struct of its matching row in `nodes`."""
    for endpoint in ("src", "dst"):
        node_attrs = nodes.select(
            col("node").alias(endpoint), struct("*").alias("_end")
        )
        edges = (
            skew_join(edges, node_attrs, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("_end", endpoint)
        )
    return edges


def _contract_edges(edges: DataFrame) -> DataFrame:
    contracted = edges.selectExpr("src.leader AS src", "dst.leader AS dst")
    return contracted.filter("src != dst").distinct()


def _resolve_component_labels(
    mappings: Sequence[DataFrame], edges: DataFrame
) -> DataFrame:
    """Compose successive (node, leader) mappings into one label per node of the first mapping."""
    labels = edges.selectExpr("src AS node", "src AS component").limit(0)
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def connected_components(
    edges: DataFrame,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    finalize_threshold: int = 0,
) -> DataFrame:
    """Label nodes by connected component, ignoring edge direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    lowest-keyed of itself and its neighbours, removing a constant fraction of nodes per iteration.
    Once at most `finalize_threshold` edges remain, `finalize` returns their (node, leader) mapping
    in a single step.
    """
    checkpointer = IterationCheckpointer()
    edges, num_edges = checkpointer.store(
        edges.select("src", "dst").filter("src != dst")
    )
    mappings: list[DataFrame] = []
    while num_edges > finalize_threshold:
        # Use each seed twice: a hub first acquires a low sort key, then absorbs its neighbours.
        min_key = least(
            *(
                _random_priority(endpoint, draw=len(mappings) // 2)
                for endpoint in ("src", "dst")
            )
        )
        endpoints = edges.select(
            explode(array("src", "dst")).alias("node"), min_key.alias("first")
        )
        leaders = materialize(
            endpoints.groupBy("node").agg(F.min("first")["node"].alias("leader"))
        )
        mappings.append(leaders)
        edges, num_edges = checkpointer.store(
            _contract_edges(_join_endpoints(edges, leaders))
        )
    if num_edges:
        mappings.append(materialize(finalize(edges)))
    return _resolve_component_labels(mappings, edges)


def _drop_dead_end_edges(edges: DataFrame) -> DataFrame:
    """Drop edges that leave a source node or enter a sink node, as they cannot be in a cycle."""
    with_predecessor = semi_join(edges, edges.selectExpr("dst AS src"), ["src"])
    return semi_join(with_predecessor, edges.selectExpr("src AS dst"), ["dst"])


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Trim most dead ends and return the remaining edges and their count."""
    checkpointer = IterationCheckpointer()
    prev_num_edges = math.inf
    while True:
        edges, num_edges = checkpointer.store(_drop_dead_end_edges(edges))
        if not 0 < num_edges <= prev_num_edges * _TRIM_RATIO_THRESHOLD:
            return edges, num_edges
        prev_num_edges = num_edges


def _init_labels(edges: DataFrame, draw: int) -> DataFrame:
    """Label each node with itself, once for forward (`down`) and once for backward propagation.

    High-degree nodes sort first because they are likely to be in a large component. `far` is one
    neighbour to receive labels from, and `sole` is true if there is no other.
    """
    adjacency = edges.selectExpr(
        "stack(2, dst, src, NULL, src, NULL, dst) AS (node, before, after)"
    )
    degree_rank = -floor(log2(count("before") * count("after") + 1))
    label = struct(
        degree_rank.alias("quietness"),
        _random_priority("node", draw)["lot"].alias("lot"),
        "node",
    )
    directions = (
        expr(
            f"struct({is_forward} AS down, min({side}) AS far, count({side}) < 2 AS sole)"
        )
        for is_forward, side in (("true", "before"), ("false", "after"))
    )
    nodes = adjacency.groupBy("node").agg(
        label.alias("mark"), array(*directions).alias("directions")
    )
    return nodes.select("node", "mark", inline("directions"))


def _propagate_labels_once(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Update each node's label (`mark`) to the minimum seen, keeping the previous one as `old`.

    Labels come from its neighbours, from the node in its current label, and from `far`, whose
    distance then doubles (pointer jumping).
    """
    neighbours = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (down, giver, node)",
        "false AS is_far",
    )
    shortcuts = labels.selectExpr(
        "down", "node", "stack(2, mark.node, false, far, true) AS (giver, is_far)"
    )
    senders = labels.withColumnRenamed("node", "giver")
    messages = skew_join(
        neighbours.unionByName(shortcuts), senders, ["down", "giver"]
    ).selectExpr(
        "down",
        "node",
        "mark",
        "if(is_far, far, NULL) AS far",
        "sole OR NOT is_far AS sole",
    )
    current_labels = labels.selectExpr("down", "node", "mark", "sole", "mark AS old")
    min_exprs = (F.min(name).alias(name) for name in ("mark", "far", "sole", "old"))
    return union_all([messages, current_labels]).groupBy("node", "down").agg(*min_exprs)


def _propagate_labels(
    edges: DataFrame, draw: int, max_iterations: int
) -> tuple[DataFrame, bool]:
    """Return each node's lowest-keyed known ancestor (`above`) and descendant (`below`).

    Nodes whose only path leads to a dead end are excluded. Also returns whether the labels
    converged within `max_iterations`.
    """
    checkpointer = IterationCheckpointer()
    labels = _init_labels(edges, draw)
    changed = True
    for _ in range(max_iterations):
        labels, changed = checkpointer.store(
            _propagate_labels_once(labels, edges), expr("count_if(mark != old)")
        )
        if not changed:
            break
    node_labels = labels.groupBy("node").agg(
        max_by("mark.node", "down").alias("above"),
        min_by("mark.node", "down").alias("below"),
        bool_or(col("sole") & col("far").isNull()).alias("dead_end"),
    )
    return node_labels.filter(~col("dead_end")).drop("dead_end"), not changed


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes by strongly connected component.

    A node whose forward and backward labels match is contracted into that label's node. After
    convergence, all nodes in a component share both labels, so edges between nodes with different
    labels are also dropped.
    """
    edges = edges.select("src", "dst").filter("src != dst")
    mappings: list[DataFrame] = []
    max_iterations = _MAX_PROPAGATION_ITERATIONS
    while True:
        edges, num_edges = _trim_edges(edges)
        if not num_edges:
            return _resolve_component_labels(mappings, edges)
        labels, converged = _propagate_labels(edges, len(mappings), max_iterations)
        labels = materialize(
            labels.withColumn("leader", expr("if(above = below, above, node)"))
        )
        mappings.append(labels)
        labelled_edges = _join_endpoints(edges, labels)
        if converged:
            labelled_edges = labelled_edges.filter(
                "src.above = dst.above AND src.below = dst.below"
            )
        else:
            max_iterations += _MAX_PROPAGATION_ITERATIONS // 2
        edges = materialize(_contract_edges(labelled_edges))
