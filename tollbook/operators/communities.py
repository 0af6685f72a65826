"""Detect communities in a weighted graph by optimizing modularity.

Implements the Louvain method (Blondel, Guillaume, Lambiotte and Lefebvre, 2008) with synchronous
node moves. Unlike label propagation, it does not let a single hub absorb the whole graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    least,
    max_by,
    struct,
    xxhash64,
)

from tollbook.operators.relational import skew_join
from tollbook.scratch import materialize, materialize_measured

# Smaller modularity gains are treated as floating-point noise.
_MIN_MODULARITY_GAIN = 1e-9


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, total_degree: float, to_larger: bool
) -> DataFrame:
    """Move nodes to the neighbouring community with the highest modularity gain.

    To stop two nodes from swapping communities, a sweep only allows moves to larger communities or
    only to smaller ones.
    """
    volumes = nodes.groupBy("community").agg(F.sum("degree").alias("volume"))
    community_weights = (
        skew_join(
            edges.filter("src != dst"),
            nodes.selectExpr("node AS dst", "community"),
            ["dst"],
        )
        .selectExpr("src AS node", "community", "weight", "degree", "false AS is_home")
        .union(nodes.selectExpr("node", "community", "0D", "degree", "true"))
        .groupBy("node", "degree", "community")
        .agg(F.sum("weight").alias("tie"), F.max("is_home").alias("is_home"))
    )
    gain = (
        col("tie") - expr("degree * (volume - if(is_home, degree, 0))") / total_degree
    )
    # Break ties by hash. By label, all nodes in a chain would move the same way and never merge.
    tie_breaker = xxhash64("community")
    sort_key = struct("volume", tie_breaker, "community")
    best = max_by(sort_key, struct(gain, "is_home", tie_breaker, "community"))
    current = max_by(sort_key, "is_home")
    target = (greatest if to_larger else least)(best, current)
    return (
        skew_join(community_weights, volumes, ["community"])
        .groupBy("node", "degree")
        .agg(target["community"].alias("community"), (target != current).alias("moved"))
    )


def _run_local_moving_pass(
    edges: DataFrame, nodes: DataFrame, total_degree: float
) -> tuple[DataFrame, int]:
    """Run one sweep in each direction and return the updated nodes and the number of moves."""
    num_moves = 0
    for to_larger in (True, False):
        updated_nodes = _move_nodes(edges, nodes, total_degree, to_larger)
        nodes, sweep_moves = materialize_measured(updated_nodes, count_if("moved"))
        num_moves += sweep_moves
    return nodes, num_moves


def _aggregate_community_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sum edge weights between communities. Intra-community edges become self-loops."""
    for endpoint in ("src", "dst"):
        assignments = nodes.select(col("node").alias(endpoint), "community")
        edges = (
            skew_join(edges, assignments, [endpoint])
            .drop(endpoint)
            .withColumnRenamed("community", endpoint)
        )
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def louvain(edges: DataFrame) -> DataFrame:
    """Assign a `community` label to each `node` of the undirected (`src`, `dst`, `weight`) edges.

    Each level treats the previous level's communities as nodes, until modularity stops improving.
    A final refinement pass lets individual nodes leave the community they were merged into.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "double(weight)"
    )
    degrees, total_degree = materialize_measured(
        symmetric_edges.groupBy("src").agg(F.sum("weight").alias("degree")),
        F.sum("degree"),
    )
    assignments = degrees.selectExpr("src AS node", "degree", "src AS community")
    if not total_degree:
        return assignments.drop("degree")
    modularity_term = (
        col("weight")
        / total_degree
        * (expr("double(src = dst)") - col("degree") / total_degree)
    )

    def materialize_with_modularity(
        level_edges: DataFrame, degrees: DataFrame
    ) -> tuple[DataFrame, float]:
        return materialize_measured(
            skew_join(level_edges, degrees, ["src"]), F.sum(modularity_term)
        )

    original_graph, modularity = materialize_with_modularity(symmetric_edges, degrees)
    graph = original_graph
    while True:
        singletons = degrees.selectExpr("src AS node", "degree", "src AS community")
        nodes, num_moves = _run_local_moving_pass(graph, singletons, total_degree)
        if not num_moves:
            break
        prev_modularity, degrees = modularity, nodes.groupBy("community").sum(
            "degree"
        ).toDF("src", "degree")
        graph, modularity = materialize_with_modularity(
            _aggregate_community_edges(graph, nodes), degrees
        )
        if modularity < prev_modularity + _MIN_MODULARITY_GAIN:
            break
        community_mapping = nodes.selectExpr("node AS part", "community")
        assignments = skew_join(
            assignments.withColumnRenamed("community", "part"),
            community_mapping,
            ["part"],
        )
        assignments = assignments.drop("part")
    refined, _ = _run_local_moving_pass(
        original_graph, materialize(assignments), total_degree
    )
    return refined.select("node", "community")
