"""Graph propagation algorithms: PageRank and earliest exposure (temporal reachability)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tollbook.operators.forest import find_roots
from tollbook.operators.ordered import range_buckets, with_running_aggregate
from tollbook.operators.relational import skew_join, union_all
from tollbook.scratch import IterationCheckpointer, materialize

_POINTER_JUMP_INTERVAL = 16


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Add the PageRank `score` to each `node`, over (`src`, `dst`, `weight`) edges.

    Dangling nodes distribute their score across all nodes. Each score is represented as a shared
    base plus the contributions from incoming edges, so the loop processes only nodes with incoming
    edges, and only the edges between them.
    """
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transitions = materialize(
        skew_join(edges, out_weights, ["src"]).selectExpr(
            "src", "dst", "weight / outgoing AS share"
        )
    )
    in_weights = materialize(
        transitions.groupBy("dst").agg(F.sum("share").alias("share"))
    )
    inner_edges = materialize(
        skew_join(
            transitions, in_weights.selectExpr("dst AS src"), ["src"], "left_semi"
        )
    )
    base = 1 / node_count
    received = in_weights.selectExpr("dst AS src", "0D AS received")
    checkpointer = IterationCheckpointer()
    for _ in range(iterations):
        propagated = inner_edges.join(received, "src").selectExpr(
            "dst", "share * received AS part"
        )
        contribs = in_weights.select("dst", (col("share") * base).alias("part")).union(
            propagated
        )
        summed = (
            contribs.groupBy("dst").agg(damping * F.sum("part")).toDF("src", "received")
        )
        received, total = checkpointer.store(summed, F.sum("received"))
        base = (1 - (total or 0)) / node_count
    scored = nodes.join(received.withColumnRenamed("src", "node"), "node", "left")
    return scored.withColumn("score", base + coalesce("received", lit(0))).drop(
        "received"
    )


def _build_contact_chains(contacts: DataFrame) -> DataFrame:
    """Link each contact (`node`) to its `parent`, the latest contact into its source as of then."""
    timeline = contacts.selectExpr("struct(time, src, dst) AS node").selectExpr(
        "node", "stack(2, node.dst, false, node.src, true) AS (holder, outgoing)"
    )
    linked = with_running_aggregate(
        timeline,
        "parent",
        F.max,
        when(~col("outgoing"), col("node")),
        keys=["holder"],
        order=["node.time", "outgoing"],
        slices=range_buckets("node.time"),
    )
    return linked.filter("outgoing").selectExpr("holder AS src", "node", "parent")


def _propagate_along_chains(chains: DataFrame, exposed: DataFrame) -> DataFrame:
    """Return the contacts known to transmit exposure, along with all their descendants."""
    nodes = skew_join(
        chains, exposed.selectExpr("node AS src", "since"), ["src"], "left"
    )
    nodes = nodes.withColumn("label", col("node.time") >= col("since"))
    with_roots = find_roots(
        nodes.selectExpr("node", "if(label, NULL, parent) AS parent", "label")
    )
    return with_roots.filter("top").select("node.*")


def earliest_exposure(
    sources: DataFrame, contacts: DataFrame, jump_interval: int = _POINTER_JUMP_INTERVAL
) -> DataFrame:
    """Compute the earliest time, `since`, at which each `node` is exposed.

    `sources` has `node` and `since` columns. A (`src`, `dst`, `time`) contact exposes `dst` if
    `src` is exposed at or before `time`. Each iteration follows the contacts of nodes whose
    exposure time just improved. Every `jump_interval` iterations, pointer jumping propagates
    exposure along entire contact chains to speed up convergence.
    """
    contacts = materialize(
        contacts.select("src", "dst", "time").filter("src != dst").distinct()
    )
    checkpointer = IterationCheckpointer()
    chains = None
    exposed, improved_count = checkpointer.store(
        sources.withColumn("improved", lit(True))
    )
    for iteration in count(1):
        if not improved_count:
            break
        frontier = exposed.filter("improved").selectExpr("node AS src", "since")
        transmissions = [skew_join(contacts, frontier, ["src"]).filter("time >= since")]
        if iteration % jump_interval == 0:
            chains = (
                materialize(_build_contact_chains(contacts))
                if chains is None
                else chains
            )
            transmissions.append(_propagate_along_chains(chains, exposed))
        candidates = [
            df.selectExpr("dst AS node", "time AS since") for df in transmissions
        ]
        earliest = (
            union_all(
                [exposed.selectExpr("node", "since", "since AS known"), *candidates]
            )
            .groupBy("node")
            .agg(F.min("since").alias("since"), F.min("known").alias("known"))
            .selectExpr("node", "since", "since IS DISTINCT FROM known AS improved")
        )
        exposed, improved_count = checkpointer.store(earliest, count_if("improved"))
    return exposed.drop("improved")
