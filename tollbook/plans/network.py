"""Payment graph analysis. Wallets are nodes, and each sale is a payment from buyer to author."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from tollbook.operators.communities import louvain
from tollbook.operators.components import (
    connected_components,
    strongly_connected_components,
)
from tollbook.operators.flows import pagerank
from tollbook.operators.relational import skew_join
from tollbook.operators.sales import payments
from tollbook.scratch import materialize
from tollbook.sources.tables import Tables


def _build_payment_edges(ledger: DataFrame) -> DataFrame:
    """Build directed edges from `src` to `dst`, with the payment count as `weight`."""
    counts = payments(ledger).groupBy("payer", "payee").count()
    return materialize(counts.toDF("src", "dst", "weight"))


def _build_wallet_nodes(edges: DataFrame) -> DataFrame:
    """Build one `node` per wallet, counting its `purchases` and its `payers` other than itself."""
    endpoints_sql = "stack(2, src, weight, false, dst, 0L, src != dst) AS (node, purchases, is_paid)"
    return (
        edges.selectExpr(endpoints_sql)
        .groupBy("node")
        .agg(F.sum("purchases").alias("purchases"), count_if("is_paid").alias("payers"))
    )


def cluster_wallets(ledger: DataFrame) -> DataFrame:
    """Return each wallet's connected component, labeled by minimum node ID, with size and sale count."""
    edges = _build_payment_edges(ledger)
    members = materialize(
        _build_wallet_nodes(edges)
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster"),
        count("*").alias("cluster_size"),
        F.sum("purchases").alias("cluster_sales"),
    )
    return skew_join(members, clusters, ["component"]).select(
        col("node").alias("wallet"), "cluster", "cluster_size", "cluster_sales"
    )


def wallet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets connected by payments to identify groups isolated from the main market."""
    return cluster_wallets(Tables(spark, data_dir).ledger)


def _with_payment_split(
    members: DataFrame, edges: DataFrame, group_col: str
) -> DataFrame:
    """Add each member's counts of payments to wallets inside and outside its group."""
    for endpoint in ("src", "dst"):
        groups = members.select(
            col("node").alias(endpoint), col(group_col).alias(f"{endpoint}_group")
        )
        edges = skew_join(
            edges, groups, [endpoint], "inner" if endpoint == "src" else "left"
        )
    inside_payments = F.sum(expr("if(src_group = dst_group, weight, 0)"))
    payment_counts = edges.groupBy(col("src").alias("node")).agg(
        inside_payments.alias("inside_payments"),
        (F.sum("weight") - inside_payments).alias("outside_payments"),
    )
    return members.join(payment_counts, "node").withColumnRenamed("node", "wallet")


def _relabel_by_min_node(
    labels: DataFrame, label_col: str, group_col: str
) -> DataFrame:
    """Replace each group's arbitrary label with its minimum node ID, and add the group size."""
    labels = materialize(labels)
    groups = labels.groupBy(label_col).agg(
        F.min("node").alias("least"), count("*").alias(f"{group_col}_size")
    )
    joined = skew_join(labels, groups, [label_col])
    return joined.select("node", col("least").alias(group_col), f"{group_col}_size")


def find_rings(ledger: DataFrame) -> DataFrame:
    """Group wallets into rings, which are strongly connected components of two or more wallets."""
    edges = _build_payment_edges(ledger)
    rings = _relabel_by_min_node(
        strongly_connected_components(edges), "component", "ring"
    )
    return _with_payment_split(
        materialize(rings.filter("ring_size > 1")), edges, "ring"
    )


def payment_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of wallets connected by payment cycles."""
    return find_rings(Tables(spark, data_dir).ledger)


def score_influence(
    ledger: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each wallet's PageRank, excluding self-payments. Scores sum to 1."""
    edges = _build_payment_edges(ledger)
    scored = pagerank(
        materialize(_build_wallet_nodes(edges)),
        edges.filter("src != dst"),
        damping,
        iterations,
    )
    return scored.select(col("node").alias("wallet"), "score", "payers")


def wallet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each wallet's influence from incoming payments, weighting payers by their own score."""
    return score_influence(Tables(spark, data_dir).ledger)


def find_communities(ledger: DataFrame) -> DataFrame:
    """Return each wallet's Louvain community, labeled by minimum node ID, with payment counts.

    The inside and outside counts treat edges as undirected, so a self-payment counts twice.
    """
    edges = _build_payment_edges(ledger)
    members = materialize(
        _relabel_by_min_node(louvain(edges), "community", "community")
    )
    undirected_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    return _with_payment_split(members, undirected_edges, "community")


def wallet_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of wallets that transact mostly among themselves."""
    return find_communities(Tables(spark, data_dir).ledger)
