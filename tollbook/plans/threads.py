"""Trace replies, mirrors and referrals back to their roots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, lower, struct, when

from tollbook.functions.money import is_mirror_sale
from tollbook.operators.forest import find_roots, sum_subtrees
from tollbook.operators.relational import first_per_key, skew_join
from tollbook.operators.sales import ROOT_COLUMNS, with_buyer
from tollbook.scratch import materialize
from tollbook.sources.tables import Tables


def _publication_key(profile_id_col: str, pub_id_col: str) -> Column:
    return struct(
        col(profile_id_col).alias("profile_id"), col(pub_id_col).alias("pub_id")
    )


def _thread_nodes(publications: DataFrame) -> DataFrame:
    """Return one `node` per publication, with `parent` set if its target exists in the table."""
    has_target = (
        col("profile_id_pointed").isNotNull() & col("pub_id_pointed").isNotNull()
    )
    node = _publication_key("profile_id", "pub_id")
    target = _publication_key("profile_id_pointed", "pub_id_pointed")
    replies = skew_join(
        publications.filter(has_target).select(
            node.alias("node"), target.alias("target")
        ),
        publications.select(node.alias("target"), node.alias("parent")),
        ["target"],
        "left",
    )
    top_level_posts = publications.filter(~has_target).select(node.alias("node"))
    return replies.unionByName(top_level_posts, allowMissingColumns=True)


def resolve_threads(publications: DataFrame) -> DataFrame:
    """Return each publication's thread root and traversal status: complete, broken or cycle."""
    status = when(col("target").isNull(), "complete").otherwise("broken")
    label = struct("node.*", status.alias("status"))
    return find_roots(
        _thread_nodes(publications).select("node", "parent", label.alias("label"))
    ).select(
        "node.*",
        col("top.profile_id").alias("top_profile_id"),
        col("top.pub_id").alias("top_pub_id"),
        col("depth").cast("int"),
        coalesce("top.status", lit("cycle")).alias("status"),
    )


def thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every comment and mirror to the root publication of its thread."""
    return resolve_threads(Tables(spark, data_dir).publications)


def roll_up_threads(publications: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count each publication's descendants, own sales and subtree sales (including its own)."""
    sales = ledger.groupBy(*ROOT_COLUMNS).count()
    sales = sales.select(
        _publication_key(*ROOT_COLUMNS).alias("node"), col("count").alias("sales")
    )
    nodes = materialize(
        _thread_nodes(publications)
        .join(sales, "node", "left")
        .selectExpr("node", "parent", "1L AS members", "coalesce(sales, 0) AS sales")
    )
    return (
        sum_subtrees(nodes, ["members", "sales"])
        .join(nodes.selectExpr("node", "sales AS own_sales"), "node")
        .selectExpr(
            "node.*", "members - 1 AS descendants", "own_sales", "sales AS thread_sales"
        )
    )


def thread_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales to each publication from all of its descendants in the thread."""
    tables = Tables(spark, data_dir)
    return roll_up_threads(tables.publications, tables.ledger)


def trace_referral_cascades(ledger: DataFrame) -> DataFrame:
    """Link each buyer of a root publication to their referring earlier buyer and the seed buyer."""
    order_by = ("block_time", "hash", "log_idx", "pro_id")
    referrer = when(is_mirror_sale(), lower("mirr_addr"))
    purchases = with_buyer(ledger).select(
        *ROOT_COLUMNS, "buyer", referrer.alias("referrer"), *order_by
    )
    first_purchases = first_per_key(
        purchases, [*ROOT_COLUMNS, "buyer"], struct(*order_by)
    )
    first_purchases = materialize(
        first_purchases.select(*ROOT_COLUMNS, "buyer", "referrer", "block_time")
    )
    referrers = first_purchases.selectExpr(
        *ROOT_COLUMNS, "buyer AS referrer", "block_time AS referrer_time"
    )
    parent = struct(*ROOT_COLUMNS, col("referrer").alias("buyer"))
    nodes = skew_join(
        first_purchases, referrers, [*ROOT_COLUMNS, "referrer"], "left"
    ).select(
        struct(*ROOT_COLUMNS, "buyer").alias("node"),
        when(col("referrer_time") < col("block_time"), parent).alias("parent"),
        col("buyer").alias("label"),
    )
    resolved = find_roots(nodes).selectExpr(
        "node.*",
        "parent.buyer AS parent",
        "top AS seed_buyer",
        "int(depth) AS generation",
    )
    cascade_keys = [*ROOT_COLUMNS, "seed_buyer"]
    cascade_sizes = resolved.groupBy(*cascade_keys).agg(
        count("*").alias("cascade_size")
    )
    return skew_join(resolved, cascade_sizes, cascade_keys).select(
        *resolved.columns, "cascade_size"
    )


def referral_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace how a publication spreads from buyer to buyer through referrals."""
    return trace_referral_cascades(Tables(spark, data_dir).ledger)
