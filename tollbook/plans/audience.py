"""Creator audience analytics: buyer counts, retention and audience overlap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    xxhash64,
    year,
)

from tollbook.functions.dates import utc_day, utc_month
from tollbook.operators.overlap import SetOverlaps
from tollbook.operators.relational import skew_join
from tollbook.operators.sales import with_buyer
from tollbook.operators.terms import FeeModules, is_paid
from tollbook.scratch import materialize
from tollbook.sources.tables import Tables

# 2^13 registers give a standard error of 1.2%. Sketches of small groups stay exact and compact.
_HLL_LG_CONFIG_K = 13


def summarize_creators(
    ledger: DataFrame, publications: DataFrame, fee_modules: FeeModules
) -> DataFrame:
    """Return one summary row per creator. Repeat buyers purchased on at least two distinct days."""
    publication_stats = publications.groupBy("profile_id").agg(
        count("*").alias("publications"),
        count_if(is_paid(col("collect_module"), fee_modules)).alias(
            "paid_publications"
        ),
    )
    sales = ledger.withColumnRenamed("root_pro_id", "profile_id")
    sales_stats = sales.groupBy("profile_id").agg(
        count("*").alias("sales"),
        count_distinct("currency").alias("currencies"),
        F.min("block_time").alias("first_sale"),
        F.max("block_time").alias("last_sale"),
    )
    buyer_stats = (
        with_buyer(sales)
        .groupBy("profile_id", "buyer")
        .agg((F.min(utc_day()) < F.max(utc_day())).alias("came_back"))
        .groupBy("profile_id")
        .agg(count("*").alias("buyers"), count_if("came_back").alias("repeat_buyers"))
    )
    count_cols = [
        "publications",
        "paid_publications",
        "sales",
        "currencies",
        "buyers",
        "repeat_buyers",
    ]
    return (
        publication_stats.join(
            sales_stats.join(buyer_stats, "profile_id", "left"), "profile_id", "full"
        )
        .fillna(0, count_cols)
        .select("profile_id", *count_cols, "first_sale", "last_sale")
    )


def creator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize publications, sales, buyers and repeat buyers for each creator."""
    tables = Tables(spark, data_dir)
    return summarize_creators(tables.ledger, tables.publications, tables.fee_modules)


def _months_from_cohort(month: Column | str) -> Column:
    return (year(month) - year("cohort")) * 12 + F.month(month) - F.month("cohort")


def compute_cohort_retention(ledger: DataFrame) -> DataFrame:
    """Compute monthly retention by first-purchase cohort, including months with no activity."""
    activity = materialize(
        with_buyer(ledger)
        .groupBy("buyer", utc_month().alias("month"))
        .count()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("buyer")))
        .groupBy("cohort", _months_from_cohort("month").alias("months_since"))
        .agg(count("*").alias("active"), F.sum("count").alias("sales"))
    )
    last_month = utc_month(
        lit(ledger.agg(F.max("block_time")).first()[0]).cast("bigint")
    )
    month_offsets = explode(sequence(lit(0), _months_from_cohort(last_month)))
    month_spine = activity.filter(col("months_since") == 0).select(
        "cohort",
        month_offsets.alias("months_since"),
        col("active").alias("cohort_size"),
    )
    return (
        month_spine.join(activity, ["cohort", "months_since"], "left")
        .fillna(0, ["active", "sales"])
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def collector_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyer retention by monthly cohort."""
    return compute_cohort_retention(Tables(spark, data_dir).ledger)


def estimate_distinct_buyers(ledger: DataFrame) -> DataFrame:
    """Estimate distinct buyers per creator and month, merging the HLL sketches to get totals."""
    levels = lit(["creator_month", "creator", "month", "all"])
    sketch = hll_sketch_agg(xxhash64("buyer"), _HLL_LG_CONFIG_K)
    return (
        with_buyer(ledger)
        .groupBy("root_pro_id", utc_month().alias("month"))
        .agg(count("*").alias("sales"), sketch.alias("sketch"))
        .cube("root_pro_id", "month")
        .agg(
            levels[grouping_id().cast("int")].alias("level"),
            F.sum("sales").alias("sales"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .select("level", "root_pro_id", "month", "sales", "buyers")
    )


def distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per creator and month, cheaply enough for dashboards."""
    return estimate_distinct_buyers(Tables(spark, data_dir).ledger)


def _build_audience_sets(ledger: DataFrame) -> DataFrame:
    """Return distinct (creator, buyer) pairs as `set` and `member` columns."""
    return materialize(
        with_buyer(ledger)
        .selectExpr("root_pro_id AS set", "buyer AS member")
        .distinct()
    )


def compute_audience_overlap(ledger: DataFrame, min_shared: int = 3) -> DataFrame:
    """Compute Jaccard similarity for creator pairs with at least `min_shared` buyers in common."""
    audiences = _build_audience_sets(ledger)
    sizes = audiences.groupBy("set").count()
    pairs = SetOverlaps(audiences, min_shared).pairs()
    for side in "ab":
        pairs = skew_join(
            pairs, sizes.toDF(f"set_{side}", f"audience_{side}"), [f"set_{side}"]
        )
    return pairs.selectExpr(
        "set_a AS creator_a",
        "set_b AS creator_b",
        "shared",
        "audience_a",
        "audience_b",
        "shared / (audience_a + audience_b - shared) AS similarity",
    )


def creator_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of creators who share paying buyers."""
    return compute_audience_overlap(Tables(spark, data_dir).ledger)


def _find_frequent_itemsets(audiences: DataFrame, min_support: int) -> DataFrame:
    """Find pairs and triples of `creators` with `support` (shared buyers) >= `min_support`.

    A triple is the overlap of two pairs with the same first creator, so `SetOverlaps` finds both.
    """
    overlaps = SetOverlaps(audiences, min_support)
    pairs = materialize(overlaps.pairs())
    pair_audiences = overlaps.shared_members(pairs).selectExpr(
        "struct(set_a AS first, set_b AS second) AS set",
        "struct(set_a AS first, member AS buyer) AS member",
    )
    triples = SetOverlaps(materialize(pair_audiences), min_support).pairs()
    return pairs.selectExpr(
        "array(set_a, set_b) AS creators", "shared AS support"
    ).union(
        triples.selectExpr("array(set_a.first, set_a.second, set_b.second)", "shared")
    )


def mine_association_rules(
    ledger: DataFrame, min_support: int = 10, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules with one or two creators as antecedent, using one basket per buyer."""
    audiences = _build_audience_sets(ledger)
    basket_count = audiences.select("member").distinct().count()
    item_counts = audiences.groupBy("set").count()
    itemsets = materialize(_find_frequent_itemsets(audiences, min_support))
    antecedents = itemsets.union(item_counts.select(array("set"), "count")).toDF(
        "given", "holders"
    )
    rules = itemsets.withColumn("consequent", explode("creators")).withColumn(
        "given", array_remove("creators", col("consequent"))
    )
    strong_rules = (
        skew_join(rules, antecedents, ["given"])
        .withColumn("confidence", col("support") / col("holders"))
        .filter(col("confidence") >= min_confidence)
    )
    return skew_join(
        strong_rules, item_counts.toDF("consequent", "buyers"), ["consequent"]
    ).select(
        array_join(col("given").cast("array<string>"), ",").alias("antecedent"),
        "consequent",
        "support",
        "confidence",
        (col("confidence") * basket_count / col("buyers")).alias("lift"),
    )


def co_purchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine co-purchase rules of the form "buyers of creators X also buy from creator Y"."""
    return mine_association_rules(Tables(spark, data_dir).ledger)
