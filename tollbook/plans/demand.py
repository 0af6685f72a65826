"""Analyze how prices, referral fees and fee types affect demand."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    ln,
    log1p,
    lower,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from tollbook.functions.dates import DAY, WEEK, utc_month
from tollbook.functions.money import is_mirror_sale
from tollbook.operators.ordered import percentile_rank, values_at_ranks
from tollbook.operators.sales import (
    ROOT_COLUMNS,
    deduplicate_archived_collects,
    join_archive_with_roots,
)
from tollbook.operators.settings import Settings
from tollbook.scratch import materialize
from tollbook.sources.tables import Tables


def _archive_end_time(collects: DataFrame) -> Column:
    """Return the latest archived collect time. Later publications have no observable sales."""
    return lit(collects.agg(F.max("block_time")).first()[0]).cast("bigint")


def mirror_conversion(
    collects: DataFrame, publications: DataFrame, offers: DataFrame
) -> DataFrame:
    """Compute offer, mirror and collect counts and the mirror conversion rate per referral fee."""
    cutoff = _archive_end_time(collects)
    join_keys = ["pro_id", "pub_id", *ROOT_COLUMNS]
    mirrors = publications.filter(
        (lower("pub_type") == "mirror") & (col("block_time") <= cutoff)
    )
    mirrors = mirrors.dropna(
        subset=["profile_id_pointed", "pub_id_pointed"]
    ).selectExpr(
        "profile_id AS pro_id",
        "pub_id",
        "profile_id_pointed AS root_pro_id",
        "pub_id_pointed AS root_pub_id",
        "true AS is_mirror",
    )
    collect_counts = (
        deduplicate_archived_collects(collects, *join_keys, "recipient_type")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("collects"),
            count_if(is_mirror_sale()).alias("mirror_collects"),
        )
    )
    aggregations = {
        "mirrors": count("is_mirror"),
        "selling_mirrors": count_if(col("is_mirror") & (col("collects") > 0)),
        "collects": F.sum("collects"),
        "mirror_collects": F.sum("mirror_collects"),
    }
    root_stats = (
        mirrors.join(collect_counts, join_keys, "full")
        .groupBy(*ROOT_COLUMNS)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in aggregations)
    return (
        offers.filter(col("published") <= cutoff)
        .join(root_stats, list(ROOT_COLUMNS), "left")
        .groupBy("referral_fee")
        .agg(count("*").alias("offers"), *totals)
        .withColumn("conversion", try_divide("selling_mirrors", "mirrors"))
    )


def mirror_conversion_by_referral_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how mirror counts and mirror sales vary with the referral fee."""
    tables = Tables(spark, data_dir)
    return mirror_conversion(tables.collects, tables.publications, tables.offers)


def compute_time_to_first_sale(collects: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute offers sold and exact percentiles of seconds to first sale per month and fee type."""
    group_keys = ["month", "fee_type"]
    eligible_offers = offers.filter(col("published") <= _archive_end_time(collects))
    roots = materialize(eligible_offers.select(*ROOT_COLUMNS, "published", "fee_type"))
    roots = roots.withColumn("month", utc_month("published"))
    wait_histogram = materialize(
        join_archive_with_roots(collects, roots, "block_time")
        .filter(col("block_time") >= col("published"))
        .groupBy(*ROOT_COLUMNS, *group_keys)
        .agg(F.min(col("block_time") - col("published")).alias("value"))
        .groupBy(*group_keys, "value")
        .count()
    )
    sold_counts = wait_histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("sold"),
        F.sum(when(col("value") <= DAY, col("count"))).alias("sold_in_a_day"),
    )
    totals = (
        roots.groupBy(*group_keys)
        .agg(count("*").alias("publications"))
        .join(sold_counts, group_keys, "left")
        .fillna(0, ["sold", "sold_in_a_day"])
    )
    ranks = {
        f"wait_p{percent}": percentile_rank(col("sold"), percent)
        for percent in (50, 90)
    }
    return values_at_ranks(wait_histogram, totals, group_keys, ranks)


def time_to_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many paid publications sell and their time to first sale."""
    tables = Tables(spark, data_dir)
    return compute_time_to_first_sale(tables.collects, tables.offers)


def with_first_week_sales(offers: DataFrame, collects: DataFrame) -> DataFrame:
    """Add `first_week_sales`, the number of distinct collects within seven days of publication."""
    first_week_counts = (
        join_archive_with_roots(
            collects, offers.select(*ROOT_COLUMNS, "published"), "block_time"
        )
        .filter((col("block_time") - col("published")).between(0, WEEK - 1))
        .groupBy(*ROOT_COLUMNS)
        .agg(count("*").alias("first_week_sales"))
    )
    return offers.join(first_week_counts, list(ROOT_COLUMNS), "left").fillna(
        0, "first_week_sales"
    )


def log_price() -> Column:
    """Return the natural log of an offer's price, or null if the price is zero or unknown."""
    log_base_units = ln(col("raw_amount").cast("double"))
    return when(col("decimals") >= 0, log_base_units - col("decimals") * math.log(10))


def fit_elasticity(
    collects: DataFrame, offers: DataFrame, settings: Settings
) -> DataFrame:
    """Fit a least-squares regression of ln(1 + first-week sales) on ln(price) per currency."""
    has_full_week = col("published") <= _archive_end_time(collects) - WEEK
    priced_offers = settings.with_decimals(offers.filter(has_full_week))
    priced_offers = materialize(
        priced_offers.select(
            *ROOT_COLUMNS, "published", "currency", log_price().alias("x")
        )
    )
    demand_varies = F.min("y") < F.max("y")
    return (
        with_first_week_sales(priced_offers.filter(col("x").isNotNull()), collects)
        .withColumn("y", log1p("first_week_sales"))
        .groupBy("currency")
        .agg(
            count("*").alias("offers"),
            when(demand_varies, regr_slope("y", "x")).otherwise(0.0).alias("slope"),
            regr_intercept("y", "x").alias("intercept"),
            when(demand_varies, regr_r2("y", "x")).alias("r_squared"),
            (F.min("x") < F.max("x")).alias("price_varies"),
        )
        .filter("offers >= 5 AND price_varies")
        .drop("price_varies")
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of first-week demand."""
    tables = Tables(spark, data_dir)
    return fit_elasticity(tables.collects, tables.offers, tables.settings("currencies"))
