"""Audit sales against ledger invariants and the publication terms the ledger does not enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    sha2,
    when,
)

from tollbook.functions.dates import utc_month
from tollbook.functions.money import (
    BASIS_POINTS,
    MONEY_TOLERANCE,
    is_mirror_sale,
    to_token_amount,
)
from tollbook.functions.values import is_distinct_from
from tollbook.operators.ordered import values_at_ranks
from tollbook.operators.relational import skew_join, top_n_per_key
from tollbook.operators.sales import (
    ROOT_COLUMNS,
    deduplicate_archived_collects,
    join_archive_with_roots,
    has_valid_position,
    with_archive_names,
)
from tollbook.operators.settings import Settings
from tollbook.schemas import LEDGER_KEY
from tollbook.scratch import materialize
from tollbook.sources.tables import Tables


def audit_sales(ledger: DataFrame) -> DataFrame:
    """Return one row for each data quality check that a sale fails."""
    tolerance = f"{MONEY_TOLERANCE} * abs(amount)"
    violations = {
        "block_is_log_index": "blk_num = log_idx",
        "no_position": "idx IS NULL",
        "no_collector": "collector IS NULL",
        "no_treasury": "pform_addr IS NULL AND plt_amount != 0",
        "no_referrer": "mirr_addr IS NULL AND mirr_amount != 0",
        "negative_author_share": f"origin_amount < -({tolerance})",
        "shares_mismatch": f"abs(plt_amount + mirr_amount + origin_amount - amount) > {tolerance}",
    }
    findings = array(*(when(expr(sql), finding) for finding, sql in violations.items()))
    exploded = ledger.select(
        *LEDGER_KEY, explode(findings).alias("finding"), "currency", "amount"
    )
    return exploded.filter(col("finding").isNotNull())


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ledger's data quality checks on every stored sale."""
    return audit_sales(Tables(spark, data_dir).ledger)


def sample_sales(ledger: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Sample the sales with the lowest key hashes per currency and month, with sampling weights."""
    stratum_keys = ["currency", "month"]
    key_hash = sha2(
        concat_ws(":", *(col(name).cast("string") for name in LEDGER_KEY)), 256
    )
    sales = ledger.withColumns({"month": utc_month(), "ticket": key_hash})
    weight = count("*") / least(count("*"), lit(per_stratum))
    weights = sales.groupBy(*stratum_keys).agg(weight.alias("weight"))
    sample = top_n_per_key(sales, stratum_keys, ["ticket"], per_stratum)
    return sample.join(weights, stratum_keys).select(
        *LEDGER_KEY, *stratum_keys, "amount", "weight"
    )


def ledger_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of sales to verify against the chain."""
    return sample_sales(Tables(spark, data_dir).ledger)


def income_by_rate(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate the platform fees charged and due per rate change and currency."""
    sales = ledger.filter(has_valid_position()).withColumnRenamed(
        "pform_rate", "charged_rate"
    )
    return (
        settings.with_rate(sales)
        .filter(col("pform_rate").isNotNull())
        .groupBy("fee_row_id", "currency", col("pform_rate").alias("rate"))
        .agg(
            count("*").alias("sales"),
            count_if(col("charged_rate") != col("pform_rate")).alias("mispriced"),
            F.sum("amount").alias("gross"),
            F.sum("plt_amount").alias("charged"),
        )
        .withColumn("due", col("gross") * col("rate") / BASIS_POINTS)
    )


def treasury_income_by_rate_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fees charged against fees due for each platform rate period."""
    tables = Tables(spark, data_dir)
    return income_by_rate(tables.ledger, tables.settings("treasury_fees"))


def audit_limits(collects: DataFrame, offers: DataFrame) -> DataFrame:
    """Compare each limited edition's sales with its collect limit and report when it sold out."""
    limit = col("collect_limit")
    sold = col("collects")
    editions = materialize(
        offers.filter(limit.isNotNull()).select(*ROOT_COLUMNS, "collect_limit")
    )
    sales_per_second = materialize(
        join_archive_with_roots(collects, editions, "block_time")
        .groupBy(*ROOT_COLUMNS, col("block_time").alias("value"))
        .count()
    )
    totals = sales_per_second.groupBy(*ROOT_COLUMNS).agg(
        F.sum("count").alias("collects")
    )
    status = (
        when(sold < limit, "open").when(sold == limit, "sold_out").otherwise("oversold")
    )
    return (
        values_at_ranks(
            sales_per_second, editions, ROOT_COLUMNS, {"sold_out_time": limit}
        )
        .join(totals, list(ROOT_COLUMNS), "left")
        .fillna(0, "collects")
        .select(
            col("root_pro_id").alias("profile_id"),
            col("root_pub_id").alias("pub_id"),
            limit,
            sold,
            status.alias("status"),
            greatest(sold - limit, lit(0)).alias("excess"),
            "sold_out_time",
        )
    )


def collect_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check limited editions against their collect limit."""
    tables = Tables(spark, data_dir)
    return audit_limits(tables.collects, tables.offers)


def audit_deadlines(
    collects: DataFrame, offers: DataFrame, settings: Settings
) -> DataFrame:
    """Return archived collects made after their root publication's deadline, with their amounts."""
    late_sales = join_archive_with_roots(collects, offers, "block_time").filter(
        "block_time > deadline"
    )
    findings = settings.with_decimals(late_sales).select(
        "hash",
        "log_idx",
        *ROOT_COLUMNS,
        "deadline",
        (col("block_time") - col("deadline")).alias("seconds_late"),
        "currency",
        to_token_amount(col("raw_amount"), col("decimals")).alias("amount"),
    )
    return with_archive_names(findings)


def collect_deadline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List purchases made after their publication's deadline."""
    tables = Tables(spark, data_dir)
    return audit_deadlines(
        tables.collects, tables.offers, tables.settings("currencies")
    )


def audit_mirrors(collects: DataFrame, publications: DataFrame) -> DataFrame:
    """Return mirror sales not attributable to an earlier mirror of their root, with the reason."""
    join_keys = ("pro_id", "pub_id")
    purchases = deduplicate_archived_collects(
        collects, *join_keys, *ROOT_COLUMNS, "recipient_type", "block_time"
    )
    mirrors = publications.select(
        col("profile_id").alias("pro_id"),
        "pub_id",
        "pub_type",
        "profile_id_pointed",
        "pub_id_pointed",
        col("block_time").alias("mirrored"),
    )
    is_same_root = expr(
        "profile_id_pointed <=> root_pro_id AND pub_id_pointed <=> root_pub_id"
    )
    finding = (
        when(col("mirrored").isNull(), "unknown_mirror")
        .when(is_distinct_from(lower("pub_type"), lit("mirror")), "not_a_mirror")
        .when(~is_same_root, "other_root")
        .when(col("block_time") < col("mirrored"), "before_mirror")
    )
    joined = skew_join(purchases.filter(is_mirror_sale()), mirrors, join_keys, "left")
    findings = joined.select(
        "hash", "log_idx", *join_keys, *ROOT_COLUMNS, finding.alias("finding")
    )
    return with_archive_names(findings.filter(col("finding").isNotNull()))


def mirror_attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the referral fee attribution of each mirror sale."""
    tables = Tables(spark, data_dir)
    return audit_mirrors(tables.collects, tables.publications)
