"""Price archived purchases that predate the ledger, using the snapshot tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from tollbook.functions import bigint
from tollbook.functions.money import is_mirror_sale, wallet
from tollbook.operators.pricing import ledger_rows, price, unpriceable_reason
from tollbook.operators.relational import skew_join
from tollbook.operators.sales import (
    POSITION_COLUMNS,
    REFERRAL_COLUMNS,
    ROOT_COLUMNS,
    deduplicate_archived_collects,
    join_archive_with_roots,
    with_archive_names,
)
from tollbook.operators.settings import Settings
from tollbook.operators.terms import (
    FeeModules,
    is_offer,
    term_columns,
    with_snapshot_words,
)
from tollbook.scratch import new_scratch_path
from tollbook.sinks.editions import publish
from tollbook.sources.tables import Tables


def archive_ledger(
    collects: DataFrame, offers: DataFrame, settings: Settings
) -> DataFrame:
    """Build a ledger row for each archived collect with a chain position, valid root and price."""
    columns = (
        "collector",
        "pro_id",
        "pub_id",
        "block_time",
        *POSITION_COLUMNS,
        *REFERRAL_COLUMNS,
    )
    sales = join_archive_with_roots(collects, offers, *columns).filter(
        col("idx").isNotNull()
    )
    return ledger_rows(price(sales, settings))


def fee_ledger_from_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fee ledger for the archived collects."""
    tables = Tables(spark, data_dir)
    ledger = archive_ledger(tables.collects, tables.offers, tables.settings())
    return publish(ledger, output or new_scratch_path(spark, "archive_ledger"))


def join_root_terms(collects: DataFrame, offers: DataFrame) -> DataFrame:
    """Join archived collects with their valid paid root's terms. Mirror terms are never used."""
    joined = join_archive_with_roots(collects, offers, *REFERRAL_COLUMNS).select(
        "hash",
        "log_idx",
        *ROOT_COLUMNS,
        "pub_type",
        "fee_type",
        "raw_amount",
        "currency",
        "referral_fee",
        col("recipient").alias("origin_addr"),
        "recipient_type",
        "mirr_addr",
    )
    return with_archive_names(joined)


def collects_with_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived purchase with its root publication's price terms."""
    tables = Tables(spark, data_dir)
    return join_root_terms(tables.collects, tables.offers)


def _with_platform_settings(purchases: DataFrame, settings: Settings) -> DataFrame:
    """Add the as-of fee rate and treasury address, dropping purchases with no position or rate."""
    with_position = purchases.filter(col("idx").isNotNull())
    with_fee_rate = settings.with_rate(with_position).filter(
        col("pform_rate").isNotNull()
    )
    return settings.with_treasury(with_fee_rate)


def settings_at_purchase(collects: DataFrame, settings: Settings) -> DataFrame:
    """Return the as-of rate, treasury and source row IDs for archived collects, free or paid."""
    enriched = _with_platform_settings(
        deduplicate_archived_collects(collects, *POSITION_COLUMNS), settings
    )
    return with_archive_names(
        enriched.select(
            "hash",
            "log_idx",
            "pform_rate",
            "fee_row_id",
            "pform_addr",
            "treasury_row_id",
        )
    )


def collect_settings_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the platform address and fee rate as of each purchase's chain position."""
    tables = Tables(spark, data_dir)
    return settings_at_purchase(
        tables.collects, tables.settings("treasuries", "treasury_fees")
    )


def explain_unpriced(
    collects: DataFrame,
    publications: DataFrame,
    fee_modules: FeeModules,
    settings: Settings,
) -> DataFrame:
    """Return the collects excluded by `archive_ledger`, each with its first rejection reason."""
    root_status = (
        when(col("fee_type").isNull(), "free_publication")
        .when(~is_offer(), "invalid_publication")
        .otherwise("offer")
    )
    roots = with_snapshot_words(publications, fee_modules).select(
        col("profile_id").alias("root_pro_id"),
        col("pub_id").alias("root_pub_id"),
        root_status.alias("root_status"),
        *term_columns(),
    )
    roots = roots.withColumn(
        "currency", expr("if(root_status = 'offer', currency, NULL)")
    )
    joined = join_archive_with_roots(collects, roots, *POSITION_COLUMNS, how="left")
    reason = (
        when(col("idx").isNull(), "no_position")
        .when(col("root_status").isNull(), "unknown_publication")
        .when(col("root_status") != "offer", col("root_status"))
        .otherwise(unpriceable_reason())
    )
    classified = settings.with_rate(settings.with_decimals(joined)).select(
        "hash", "log_idx", *ROOT_COLUMNS, reason.alias("reason"), "currency"
    )
    return with_archive_names(classified.filter(col("reason").isNotNull()))


def unpriced_collects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a rejects table of the archived purchases that produce no ledger row."""
    tables = Tables(spark, data_dir)
    settings = tables.settings("currencies", "treasury_fees")
    rejects = explain_unpriced(
        tables.collects, tables.publications, tables.fee_modules, settings
    )
    return publish(rejects, output or new_scratch_path(spark, "unpriced"))


def _payout_struct(role: str, address_col: str) -> Column:
    return struct(
        lit(role).alias("role"),
        wallet(address_col).alias("payee"),
        bigint.multiply_limbs(col(role), col("sales")).alias("limbs"),
    )


def compute_settlement(
    collects: DataFrame, offers: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the amount owed to each payee per currency and role, in exact base units.

    Both fees are truncated per sale and the author gets the remainder, so no base unit is lost.
    Sales with identical splits are pre-aggregated so big-integer arithmetic runs once per group.
    """
    purchases = deduplicate_archived_collects(
        collects, *ROOT_COLUMNS, *POSITION_COLUMNS, *REFERRAL_COLUMNS
    )
    sale_counts = (
        _with_platform_settings(purchases, settings)
        .groupBy(*ROOT_COLUMNS, "pform_rate", "pform_addr", *REFERRAL_COLUMNS)
        .agg(count("*").alias("sales"))
    )
    gross, platform, referrer = map(col, ("gross", "platform", "referrer"))
    referral_fee = when(is_mirror_sale(), col("referral_fee")).otherwise(0)
    fee_splits = (
        skew_join(sale_counts, offers, ROOT_COLUMNS)
        .withColumn("gross", bigint.to_limbs(col("raw_amount")))
        .withColumn("platform", bigint.apply_basis_points(gross, col("pform_rate")))
        .withColumn("referrer", bigint.apply_basis_points(gross, referral_fee))
        .withColumn(
            "author",
            bigint.subtract_limbs(bigint.subtract_limbs(gross, platform), referrer),
        )
    )
    payouts = array(
        _payout_struct("platform", "pform_addr"),
        _payout_struct("author", "recipient"),
        _payout_struct("referrer", "mirr_addr"),
    )
    applicable_payouts = F.slice(payouts, 1, when(is_mirror_sale(), 3).otherwise(2))
    total = bigint.total(col("limbs"))
    return (
        fee_splits.select("currency", "sales", inline(applicable_payouts))
        .groupBy("currency", "role", "payee")
        .agg(
            F.sum("sales").alias("shares"), bigint.to_digits(total).alias("base_units")
        )
    )


def exact_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount owed to each payee for archived sales, without floating-point error."""
    tables = Tables(spark, data_dir)
    return compute_settlement(
        tables.collects, tables.offers, tables.settings("treasuries", "treasury_fees")
    )
