"""Statements and revenue reports built from the ledger. Amounts are never summed across currencies."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    grouping,
    lag,
    lead,
    least,
    lit,
    lower,
    nullif,
    nvl2,
    percentile_approx,
    sequence,
    sort_array,
    transform,
    try_divide,
    unix_date,
    when,
)

from tollbook.functions.dates import utc_day, utc_month
from tollbook.functions.money import is_mirror_sale, round_to_significant_digits
from tollbook.operators.ordered import (
    percentile_rank,
    quantile_buckets,
    with_running_aggregate,
)
from tollbook.operators.relational import prefilter, skew_join, top_n_per_key
from tollbook.operators.sales import ROOT_COLUMNS, shares
from tollbook.scratch import materialize, materialize_measured, new_scratch_path
from tollbook.sinks.editions import publish
from tollbook.sources.tables import Tables


def write_statements(
    ledger: DataFrame, path: str, months: Sequence[date] = ()
) -> DataFrame:
    """Publish earnings per address, month, role and currency, partitioned by month.

    If `months` is given (as first-of-month dates), recompute and overwrite only those partitions.
    """
    sales = ledger.withColumn("month", utc_month())
    if months:
        sales = sales.filter(col("month").isin(*months))
    statements = (
        shares(sales)
        .groupBy("month", "payee", "role", "currency")
        .agg(
            count("*").alias("shares"),
            F.sum("share").alias("earned"),
            count_distinct(*ROOT_COLUMNS).alias("publications"),
        )
    )
    return publish(statements, path, partition_by="month", only=months)


def payee_statements(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    months: Sequence[date] = (),
) -> DataFrame:
    """Write monthly statements of each address's earnings as author, referrer or platform."""
    ledger = Tables(spark, data_dir).ledger
    return write_statements(
        ledger, output_path or new_scratch_path(spark, "statements"), months
    )


def roll_up_revenue(ledger: DataFrame) -> DataFrame:
    """Roll up sales and revenue splits by currency, month and fee type, labeling each `level`."""
    group_cols = ("currency", "month", "fee_type")
    level = (
        when(grouping("month") == 1, "currency")
        .when(grouping("fee_type") == 1, "month")
        .otherwise("fee_type")
    )
    metrics = {
        "sales": count("*"),
        "mirror_sales": count_if(is_mirror_sale()),
        "collectors": count_distinct("buyer"),
        "gross": F.sum("amount"),
        "platform": F.sum("plt_amount"),
        "referrer": F.sum("mirr_amount"),
        "author": F.sum("origin_amount"),
    }
    return (
        ledger.withColumns({"month": utc_month(), "buyer": lower("collector")})
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("level", *group_cols, *metrics)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and revenue splits by currency, month and fee type, with subtotals."""
    return roll_up_revenue(Tables(spark, data_dir).ledger)


def trailing_revenue(ledger: DataFrame) -> DataFrame:
    """Compute daily sales per creator and currency, with trailing 7-day and 30-day totals."""
    # Each window partition has at most one row per day, regardless of the creator's sales volume.
    daily_window = Window.partitionBy("root_pro_id", "currency").orderBy(
        unix_date("day")
    )
    window_7d = daily_window.rangeBetween(-6, 0)
    window_30d = daily_window.rangeBetween(-29, 0)
    return (
        ledger.groupBy("root_pro_id", "currency", utc_day().alias("day"))
        .agg(count("*").alias("sales"), F.sum("amount").alias("gross"))
        .withColumns(
            {
                "gross_7d": F.sum("gross").over(window_7d),
                "gross_30d": F.sum("gross").over(window_30d),
                "sales_30d": F.sum("sales").over(window_30d),
            }
        )
    )


def creator_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each creator's daily revenue with trailing totals."""
    return trailing_revenue(Tables(spark, data_dir).ledger)


def rank_publications(
    ledger: DataFrame, publications: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top root publications by revenue per month and currency, with content URIs."""
    totals = ledger.groupBy(utc_month().alias("month"), "currency", *ROOT_COLUMNS).agg(
        count("*").alias("sales"),
        count_distinct(lower("collector")).alias("collectors"),
        F.sum("amount").alias("gross"),
    )
    order_by = [round_to_significant_digits(col("gross")).desc(), *ROOT_COLUMNS]
    ranked = materialize(top_n_per_key(totals, ["month", "currency"], order_by, top_n))
    uris = publications.selectExpr(
        "profile_id AS root_pro_id", "pub_id AS root_pub_id", "content_uri"
    )
    return ranked.join(
        prefilter(uris, ranked, ROOT_COLUMNS), list(ROOT_COLUMNS), "left"
    ).select(
        "month",
        "currency",
        "place",
        *ROOT_COLUMNS,
        "sales",
        "collectors",
        "gross",
        "content_uri",
    )


def top_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten publications by revenue for each month and currency."""
    tables = Tables(spark, data_dir)
    return rank_publications(tables.ledger, tables.publications)


def rank_referrers(ledger: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top referrers by mirror earnings per currency, with their share of the total."""
    totals = (
        ledger.filter(is_mirror_sale() & col("mirr_addr").isNotNull())
        .groupBy("currency", lower("mirr_addr").alias("referrer"))
        .agg(
            count("*").alias("sales"),
            count_distinct("root_pro_id").alias("creators"),
            F.sum("amount").alias("referred_gross"),
            F.sum("mirr_amount").alias("earned"),
        )
    )
    order_by = [
        round_to_significant_digits(col("earned")).desc(),
        desc("sales"),
        "referrer",
    ]
    currency_totals = totals.groupBy("currency").agg(F.sum("earned").alias("paid_out"))
    share = try_divide("earned", "paid_out").alias("share")
    ranked = top_n_per_key(totals, ["currency"], order_by, top_n).join(
        currency_totals, "currency"
    )
    return ranked.select(
        "currency",
        "place",
        "referrer",
        "sales",
        "creators",
        "referred_gross",
        "earned",
        share,
    )


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top twenty addresses by mirror sale earnings for each currency."""
    return rank_referrers(Tables(spark, data_dir).ledger)


def daily_balances(ledger: DataFrame) -> DataFrame:
    """Compute daily and cumulative amounts spent and received per wallet and currency."""
    is_buyer = col("role") == "buyer"
    # Each window partition has at most one row per day, regardless of the wallet's entry count.
    cumulative_window = Window.partitionBy("wallet", "currency").orderBy("day")
    return (
        shares(ledger, ("buyer", "collector", "amount"))
        .groupBy(col("payee").alias("wallet"), "currency", utc_day().alias("day"))
        .agg(
            count("*").alias("entries"),
            F.sum(when(is_buyer, col("share")).otherwise(0.0)).alias("spent"),
            F.sum(when(~is_buyer, col("share")).otherwise(0.0)).alias("received"),
        )
        .withColumns(
            {
                "total_spent": F.sum("spent").over(cumulative_window),
                "total_received": F.sum("received").over(cumulative_window),
            }
        )
    )


def wallet_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ledger into a double-entry journal with running totals per wallet."""
    return daily_balances(Tables(spark, data_dir).ledger)


def measure_concentration(ledger: DataFrame) -> DataFrame:
    """Compute the Gini coefficient and top 1% and 10% shares of creator revenue per currency."""
    # Group creators with equal revenue into one tier. `through` is the tier's last rank.
    tiers = materialize(
        ledger.groupBy("currency", "root_pro_id")
        .agg(F.sum("amount").alias("revenue"))
        .filter(col("revenue") > 0)
        .groupBy("currency", "revenue")
        .agg(count("*").alias("tied"))
    )
    revenue, tie_count, max_rank, creators = map(
        col, ("revenue", "tied", "through", "creators")
    )
    ranked = with_running_aggregate(
        tiers,
        "through",
        F.sum,
        tie_count,
        keys=["currency"],
        order=[revenue],
        slices=quantile_buckets(tiers, revenue),
    )
    creator_counts = tiers.groupBy("currency").agg(F.sum(tie_count).alias("creators"))
    gross = F.sum(revenue * tie_count)
    gini = F.sum(revenue * tie_count * (2 * max_rank - tie_count - creators)) / (
        creators * gross
    )

    def top_share(percent: int) -> Column:
        top_count = least(
            tie_count, max_rank - (creators - percentile_rank(creators, percent))
        )
        share = F.sum(revenue * greatest(top_count, lit(0))) / gross
        return share.alias(f"top_{percent}pct_share")

    return (
        skew_join(ranked, creator_counts, ["currency"])
        .groupBy("currency", "creators")
        .agg(
            gross.alias("gross"),
            F.round(gini, 9).alias("gini"),
            top_share(1),
            top_share(10),
        )
    )


def creator_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration across creators for each currency."""
    return measure_concentration(Tables(spark, data_dir).ledger)


def _median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (get(sorted_values, (size - 1) // 2) + get(sorted_values, size // 2)) / 2


def flag_anomalous_days(
    ledger: DataFrame, lookback_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Return days with sales `threshold` or more median absolute deviations from the trailing median."""
    daily_sales = materialize(
        ledger.groupBy("currency", utc_day().alias("day")).agg(
            count("*").alias("sales")
        )
    )
    date_spine = daily_sales.select(sequence(F.min("day"), F.max("day"))).scalar()
    currencies = (
        daily_sales.select("currency").distinct().withColumn("days", date_spine)
    )
    lookback_window = (
        Window.partitionBy("currency").orderBy("day").rowsBetween(-lookback_days, -1)
    )
    abs_deviations = transform("before", lambda sales: F.abs(sales - col("usual")))
    score = (col("sales") - col("usual")) / greatest("spread", lit(1))
    return (
        currencies.select("currency", explode("days").alias("day"))
        .join(daily_sales, ["currency", "day"], "left")
        .fillna(0, "sales")
        .withColumn("before", collect_list("sales").over(lookback_window))
        .filter(F.size("before") == lookback_days)
        .withColumn("usual", _median(col("before"), lookback_days))
        .withColumn("spread", _median(abs_deviations, lookback_days))
        .select("currency", "day", "sales", "usual", "spread", score.alias("score"))
        .filter(F.abs("score") >= threshold)
    )


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a currency's sales spike or drop relative to the previous four weeks."""
    return flag_anomalous_days(Tables(spark, data_dir).ledger)


def estimate_price_quantiles(ledger: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute price min, max and quantiles (rank error <= 1/accuracy) per currency and month."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "amount", [percent / 100 for percent in percents], accuracy
    )
    return ledger.groupBy("currency", utc_month().alias("month")).agg(
        count("*").alias("sales"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
        *(
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ),
    )


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of prices paid."""
    return estimate_price_quantiles(Tables(spark, data_dir).ledger)


def compute_revenue_bridge(ledger: DataFrame) -> DataFrame:
    """Compute current and previous month `gross` per currency, broken down by buyer `movement`.

    A buyer is 'new' in their first month, 'retained' if they also bought in the previous month, and
    'returning' otherwise. They are 'lapsed' in the first month without a purchase. Sales without a
    collector are 'unknown', so `change` summed over all movements equals the currency's net change.
    """
    group_cols = [
        "currency",
        lower("collector").alias("buyer"),
        utc_month().alias("month"),
    ]
    monthly_gross, max_month = materialize_measured(
        ledger.groupBy(*group_cols).agg(F.sum("amount").alias("gross")), F.max("month")
    )
    # A buyer has one row per month, so window partition size is bounded by the number of months.
    window = Window.partitionBy("currency", "buyer").orderBy("month")
    month = col("month")
    prev_active_month = lag(month).over(window)
    next_month = add_months(month, 1)
    is_retained = prev_active_month == add_months(month, -1)
    movement = (
        when(prev_active_month.isNull(), "new")
        .when(is_retained, "retained")
        .otherwise("returning")
    )
    classified = monthly_gross.withColumns(
        {
            "movement": movement,
            "previous_gross": when(is_retained, lag("gross").over(window)).otherwise(
                0.0
            ),
            "lapses": nullif(next_month, lead(month).over(window)),
        }
    )
    movements = classified.selectExpr(
        "currency",
        "buyer",
        "stack(2, month, movement, gross, previous_gross, lapses, 'lapsed', 0D, gross)"
        " AS (month, movement, gross, previous_gross)",
    )
    sums = (F.sum(name).alias(name) for name in ("gross", "previous_gross"))
    return (
        movements.filter(month <= max_month)
        .withColumn("movement", nvl2("buyer", "movement", lit("unknown")))
        .groupBy("currency", "month", "movement")
        .agg(count("buyer").alias("buyers"), *sums)
        .withColumn("change", col("gross") - col("previous_gross"))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each currency's monthly revenue change to buyer acquisition, retention and churn."""
    return compute_revenue_bridge(Tables(spark, data_dir).ledger)
