"""Predict whether a new paid publication will sell."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, coalesce, col, count, lit, log1p

from tollbook.functions.dates import DAY, WEEK, to_epoch_seconds, floor_div
from tollbook.models.logistic import with_probability
from tollbook.operators.relational import skew_join, union_all
from tollbook.operators.sales import ROOT_COLUMNS, deduplicate_archived_collects
from tollbook.operators.settings import Settings
from tollbook.plans.demand import log_price, with_first_week_sales
from tollbook.scratch import materialize
from tollbook.sources.tables import Tables

FIRST_DAY = date(2023, 3, 15)
LAST_DAY = date(2023, 4, 25)
_CREATOR_HISTORY_COLUMNS = ("offers_made", "offers_sold", "collects")


def _aggregate_creator_history(offers: DataFrame, collects: DataFrame) -> DataFrame:
    """Return each creator's cumulative offers, sold offers and collects before each `day`."""
    purchases = deduplicate_archived_collects(collects, *ROOT_COLUMNS, "block_time")
    first_sales = purchases.groupBy(*ROOT_COLUMNS).agg(
        F.min("block_time").alias("block_time")
    )
    event_dfs = (
        offers.withColumnRenamed("published", "block_time"),
        first_sales.join(offers, list(ROOT_COLUMNS)).filter("block_time >= published"),
        purchases,
    )
    day = floor_div(col("block_time"), DAY).alias("day")
    daily_counts = (
        union_all(
            df.select("root_pro_id", day, lit(1).alias(name))
            for name, df in zip(_CREATOR_HISTORY_COLUMNS, event_dfs)
        )
        .groupBy("root_pro_id", "day")
        .agg(*(count(name).alias(name) for name in _CREATOR_HISTORY_COLUMNS))
    )
    creator_window = Window.partitionBy("root_pro_id").orderBy("day")
    return daily_counts.withColumns(
        {
            name: F.sum(name).over(creator_window) - col(name)
            for name in _CREATOR_HISTORY_COLUMNS
        }
    )


def predict_sales(
    offers: DataFrame,
    collects: DataFrame,
    settings: Settings,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Predict the `probability` that each offer published in the date range sells within a week.

    The model is trained on offers whose first week ended before `first_day`. `sold` holds the
    actual outcome for model evaluation.
    """
    start = to_epoch_seconds(first_day)
    end = to_epoch_seconds(last_day)
    published = col("published")
    enriched_offers = materialize(
        settings.with_decimals(offers.filter(published < end + DAY)).withColumns(
            {"log_price": log_price(), "day": floor_div(published, DAY)}
        )
    )
    creator_history = _aggregate_creator_history(enriched_offers, collects)
    examples = materialize(
        skew_join(
            with_first_week_sales(enriched_offers, collects),
            creator_history,
            ["root_pro_id", "day"],
        )
    ).withColumn("sold", col("first_week_sales") > 0)
    features = [
        *map(log1p, _CREATOR_HISTORY_COLUMNS),
        (col("offers_sold") + 1) / (col("offers_made") + 2),
        asinh(coalesce("log_price", lit(0))),
        col("log_price").isNull(),
        log1p("referral_fee"),
        col("pub_type") == "post",
        col("collect_limit").isNotNull(),
        col("deadline").isNotNull(),
    ]
    scored = with_probability(
        examples.filter(published >= start),
        examples.filter(published < start - WEEK),
        features,
        "sold",
    )
    return scored.select(*ROOT_COLUMNS, "sold", "probability").toDF(
        "profile_id", "pub_id", "sold", "probability"
    )


def publication_sale_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a publication sells within a week from its terms and creator history."""
    tables = Tables(spark, data_dir)
    return predict_sales(tables.offers, tables.collects, tables.settings("currencies"))
