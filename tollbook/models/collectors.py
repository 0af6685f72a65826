"""Segment buyers and predict churn."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    ln,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tollbook.functions.dates import DAY, to_epoch_seconds, floor_div, utc_day
from tollbook.functions.money import is_mirror_sale
from tollbook.models.logistic import with_probability
from tollbook.operators.sales import with_buyer
from tollbook.scratch import materialize
from tollbook.sources.tables import Tables

CHURN_CUTOFF = date(2023, 9, 1)


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant ones."""
    summaries = [
        struct(avg(feature), stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in features
    ]
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(
            features, df.agg(*summaries).first()
        )
        if has_variance
    ]


def segment_collectors(
    ledger: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's recency, frequency, creator count, mirror share and k-means `segment`."""
    latest_time = lit(ledger.agg(F.max("block_time")).first()[0]).cast("bigint")
    profiles = materialize(
        with_buyer(ledger)
        .groupBy(col("buyer").alias("collector"))
        .agg(
            floor_div(latest_time - F.max("block_time"), DAY).alias("idle_days"),
            count("*").alias("purchases"),
            count_distinct("root_pro_id").alias("creators"),
            (count_if(is_mirror_sale()) / count("*")).alias("mirror_share"),
        )
    )
    features = [
        log1p("idle_days"),
        ln("purchases"),
        ln("creators"),
        col("mirror_share"),
    ]
    scaled_features = _standardize_features(profiles, features)
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def collector_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by purchase behaviour."""
    return segment_collectors(Tables(spark, data_dir).ledger)


def predict_churn(
    ledger: DataFrame, cutoff: date = CHURN_CUTOFF, days: int = 30
) -> DataFrame:
    """Predict the `probability` that each existing buyer buys nothing in the `days` from `cutoff`.

    Training uses a cutoff one period earlier, so all training labels are known by `cutoff`.
    `churned` holds the actual outcome for model evaluation.
    """
    cutoff_time = to_epoch_seconds(cutoff)
    period = days * DAY
    daily_purchases = (
        with_buyer(ledger)
        .groupBy("buyer", utc_day())
        .agg(count("*").alias("sales"), F.max("block_time").alias("time"))
    )
    age = col("cutoff") - col("time")
    is_before_cutoff = age > 0
    histories = materialize(
        daily_purchases.withColumn(
            "cutoff", explode(lit([cutoff_time - period, cutoff_time]))
        )
        .groupBy("buyer", "cutoff")
        .agg(
            F.sum(when(is_before_cutoff, col("sales"))).alias("purchases"),
            floor_div(F.min(when(is_before_cutoff, age)), DAY).alias("idle_days"),
            floor_div(F.max(age), DAY).alias("tenure_days"),
            count_if(is_before_cutoff).alias("active_days"),
            count_if(is_before_cutoff & (age <= period)).alias("recent_days"),
            (count_if(~is_before_cutoff & (age > -period)) == 0).alias("churned"),
        )
        .filter(col("active_days") > 0)
    )
    feature_cols = (
        "purchases",
        "idle_days",
        "tenure_days",
        "active_days",
        "recent_days",
    )
    is_current = col("cutoff") == cutoff_time
    scored = with_probability(
        histories.filter(is_current),
        histories.filter(~is_current),
        [*map(log1p, feature_cols)],
        "churned",
    )
    return scored.select(
        col("buyer").alias("collector"),
        "purchases",
        "idle_days",
        "churned",
        "probability",
    )


def collector_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which buyers will buy nothing in the next 30 days."""
    return predict_churn(Tables(spark, data_dir).ledger)
