"""Forecast daily sales per currency."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    date_add,
    date_diff,
    exp,
    explode,
    expr,
    lit,
    log1p,
    percentile,
    pmod,
    sequence,
    to_date,
    try_divide,
)

from tollbook.functions.dates import utc_day
from tollbook.scratch import materialize, materialize_measured
from tollbook.sources.tables import Tables

FORECAST_START = date(2023, 9, 3)
# Extrapolate the trend at this fraction of the fitted rate, since growth seldom lasts.
_TREND_DAMPING = 0.5
# L2 penalty on weekday effects and the four-week trend, equivalent to this many recent days of data.
_RIDGE = 1.0


def _compute_seasonal_trend_factor(history: DataFrame) -> Column:
    """Return the weekday and trend multiplier for day `offset`, fitted across all currencies."""
    levels = history.groupBy("currency").agg(
        avg("sales").alias("weight"), avg(log1p("sales")).alias("level")
    )
    residual = try_divide(
        F.sum(expr("weight * (log1p(sales) - level)")), F.sum("weight")
    )
    daily_residuals = (
        history.join(levels, "currency")
        .groupBy("offset", "recency")
        .agg(residual)
        .dropna()
    )
    offsets, recency, residuals = (
        np.array(sorted(daily_residuals.collect())).reshape(-1, 3).T
    )
    design_matrix = np.column_stack(
        [np.ones(len(offsets)), np.eye(7)[offsets.astype(int) % 7], offsets]
    )
    penalty = _RIDGE * np.diag([1e-6, *[1] * 7, 28**2])
    weighted = design_matrix.T * recency
    _, *weekday_effects, trend = np.linalg.solve(
        weighted @ design_matrix + penalty, weighted @ residuals
    ).tolist()
    offset = col("offset")
    return exp(
        lit(weekday_effects)[pmod(offset, lit(7))] + _TREND_DAMPING * trend * offset
    )


def forecast_sales(
    ledger: DataFrame,
    start: date = FORECAST_START,
    days: int = 28,
    half_life: float = 42,
) -> DataFrame:
    """Return `forecast` and `actual` daily sales counts per currency for the `days` from `start`.

    Uses the full history, with weights that halve every `half_life` days. A currency's level is the
    weighted median of its sales adjusted for seasonality and trend, so it is robust to spikes.
    """
    offset = col("offset")
    first_day = to_date(lit(start.isoformat()))
    daily_sales, min_offset = materialize_measured(
        ledger.groupBy("currency", date_diff(utc_day(), first_day).alias("offset")).agg(
            count("*").alias("sales")
        ),
        F.min("offset"),
    )
    offsets = sequence(lit(min_offset or 0), lit(days - 1))
    calendar = materialize(
        daily_sales.filter(offset < 0)
        .select("currency")
        .distinct()
        .withColumn("offset", explode(offsets))
        .join(daily_sales, ["currency", "offset"], "left")
        .fillna(0, "sales")
    )
    history = calendar.filter(offset < 0).withColumn(
        "recency", F.pow(2, offset / half_life)
    )
    seasonal_trend = _compute_seasonal_trend_factor(history)
    level = percentile(col("sales") / seasonal_trend, 0.5, ceil(1e6 * col("recency")))
    levels = history.groupBy("currency").agg(level.alias("level"))
    return (
        calendar.filter(offset >= 0)
        .join(levels, "currency")
        .select(
            "currency",
            date_add(first_day, offset).alias("day"),
            col("sales").alias("actual"),
            (col("level") * seasonal_trend).alias("forecast"),
        )
    )


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each currency's daily number of sales for the next four weeks."""
    return forecast_sales(Tables(spark, data_dir).ledger)
