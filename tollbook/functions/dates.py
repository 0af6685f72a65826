"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    try_subtract,
)

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000


def to_epoch_seconds(day: date) -> int:
    """Return midnight UTC on `day` as epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def floor_div(value: Column, divisor: int) -> Column:
    """Divide `value` by `divisor`, rounding toward negative infinity."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round `value` down to a multiple of `step`, returning null on 64-bit overflow."""
    return try_subtract(value, pmod(value, lit(step)))


def utc_day(seconds: Column | str = "block_time") -> Column:
    """Convert epoch seconds to a UTC date."""
    seconds = col(seconds) if isinstance(seconds, str) else seconds
    return date_from_unix_date(floor_div(seconds, DAY).try_cast("int"))


def utc_month(seconds: Column | str = "block_time") -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return trunc(utc_day(seconds), "month")
