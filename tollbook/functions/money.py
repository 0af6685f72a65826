"""Column expressions for token amounts and fee splits."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, format_string, lit, lower, when

BASIS_POINTS = 10_000
DIRECT_SALE, MIRROR_SALE = 0, 1
UNKNOWN_WALLET = "unknown"
# Differences below this fraction of the sale price are treated as rounding error.
MONEY_TOLERANCE = 1e-9


def to_token_amount(raw_amount: Column, decimals: Column) -> Column:
    """Convert base units to tokens, returning null if `decimals` is null or negative.

    Parsing scientific notation rounds once. Dividing by a power of ten rounds up to three times.
    """
    scientific = concat(raw_amount, lit("E-"), decimals.cast("string"))
    return when(decimals >= 0, scientific.cast("double"))


def is_mirror_sale() -> Column:
    """Return whether a sale was made through a mirror and therefore earns a referral fee."""
    return col("recipient_type") == MIRROR_SALE


def compute_fee_split() -> dict[str, Column]:
    """Split `amount` into platform, referrer and author shares.

    Both fees are calculated on the gross amount, and the author receives the remainder.
    """
    amount = col("amount")
    platform_amount = amount * col("pform_rate") / BASIS_POINTS
    referral_fee = amount * col("referral_fee") / BASIS_POINTS
    referrer_amount = when(is_mirror_sale(), referral_fee).otherwise(0.0)
    return {
        "plt_amount": platform_amount,
        "mirr_amount": referrer_amount,
        "origin_amount": amount - platform_amount - referrer_amount,
    }


def wallet(address: Column | str) -> Column:
    """Normalize an address to a lowercase account key, mapping null to `UNKNOWN_WALLET`."""
    return coalesce(lower(address), lit(UNKNOWN_WALLET))


def round_to_significant_digits(total: Column, digits: int = 9) -> Column:
    """Round a sum to `digits` significant digits so summation order does not affect rankings."""
    return format_string(f"%.{digits - 1}e", total).cast("double")
