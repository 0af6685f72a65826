"""Exact arithmetic on integers that are too wide for Spark's 38-digit decimals.

Values are stored as decimal strings and converted to arrays of *limbs* for arithmetic: base-10^18
digits, least significant first. Limbs are added, subtracted and scaled element-wise, so a regular
aggregation can sum them. Carry propagation is deferred until `to_digits`.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    conv,
    expr,
    get,
    length,
    lit,
    lpad,
    ltrim,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    signum,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tollbook.functions.values import evaluate_once

LIMB_DIGITS = 18
LIMB_BASE = 10**LIMB_DIGITS
# Enough for a 256-bit amount multiplied by a 64-bit rate.
_MAX_LIMBS = 6
LIMB_TYPE = "decimal(38,0)"

# Five chunks of 15 hex digits cover 256 bits, and a chunk times a limb fits in a decimal.
_CHUNKS, _CHUNK_DIGITS = 5, 15


def to_limbs(digits: Column) -> Column:
    """Convert an unsigned decimal string to a variable-length limb array. An empty string is 0."""

    def split_into_limbs(padded: Column) -> Column:
        positions = sequence(lit(1), (length(padded) / LIMB_DIGITS).cast("int"))
        return transform(
            positions,
            lambda pos: substring(padded, -pos * LIMB_DIGITS, LIMB_DIGITS).cast(
                LIMB_TYPE
            ),
        )

    return evaluate_once(concat(lit("0" * LIMB_DIGITS), digits), split_into_limbs)


def _coalesce_zero(limb: Column) -> Column:
    return coalesce(limb, lit(0))


def multiply_limbs(limbs: Column, factor: Column) -> Column:
    """Multiply each limb by a 64-bit factor."""
    return transform(limbs, lambda limb: limb * factor)


def subtract_limbs(limbs: Column, other: Column) -> Column:
    """Subtract `other` from `limbs` element-wise."""
    return zip_with(
        limbs, other, lambda left, right: _coalesce_zero(left) - _coalesce_zero(right)
    )


def total(limbs: Column) -> Column:
    """Return an aggregate expression that sums a group's limb arrays element-wise."""
    return array(*(F.sum(get(limbs, i)) for i in range(_MAX_LIMBS)))


def _to_unsigned_digits(limbs: Column) -> Column:
    """Convert limbs to a decimal string, or null if the value is negative."""

    def propagate_carry(acc: Column, limb: Column) -> Column:
        value = _coalesce_zero(limb) + acc["carry"]
        digit = pmod(value, lit(LIMB_BASE))
        return struct(
            call_function("div", value - digit, lit(LIMB_BASE)).alias("carry"),
            concat(lpad(digit.cast("string"), LIMB_DIGITS, "0"), acc["text"]).alias(
                "text"
            ),
        )

    def finish(acc: Column) -> Column:
        text = concat(acc["carry"].cast("string"), acc["text"])
        return when(acc["carry"] >= 0, regexp_replace(text, "^0+(?=.)", ""))

    return aggregate(
        limbs, expr("struct(0L AS carry, '' AS text)"), propagate_carry, finish
    )


def to_digits(limbs: Column) -> Column:
    """Convert limbs to a decimal string without leading zeros, prefixed with '-' if negative."""
    negated = _to_unsigned_digits(multiply_limbs(limbs, lit(-1)))
    return coalesce(_to_unsigned_digits(limbs), concat(lit("-"), negated))


def apply_basis_points(limbs: Column, rate: Column) -> Column:
    """Return the limbs of an unsigned number times `rate` / 10,000, truncated toward zero."""
    product = _to_unsigned_digits(
        multiply_limbs(limbs, F.abs(rate.cast("decimal(19,0)")))
    )
    quotient = to_limbs(regexp_replace(product, ".{1,4}$", ""))
    return multiply_limbs(quotient, signum(rate).cast("int"))


def hex_to_digits(word: Column) -> Column:
    """Convert a word of at least 30 hex digits, with a value below 2^256, to a decimal string.

    Nearly all prices fit in 120 bits and take a fast path that uses plain decimals, not limbs.
    """

    def convert_with_limbs(chunks: Column) -> Column:
        weights = [16 ** (_CHUNK_DIGITS * i) for i in reversed(range(_CHUNKS))]
        limbs = [
            sum(
                chunks[i] * (weight // LIMB_BASE**limb_index % LIMB_BASE)
                for i, weight in enumerate(weights)
                if weight >= LIMB_BASE**limb_index
            ).cast(LIMB_TYPE)
            for limb_index in range(_CHUNKS)
        ]
        return _to_unsigned_digits(array(*limbs))

    padded = lpad(F.right(word, lit(64)), _CHUNKS * _CHUNK_DIGITS, "0")
    chunks = transform(
        regexp_extract_all(padded, lit(f"(.{{{_CHUNK_DIGITS}}})")),
        lambda chunk: conv(chunk, 16, 10).cast("decimal(19,0)"),
    )
    low = conv(F.right(word, lit(16)), 16, 10)
    high = conv(substring(word, -30, 14), 16, 10).cast("decimal(17,0)")
    combined = high * lit(Decimal(2**64)) + low.cast("decimal(20,0)")
    num_digits = length(ltrim(word, lit("0")))
    return (
        when(num_digits <= 16, low)
        .when(num_digits <= 30, combined.cast("string"))
        .otherwise(evaluate_once(chunks, convert_with_limbs))
    )
