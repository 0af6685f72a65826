"""Test column expressions against Python's exact arithmetic."""

import random
from datetime import date
from fractions import Fraction

from pyspark.sql.functions import col, lit

from tests.builders import frame
from tollbook.functions import bigint
from tollbook.functions.dates import floor_div, floor_to_multiple, utc_day, utc_month
from tollbook.functions.money import (
    compute_fee_split,
    round_to_significant_digits,
    to_token_amount,
)
from tollbook.functions.values import bisect, parse_integer

_random = random.Random(5)
AMOUNTS = [0, 1, 9_999, 10**18 - 1, 10**18, 2**63, 2**64 - 1, 2**64, 10**54, 2**256 - 1]
AMOUNTS += [_random.getrandbits(bits) for bits in range(1, 257)]


def evaluate(spark, rows, schema, *columns):
    results = frame(spark, rows, schema).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in results]


def test_hex_to_decimal_is_exact_for_any_word_width(spark):
    cases = [(amount, width) for amount in AMOUNTS for width in (40, 64, 90)]
    hex_words = [(f"{amount:0{width}x}",) for amount, width in cases]
    digits = evaluate(
        spark, hex_words, "word string", bigint.hex_to_digits(col("word"))
    )
    assert digits == [str(amount) for amount, _ in cases]


def test_basis_points_truncate_toward_zero_and_net_amounts_can_be_negative(spark):
    cases = [
        (amount, rate)
        for amount in AMOUNTS
        for rate in (0, 333, -75, 2**63 - 1, -(2**63))
    ]
    gross = bigint.to_limbs(col("amount"))
    fee = bigint.apply_basis_points(gross, col("rate"))
    results = evaluate(
        spark,
        [(str(amount), rate) for amount, rate in cases],
        "amount string, rate bigint",
        bigint.to_digits(fee),
        bigint.to_digits(
            bigint.multiply_limbs(bigint.subtract_limbs(gross, fee), lit(10**12))
        ),
    )
    expected_fees = [int(Fraction(amount * rate, 10_000)) for amount, rate in cases]
    assert results == [
        (str(fee), str((amount - fee) * 10**12))
        for fee, (amount, _) in zip(expected_fees, cases)
    ]


def test_token_amounts_are_rounded_once(spark):
    cases = [
        (str(amount), decimals) for amount in AMOUNTS for decimals in (0, 6, 18, 100)
    ]
    amount = to_token_amount(col("raw"), col("decimals"))
    amounts = evaluate(
        spark, [*cases, ("5", -1), ("5", None)], "raw string, decimals int", amount
    )
    assert amounts == [int(raw) / 10**decimals for raw, decimals in cases] + [
        None,
        None,
    ]


def test_fees_are_deducted_from_gross_and_author_receives_remainder(spark):
    splits = {
        (0.0001, 0, 200, 0): (0.0, 0.0, 0.0001),
        (0.0001, 500, 200, 1): (5e-06, 2e-06, 9.300000000000001e-05),
        (20.0, 250, 1000, 1): (0.5, 2.0, 17.5),
        (1.5, 100, 0, 0): (0.015, 0.0, 1.485),
        (7.0, 5000, 7500, 1): (3.5, 5.25, -1.75),
    }
    schema = "amount double, pform_rate bigint, referral_fee bigint, recipient_type int"
    assert evaluate(spark, splits, schema, *compute_fee_split().values()) == list(
        splits.values()
    )


def test_parse_integer_accepts_only_sign_and_ascii_digits_within_bit_width(spark):
    valid_cases = {"7": 7, "07": 7, "+7": 7, "0" * 30 + "7": 7, "-2147483648": -(2**31)}
    invalid_inputs = [
        "2147483648",
        "",
        "+",
        " 7",
        "7\n",
        "7.0",
        "1e3",
        "0x7",
        "٧",
        None,
    ]
    rows = [(text,) for text in [*valid_cases, *invalid_inputs]]
    parsed = evaluate(spark, rows, "text string", parse_integer(col("text"), 32))
    assert parsed == [*valid_cases.values()] + [None] * len(invalid_inputs)


def test_time_buckets_use_utc_and_round_down(spark):
    block_time = col("block_time")
    columns = (
        utc_day(),
        utc_month(),
        floor_div(block_time, 3600),
        floor_to_multiple(block_time, 3600),
    )
    assert evaluate(
        spark, [(-1,), (1_696_118_399,)], "block_time bigint", *columns
    ) == [
        (date(1969, 12, 31), date(1969, 12, 1), -1, -3600),
        (date(2023, 9, 30), date(2023, 9, 1), 471_143, 1_696_114_800),
    ]


def test_rounding_to_significant_digits_removes_floating_point_noise(spark):
    sums = [(0.1 + 0.2,), (0.3,), (0.300000001,)]
    assert evaluate(
        spark, sums, "sum double", round_to_significant_digits(col("sum"))
    ) == [0.3, 0.3, 0.300000001]


def test_binary_search_counts_leading_matches(spark):
    sizes = range(1, 10)
    search_exprs = [
        bisect(lit([*range(n)]), n, lambda item: item < col("x")) for n in sizes
    ]
    counts = evaluate(spark, [(x,) for x in range(11)], "x int", *search_exprs)
    assert counts == [tuple(min(x, size) for size in sizes) for x in range(11)]
