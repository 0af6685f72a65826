"""Decode price terms from the hex words in a fee module's return data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    expr,
    lit,
    lower,
    regexp_replace,
    right,
    struct,
    substr,
    when,
)

from tollbook.functions.bigint import hex_to_digits
from tollbook.operators.relational import with_column_once

# Maps each fee module's contract address to its fee type.
FeeModules = Mapping[str, int]

# Word order in the return data for each fee type.
LAYOUTS = {
    1: ("amount", "currency", "recipient", "referral_fee", "follower_only"),
    2: ("limit", "amount", "currency", "recipient", "referral_fee", "follower_only"),
    3: ("amount", "currency", "recipient", "referral_fee", "follower_only", "deadline"),
    4: (
        "limit",
        "amount",
        "currency",
        "recipient",
        "referral_fee",
        "follower_only",
        "deadline",
    ),
}
ADDRESS_DIGITS = 40

_DECODED_WORDS = (
    "limit",
    "amount",
    "currency",
    "recipient",
    "referral_fee",
    "deadline",
)
_HEX_BELOW_2_63 = r"\A0*+[0-7]?[0-9a-f]{0,15}\z"
_HEX_BELOW_2_256 = r"\A0*+[0-9a-f]{0,64}\z"


def is_paid(module: Column, fee_modules: FeeModules) -> Column:
    """Check whether a module charges a price. Supports predicate pushdown."""
    return module.isin(list(fee_modules))


def _fee_type(module: Column, fee_modules: FeeModules) -> Column:
    matches = (
        when(module == address, fee_type) for address, fee_type in fee_modules.items()
    )
    return coalesce(*matches, lit(None).cast("int"))


def _case_by_fee_type(values: Mapping[int, int]) -> str:
    branches = " ".join(
        f"WHEN {fee_type} THEN {value}" for fee_type, value in values.items()
    )
    return f"CASE fee_type {branches} END"


def _extract_word(name: str) -> Column:
    offsets = {
        fee_type: words.index(name)
        for fee_type, words in LAYOUTS.items()
        if name in words
    }
    return expr(
        f"substring(_hex, {_case_by_fee_type(offsets)} * _width + 1, _width) AS `{name}`"
    )


def with_words(
    df: DataFrame, module: Column, return_data: Column, fee_modules: FeeModules
) -> DataFrame:
    """Add `fee_type` (null if free), the return data's `words` and a `decodes` validity flag.

    Word width is the data length divided by the word count. Any trailing digits are ignored.
    """
    hex_text = substr(regexp_replace(lower(return_data), r"\s", ""), lit(3))
    word_count = _case_by_fee_type(
        {fee_type: len(words) for fee_type, words in LAYOUTS.items()}
    )
    hex_df = (
        df.withColumn("fee_type", _fee_type(module, fee_modules))
        .withColumn("_hex", when(col("fee_type").isNotNull(), hex_text))
        .withColumn("_width", expr(f"int(length(_hex) div {word_count})"))
    )
    words = when(
        col("_width") >= ADDRESS_DIGITS, struct(*map(_extract_word, _DECODED_WORDS))
    )
    is_decodable = (
        col("words").isNotNull()
        & col("words.amount").rlike(_HEX_BELOW_2_256)
        & col("words.referral_fee").rlike(_HEX_BELOW_2_63)
    )
    words_df = with_column_once(hex_df, "words", words)
    return words_df.withColumn("decodes", is_decodable).drop("_hex", "_width")


def term_columns() -> list[Column]:
    """Return typed term columns for `with_words` output. All are null if decoding fails."""

    def decode_address(word: Column) -> Column:
        return concat(lit("0x"), right(word, lit(ADDRESS_DIGITS)))

    def decode_long(word: Column) -> Column:
        value = conv(right(word, lit(16)), 16, 10).cast("bigint")
        return when(word.rlike(_HEX_BELOW_2_63), value)

    terms = {
        "raw_amount": hex_to_digits(col("words.amount")),
        "currency": decode_address(col("words.currency")),
        "recipient": decode_address(col("words.recipient")),
        "referral_fee": decode_long(col("words.referral_fee")),
        "collect_limit": decode_long(col("words.limit")),
        "deadline": decode_long(col("words.deadline")),
    }
    return [when(col("decodes"), term).alias(name) for name, term in terms.items()]


def with_snapshot_words(publications: DataFrame, fee_modules: FeeModules) -> DataFrame:
    """Apply `with_words` to the publications snapshot."""
    module = col("collect_module")
    return_data = col("collect_module_return_data")
    return with_words(publications, module, return_data, fee_modules)


def decode_paid_terms(publications: DataFrame, fee_modules: FeeModules) -> DataFrame:
    """Decode the terms of paid publications in the snapshot, keeping rows that fail to decode."""
    paid_publications = publications.filter(is_paid(col("collect_module"), fee_modules))
    return with_snapshot_words(paid_publications, fee_modules).select(
        "profile_id",
        "pub_id",
        lower("pub_type").alias("pub_type"),
        col("block_time").alias("published"),
        "fee_type",
        "decodes",
        *term_columns(),
    )


def is_offer() -> Column:
    """Check whether a parsed snapshot row is a valid paid publication."""
    return col("decodes") & col("pub_type").isNotNull()


def extract_valid_offers(publications: DataFrame, fee_modules: FeeModules) -> DataFrame:
    """Return valid paid publications and their terms, keyed by (root_pro_id, root_pub_id)."""
    offers = (
        decode_paid_terms(publications, fee_modules).filter(is_offer()).drop("decodes")
    )
    return offers.withColumnsRenamed(
        {"profile_id": "root_pro_id", "pub_id": "root_pub_id"}
    )
