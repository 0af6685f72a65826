"""Join collects with their root publication's terms and split sales into payee shares."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, inline, lit, lower, struct, when

from tollbook.functions.money import DIRECT_SALE, MIRROR_SALE, is_mirror_sale, wallet
from tollbook.operators.relational import find_hot_keys, salted_join

ROOT_COLUMNS = ("root_pro_id", "root_pub_id")
POSITION_COLUMNS = ("blk_num", "idx")
REFERRAL_COLUMNS = ("recipient_type", "mirr_addr")

# Maps archive column names to their ledger equivalents.
_ARCHIVE_TO_LEDGER = {
    "profile_id": "pro_id",
    "root_profile_id": "root_pro_id",
    "transaction_hash": "hash",
    "log_index": "log_idx",
    "block_number": "blk_num",
    "transaction_index": "idx",
}


def classify_recipient(collects: DataFrame) -> DataFrame:
    """Add `recipient_type` and replace `referral` with `mirr_addr` (null for direct sales)."""
    is_direct = (col("pro_id") == col("root_pro_id")) & (
        col("pub_id") == col("root_pub_id")
    )
    return collects.withColumns(
        {
            "recipient_type": when(is_direct, DIRECT_SALE).otherwise(MIRROR_SALE),
            "mirr_addr": when(~is_direct, col("referral")),
        }
    ).drop("referral")


def deduplicate_archived_collects(collects: DataFrame, *columns: str) -> DataFrame:
    """Return the key and `columns` of each distinct archived collect, using ledger column names.

    Duplicates are exact copies, so only the requested columns need to be shuffled.
    """
    purchases = classify_recipient(collects.withColumnsRenamed(_ARCHIVE_TO_LEDGER))
    return purchases.select("hash", "log_idx", *columns).distinct()


def with_archive_names(df: DataFrame) -> DataFrame:
    """Rename ledger columns back to their archive names."""
    return df.withColumnsRenamed({new: old for old, new in _ARCHIVE_TO_LEDGER.items()})


def join_archive_with_roots(
    collects: DataFrame, roots: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Deduplicate archived collects and join them with `roots` on the root publication key."""
    hot_keys = find_hot_keys(collects, ["root_profile_id", "root_pub_id"])
    purchases = deduplicate_archived_collects(collects, *ROOT_COLUMNS, *columns)
    return salted_join(
        purchases, roots, ROOT_COLUMNS, how, hot=hot_keys, identity=["hash", "log_idx"]
    )


def find_hot_root_keys(collects: DataFrame) -> list[int]:
    """Return the hot root keys of routed collects, for salting in `join_terms`."""
    return find_hot_keys(collects, ["root_key"])


def join_terms(
    collects: DataFrame,
    publications: DataFrame,
    hot_keys: Sequence[int] = (),
    how: str = "inner",
) -> DataFrame:
    """Join routed collects with their routed root publication.

    `released_seq` and `released_us` record the later of the two arrivals.
    """
    terms = publications.drop("record_id", "profile_id", "pub_id").withColumnsRenamed(
        {"event_key": "root_key", "seq": "released_seq", "arrived_us": "released_us"}
    )
    sales = salted_join(
        collects, terms, ["root_key"], how, hot=hot_keys, identity=["seq"]
    )
    return sales.withColumns(
        {
            "released_seq": greatest("seq", "released_seq"),
            "released_us": greatest("arrived_us", "released_us"),
        }
    )


def has_terms() -> Column:
    """Check whether a collect matched a root publication in a left `join_terms`."""
    return col("fee_type").isNotNull()


def has_valid_position() -> Column:
    """Check for a valid chain position. Some stored sales have the log index as their block."""
    return col("idx").isNotNull() & (col("blk_num") != col("log_idx"))


def _payee_share(role: str, address_col: str, value_col: str) -> Column:
    return struct(
        lit(role).alias("role"),
        wallet(address_col).alias("payee"),
        col(value_col).alias("share"),
    )


def shares(sales: DataFrame, *extra_roles: tuple[str, str, str]) -> DataFrame:
    """Explode each sale into one row per share, adding `role`, `payee` and the `share` amount.

    Only mirror sales have a referrer share. Each extra role is a tuple of
    (role name, address column, value column).
    """
    share_structs = array(
        _payee_share("platform", "pform_addr", "plt_amount"),
        _payee_share("author", "origin_addr", "origin_amount"),
        _payee_share("referrer", "mirr_addr", "mirr_amount"),
        *(_payee_share(*role) for role in extra_roles),
    )
    return sales.select("*", inline(share_structs)).filter(
        (col("role") != "referrer") | is_mirror_sale()
    )


def with_buyer(ledger: DataFrame) -> DataFrame:
    """Filter to sales with a known collector and add the lowercased address as `buyer`."""
    return ledger.filter(col("collector").isNotNull()).withColumn(
        "buyer", lower("collector")
    )


def payments(ledger: DataFrame) -> DataFrame:
    """Return sales with a known collector as payments from `payer` to `payee`."""
    return with_buyer(ledger).select(
        col("buyer").alias("payer"), lower("origin_addr").alias("payee"), "block_time"
    )
