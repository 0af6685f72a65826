"""Validate envelopes, and route the valid ones to typed collects, publications and settings."""

import operator
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, lower, split, substring, when

from tollbook import wire
from tollbook.functions.values import parse_integer
from tollbook.operators.envelopes import identity_key, parse_messages
from tollbook.operators.relational import with_column_once
from tollbook.operators.sales import classify_recipient
from tollbook.operators.terms import FeeModules, term_columns, with_words
from tollbook.schemas import ARRIVAL_COLUMNS, REJECTS

VALID, FREE = "valid", "free"


def _has_required_fields(*event_types: str) -> Column:
    """Check that an event is of a given type and has its required fields, with valid integers.

    Field checks are shared across types to keep the generated code small enough to JIT-compile.
    """
    types_by_field = defaultdict(list)
    for event_type in event_types:
        fields = wire.EVENT_FIELDS[event_type]
        for name in (*fields.texts, *fields.numbers):
            types_by_field[name, fields.numbers.get(name)].append(event_type)

    def is_valid_field(name: str, bits: int | None) -> Column:
        value = col(f"data.{name}")
        return (parse_integer(value, bits) if bits else value).isNotNull()

    type_col = col("event_type")
    checks = (
        ~type_col.isin(types) | is_valid_field(*field)
        for field, types in types_by_field.items()
    )
    return reduce(operator.and_, checks, type_col.isin(*event_types))


def is_valid_log_event(*event_types: str) -> Column:
    """Check whether an envelope is a valid collect or setting event of the given types."""
    return _has_required_fields(*event_types) & col("event_key").isNotNull()


def validate_events(envelopes: DataFrame, fee_modules: FeeModules) -> DataFrame:
    """Add a `status` to each envelope: 'valid', 'free', or the first matching rejection reason."""
    event_type = col("event_type")
    is_publication = event_type == wire.PUBLICATION
    module = when(is_publication, col("data.collectModule"))
    with_terms = with_words(
        envelopes, module, col("data.collectModuleReturnData"), fee_modules
    )
    status = (
        when(event_type.isNull(), "bad_envelope")
        .when(~event_type.isin(*wire.EVENT_FIELDS), "unknown_type")
        .when(is_publication & col("fee_type").isNull(), FREE)
        .when(col("event_key").isNull(), "missing_key")
        .when(~_has_required_fields(*wire.EVENT_FIELDS), "bad_field")
        .when(is_publication & ~col("decodes"), "bad_terms")
        .otherwise(VALID)
    )
    return with_column_once(with_terms, "status", status)


def _is_rejected() -> Column:
    return ~col("status").isin(VALID, FREE)


def drop_raw_columns(events: DataFrame) -> DataFrame:
    """Drop raw fields before storing validated events. Only rejects keep the payload, for replay.

    The return data is still available in `words`, and the transaction hash in `event_key`.
    """
    return events.drop("envelope_time").withColumns(
        {
            "payload": when(_is_rejected(), col("payload")),
            "data": col("data").dropFields(
                "collectModuleReturnData", "transactionHash"
            ),
        }
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events that passed validation."""
    return events.filter(col("status") == VALID)


def filter_rejected_events(events: DataFrame) -> DataFrame:
    """Return the events that failed validation, in the rejects table schema."""
    return (
        events.filter(_is_rejected())
        .withColumnRenamed("status", "reason")
        .select(*REJECTS.names)
    )


def root_key() -> Column:
    """Build the event key of a collect's root publication. IDs match as strings, so "07" != "7"."""
    data = col("data")
    return identity_key(lit(wire.PUBLICATION), data["rootProfileId"], data["rootPubId"])


def _transaction_hash() -> Column:
    """Extract the transaction hash from a collect's key, between the type and the log index."""
    prefix_len = len(wire.COLLECT) + 1
    suffix_len = length("data.logIndex") + 1
    return substring(
        "event_key", prefix_len + 1, length("event_key") - prefix_len - suffix_len
    )


def route_collects(valid_events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select collects from valid events, adding `root_key` and using the ledger's column names."""
    collects = valid_events.filter(col("event_type") == wire.COLLECT)
    typed = collects.withColumns(
        {"root_key": root_key(), "hash": _transaction_hash()}
    ).selectExpr(
        *ARRIVAL_COLUMNS,
        "root_key",
        "data.collector AS collector",
        "try_cast(data.profileId AS bigint) AS pro_id",
        "try_cast(data.pubId AS bigint) AS pub_id",
        "try_cast(data.rootProfileId AS bigint) AS root_pro_id",
        "try_cast(data.rootPubId AS bigint) AS root_pub_id",
        "try_cast(data.blockNumber AS bigint) AS blk_num",
        "hash",
        "try_cast(data.logIndex AS bigint) AS log_idx",
        "try_cast(data.transactionIndex AS int) AS idx",
        "data.referral AS referral",
        "try_cast(data.timestamp AS bigint) AS block_time",
        *extra_columns,
    )
    return classify_recipient(typed)


def publication_columns() -> list[Column | str]:
    """Return the columns of a valid publication, with decoded terms instead of raw return data."""
    return [
        *ARRIVAL_COLUMNS,
        col("data.profileId").alias("profile_id"),
        col("data.pubId").alias("pub_id"),
        lower("data.type").alias("pub_type"),
        "fee_type",
        *term_columns(),
    ]


def route_publications(valid_events: DataFrame) -> DataFrame:
    """Select publications from valid events, projected to `publication_columns`."""
    return valid_events.filter(col("event_type") == wire.PUBLICATION).select(
        *publication_columns()
    )


def route_settings(valid_events: DataFrame) -> DataFrame:
    """Select changes to all three settings from valid events, with the type in `setting`."""
    return valid_events.filter(col("event_type").isin(*wire.SETTING_TYPES)).selectExpr(
        *ARRIVAL_COLUMNS,
        "event_type AS setting",
        "try_cast(data.timestamp AS bigint) AS block_time",
        "try_cast(data.blockNumber AS bigint) AS blk_num",
        "try_cast(data.transactionIndex AS int) AS idx",
        f"if(event_type = '{wire.CURRENCY}', lower(data.currency), NULL) AS currency",
        f"if(event_type = '{wire.CURRENCY}', try_cast(data.decimals AS int), NULL) AS decimals",
        f"if(event_type = '{wire.TREASURY}', data.newTreasury, NULL) AS treasury",
        f"if(event_type = '{wire.TREASURY_FEE}', try_cast(data.newTreasuryFee AS bigint), NULL)"
        " AS rate",
    )


def _filter_valid_log_events(envelopes: DataFrame, *event_types: str) -> DataFrame:
    return with_column_once(
        envelopes, "valid", is_valid_log_event(*event_types)
    ).filter("valid")


def parse_valid_collects(messages: DataFrame) -> DataFrame:
    """Parse valid collects from topic messages, including duplicates. Supports streaming."""
    return route_collects(
        _filter_valid_log_events(parse_messages(messages), wire.COLLECT)
    )


def prefilter_setting_messages(messages: DataFrame, *settings: str) -> DataFrame:
    """Keep messages that could be valid changes to the given settings, without parsing them.

    A valid change contains the name of the setting's value field, literally or Unicode-escaped.
    """
    substrings = ["\\u", *(wire.SETTING_VALUE_FIELDS[setting] for setting in settings)]
    return messages.filter(
        reduce(operator.or_, (col("payload").contains(s) for s in substrings))
    )


def extract_valid_settings(envelopes: DataFrame) -> DataFrame:
    """Extract valid setting changes from envelopes, including duplicates."""
    return route_settings(_filter_valid_log_events(envelopes, *wire.SETTING_TYPES))


def root_id_strings(
    profile_alias: str = "root_profile_id", pub_alias: str = "root_pub_id"
) -> list[Column]:
    """Extract the profile and publication IDs from a collect's `root_key`, exactly as sent."""
    parts = split("root_key", wire.KEY_SEPARATOR)
    return [parts[1].alias(profile_alias), parts[2].alias(pub_alias)]
