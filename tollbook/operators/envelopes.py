"""Normalize topic messages and snapshot rows to one schema, so the same rules apply to both.

An *envelope* has these columns:

- `source`, `record_id`: the source table, and the record's `seq` or `row_id` in that table
- `seq`, `arrived_us`, `payload`: arrival order, arrival time and raw text; null for a snapshot row
- `event_type`: lowercase; null if the message is malformed
- `envelope_time`, `event_key`
- `data`: a struct of strings, since numbers arrive both quoted and unquoted
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
)

from tollbook import wire
from tollbook.functions.values import parse_integer
from tollbook.operators.relational import union_all, with_column_once

TOPIC = "topic_messages"

_DATA_SCHEMA = f"struct<{', '.join(f'{name}: string' for name in wire.DATA_FIELDS)}>"
_MESSAGE_SCHEMA = f"struct<type: string, timestamp: string, data: {_DATA_SCHEMA}>"
# Producers cannot predict this random token, so a payload cannot spoof its JSON wrapper.
_WRAPPER_FIELD = f"s{secrets.token_hex(12)}"
_WRAPPER_SCHEMA = f"{_WRAPPER_FIELD} array<{_MESSAGE_SCHEMA}>, broken string"
# The parser reformats negative zero and unquoted numbers with a fraction or an exponent.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
# Captures all text up to the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,}\]])"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def identity_key(event_type: Column, first_id: Column, second_id: Column) -> Column:
    """Build a composite key from the event type and two identifiers, or null if any is null."""
    separator = lit(wire.KEY_SEPARATOR)
    return concat(event_type, separator, first_id, separator, second_id)


def _event_key() -> Column:
    event_type = col("event_type")
    data = col("data")
    publication_key = identity_key(
        event_type, *(data[name] for name in wire.PUBLICATION_KEY_FIELDS)
    )
    log_key = identity_key(event_type, *(data[name] for name in wire.LOG_KEY_FIELDS))
    return when(event_type == wire.PUBLICATION, publication_key).otherwise(log_key)


def _type_is_string(type_text: Column) -> Column:
    """Check that `type` is a JSON string. The parser stringifies any value, so reparse if ambiguous."""
    json_type = schema_of_variant(
        try_variant_get(try_parse_json("payload"), "$.type", "variant")
    )
    return ~type_text.rlike(r"\A(?:[-0-9\[{]|true\z|false\z)") | (json_type == "STRING")


def _numbers_as_strings(prefix: str = "") -> Column:
    return regexp_replace("payload", _NEXT_NUMBER_PATTERN, f'$1"{prefix}$2"')


def extract_data_json() -> Column:
    """Extract the data object of a well-formed `payload` as JSON, preserving number formatting."""
    marked = get_json_object(_numbers_as_strings(_WRAPPER_FIELD), "$.data")
    lossless = regexp_replace(marked, f'"{_WRAPPER_FIELD}([^"]*)"', "$1")
    has_lossy_number = col("payload").rlike(_LOSSY_NUMBER_PATTERN)
    return when(has_lossy_number, lossless).otherwise(
        get_json_object("payload", "$.data")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into an envelope, including malformed messages. Supports streaming."""
    payload = col("payload")
    lossless = when(
        payload.rlike(_LOSSY_NUMBER_PATTERN), _numbers_as_strings()
    ).otherwise(payload)
    # The parser ignores trailing text. A payload is a single value if the sentinel comes second.
    wrapped = concat(
        lit(f'{{"{_WRAPPER_FIELD}":['),
        lossless,
        lit(f',{{"type":"{_WRAPPER_FIELD}"}}]}}'),
    )
    parsed = with_column_once(
        messages, "frame", from_json(wrapped, _WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    message, sentinel = (get(f"frame.{_WRAPPER_FIELD}", index) for index in (0, 1))
    envelope_time = parse_integer(message["timestamp"])
    well_formed = (
        col("frame.broken").isNull()
        & (sentinel["type"] == _WRAPPER_FIELD)
        & message["data"].isNotNull()
        & (message["timestamp"].isNull() | envelope_time.isNotNull())
        & _type_is_string(message["type"])
    )
    typed = with_column_once(
        parsed, "event_type", when(well_formed, lower(message["type"]))
    )
    return typed.select(
        lit(TOPIC).alias("source"),
        col("seq").alias("record_id"),
        "seq",
        unix_micros("ingest_ts").alias("arrived_us"),
        "payload",
        "event_type",
        envelope_time.alias("envelope_time"),
        message["data"].alias("data"),
    ).withColumn("event_key", _event_key())


def _snapshot_to_envelopes(table: str, rows: DataFrame) -> DataFrame:
    snapshot_format = wire.SNAPSHOT_FORMATS[table]
    columns = dict.fromkeys(wire.DATA_FIELDS, "NULL") | snapshot_format.columns
    fields = (f"string({column}) AS {name}" for name, column in columns.items())
    return rows.selectExpr(
        f"'{table}' AS source",
        "row_id AS record_id",
        "bigint(NULL) AS seq",
        "bigint(NULL) AS arrived_us",
        "string(NULL) AS payload",
        f"'{snapshot_format.event_type}' AS event_type",
        "bigint(NULL) AS envelope_time",
        f"struct({', '.join(fields)}) AS data",
    )


def snapshots_to_envelopes(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Convert each snapshot row to an envelope. `snapshots` is keyed by table name."""
    envelopes = union_all(
        _snapshot_to_envelopes(table, rows) for table, rows in snapshots.items()
    )
    return envelopes.withColumn("event_key", _event_key())


def union_snapshots_and_messages(
    snapshots: Mapping[str, DataFrame], messages: DataFrame
) -> DataFrame:
    """Union the snapshot and topic envelopes without deduplicating them."""
    return snapshots_to_envelopes(snapshots).unionByName(parse_messages(messages))


def arrival_order() -> Column:
    """Return a sort key that orders snapshot rows by row id, followed by messages by `seq`."""
    return struct(col("seq").isNotNull().alias("live"), "record_id")
