"""Test event parsing, validation, decoding and deduplication."""

import json
from unittest.mock import Mock

import pytest

from tests.builders import (
    AUTHOR,
    FEE_MODULES,
    TOKEN,
    collect,
    make_event_json,
    frame,
    module,
    publication,
    rate,
    encode_return_data,
    topic,
)
from tests.checks import connect_duckdb, table
from tollbook import wire
from tollbook.definitions import build_definition_query
from tollbook.functions.dates import MICROS_PER_SECOND
from tollbook.operators import dedup
from tollbook.operators.dedup import deduplicate_with_ttl, deduplicate_events
from tollbook.operators.envelopes import union_snapshots_and_messages, parse_messages
from tollbook.operators.events import (
    validate_events,
    route_publications,
    parse_valid_collects,
    filter_valid_events,
)
from tollbook.plans.ingest import (
    explain_admissions,
    extract_envelope_fields,
    parse_envelopes,
    route_events,
    snapshot_envelopes,
)
from tollbook.schemas import MESSAGES, PUBLICATIONS
from tollbook.sinks.editions import read_published


@pytest.fixture
def checked(spark):
    return lambda *payloads: validate_events(
        parse_messages(frame(spark, topic(*payloads), MESSAGES)), FEE_MODULES
    )


def test_validation_assigns_first_matching_status(checked):
    # These messages are deliberately corrupted.
    statuses = {
        None: "bad_envelope",
        collect("0x1")[:-2]: "bad_envelope",
        collect("0x1") + "}": "bad_envelope",
        collect("0x1") + "]}": "bad_envelope",
        collect("0x1") + "," + collect("0x2"): "bad_envelope",
        f"[{collect('0x1')}]": "bad_envelope",
        collect("0x1").replace('"', "'"): "bad_envelope",
        make_event_json(7, {}): "bad_envelope",
        make_event_json(["collect"], {}): "bad_envelope",
        make_event_json("collect", "{}"): "bad_envelope",
        make_event_json("collect", {}, timestamp="soon"): "bad_envelope",
        make_event_json("7", {}): "unknown_type",
        make_event_json("collect ", {}): "unknown_type",
        make_event_json("COLLECT", {}, timestamp=None): "missing_key",
        collect(None): "missing_key",
        collect("0x1", logIndex="abc"): "bad_field",
        collect("0x1", profileId="2147483648"): "bad_field",
        collect("0x1", transactionIndex=None): "bad_field",
        collect("0x1", collector=None, extra={"nested": [1]}): "valid",
        rate("0x1", 2**63): "bad_field",
        make_event_json("publication", {}): "free",
        publication(collectModule=module(1).upper()): "free",
        publication(pubId=None): "missing_key",
        publication(type=None): "bad_field",
        publication(collectModuleReturnData=None): "bad_field",
        publication(
            collectModuleReturnData=encode_return_data(width=40)[:-1]
        ): "bad_terms",
        publication(
            collectModuleReturnData=encode_return_data().replace("64", "6z")
        ): "bad_terms",
        publication(terms={"fee": 2**63}): "bad_terms",
        publication(terms={"amount": 2**256, "width": 65}): "bad_terms",
        publication(("abc", "07"), terms={"width": 40}): "valid",
    }
    assert dict(checked(*statuses).select("payload", "status").collect()) == statuses


def test_decodes_terms_using_fee_type_layout(checked):
    terms = {"amount": 2**256 - 1, "fee": 2**63 - 1, "limit": 3, "deadline": 99}
    hex_digits = encode_return_data(4, limit=2**63, deadline=5)[2:]
    unnormalized_hex = " \\X" + hex_digits.upper().replace("A", "A\r\n") + "ff"
    events_df = checked(
        *(publication((7, fee_type), fee_type, terms) for fee_type in (1, 2, 3, 4)),
        publication((7, 5), 4, collectModuleReturnData=unnormalized_hex),
    )
    decoded = (
        route_publications(filter_valid_events(events_df)).orderBy("seq").collect()
    )
    common_fields = (str(2**256 - 1), TOKEN, AUTHOR, 2**63 - 1)
    assert [row[-8:] for row in decoded] == [
        ("post", 1, *common_fields, None, None),
        ("post", 2, *common_fields, 3, None),
        ("post", 3, *common_fields, None, 99),
        ("post", 4, *common_fields, 3, 99),
        ("post", 4, "100", TOKEN, AUTHOR, 0, None, 5),
    ]


def test_only_mirror_sales_retain_referrer(spark):
    messages = topic(
        collect("0x1", referral="0xR"),
        collect("0x2", referral="0xR", profileId="07"),
        collect("0x3", referral="0xR", pubId=2),
        collect("0x4", profileId=8),
    )
    sales = (
        parse_valid_collects(frame(spark, messages, MESSAGES)).orderBy("seq").collect()
    )
    assert [(sale.recipient_type, sale.mirr_addr) for sale in sales] == [
        (0, None),
        (0, None),
        (1, "0xR"),
        (1, None),
    ]


def test_dedup_keys_are_strings_and_include_event_type(spark):
    messages = topic(
        publication(("7", 1)), publication(("07", 1)), collect("0x1"), rate("0x1", 5)
    )
    snapshot_df = frame(
        spark, [{"row_id": 99, "profile_id": 7, "pub_id": 1}], PUBLICATIONS
    )
    union_df = union_snapshots_and_messages(
        {"publications": snapshot_df}, frame(spark, messages, MESSAGES)
    )
    assert sorted(row.record_id for row in deduplicate_events(union_df).collect()) == [
        2,
        3,
        4,
        99,
    ]


def test_dropped_duplicates_do_not_extend_seven_day_ttl(checked):
    days = [0, 3, 6, 7, 7, 13, 14, 30]
    events_df = filter_valid_events(checked(*((day, collect("0x1")) for day in days)))
    outcomes = explain_admissions(events_df).orderBy("seq").collect()
    assert [days[row.seq - 1] for row in outcomes if row.admitted] == [0, 7, 14, 30]
    assert [row.admitted_seq for row in outcomes] == [1, 1, 1, 4, 4, 4, 7, 8]


@pytest.mark.parametrize("copies_per_pass", [1, 3])
def test_hot_key_dedup_result_is_independent_of_pass_size(checked, copies_per_pass):
    duplicates = [(day, collect("0x1")) for day in [0, 3, 6, 7, 7, 13, 14, 30]]
    events_df = checked(*duplicates, collect("0x2")).select(
        "event_key", "seq", "arrived_us"
    )
    deduped_df = deduplicate_with_ttl(events_df, copies_per_pass=copies_per_pass)
    assert sorted(row.seq for row in deduped_df.collect()) == [1, 4, 7, 8, 9]


def test_dedup_pass_count_is_bounded_for_a_year_of_hourly_duplicates(
    spark, monkeypatch
):
    arrivals = [
        ("key", seq, seq * 3_601 * MICROS_PER_SECOND) for seq in range(24 * 365)
    ]
    expected, expiry_us = [], 0
    for _, seq, arrived_us in arrivals:
        if arrived_us >= expiry_us:
            expected = [*expected, seq]
            expiry_us = arrived_us + dedup.KEY_TTL * MICROS_PER_SECOND
    materialize_spy = Mock(wraps=dedup.materialize_measured)
    monkeypatch.setattr(dedup, "materialize_measured", materialize_spy)
    deduped_df = deduplicate_with_ttl(
        frame(spark, arrivals, "event_key string, seq bigint, arrived_us bigint")
    )
    assert sorted(row.seq for row in deduped_df.collect()) == expected
    assert materialize_spy.call_count <= 8


def test_payload_must_be_exactly_one_json_value(checked):
    valid = collect("0x1", extra=1.5)
    # Deliberately corrupted.
    suffixes = [
        '],"x":[1',
        "]}",
        f",{valid}",
        ',{"type":"x"}]}',
        f'],"messages":[{valid}',
        ",[",
        " 1",
    ]
    malformed = [valid + suffix for suffix in suffixes]
    malformed += [
        valid.replace("1.5", invalid)
        for invalid in ("01.5", "1.", "1.5, 2: 3", "1.5 6")
    ]
    statuses = [
        row.status
        for row in checked(f" {valid}\n", *malformed).orderBy("seq").collect()
    ]
    assert statuses == ["valid"] + ["bad_envelope"] * len(malformed)


def test_json_numeric_literals_are_preserved_verbatim(spark):
    numbers = ["1e400", "1.10", "-0", "0.12345678901234567890123", "-2E+3", "7"]
    objects = [
        f'{{"transactionHash":"\\":1.0","logIndex":{n},"list":[{n}]}}' for n in numbers
    ]
    messages = topic(*(f'{{"type":"x","data":{data}}}' for data in objects))
    parsed = (
        extract_envelope_fields(frame(spark, messages, MESSAGES))
        .orderBy("seq")
        .collect()
    )
    assert [row.data for row in parsed] == objects
    assert [row.event_key for row in parsed] == [f'x\x01":1.0\x01{n}' for n in numbers]


def test_envelope_ms_is_null_on_int64_overflow(spark):
    messages = topic(
        *(make_event_json("x", {}, timestamp=ts) for ts in ("-5", 2**62, None))
    )
    parsed = (
        extract_envelope_fields(frame(spark, messages, MESSAGES))
        .orderBy("seq")
        .collect()
    )
    assert [row.envelope_ms for row in parsed] == [-5000, None, None]


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_parsed_data_matches_source_json(request, spark, data):
    data_dir = request.getfixturevalue(data)
    envelopes = connect_duckdb(data_dir).sql(build_definition_query("all_envelopes"))
    well_formed = envelopes.filter("seq IS NOT NULL AND event_type IS NOT NULL")
    expected = well_formed.select(
        "seq, event_type, envelope_time * 1000, event_key, payload"
    )
    parsed = parse_envelopes(spark, data_dir).collect()
    assert {row[:4]: json.loads(row.data) for row in parsed} == {
        row[:4]: json.loads(row[4])["data"] for row in expected.fetchall()
    }


def test_snapshot_events_round_trip_to_source_rows(spark, odd_data):
    expected = {}
    for name, snapshot_format in wire.SNAPSHOT_FORMATS.items():
        for row in table(odd_data, name):
            if name != "publications" or row["collect_module"] in FEE_MODULES:
                values = {
                    field: row[column]
                    for field, column in snapshot_format.columns.items()
                }
                data = {
                    field: str(value)
                    for field, value in values.items()
                    if value is not None
                }
                expected[snapshot_format.event_type, row["row_id"]] = make_event_json(
                    snapshot_format.event_type, data
                )
    envelopes = snapshot_envelopes(spark, odd_data).collect()
    assert {row[:2]: json.loads(row.payload) for row in envelopes} == {
        key: json.loads(payload) for key, payload in expected.items()
    }
    reparsed_df = parse_messages(
        frame(spark, topic(*(row.payload for row in envelopes)), MESSAGES)
    )
    keys = [row.event_key for row in reparsed_df.orderBy("seq").collect()]
    assert keys == [row.event_key for row in envelopes]


def test_routing_writes_a_normalized_table_per_event_type(spark, odd_data, tmp_path):
    counts = (
        route_events(spark, odd_data, str(tmp_path))
        .groupBy("event_type")
        .count()
        .collect()
    )
    tables = {
        name: read_published(spark, f"{tmp_path}/{name}") for name in wire.EVENT_FIELDS
    }
    assert {name: df.count() for name, df in tables.items()} == dict(counts)
    assert tables["currency"].filter("currency != lower(currency)").isEmpty()
    assert tables["publication"].filter("pub_type != lower(pub_type)").isEmpty()
    assert tables["publication"].filter("raw_amount IS NULL").isEmpty()
