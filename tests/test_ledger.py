"""Test the batch ledger jobs with worked examples, reruns and exact totals."""

import json
from collections import Counter
from datetime import date
from fractions import Fraction

import pytest

from tests.builders import (
    AUTHOR,
    BUYER,
    PLATFORM,
    TOKEN,
    TOPIC_START,
    collect,
    decimals,
    frame,
    publication,
    rate,
    sale,
    setting,
    topic,
    write_tables,
)
from tests.checks import assert_same_rows, connect_duckdb, table
from tollbook.cli import main
from tollbook.definitions import build_definition_query
from tollbook.functions.dates import to_epoch_seconds
from tollbook.plans.archive import exact_settlement
from tollbook.plans.ledger import (
    DEFAULT_REWIND_START,
    fee_ledger_backfill,
    fee_ledger_rewind,
)
from tollbook.plans.repair import (
    ledger_block_repair,
    ledger_late_settings_repair,
    ledger_restatement,
)
from tollbook.plans.revenue import write_statements
from tollbook.schemas import LEDGER, LEDGER_COLUMNS, LEDGER_KEY
from tollbook.sinks.editions import read_published


def test_mirror_sale_is_split_among_platform_referrer_and_author(spark, tmp_path):
    messages = topic(
        collect("0xa", profileId="8", pubId=3, referral="0xR", logIndex=66, index=25),
        publication(terms={"amount": 20 * 10**18, "fee": 1000}),
        decimals("0xb", 18, token=TOKEN.upper()),
        setting("treasury", "0xc", newTreasury=PLATFORM),
        rate("0xd", 250, block=100, index=25),
    )
    [row] = fee_ledger_backfill(
        spark, write_tables(tmp_path, topic_messages=messages)
    ).collect()
    assert row[:14] == (
        BUYER,
        "post",
        8,
        3,
        7,
        1,
        1,
        1,
        100,
        "0xa",
        66,
        25,
        "0xR",
        TOPIC_START,
    )
    assert row[14:] == (20.0, TOKEN, 1000, AUTHOR, 18, PLATFORM, 250, 0.5, 2.0, 17.5)


def test_rejected_collect_can_be_replayed_and_rerun_overwrites_output(spark, tmp_path):
    base_messages = [publication(), decimals("0xb", 2)]
    output = f"{tmp_path}/output"
    initial_dir = write_tables(
        tmp_path / "1", topic_messages=topic(*base_messages, collect("0xa"), "{")
    )
    assert fee_ledger_backfill(spark, initial_dir, output).isEmpty()
    unpriced, malformed = (
        read_published(spark, f"{output}/rejects").orderBy("record_id").collect()
    )
    assert (unpriced.reason, malformed.reason, malformed.payload) == (
        "no_rate",
        "bad_envelope",
        "{",
    )
    assert json.loads(unpriced.payload)["data"]["transactionHash"] == "0xa"

    replayed = topic(*base_messages, rate("0xc", 0), unpriced.payload)
    replay_dir = write_tables(tmp_path / "2", topic_messages=replayed)
    [row] = fee_ledger_backfill(spark, replay_dir, output).collect()
    assert (row.hash, row.amount, row.pform_addr) == ("0xa", 1.0, None)
    assert read_published(spark, f"{output}/rejects").isEmpty()


def by_key(rows: list[dict]) -> dict[tuple, tuple]:
    return {
        tuple(row[name] for name in LEDGER_KEY): tuple(row.values()) for row in rows
    }


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_rewind_upserts_backfill_from_start_position(request, spark, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    connection = connect_duckdb(data_dir)
    messages = connection.read_parquet(f"{data_dir}/topic_messages.parquet")
    messages.filter(f"epoch_ms(ingest_ts) >= {DEFAULT_REWIND_START}").create_view(
        "topic_messages"
    )
    rows = connection.execute(build_definition_query("fee_ledger_backfill")).fetchall()
    backfilled = by_key([dict(zip(LEDGER_COLUMNS, row)) for row in rows])
    stored = by_key(table(data_dir, "stored_ledger"))
    actions = {key: "updated" if key in stored else "inserted" for key in backfilled}
    assert_same_rows(
        fee_ledger_rewind(spark, data_dir, str(tmp_path)).collect(),
        [
            (*row, actions.get(key, "kept"))
            for key, row in (stored | backfilled).items()
        ],
    )
    rerun_df = fee_ledger_rewind(spark, data_dir, str(tmp_path)).drop("action")
    assert_same_rows(rerun_df.collect(), (stored | backfilled).values())


def test_rewind_to_latest_position_is_noop(spark, odd_data):
    merged = fee_ledger_rewind(spark, odd_data, start=0).collect()
    assert_same_rows(
        merged, [(*row.values(), "kept") for row in table(odd_data, "stored_ledger")]
    )


def test_restatement_is_idempotent(spark, odd_data, tmp_path):
    assert not ledger_restatement(spark, odd_data, str(tmp_path)).isEmpty()
    assert ledger_restatement(spark, odd_data, str(tmp_path)).isEmpty()


def test_rerun_overwrites_statements_only_for_selected_month(spark, tmp_path):
    def make_ledger(earned: float):
        times = [TOPIC_START - 1, TOPIC_START]
        rows = [
            sale(f"0x{time}", block_time=time, origin_amount=earned) for time in times
        ]
        return frame(spark, rows, LEDGER)

    write_statements(make_ledger(1.0), str(tmp_path))
    statements = write_statements(
        make_ledger(2.0), str(tmp_path), months=[date(2023, 10, 1)]
    )
    assert_same_rows(
        statements.filter("role = 'author'").select("month", "earned").collect(),
        [(date(2023, 9, 1), 1.0), (date(2023, 10, 1), 2.0)],
    )


def test_rerun_removes_statements_for_months_without_sales(spark, tmp_path):
    def run_and_get_months(months_with_sales: list[int], *options: str) -> set[int]:
        times = (to_epoch_seconds(date(2023, month, 1)) for month in months_with_sales)
        ledger = [sale(f"0x{time}", block_time=time) for time in times]
        data_dir = write_tables(tmp_path / f"data_{len(ledger)}", stored_ledger=ledger)
        main(
            [
                "run",
                "payee_statements",
                "--data",
                data_dir,
                "--output",
                str(tmp_path),
                *options,
            ]
        )
        return {
            row.month.month
            for row in read_published(spark, f"{tmp_path}/tables").collect()
        }

    assert run_and_get_months([7, 8, 9]) == {7, 8, 9}
    assert run_and_get_months([], "--month", "2023-08") == {7, 9}
    assert run_and_get_months([9]) == {9}


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_settlement_matches_per_sale_integer_arithmetic(request, spark, data):
    data_dir = request.getfixturevalue(data)
    sales = connect_duckdb(data_dir).execute(
        "SELECT currency, raw_amount, pform_rate, pform_addr, referral_fee, mirr_addr, "
        f"origin_addr, recipient_type FROM ({build_definition_query('collects_with_terms')}) "
        f"JOIN ({build_definition_query('collect_settings_asof')}) USING (transaction_hash, log_index)"
    )
    share_counts, owed = Counter(), Counter()
    for (
        currency,
        raw,
        fee,
        treasury,
        referral_fee,
        referrer,
        author,
        is_mirror,
    ) in sales.fetchall():
        rates = [("platform", treasury, fee)] + [
            ("referrer", referrer, referral_fee)
        ] * is_mirror
        shares = [
            (role, payee, int(Fraction(int(raw) * bps, 10_000)))
            for role, payee, bps in rates
        ]
        shares.append(("author", author, int(raw) - sum(units for *_, units in shares)))
        for role, payee, units in shares:
            account = currency, role, (payee or "unknown").lower()
            share_counts[account] += 1
            owed[account] += units
    assert_same_rows(
        exact_settlement(spark, data_dir).collect(),
        [
            (*account, count, str(owed[account]))
            for account, count in share_counts.items()
        ],
    )
