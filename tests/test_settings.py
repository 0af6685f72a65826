"""Test settings lookups with both the inline strategy for short histories and the join strategy."""

import random
from operator import itemgetter

import pytest
from pyspark.sql.functions import col

from tests.builders import frame
from tests.checks import assert_same_rows
from tollbook.operators.settings import MAX_INLINE_CHANGES, Settings
from tollbook.schemas import ROUTED_SETTINGS

parametrize_lookup_strategy = pytest.mark.parametrize(
    "max_inline", [MAX_INLINE_CHANGES, 0], ids=["inline", "joined"]
)
chain_position = itemgetter("blk_num", "idx")
SALES_SCHEMA = "sale int, currency string, blk_num bigint, idx int, released bigint"


@parametrize_lookup_strategy
def test_change_applies_at_and_after_its_chain_position(spark, max_inline):
    changes = [
        {
            "setting": "treasury_fee",
            "record_id": row_id,
            "blk_num": block,
            "idx": index,
            "rate": rate,
        }
        for row_id, block, index, rate in [
            (1, 50, 0, 10),
            (3, 100, 5, 30),
            (2, 100, 5, 20),
        ]
    ]
    positions = [(49, 9), (100, 4), (100, 5), (101, 0)]
    settings = Settings(frame(spark, changes, ROUTED_SETTINGS), max_inline)
    actual = settings.with_rate(frame(spark, positions, "blk_num bigint, idx int"))
    assert [row.pform_rate for row in sorted(actual.collect())] == [None, 10, 20, 20]


def make_random_history(rng: random.Random) -> list[dict]:
    arrivals = [(row_id, None) for row_id in range(12)] + [
        (seq, seq) for seq in range(-40, 40, 2)
    ]
    return [
        {
            "record_id": record_id,
            "seq": seq,
            "setting": rng.choice(["currency", "treasury", "treasury_fee"]),
            "block_time": rng.randrange(4),
            "blk_num": rng.choice([*range(1, 7), 2**62]),
            "idx": rng.randrange(-1, 2),
            "currency": rng.choice("abc"),
            "decimals": rng.randrange(1000),
            "treasury": f"treasury {rng.random()}",
            "rate": rng.randrange(1000),
        }
        for record_id, seq in arrivals
    ]


def scan_history(
    changes: list[dict], currency: str, position: tuple, release_seq: int | None
):
    """Find decimals, treasury and rate by linear scan. On ties, `max` keeps the first arrival."""
    known = [
        c
        for c in changes
        if release_seq is None or c["seq"] is None or c["seq"] < release_seq
    ]
    listings = [
        c for c in known if c["setting"] == "currency" and c["currency"] == currency
    ]
    values = [max(listings, key=lambda c: c["block_time"], default={}).get("decimals")]
    for setting, field in [("treasury", "treasury"), ("treasury_fee", "rate")]:
        candidates = [
            c
            for c in known
            if c["setting"] == setting and chain_position(c) <= position
        ]
        values.append(max(candidates, key=chain_position, default={}).get(field))
    return values


@parametrize_lookup_strategy
@pytest.mark.parametrize("hindsight", [True, False])
def test_lookups_match_linear_scan_of_history(spark, max_inline, hindsight):
    rng = random.Random(3)
    changes = make_random_history(rng)
    blocks = [*range(8), 2**62, 2**62 + 1]
    release_seqs = [*range(-45, 45), -(2**63), 2**63 - 1]
    domains = "abcd", blocks, [-1, 0, 1], release_seqs
    sales = [(sale_id, *map(rng.choice, domains)) for sale_id in range(500)]
    settings = Settings(frame(spark, changes[::-1], ROUTED_SETTINGS), max_inline)
    actual = settings.with_all(
        frame(spark, sales, SALES_SCHEMA), None if hindsight else col("released")
    )
    assert_same_rows(
        actual.select("sale", "decimals", "pform_addr", "pform_rate").collect(),
        [
            (
                sale_id,
                *scan_history(
                    changes, currency, (block, index), None if hindsight else seq
                ),
            )
            for sale_id, currency, block, index, seq in sales
        ],
    )
