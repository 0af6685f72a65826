"""Builders for small test inputs. All addresses, hashes and malformed messages are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tollbook import schemas
from tollbook.functions.dates import DAY

TOPIC_START = int(datetime(2023, 10, 1, tzinfo=UTC).timestamp())


def address(number: int) -> str:
    return f"0xabc{number:037x}"


FEE_MODULES = {address(900 + fee_type): fee_type for fee_type in (1, 2, 3, 4)}
TOKEN = address(800)
AUTHOR = address(1)
BUYER = address(2)
PLATFORM = address(700)


def module(fee_type: int) -> str:
    return address(900 + fee_type)


def encode_return_data(
    fee_type=1,
    amount=100,
    currency=TOKEN,
    recipient=AUTHOR,
    fee=0,
    limit=0,
    deadline=0,
    width=64,
) -> str:
    words = [amount, int(currency, 16), int(recipient, 16), fee, 0]
    words = [limit] * (fee_type in (2, 4)) + words + [deadline] * (fee_type in (3, 4))
    return "0x" + "".join(f"{word:0{width}x}" for word in words)


def make_event_json(event_type, data: dict, **envelope) -> str:
    return json.dumps({"type": event_type, **envelope, "data": data})


def collect(tx_hash: str, root=(7, 1), block=100, index=0, **fields) -> str:
    data = {
        "transactionHash": tx_hash,
        "logIndex": 0,
        "profileId": root[0],
        "pubId": root[1],
        "rootProfileId": root[0],
        "rootPubId": root[1],
        "blockNumber": block,
        "transactionIndex": index,
        "timestamp": TOPIC_START,
        "collector": BUYER,
    }
    return make_event_json("collect", data | fields)


def publication(root=(7, 1), fee_type=1, terms: dict | None = None, **fields) -> str:
    data = {
        "profileId": root[0],
        "pubId": root[1],
        "type": "Post",
        "collectModule": module(fee_type),
        "collectModuleReturnData": encode_return_data(fee_type, **(terms or {})),
    }
    return make_event_json("publication", data | fields)


def setting(event_type: str, tx_hash: str, block=0, index=0, **fields) -> str:
    data = {"transactionHash": tx_hash, "logIndex": 0, "timestamp": 0}
    return make_event_json(
        event_type, data | {"blockNumber": block, "transactionIndex": index} | fields
    )


def rate(tx_hash: str, basis_points: int, block=0, index=0) -> str:
    return setting("treasury_fee", tx_hash, block, index, newTreasuryFee=basis_points)


def decimals(tx_hash: str, decimal_places: int, timestamp=0, token=TOKEN) -> str:
    return setting(
        "currency",
        tx_hash,
        currency=token,
        decimals=decimal_places,
        timestamp=timestamp,
    )


def topic(*payloads: str | None | tuple[float, str | None]) -> list[dict]:
    """Build messages with `seq` starting at 1. Pass `(day, payload)` to set the ingestion day."""
    rows, day = [], 0
    for seq, payload in enumerate(payloads, 1):
        if isinstance(payload, tuple):
            day, payload = payload
        ingest_ts = datetime.fromtimestamp(TOPIC_START + round(day * DAY), UTC)
        position = {"partition_no": 0, "offset_no": seq}
        rows.append(
            {"seq": seq, "ingest_ts": ingest_ts, "payload": payload, **position}
        )
    return rows


def make_archived_row(tx_hash: str, root: int = 1, **columns) -> dict:
    ids = {
        "row_id": 0,
        "profile_id": 7,
        "pub_id": root,
        "root_profile_id": 7,
        "root_pub_id": root,
    }
    position = {
        "transaction_hash": tx_hash,
        "log_index": 0,
        "block_number": 100,
        "transaction_index": 0,
    }
    return ids | position | {"block_time": 0} | columns


def sale(tx_hash: str, **columns) -> dict:
    """Build a valid ledger row, then apply any column overrides."""
    ids = {"pro_id": 7, "pub_id": 1, "root_pro_id": 7, "root_pub_id": 1}
    position = {
        "blk_num": 100,
        "hash": tx_hash,
        "log_idx": 0,
        "idx": 0,
        "block_time": TOPIC_START,
    }
    terms = {"pub_type": "post", "fee_type": 1, "currency": TOKEN, "referral_fee": 0}
    parties = {
        "collector": BUYER,
        "origin_addr": AUTHOR,
        "pform_addr": PLATFORM,
        "mirr_addr": None,
    }
    amounts = {
        "amount": 1.0,
        "plt_amount": 0.25,
        "mirr_amount": 0.0,
        "origin_amount": 0.75,
    }
    settings = {"recipient_type": 0, "decimals": 2, "pform_rate": 2500}
    return ids | position | terms | parties | amounts | settings | columns


def frame(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except for `fee_modules`."""
    default_modules = [
        {
            "module_address": contract,
            "fee_type": fee_type,
            "module_name": f"scheme {fee_type}",
        }
        for contract, fee_type in FEE_MODULES.items()
    ]
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        rows = {"fee_modules": default_modules, **tables}.get(name, [])
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
