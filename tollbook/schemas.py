"""Explicit schemas for the stored tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGES = schema(
    seq=LONG,
    ingest_ts=TimestampType(),
    partition_no=LONG,
    offset_no=LONG,
    msg_key=TEXT,
    payload=TEXT,
)

FEE_MODULES = schema(module_address=TEXT, fee_type=INT, module_name=TEXT)

PUBLICATIONS = schema(
    row_id=LONG,
    profile_id=LONG,
    pub_id=LONG,
    pub_type=TEXT,
    profile_id_pointed=LONG,
    pub_id_pointed=LONG,
    content_uri=TEXT,
    collect_module=TEXT,
    collect_module_return_data=TEXT,
    reference_module=TEXT,
    transaction_hash=TEXT,
    block_number=LONG,
    block_time=LONG,
)

COLLECTS = schema(
    row_id=LONG,
    collector=TEXT,
    profile_id=LONG,
    pub_id=LONG,
    root_profile_id=LONG,
    root_pub_id=LONG,
    referral=TEXT,
    collect_module_data=TEXT,
    transaction_hash=TEXT,
    log_index=LONG,
    block_number=LONG,
    transaction_index=INT,
    block_time=LONG,
)

_LOG_ENTRY_FIELDS = {"transaction_hash": TEXT, "log_index": LONG, "block_time": LONG}
_CHAIN_POSITION_FIELDS = {"block_number": LONG, "transaction_index": INT}

CURRENCIES = schema(row_id=LONG, currency=TEXT, decimals=INT, **_LOG_ENTRY_FIELDS)
TREASURIES = schema(
    row_id=LONG, **_CHAIN_POSITION_FIELDS, new_treasury=TEXT, **_LOG_ENTRY_FIELDS
)
TREASURY_FEES = schema(
    row_id=LONG, **_CHAIN_POSITION_FIELDS, new_treasury_fee=LONG, **_LOG_ENTRY_FIELDS
)

LEDGER = schema(
    collector=TEXT,
    pub_type=TEXT,
    pro_id=LONG,
    pub_id=LONG,
    root_pro_id=LONG,
    root_pub_id=LONG,
    fee_type=INT,
    recipient_type=INT,
    blk_num=LONG,
    hash=TEXT,
    log_idx=LONG,
    idx=INT,
    mirr_addr=TEXT,
    block_time=LONG,
    amount=DOUBLE,
    currency=TEXT,
    referral_fee=LONG,
    origin_addr=TEXT,
    decimals=INT,
    pform_addr=TEXT,
    pform_rate=LONG,
    plt_amount=DOUBLE,
    mirr_amount=DOUBLE,
    origin_amount=DOUBLE,
)
LEDGER_COLUMNS = tuple(LEDGER.fieldNames())
LEDGER_KEY = ("pro_id", "hash", "log_idx")
LEDGER_MONEY = ("amount", "plt_amount", "mirr_amount", "origin_amount")

# Storage type for message sequence numbers, which need more than 64 bits on a live topic.
SEQ_TYPE = DecimalType(38, 0)
SEQ_DDL = SEQ_TYPE.simpleString()
LIVE_MESSAGES = schema(
    **{field.name: field.dataType for field in MESSAGES} | {"seq": SEQ_TYPE}
)

# Storage schemas for valid events after routing.
_ARRIVAL_FIELDS = {
    "event_key": TEXT,
    "record_id": SEQ_TYPE,
    "seq": SEQ_TYPE,
    "arrived_us": LONG,
}
ARRIVAL_COLUMNS = tuple(_ARRIVAL_FIELDS)

ROUTED_PUBLICATIONS = schema(
    **_ARRIVAL_FIELDS,
    profile_id=TEXT,
    pub_id=TEXT,
    pub_type=TEXT,
    fee_type=INT,
    raw_amount=TEXT,
    currency=TEXT,
    recipient=TEXT,
    referral_fee=LONG,
    collect_limit=LONG,
    deadline=LONG,
)

ROUTED_SETTINGS = schema(
    **_ARRIVAL_FIELDS,
    setting=TEXT,
    block_time=LONG,
    blk_num=LONG,
    idx=INT,
    currency=TEXT,
    decimals=INT,
    treasury=TEXT,
    rate=LONG,
)

REJECTS = schema(
    source=TEXT, record_id=SEQ_TYPE, event_type=TEXT, reason=TEXT, payload=TEXT
)

TABLES = {
    "topic_messages": MESSAGES,
    "fee_modules": FEE_MODULES,
    "publications": PUBLICATIONS,
    "collects": COLLECTS,
    "currencies": CURRENCIES,
    "treasuries": TREASURIES,
    "treasury_fees": TREASURY_FEES,
    "stored_ledger": LEDGER,
}
