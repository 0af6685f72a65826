"""The wire format of topic events, and how snapshot rows map onto it."""

from dataclasses import dataclass, field

COLLECT = "collect"
PUBLICATION = "publication"
CURRENCY = "currency"
TREASURY = "treasury"
TREASURY_FEE = "treasury_fee"
# The field that holds each setting's new value.
SETTING_VALUE_FIELDS = {
    CURRENCY: "decimals",
    TREASURY: "newTreasury",
    TREASURY_FEE: "newTreasuryFee",
}
SETTING_TYPES = tuple(SETTING_VALUE_FIELDS)

KEY_SEPARATOR = "\u0001"
PUBLICATION_KEY_FIELDS = ("profileId", "pubId")
LOG_KEY_FIELDS = ("transactionHash", "logIndex")


@dataclass(frozen=True)
class FieldSpec:
    """The non-key fields of an event's `data` payload.

    `texts` and `numbers` are required, and each number must be an integer that fits its bit width.
    """

    texts: tuple[str, ...] = ()
    numbers: dict[str, int] = field(default_factory=dict)
    optional: tuple[str, ...] = ()


_LOG_FIELD_BITS = {"logIndex": 32, "timestamp": 64}
_POSITION_FIELD_BITS = {**_LOG_FIELD_BITS, "blockNumber": 64, "transactionIndex": 32}

EVENT_FIELDS = {
    COLLECT: FieldSpec(
        numbers={
            **_POSITION_FIELD_BITS,
            "profileId": 32,
            "pubId": 32,
            "rootProfileId": 32,
            "rootPubId": 32,
        },
        optional=("collector", "referral"),
    ),
    PUBLICATION: FieldSpec(texts=("type", "collectModule", "collectModuleReturnData")),
    CURRENCY: FieldSpec(
        texts=("currency",), numbers={**_LOG_FIELD_BITS, "decimals": 32}
    ),
    TREASURY: FieldSpec(texts=("newTreasury",), numbers=_POSITION_FIELD_BITS),
    TREASURY_FEE: FieldSpec(numbers={**_POSITION_FIELD_BITS, "newTreasuryFee": 64}),
}

DATA_FIELDS = sorted(
    {*PUBLICATION_KEY_FIELDS, *LOG_KEY_FIELDS}.union(
        *(
            [*spec.texts, *spec.numbers, *spec.optional]
            for spec in EVENT_FIELDS.values()
        )
    )
)


@dataclass(frozen=True)
class SnapshotFormat:
    """A snapshot's event type, and the mapping from `data` fields to snapshot columns."""

    event_type: str
    columns: dict[str, str]


_LOG_COLUMNS = {
    "transactionHash": "transaction_hash",
    "logIndex": "log_index",
    "timestamp": "block_time",
}
_POSITION_COLUMNS = {
    "blockNumber": "block_number",
    "transactionIndex": "transaction_index",
}

SNAPSHOT_FORMATS = {
    "publications": SnapshotFormat(
        PUBLICATION,
        {
            "profileId": "profile_id",
            "pubId": "pub_id",
            "type": "pub_type",
            "collectModule": "collect_module",
            "collectModuleReturnData": "collect_module_return_data",
        },
    ),
    "currencies": SnapshotFormat(
        CURRENCY, {"currency": "currency", "decimals": "decimals", **_LOG_COLUMNS}
    ),
    "treasuries": SnapshotFormat(
        TREASURY, {**_POSITION_COLUMNS, "newTreasury": "new_treasury", **_LOG_COLUMNS}
    ),
    "treasury_fees": SnapshotFormat(
        TREASURY_FEE,
        {**_POSITION_COLUMNS, "newTreasuryFee": "new_treasury_fee", **_LOG_COLUMNS},
    ),
}
