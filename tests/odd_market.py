"""Generate a small synthetic market dataset with frequent edge cases.

IDs, timestamps and positions are sampled from small pools to produce ties, boundary values,
duplicate keys with different payloads, and cycles. The data is skewed: one event, one root and
one buyer each account for about a third of the rows.
"""

import json
import random
from datetime import UTC, datetime

from tests import builders
from tests.builders import TOPIC_START, address, module
from tollbook.functions.dates import DAY, HOUR

YEAR_START = int(datetime(2023, 1, 1, tzinfo=UTC).timestamp())
TOKENS = [address(800 + i) for i in range(5)]
AMOUNTS = [0, 7, 10**6, 3 * 10**18, 2**64 - 1, 2**64, 10**30 + 1, 2**256 - 1]

# Deliberately corrupted messages.
MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    '{"type": "collect", "data": {"pubId": 1',
    '{"type": "collect", "data": {}} and more',
    '{"type": "collect", "data": "{}"}',
    '{"type": "collect", "data": []}',
    '{"type": "collect", "timestamp": "soon", "data": {}}',
    '{"type": "collect", "timestamp": 1.0, "data": {}}',
    '{"type": 5, "data": {}}',
    '{"type": "5", "data": {"é": [], "Nested": {"a": 1}, "flag": false, "none": null}}',
    '{"type": "collect ", "data": {"price": -1.5e3}}',
    '{"type": "publication", "data": {}}',
    '{"data": {}}',
]


class EdgeCaseMarket:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def mostly(self, default, *edge_cases):
        return self.pick(*edge_cases) if self.random.random() < 0.12 else default

    def skewed(self, max_value: int) -> int:
        return self.pick(
            1, self.random.randint(1, max_value // 3), self.random.randint(1, max_value)
        )

    def recased(self, hex_string: str) -> str:
        return self.mostly(hex_string, "0x" + hex_string[2:].upper())

    def wallet(self) -> str | None:
        return self.mostly(self.recased(address(self.skewed(45))), None, address(46))

    def root(self) -> tuple[int, int]:
        return self.pick(
            (1, 1), *((self.skewed(15), self.skewed(12)) for _ in range(2))
        )

    def via(self, root: tuple) -> tuple:
        return self.pick(root, root, self.root())

    def position(self) -> tuple[int, int]:
        return self.random.randrange(12) * 40_000, self.random.randrange(3)

    def terms(self, fee_type: int) -> str | None:
        data = builders.encode_return_data(
            fee_type,
            amount=self.pick(*AMOUNTS),
            currency=self.pick(TOKENS[0], *TOKENS),
            recipient=address(self.random.randint(1, 20)),
            fee=self.mostly(self.pick(0, 250, 12_000), 2**63 - 1, 2**63),
            limit=self.mostly(self.random.randint(0, 4), 2**63),
            deadline=self.mostly(YEAR_START + self.random.randrange(120) * DAY, 2**70),
        )
        truncated = [
            builders.encode_return_data(fee_type, width=width)[:-1]
            for width in (41, 40)
        ]
        overflow = builders.encode_return_data(fee_type, amount=2**256, width=70)
        with_whitespace = " \t" + data[:70].upper() + "\n\x0b" + data[70:] + "f"
        return self.mostly(
            data,
            None,
            "0x",
            with_whitespace,
            overflow,
            data.replace("0", "z", 9),
            *truncated,
        )

    def publications(self) -> list[dict]:
        rows = []
        for profile_id in range(1, 14):
            for pub_id in range(1, 8):
                fee_type = self.pick(1, 2, 3, 4)
                target = self.pick((None, None), (profile_id, pub_id - 1), self.root())
                target = self.mostly(
                    target,
                    (profile_id, pub_id),
                    (profile_id, pub_id + 1),
                    (profile_id, None),
                )
                contract = self.mostly(
                    module(fee_type), None, address(0), module(1).upper()
                )
                rows.append(
                    {
                        "row_id": len(rows),
                        "profile_id": profile_id,
                        "pub_id": pub_id,
                        "pub_type": self.mostly(
                            self.pick("Post", "MIRROR"), None, "Mirror "
                        ),
                        "profile_id_pointed": target[0],
                        "pub_id_pointed": target[1],
                        "content_uri": self.mostly(
                            f"https://example.org/{len(rows)}", None
                        ),
                        "collect_module": contract,
                        "collect_module_return_data": self.terms(fee_type),
                        "transaction_hash": f"0xp{len(rows)}",
                        "block_number": len(rows),
                        "block_time": YEAR_START + self.random.randrange(130) * DAY,
                    }
                )
        terms = builders.encode_return_data(2, limit=40, fee=500)
        rows[0].update(
            pub_type="Post", collect_module=module(2), collect_module_return_data=terms
        )
        return rows

    def history(self, column: str, values: list) -> list[dict]:
        rows = []
        for row_id in self.random.sample(range(8), 8):
            block, tx_index = self.position()
            rows.append(
                {
                    "row_id": row_id,
                    "block_number": block + 40_000,
                    "transaction_index": self.mostly(tx_index, None),
                    "currency": self.mostly(self.recased(TOKENS[row_id % 3]), None),
                    column: self.mostly(self.pick(*values), None),
                    "transaction_hash": f"0xs{row_id}",
                    "log_index": 0,
                    "block_time": self.random.randrange(3),
                }
            )
        return rows

    def live_collect(self, day: float) -> str:
        root = self.root()
        pub_key = self.via(root)
        fields = {
            "logIndex": self.mostly(self.pick(7, "7"), "07", "+7"),
            "profileId": str(pub_key[0]),
            "pubId": pub_key[1],
            "rootProfileId": self.mostly(root[0], f"0{root[0]}", str(root[0])),
            "timestamp": TOPIC_START
            + int(day) * DAY
            - self.random.randrange(20) * 3 * HOUR,
            "collector": self.wallet(),
            "referral": self.wallet(),
        }
        tx_hash = self.pick(
            "0xhot", *(f"0xc{self.random.randrange(500)}" for _ in range(2))
        )
        return builders.collect(tx_hash, root, *self.position(), **fields)

    def live_publication(self) -> str:
        fee_type, (profile_id, pub_id) = self.pick(1, 2, 2, 3, 4), self.root()
        return builders.publication(
            (
                self.mostly(profile_id, f"0{profile_id}", "abc"),
                self.pick(pub_id, str(pub_id + 5)),
            ),
            type=self.pick("Post", "POST", "Comment"),
            collectModule=self.mostly(module(fee_type), None, address(0)),
            collectModuleReturnData=self.terms(fee_type),
        )

    def live_setting(self) -> str:
        return builders.setting(
            self.pick("currency", "treasury", "treasury_fee"),
            f"0xs{self.random.randrange(30)}",
            *self.position(),
            timestamp=self.random.randrange(6),
            currency=self.recased(self.pick(*TOKENS[:4])),
            decimals=self.mostly(self.pick(0, 6, "18"), -1),
            newTreasury=self.recased(address(700 + self.random.randrange(4))),
            newTreasuryFee=self.pick(0, "250", 999, 12_000, -50),
        )

    def damaged(self, payload: str) -> str:
        message = json.loads(payload)
        field = self.pick(*message["data"])
        message["data"][field] = self.pick(
            None, "abc", "", " 1", "1.0", 2**31, 2**63, "١"
        )
        return self.pick(json.dumps(message), self.pick(*MALFORMED_PAYLOADS))

    def messages(self) -> list[dict]:
        arrivals = []
        for hour in sorted(self.random.randrange(60 * 24) for _ in range(1500)):
            day = hour / 24
            payload = self.mostly(self.live_collect(day), self.live_publication())
            payload = self.mostly(payload, self.live_setting(), self.damaged(payload))
            arrivals.append((day, payload))
        rows = builders.topic(*arrivals)
        offsets = [65_400, 0]
        for row in rows:
            partition = self.pick(0, 0, 1)
            offsets[partition] += self.mostly(1, 1, 2, 70_000)
            row.update(partition_no=partition, offset_no=offsets[partition])
            row["seq"] = row["seq"] * 3 - 100
        return self.random.sample(rows, len(rows))

    def collects(self) -> list[dict]:
        rows = []
        for row_id in range(900):
            root = self.root()
            pub_key, (block, tx_index) = self.via(root), self.position()
            day = self.pick(20, self.random.randrange(120))
            offset_seconds = self.pick(
                0, self.random.randrange(12) * 1800 + self.mostly(0, 1, -1)
            )
            rows.append(
                {
                    "row_id": row_id,
                    "collector": self.wallet(),
                    "profile_id": pub_key[0],
                    "pub_id": pub_key[1],
                    "root_profile_id": root[0],
                    "root_pub_id": root[1],
                    "referral": self.wallet(),
                    "transaction_hash": f"0xa{row_id // 3}",
                    "log_index": row_id % 3,
                    "block_number": block,
                    "transaction_index": self.mostly(tx_index, None),
                    "block_time": YEAR_START + day * DAY + offset_seconds,
                }
            )
        return rows + self.random.choices(rows, k=40) + [rows[0]] * 400

    def ledger(self) -> list[dict]:
        rows_by_key = {}
        for _ in range(1200):
            root = self.root()
            pub_key, (block, tx_index) = self.via(root), self.position()
            hash_prefix, log_index = self.pick(
                ("0xa", self.random.randrange(3)), ("0xc", 7)
            )
            amount = self.pick(0.0, 0.5, 2.0, 1024.0)
            fee_bps = self.pick(0, 1250, 12_500)
            referral_amount = amount * fee_bps / 10_000 if pub_key != root else 0.0
            day = self.pick(200, *(self.random.randrange(120, 280) for _ in range(5)))
            row = builders.sale(
                f"{hash_prefix}{self.random.randrange(500)}",
                collector=self.wallet(),
                pro_id=pub_key[0],
                pub_id=pub_key[1],
                root_pro_id=root[0],
                root_pub_id=root[1],
                fee_type=self.pick(1, 2, 3, 4),
                recipient_type=int(pub_key != root),
                blk_num=self.mostly(block, log_index),
                log_idx=log_index,
                idx=self.mostly(tx_index, None),
                mirr_addr=self.wallet(),
                block_time=YEAR_START + day * DAY + self.mostly(0, 1, -1),
                amount=amount,
                currency=self.pick(TOKENS[0], TOKENS[0], *TOKENS),
                referral_fee=fee_bps,
                origin_addr=self.recased(address(root[0] * self.pick(1, 3))),
                pform_addr=self.mostly(address(700), None),
                plt_amount=amount / 4,
                mirr_amount=referral_amount,
                origin_amount=self.mostly(amount * 0.75 - referral_amount, amount),
            )
            rows_by_key[row["pro_id"], row["hash"], log_index] = row
        return [*rows_by_key.values(), *self.copycats()]

    def copycats(self) -> list[dict]:
        """Generate overlapping purchases: each wallet buys four or more of the same eight roots."""
        noon = YEAR_START + 150 * DAY + 12 * HOUR
        return [
            builders.sale(
                f"0xd{n}{pub_id}",
                collector=address(n),
                root_pub_id=pub_id,
                block_time=noon,
            )
            for n in range(50, 70)
            for pub_id in self.random.sample(range(1, 9), self.pick(4, 5, 6, 8))
        ]

    def tables(self) -> dict[str, list[dict]]:
        return {
            "topic_messages": self.messages(),
            "publications": self.publications(),
            "collects": self.collects(),
            "currencies": self.history("decimals", [0, 2, 6, 18, 18, -1]),
            "treasuries": self.history(
                "new_treasury", [address(700), address(701).upper()]
            ),
            "treasury_fees": self.history(
                "new_treasury_fee", [0, 333, 2500, -75, 2**63 - 1]
            ),
            "stored_ledger": self.ledger(),
        }
