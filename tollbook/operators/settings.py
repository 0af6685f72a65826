"""As-of lookups for platform settings: token decimals, treasury address and fee rate."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, concat, expr, when

from tollbook import wire
from tollbook.operators.asof import join_history, search_history
from tollbook.operators.envelopes import arrival_order, snapshots_to_envelopes
from tollbook.operators.events import extract_valid_settings
from tollbook.operators.ordered import range_buckets, with_running_aggregate
from tollbook.operators.relational import first_per_key, last_per_key
from tollbook.scratch import materialize

# Histories of up to this many changes (about 1 MB) are inlined in tasks. Longer ones are joined.
MAX_INLINE_CHANGES = 5_000

# The earliest arrival has the highest precedence.
_PRECEDENCE = "struct(seq IS NULL AS in_snapshot, -1 - record_id AS earliness)"
_CHAIN_POSITION = "struct(blk_num, idx)"
# All tokens share one history, ordered by token and then by time.
_TOKEN_POSITION = "struct(xxhash64(currency) AS token, currency, {time} AS block_time)"
_END_OF_TIME = f"{2**63 - 1}L"


def _change(position_sql: str, value_col: str) -> str:
    return f"struct({position_sql} AS position, {_PRECEDENCE} AS precedence, seq, record_id, {value_col})"


_CHANGES = {
    wire.CURRENCY: _change(_TOKEN_POSITION.format(time="block_time"), "decimals"),
    wire.TREASURY: _change(_CHAIN_POSITION, "treasury"),
    wire.TREASURY_FEE: _change(_CHAIN_POSITION, "rate"),
}


def get_latest_decimals(changes: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return the latest change per currency by block time, breaking ties by earliest arrival."""
    currency_changes = changes.filter(col("setting") == wire.CURRENCY)
    sort_key = expr(f"struct(block_time, {_PRECEDENCE})")
    return last_per_key(currency_changes, ["currency"], sort_key, **extra_columns)


def validity_periods(changes: DataFrame) -> DataFrame:
    """Return each treasury address and rate with its valid-from and valid-to chain positions."""
    dedup_keys = ["setting", "blk_num", "idx"]
    treasury_changes = changes.filter(col("setting") != wire.CURRENCY)
    periods = with_running_aggregate(
        first_per_key(treasury_changes, dedup_keys, arrival_order()),
        "next",
        F.min,
        expr(_CHAIN_POSITION),
        keys=["setting"],
        order=["blk_num", "idx"],
        slices=range_buckets("blk_num"),
        descending=True,
        inclusive=False,
    )
    return periods.selectExpr(
        "setting",
        "blk_num AS from_block",
        "idx AS from_index",
        "next.blk_num AS to_block",
        "next.idx AS to_index",
        "treasury",
        "rate",
    )


class Settings:
    """As-of lookups over a deduplicated table of setting changes from `route_settings`.

    Each lookup accepts `known_before`, an optional `seq` cutoff that limits it to changes that
    arrived earlier, as in a live job. A long history is materialized unless `is_stored` is set.
    """

    def __init__(
        self,
        changes: DataFrame,
        max_inline: int = MAX_INLINE_CHANGES,
        is_stored: bool = False,
    ):
        branches = " ".join(
            f"WHEN '{name}' THEN to_json({sql})" for name, sql in _CHANGES.items()
        )
        json_changes = changes.selectExpr(
            "setting", f"CASE setting {branches} END AS change"
        )
        sample = json_changes.take(max_inline + 1)
        self._inline = sample if len(sample) <= max_inline else None
        self._changes = (
            changes if is_stored or self._inline is not None else materialize(changes)
        )

    @classmethod
    def of_snapshots(cls, snapshots: Mapping[str, DataFrame]) -> "Settings":
        """Build settings from the valid rows of the given snapshots."""
        return cls(extract_valid_settings(snapshots_to_envelopes(snapshots)))

    def _look_up(
        self,
        df: DataFrame,
        setting: str,
        position_sql: str,
        known_before: Column | None,
    ) -> DataFrame:
        history = self._changes.filter(col("setting") == setting)
        history = history.selectExpr(f"{_CHANGES[setting]} AS change")
        if self._inline is None:
            return join_history(
                df, "_change", history, expr(position_sql), known_before
            )
        json_changes = [row.change for row in self._inline if row.setting == setting]
        change_type = history.schema["change"].dataType
        return search_history(
            df, "_change", json_changes, change_type, expr(position_sql), known_before
        )

    def with_decimals(
        self, df: DataFrame, known_before: Column | None = None
    ) -> DataFrame:
        """Add the latest `decimals` for each row's currency, even if set after the sale."""
        position_sql = _TOKEN_POSITION.format(time=_END_OF_TIME)
        enriched = self._look_up(df, wire.CURRENCY, position_sql, known_before)
        is_same_token = col("_change.position.currency") == col("currency")
        decimals = when(is_same_token, col("_change.decimals"))
        return enriched.withColumn("decimals", decimals).drop("_change")

    def with_treasury(
        self, df: DataFrame, known_before: Column | None = None
    ) -> DataFrame:
        """Add the treasury address (`pform_addr`) and `treasury_row_id` as of (blk_num, idx)."""
        enriched = self._look_up(df, wire.TREASURY, _CHAIN_POSITION, known_before)
        return enriched.withColumns(
            {
                "pform_addr": col("_change.treasury"),
                "treasury_row_id": col("_change.record_id"),
            }
        ).drop("_change")

    def with_rate(self, df: DataFrame, known_before: Column | None = None) -> DataFrame:
        """Add the fee rate (`pform_rate`) and `fee_row_id` as of (blk_num, idx)."""
        enriched = self._look_up(df, wire.TREASURY_FEE, _CHAIN_POSITION, known_before)
        return enriched.withColumns(
            {"pform_rate": col("_change.rate"), "fee_row_id": col("_change.record_id")}
        ).drop("_change")

    def with_all(self, df: DataFrame, known_before: Column | None = None) -> DataFrame:
        """Add the token decimals, treasury address and fee rate."""
        for add_setting in (self.with_decimals, self.with_treasury, self.with_rate):
            df = add_setting(df, known_before)
        return df

    def with_origins(self, df: DataFrame) -> DataFrame:
        """Add `origins`, the `seq` values of the setting messages used to price each sale."""
        positions = dict.fromkeys(wire.SETTING_TYPES, _CHAIN_POSITION)
        positions[wire.CURRENCY] = _TOKEN_POSITION.format(time=_END_OF_TIME)
        df = df.withColumn("origins", array())
        for setting, position_sql in positions.items():
            enriched = self._look_up(df, setting, position_sql, None)
            df = enriched.withColumn("origins", concat("origins", array("_change.seq")))
        return df.withColumn("origins", array_compact("origins")).drop("_change")
