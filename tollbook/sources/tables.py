"""Read input tables stored in a folder as `<name>.parquet`."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tollbook import schemas, wire
from tollbook.operators.envelopes import union_snapshots_and_messages, parse_messages
from tollbook.operators.events import validate_events, drop_raw_columns
from tollbook.operators.relational import repartition_if_small
from tollbook.operators.settings import Settings
from tollbook.operators.terms import LAYOUTS, FeeModules, extract_valid_offers

Snapshots = Mapping[str, DataFrame]


def cast_seq_columns(df: DataFrame) -> DataFrame:
    """Cast the sequence number columns of a job's output to the type used in the input tables."""
    seq_columns = [
        field.name for field in df.schema if field.dataType == schemas.SEQ_TYPE
    ]
    return df.withColumns({name: df[name].cast(schemas.LONG) for name in seq_columns})


class Tables:
    """Reads the tables in a folder with their declared schemas.

    Tables in `overrides`, such as database snapshots, replace the stored tables of the same name.
    Their missing columns are filled with nulls.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, overrides: Snapshots | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._given = overrides or {}

    def read(self, name: str) -> DataFrame:
        """Read a table by its name in `schemas.TABLES`."""
        if name in self._given:
            return self._given[name].to(schemas.TABLES[name])
        reader = self.spark.read.schema(schemas.TABLES[name])
        return reader.parquet(f"{self.data_dir}/{name}.parquet")

    @cached_property
    def messages(self) -> DataFrame:
        """The raw topic messages, repartitioned if needed to parallelize parsing."""
        return repartition_if_small(self.read("topic_messages"), "seq")

    @cached_property
    def publications(self) -> DataFrame:
        """The snapshot of all publications, including free ones."""
        return self.read("publications")

    @cached_property
    def collects(self) -> DataFrame:
        """The archived purchases that predate the ledger."""
        return self.read("collects")

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger written by previous runs."""
        return self.read("stored_ledger")

    @cached_property
    def fee_modules(self) -> FeeModules:
        """The fee type of each fee module contract. There is one contract per layout."""
        rows = self.read("fee_modules").take(len(LAYOUTS) + 1)
        if len(rows) > len(LAYOUTS) or any(row.fee_type not in LAYOUTS for row in rows):
            raise ValueError(
                f"fee_modules must have one row per fee type in {sorted(LAYOUTS)}"
            )
        return {row.module_address: row.fee_type for row in rows}

    @cached_property
    def offers(self) -> DataFrame:
        """The snapshot's valid paid publications with their terms."""
        return extract_valid_offers(self.publications, self.fee_modules)

    @cached_property
    def live_events(self) -> DataFrame:
        """The validated topic events, excluding snapshots."""
        return validate_events(parse_messages(self.messages), self.fee_modules)

    def snapshots(self, *names: str) -> dict[str, DataFrame]:
        """Read the named snapshots (default: all four)."""
        return {name: self.read(name) for name in names or wire.SNAPSHOT_FORMATS}

    def settings(self, *names: str) -> Settings:
        """Load settings from the named snapshots (default: all three settings snapshots)."""
        names = names or ("currencies", "treasuries", "treasury_fees")
        return Settings.of_snapshots(self.snapshots(*names))

    def events(self, *names: str) -> DataFrame:
        """Return validated events from the topic and the named snapshots (default: all four)."""
        envelopes_df = union_snapshots_and_messages(
            self.snapshots(*names), self.messages
        )
        return drop_raw_columns(validate_events(envelopes_df, self.fee_modules))
