"""JDBC targets for the ledger.

Spark's JDBC writer cannot upsert, so executors append rows to a staging table. A single SQL
statement then merges them into the target, inside the database and in one transaction.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tollbook.database import Database
from tollbook.operators.relational import first_per_key, last_per_key
from tollbook.schemas import LEDGER, LEDGER_COLUMNS, LEDGER_KEY
from tollbook.scratch import materialize
from tollbook.sinks.policy import WritePolicy
from tollbook.sinks.targets import Target
from tollbook.sources.jdbc import read_partitioned


def staging_statement(database: Database, target: str, staging: str) -> str:
    """Build SQL to create an empty staging table with the target's column types."""
    if database.speaks_mysql:
        return f"CREATE TABLE {staging} LIKE {target}"
    return f"CREATE TABLE {staging} AS SELECT * FROM {target} WITH NO DATA"


def merge_statement(
    database: Database,
    target: str,
    staging: str,
    columns: Sequence[str],
    keys: Sequence[str],
    update: bool,
) -> str:
    """Build SQL to insert staged rows with new keys and, if `update` is set, update existing ones."""
    columns, keys = (
        [database.quote(name) for name in names] for names in (columns, keys)
    )
    non_key_cols = [name for name in columns if name not in keys]
    target_cols = ", ".join(columns)
    source_cols = ", ".join(f"s.{name}" for name in columns)
    insert_sql = (
        f"INSERT INTO {target} ({target_cols}) SELECT {source_cols} FROM {staging} s"
    )

    def build_assignments(source: str) -> str:
        return ", ".join(f"{name} = {source}.{name}" for name in non_key_cols)

    if database.dialect == "postgresql":
        action = f"UPDATE SET {build_assignments('EXCLUDED')}" if update else "NOTHING"
        return f"{insert_sql} ON CONFLICT ({', '.join(keys)}) DO {action}"
    if database.speaks_mysql:
        # Avoid INSERT IGNORE, which also suppresses errors other than duplicate keys.
        action = build_assignments("s") if update else f"{keys[0]} = {target}.{keys[0]}"
        return f"{insert_sql} ON DUPLICATE KEY UPDATE {action}"
    merge_condition = " AND ".join(f"t.{name} = s.{name}" for name in keys)
    matched_clause = (
        f"WHEN MATCHED THEN UPDATE SET {build_assignments('s')} " if update else ""
    )
    return (
        f"MERGE INTO {target} t USING {staging} s ON {merge_condition} {matched_clause}"
        f"WHEN NOT MATCHED THEN INSERT ({target_cols}) VALUES ({source_cols})"
    )


@dataclass(frozen=True)
class JdbcTarget(Target):
    """A target backed by an existing table with a unique index on the ledger key.

    If `update` is set, rows are upserted (last write wins); otherwise the first write wins.
    `column_names` maps ledger column names to table column names where they differ.
    """

    spark: SparkSession
    database: Database
    table: str
    update: bool
    column_names: Mapping[str, str] = field(default_factory=dict)
    policy: WritePolicy = WritePolicy()

    def write(self, df: DataFrame) -> None:
        """Deduplicate ledger rows by key in `seq` order and merge them into the table."""
        deduplicate = last_per_key if self.update else first_per_key
        self.merge(deduplicate(df, LEDGER_KEY, "seq"))

    def merge(self, df: DataFrame) -> None:
        """Merge ledger rows into the table. Keys must be unique within `df`."""
        renamed = df.select(*LEDGER_COLUMNS).withColumnsRenamed(dict(self.column_names))
        self.policy.retrying(lambda: self._stage_and_merge(renamed))

    def load(self, df: DataFrame) -> DataFrame:
        keys = list(LEDGER_KEY)
        conflict_action = "updated" if self.update else "ignored"
        existing = self.read().select(*keys, lit(conflict_action).alias("action"))
        incoming = df.select(*keys).join(existing, keys, "left")
        actions = materialize(incoming.fillna("inserted", "action"))
        self.merge(df)
        loaded = self.read().join(actions, keys, "left").fillna("kept", "action")
        return loaded.select(*LEDGER_COLUMNS, "action")

    def read(self) -> DataFrame:
        column_map = dict(zip(LEDGER_COLUMNS, LEDGER_COLUMNS)) | dict(self.column_names)
        df = read_partitioned(
            self.spark, self.database, self.table, column_map["pro_id"]
        )
        typed_cols = (
            df[column_map[field.name]].cast(field.dataType) for field in LEDGER
        )
        return df.select(*typed_cols).toDF(*LEDGER_COLUMNS)

    def _stage_and_merge(self, df: DataFrame) -> None:
        database = self.database
        staging = f"{self.table}_{uuid.uuid4().hex[:12]}"
        keys = [self.column_names.get(name, name) for name in LEDGER_KEY]
        merge_sql = merge_statement(
            database, self.table, staging, df.columns, keys, self.update
        )
        # Fail fast on missing columns. This also makes Spark load the JDBC driver classes.
        target_df = self.spark.read.load(
            format="jdbc", dbtable=self.table, **database.options
        )
        target_df.select(*df.columns)
        with database.statement(self.spark) as statement:
            statement.execute(staging_statement(database, self.table, staging))
            try:
                df.write.save(
                    format="jdbc",
                    mode="append",
                    dbtable=staging,
                    batchsize=self.policy.rows,
                    numPartitions=database.connections,
                    **database.options,
                )
                statement.execute(merge_sql)
            finally:
                statement.execute(f"DROP TABLE {staging}")
