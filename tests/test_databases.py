"""Test JDBC snapshots and targets. Derby runs in memory in Spark's JVM, so no server is needed."""

import uuid

import duckdb
import pytest
from pyspark.sql.functions import col

from tests.builders import FEE_MODULES, frame, sale
from tests.checks import assert_same_rows, connect_duckdb
from tollbook import wire
from tollbook.cli import main
from tollbook.database import Database
from tollbook.definitions import build_definition_query
from tollbook.operators.terms import is_paid
from tollbook.schemas import LEDGER
from tollbook.sinks.editions import read_published
from tollbook.sinks.jdbc import JdbcTarget, merge_statement, staging_statement
from tollbook.sources.jdbc import read_snapshots
from tollbook.sources.tables import Tables

PRIMARY_KEY = ', PRIMARY KEY ("pro_id", "hash", "log_idx")'


@pytest.fixture
def derby() -> Database:
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3)


def get_text_sql_type(column: str) -> str:
    """Return the Derby type for a string column.

    Spark sends null strings to Derby as CLOBs, which VARCHAR columns reject.
    """
    return (
        "CLOB"
        if column in ("collector", "mirr_addr", "pform_addr")
        else "VARCHAR(2000)"
    )


def create_table(database: Database, table: str, df, constraint: str = "") -> None:
    columns = (
        f'"{name}" {dtype.replace("string", get_text_sql_type(name))}'
        for name, dtype in df.dtypes
    )
    with database.statement(df.sparkSession) as statement:
        statement.execute(f"CREATE TABLE {table} ({', '.join(columns)}{constraint})")
        for row in df.collect():
            values = (
                "NULL" if v is None else f"'{v}'" if type(v) is str else str(v)
                for v in row
            )
            statement.execute(f"INSERT INTO {table} VALUES ({', '.join(values)})")


@pytest.fixture
def stored(spark, derby, odd_data):
    """Copy the edge-case snapshots to Derby tables `x_<event type>` and return the originals."""
    snapshots = Tables(spark, odd_data).snapshots()
    for name, snapshot_format in wire.SNAPSHOT_FORMATS.items():
        columns = (
            f"{column} AS {field}" for field, column in snapshot_format.columns.items()
        )
        df = snapshots[name].selectExpr("row_id AS id", *columns)
        create_table(derby, f"x_{snapshot_format.event_type}", df)
    return snapshots


@pytest.mark.parametrize(
    "job, target",
    [("ledger_insert_ignore", "insert_only"), ("ledger_restatement", "upsert")],
)
def test_batch_job_uses_database_config_from_cli(
    spark, derby, stored, odd_data, tmp_path, job, target
):
    create_table(derby, "ledger", Tables(spark, odd_data).ledger, PRIMARY_KEY)
    modules = ", ".join(
        f'"{address}" = {fee_type}' for address, fee_type in FEE_MODULES.items()
    )
    (config_path := tmp_path / "ledger.toml").write_text(f"""
        fee_modules = {{ {modules} }}
        snapshots = {{ url = "{derby.url}", table_prefix = "x_" }}
        {target} = {{ url = "{derby.url}", table = "ledger" }}
        """)
    main(
        [
            "run",
            job,
            "--data",
            odd_data,
            "--output",
            str(tmp_path),
            "--config",
            str(config_path),
        ]
    )
    result = read_published(spark, f"{tmp_path}/result").collect()
    assert_same_rows(
        result, connect_duckdb(odd_data).execute(build_definition_query(job)).fetchall()
    )
    assert not (tmp_path / "tables").exists()


def test_reads_snapshots_without_row_id_column(spark, derby, stored):
    rates_df = read_snapshots(spark, derby, FEE_MODULES, table_prefix="x_", row_id="")[
        "treasury_fees"
    ]
    data_df = rates_df.drop("row_id")
    assert_same_rows(
        data_df.collect(), stored["treasury_fees"].select(*data_df.columns).collect()
    )
    assert rates_df.select("row_id").distinct().count() == rates_df.count()


def test_snapshot_reads_are_partitioned_and_push_down_paid_filter(spark, derby, stored):
    stored["publications"] = stored["publications"].filter(
        is_paid(col("collect_module"), FEE_MODULES)
    )
    snapshots = read_snapshots(spark, derby, FEE_MODULES, table_prefix="x_")
    for name, df in snapshots.items():
        assert_same_rows(df.collect(), stored[name].select(*df.columns).collect())
    plan = snapshots["publications"]._jdf.queryExecution().executedPlan().toString()
    assert "numPartitions=3" in plan and "PushedFilters: [*In(collectModule" in plan


@pytest.mark.parametrize("update, blocks", [(False, [1, 4]), (True, [3, 4])])
def test_jdbc_target_keeps_first_write_on_insert_and_last_on_upsert(
    spark, derby, update, blocks
):
    def make_batch(*writes):
        rows = [sale(tx_hash, blk_num=seq) for tx_hash, seq in writes]
        return frame(spark, rows, LEDGER).withColumn("seq", col("blk_num"))

    column_mapping = {"block_time": "timestamp", "referral_fee": "referralFee"}
    empty_df = frame(spark, [], LEDGER).withColumnsRenamed(column_mapping)
    create_table(derby, "ledger", empty_df, PRIMARY_KEY)
    target = JdbcTarget(spark, derby, "ledger", update, column_mapping)
    target.write(make_batch(("0xa", 2), ("0xa", 1)))
    for _ in range(2):
        target.write(make_batch(("0xa", 3), ("0xb", 4)))
    written_df = spark.read.load(format="jdbc", dbtable="ledger", **derby.options)
    assert_same_rows(
        written_df.collect(),
        make_batch(*zip(["0xa", "0xb"], blocks)).drop("seq").collect(),
    )
    tables_query = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    assert spark.read.load(
        format="jdbc", query=tables_query, **derby.options
    ).collect() == [("LEDGER",)]


@pytest.mark.parametrize("update, value", [(False, "old"), (True, None)])
def test_postgresql_statements_run_on_duckdb(update, value):
    database = Database("jdbc:postgresql://example.org/books")
    conn = duckdb.connect()
    conn.execute("""CREATE TABLE ledger (id INT PRIMARY KEY, "myValue" TEXT)""")
    conn.execute("INSERT INTO ledger VALUES (1, 'old')")
    conn.execute(staging_statement(database, "ledger", "staged"))
    conn.execute("INSERT INTO staged VALUES (1, NULL), (2, 'new')")
    conn.execute(
        merge_statement(database, "ledger", "staged", ["id", "myValue"], ["id"], update)
    )
    assert conn.execute("FROM ledger ORDER BY id").fetchall() == [
        (1, value),
        (2, "new"),
    ]


@pytest.mark.parametrize(
    "update, action", [(False, "`id` = ledger.`id`"), (True, "`v` = s.`v`")]
)
def test_mysql_merge_updates_only_non_key_columns(update, action):
    database = Database("jdbc:mysql://example.org/books")
    assert merge_statement(
        database, "ledger", "staged", ["id", "v"], ["id"], update
    ) == (
        "INSERT INTO ledger (`id`, `v`) SELECT s.`id`, s.`v` FROM staged s "
        f"ON DUPLICATE KEY UPDATE {action}"
    )


def test_repr_does_not_expose_database_credentials(spark):
    # Dummy password used only in this test.
    database = Database(
        "jdbc:mysql://example.org/?password=made-up", {"password": "made-up"}
    )
    assert "made-up" not in repr(JdbcTarget(spark, database, "ledger", update=True))
