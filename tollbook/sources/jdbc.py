"""Read the four snapshots from the indexer's database over JDBC.

Column names in the source tables match the event field names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tollbook import schemas, wire
from tollbook.database import Database
from tollbook.operators.terms import FeeModules, is_paid

FETCH_SIZE = 10_000


def read_partitioned(
    spark: SparkSession, database: Database, table: str, row_id: str
) -> DataFrame:
    """Read a table over parallel connections, range-partitioned on the integer column `row_id`."""
    quoted_column = database.quote(row_id)
    bounds_query = f"SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table}"
    min_id, max_id = spark.read.load(
        format="jdbc", query=bounds_query, **database.options
    ).first()
    return spark.read.load(
        format="jdbc",
        dbtable=table,
        fetchsize=FETCH_SIZE,
        partitionColumn=row_id,
        lowerBound=min_id or 0,
        upperBound=(max_id or 0) + 1,
        numPartitions=database.connections,
        **database.options,
    )


def read_snapshots(
    spark: SparkSession,
    database: Database,
    fee_modules: FeeModules,
    table_prefix: str = "",
    row_id: str = "id",
) -> dict[str, DataFrame]:
    """Read each snapshot from the table named `table_prefix` plus its event type.

    Column pruning and the paid-publication filter are pushed down to the database. If `row_id` is
    empty, each table is read over a single connection and each row's id is a hash of its fields.
    """
    snapshots = {}
    for name, snapshot_format in wire.SNAPSHOT_FORMATS.items():
        table = table_prefix + snapshot_format.event_type
        if row_id:
            df = read_partitioned(spark, database, table, row_id)
            id_col = col(row_id)
        else:
            reader = spark.read.options(
                dbtable=table, fetchsize=FETCH_SIZE, **database.options
            )
            df = reader.load(format="jdbc")
            id_col = xxhash64(*snapshot_format.columns)
        if snapshot_format.event_type == wire.PUBLICATION:
            df = df.filter(is_paid(col("collectModule"), fee_modules))
        snapshots[name] = df.select(
            id_col.cast("bigint").alias("row_id"),
            *(
                col(field).try_cast(schemas.TABLES[name][column].dataType).alias(column)
                for field, column in snapshot_format.columns.items()
            ),
        )
    return snapshots
