"""Keep the disk use of operators with many steps at that of their largest step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tollbook.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run an operator at once, and keep only its result, as a table in the shared folder.

    Each of its steps ends in a table, so no lost executor can make an earlier shuffle needed again.
    Spark therefore releases a step's shuffle files when it ends, and the tables go at the end.
    """

    @wraps(operator)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, operator.__name__.strip("_"))
        with scratch_scope(spark), _shuffle_cleanup_enabled(spark):
            result = operator(rows, *arguments, **options)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
