"""Test idempotent writes, failure handling and compaction in the Parquet sinks."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, struct, to_json

from tests.builders import frame, sale
from tollbook.schemas import LEDGER
from tollbook.sinks.editions import publish, read_published
from tollbook.sinks.log import BatchLog, UpdateLog


def make_failing_df(df):
    return df.filter(raise_error(to_json(struct("*"))).isNull())


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(2), path)
    with pytest.raises(PySparkException):
        publish(make_failing_df(spark.range(5)), path)
    assert ids(read_published(spark, path)) == [0, 1]
    assert ids(publish(spark.range(3), path)) == [0, 1, 2]


def test_batch_writes_are_idempotent_and_uncommitted_batches_are_ignored(
    spark, tmp_path
):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    assert (log.next_number(), ids(log.read())) == (0, [])
    log.write(0, spark.range(1))
    with pytest.raises(PySparkException):
        log.write(1, make_failing_df(spark.range(5)))
    assert log.next_number() == 1
    assert (
        ids(log.write(1, spark.range(1, 2))) == ids(log.write(1, spark.range(9))) == [1]
    )
    assert (ids(log.read()), ids(log.read(before=1))) == ([0, 1], [0])


def test_batch_id_reset_raises_to_prevent_data_loss(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.write(5, spark.range(1))
    with pytest.raises(ValueError, match="checkpoint"):
        log.write(1, spark.range(2))


def test_compaction_keeps_batches_readable_and_deletes_only_current_run_dirs(
    spark, tmp_path
):
    BatchLog(spark, str(tmp_path), "id bigint").write(0, spark.range(1))
    [previous_run_dir] = tmp_path.iterdir()
    log = BatchLog(spark, str(tmp_path), "id bigint")
    log.merge_width = 2
    for batch_id in range(1, 12):
        log.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert (ids(log.read()), ids(log.read(before=5))) == ([*range(12)], [*range(5)])
    assert ids(log.read_batch(3)) == [3]
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 4
    assert previous_run_dir.exists() and len(list(tmp_path.iterdir())) < 12


def test_compaction_drops_superseded_rows(spark, tmp_path):
    log = UpdateLog(spark, str(tmp_path), "key int, id bigint", ["key"])
    log.merge_width = 3
    for batch_id in range(4):
        log.write(batch_id, frame(spark, [(batch_id % 2, batch_id)], log.schema))
    assert (ids(log.read()), ids(log.current()), ids(log.current(3))) == (
        [1, 2, 3],
        [2, 3],
        [1, 2],
    )


def make_versioned_rows(spark, *blocks_and_seqs):
    rows = [sale("0xa", blk_num=block, idx=seq) for block, seq in blocks_and_seqs]
    return frame(spark, rows, LEDGER).withColumn("seq", col("idx").cast("bigint"))
