"""Fold assignment and size-limited sampling for labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from tollbook.llm.texts import sanitize_text
from tollbook.operators.relational import broadcast_if_small


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether CRC-32 of `doc_id` as a string, mod `num_folds`, is `fold`. False if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to `max_rows` distinct rows with the smallest hash of `key`, added as `lot`.

    Rows that are very unlikely to be selected are filtered out first to keep the shuffle small.
    """
    fraction = (2 * max_rows + 100) / max(
        df.select(xxhash64(key)).distinct().count(), 1
    )
    candidates = df.withColumn("lot", xxhash64(key)).filter(
        col("lot") / 2.0**64 + 0.5 <= fraction
    )
    return candidates.distinct().orderBy("lot", key).limit(max_rows)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` documents with their `quality` label by `doc_id` hash (`lot`).

    Labels other than 0 and 1 and labels with no matching document are ignored. Conflicting labels
    resolve to 0. Sampling runs on IDs alone, so only the sampled texts are retrieved.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality"))
    )
    valid_labels = valid_labels.toDF("doc_id", "quality").join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = sample_by_hash(valid_labels, "doc_id", max_rows)
    texts = docs.select("doc_id", sanitize_text())
    return texts.join(broadcast_if_small(sampled_labels, max_rows), "doc_id").distinct()
