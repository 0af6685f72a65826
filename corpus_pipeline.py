"""Turn raw documents into packed training sequences: filter, deduplicate and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Every stage except the last preserves the columns of `docs`,
including any extra ones. Null text is treated as empty, other nulls pass through, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tollbook.llm.language import fit_profiles, filter_known_languages
from tollbook.llm.packing import pack_documents
from tollbook.llm.quality_classifier import fit_quality_trees, filter_by_quality
from tollbook.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    get_tokenizer_path,
    read_training_labels,
)
from tollbook.llm.repeats import strip_repeated_passages
from tollbook.llm.weighted_minhash import drop_near_duplicates
from tollbook.operators.relational import repartition_if_small
from tollbook.scratch import materialize


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using boosted trees trained on the labelled data in `sf_dir`."""
    model = fit_quality_trees(
        _read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return filter_by_quality(repartition_if_small(docs, "doc_id"), model)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match no language in the `lang` column."""
    docs = repartition_if_small(docs, "doc_id")
    return filter_known_languages(docs, fit_profiles(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest ID in each cluster."""
    return drop_near_duplicates(repartition_if_small(docs, "doc_id"))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages (over 50 words, or 400+ bytes) and drop documents left empty."""
    stripped_df = strip_repeated_passages(repartition_if_small(docs, "doc_id"))
    return stripped_df.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its token IDs."""
    segments_df = pack_documents(docs, get_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("minhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = _read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
