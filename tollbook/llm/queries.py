"""Jobs that run the corpus operators on a directory of Parquet tables with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, sha2, size

from tollbook.llm.chat import format_conversations
from tollbook.llm.embedding_dedup import near_duplicate_vectors
from tollbook.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    sample_self_labelled_pages,
)
from tollbook.llm.labelled import in_fold
from tollbook.llm.language import fit_profiles, identify_languages
from tollbook.llm.packing import pack_documents
from tollbook.llm.piece_model import load_piece_model
from tollbook.llm.quality_classifier import fit_quality_trees, score_quality
from tollbook.llm.quality_rules import apply_quality_rules, fit_ngram_model
from tollbook.llm.repeats import PASSAGE_WORDS, remove_repeats
from tollbook.llm.sentence_pieces import encode_documents
from tollbook.llm.weighted_minhash import find_near_duplicate_classes
from tollbook.operators.relational import repartition_if_small

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# Folds held out from training for evaluation, as (number of folds, fold index).
QUALITY_HELD_OUT = (3, 1)
LANGUAGE_HELD_OUT = (5, 0)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning by its first column if it is too small to use all cores."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    return repartition_if_small(df, df.columns[0])


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training labels for the quality models, excluding the held-out fold."""
    return spark.read.parquet(f"{folder}/labels.parquet").filter(
        ~in_fold(*QUALITY_HELD_OUT)
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = read_table(spark, data_dir, "pages")
    return extract_main_text(
        pages_df, fit_block_labeller(sample_self_labelled_pages(pages_df))
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping any that is a prefix of a longer one."""
    return format_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with boosted trees trained without the held-out labels."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = score_quality(
        docs_df, fit_quality_trees(docs_df, read_training_labels(spark, data_dir))
    )
    is_held_out = in_fold(*QUALITY_HELD_OUT).alias("held_out")
    return scored_df.select("doc_id", is_held_out, "score", "predicted")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words, symbols and repeats, and flag whether it passes the filters."""
    docs_df = read_table(spark, data_dir, "documents")
    flagged_df = apply_quality_rules(
        docs_df, fit_ngram_model(docs_df, read_training_labels(spark, data_dir))
    )
    return flagged_df.withColumn("held_out", in_fold(*QUALITY_HELD_OUT))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from profiles trained without the held-out documents."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HELD_OUT)
    predictions_df = identify_languages(
        docs_df, fit_profiles(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity >= 0.9 and keep the first per connected component."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to near-duplicate clusters using a weighted similarity threshold of 0.8."""
    return find_near_duplicate_classes(read_table(spark, data_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 400-byte substring and summarize what remains of each document.

    Repeated passages of over 50 words are also counted, since many are too short to be removed.
    """
    docs_df = read_table(spark, data_dir, "documents")
    passage_bytes = expr(
        "aggregate(passages, 0L, (sum, one) -> sum + one.end - one.start)"
    )
    return remove_repeats(docs_df, max_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        size("passages").cast("long").alias("n_passages"),
    )


def sentencepiece(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and check that they decode to the original text."""
    model = load_piece_model(get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir))
    encoded_df = encode_documents(read_table(spark, data_dir, "documents"), model)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each chunk."""
    docs_df = read_table(spark, data_dir, "documents")
    chunks_df = pack_documents(
        docs_df, get_tokenizer_path(BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
