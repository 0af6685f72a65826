"""TF-IDF vectors over word shingles, with corpus-wide document frequencies.

Texts are hash-partitioned into *blocks* of a few megabytes. Shingle counts are pre-aggregated per
block, then shuffled by hash *range* and summed. A shingle that occurs in every text therefore costs
one entry per block, and entries are shuffled as packed arrays instead of individual rows.

Each range returns only shingles that occur in two or more texts. The rest cannot match anything, so
a vector needs only their total weight.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, pmod, xxhash64

from tollbook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    find_run_offsets,
    sum_by_sequence,
    to_list_array,
    compute_window_hashes,
)
from tollbook.llm.texts import Texts, split_batches_by_size, map_batches
from tollbook.scratch import materialize

_BLOCK_BYTES = 1 << 23
# Each task deduplicates against this many recent texts before the shuffle. Remaining duplicates
# are dropped within each block.
_MAX_SEEN_TEXTS = 200_000


def _pack_sequences(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric sequences into a binary column, which Spark copies much faster than arrays."""
    return (
        Texts(values.view(np.uint8), offsets * values.itemsize)
        .to_arrow()
        .cast(pa.binary())
    )


def _unpack_sequences(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = Texts.of(column.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    seen: set[bytes] = set()
    for batch in split_batches_by_size(batches):
        if len(seen) > _MAX_SEEN_TEXTS:
            seen.clear()
        unseen = {
            node: index
            for index, node in enumerate(batch["node"].tolist())
            if node not in seen
        }
        seen.update(unseen)
        if unseen:
            batch = batch.take(list(unseen.values()))
            words, offsets = Texts.of(pc.utf8_lower(batch["text"])).words()
            yield batch["node"], _pack_sequences(
                words.hashes().astype(np.uint32), offsets
            )


def _count_terms(
    block: pa.Table, shingle_size: int
) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Yield the node, sorted distinct shingles and term frequencies of each distinct text."""
    for node, packed in dict(
        zip(block["node"].to_pylist(), block["words"].to_pylist())
    ).items():
        word_hashes = mix64(np.frombuffer(packed, np.uint32))
        shingles = np.sort(
            mix64(
                compute_window_hashes(word_hashes, min(shingle_size, len(word_hashes)))
            )
        )
        run_offsets = find_run_offsets(shingles)
        yield node, shingles[run_offsets[:-1]], np.diff(run_offsets)


def _sum_document_frequencies(cells: pa.Table) -> pa.Table:
    shingles, offsets = _unpack_sequences(cells["shingles"], np.uint64)
    codes = pd.factorize(shingles)[0]
    frequencies = np.bincount(codes, _unpack_sequences(cells["counts"], np.uint32)[0])[
        codes
    ]
    is_shared = frequencies > 1
    offsets = lengths_to_offsets(sum_by_sequence(is_shared, offsets))
    packed = _pack_sequences(shingles[is_shared], offsets), _pack_sequences(
        frequencies[is_shared], offsets
    )
    return pa.table([cells["block"], *packed], ["block", "shingles", "frequencies"])


def _find_shared_shingles(
    blocks: DataFrame, range_count: int, shingle_size: int
) -> DataFrame:
    """Return shingles found in multiple texts, with document frequencies, per block and range."""

    def count_block(block: pa.Table) -> pa.Table:
        shingles = np.concatenate(
            [doc_shingles for _, doc_shingles, _ in _count_terms(block, shingle_size)]
        )
        shingles.sort()
        run_offsets = find_run_offsets(shingles)
        shingles = shingles[run_offsets[:-1]]
        counts = np.diff(run_offsets).astype(np.uint32)
        range_ids = ((shingles >> 32) * range_count >> 32).view(np.int64)
        range_offsets = find_run_offsets(range_ids)
        keys = {
            "block": pa.repeat(block["block"][0], len(range_offsets) - 1),
            "range": range_ids[range_offsets[:-1]],
        }
        packed = {
            "shingles": _pack_sequences(shingles, range_offsets),
            "counts": _pack_sequences(counts, range_offsets),
        }
        return pa.table(keys | packed)

    partial_counts = blocks.groupBy("block").applyInArrow(
        count_block, "block long, range long, shingles binary, counts binary"
    )
    doc_frequencies = partial_counts.groupBy("range").applyInArrow(
        _sum_document_frequencies, "block long, shingles binary, frequencies binary"
    )
    return materialize(doc_frequencies.where(length("shingles") > 0))


def compute_tfidf_vectors(
    texts: DataFrame,
    text_count: int,
    text_bytes: int,
    shingle_size: int,
    min_idf: float,
    min_shared_ratio: float,
) -> DataFrame:
    """Vectorize the (`node`, `text`) rows that share at least `min_shared_ratio` of their weight.

    The input has `text_count` distinct texts totaling `text_bytes`. A shingle is `shingle_size`
    lowercase words, or all the words of a shorter text. Its weight is its term frequency times its
    IDF, ln((1 + text_count) / document frequency), scaled to range from `min_idf` to 1. Each vector
    contains the `shingles` that also occur in other texts, their `weights`, the sum of those
    weights (`shared`), and the sum of all the text's weights (`total`).
    """
    block_count = math.ceil((text_bytes + 256 * text_count + 1) / _BLOCK_BYTES)
    block_count = max(block_count, texts.sparkSession.sparkContext.defaultParallelism)
    words = map_batches(texts, _hash_words, "node binary, words binary").where(
        "length(words) > 0"
    )
    blocks = words.withColumn("block", pmod(xxhash64("node"), lit(block_count)))

    def vectorize_block(block: pa.Table, doc_frequencies: pa.Table) -> pa.Table:
        shingle_index = pd.Index(
            _unpack_sequences(doc_frequencies["shingles"], np.uint64)[0]
        )
        # Append a default frequency of 1 for shingles unique to one text, whose lookup returns -1.
        frequencies = np.append(
            _unpack_sequences(doc_frequencies["frequencies"], np.float64)[0], 1
        )
        idf = 1 - (1 - min_idf) * np.log(frequencies) / np.log(1 + text_count)
        nodes = []
        totals = []
        shingles = [np.zeros(0, np.uint64)]
        weights = [np.zeros(0)]
        for node, doc_shingles, counts in _count_terms(block, shingle_size):
            indices = shingle_index.get_indexer(doc_shingles)
            tfidf = counts * idf[indices]
            is_shared = indices >= 0
            if tfidf[is_shared].sum() >= min_shared_ratio * tfidf.sum():
                nodes.append(node)
                totals.append(tfidf.sum())
                shingles.append(doc_shingles[is_shared])
                weights.append(tfidf[is_shared])
        offsets = np.cumsum([len(doc_shingles) for doc_shingles in shingles])
        flat_weights = np.concatenate(weights)
        return pa.table(
            {
                "node": pa.array(nodes, pa.binary()),
                "shingles": to_list_array(
                    np.concatenate(shingles).view(np.int64), offsets
                ),
                "weights": to_list_array(flat_weights, offsets),
                "shared": sum_by_sequence(flat_weights, offsets),
                "total": pa.array(totals, pa.float64()),
            }
        )

    doc_frequencies = _find_shared_shingles(blocks, block_count, shingle_size).groupBy(
        "block"
    )
    fields = "node binary, shingles array<long>, weights array<double>, shared double, total double"
    return (
        blocks.groupBy("block")
        .cogroup(doc_frequencies)
        .applyInArrow(vectorize_block, fields)
    )
