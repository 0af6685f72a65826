"""Find near-duplicate texts by weighted MinHash over TF-IDF shingles.

Improved consistent weighted sampling (Ioffe, 2010) gives two vectors the same sample with a
probability equal to their weighted Jaccard similarity. Texts that match on a whole LSH band share a
bucket, and a candidate pair becomes an edge only if its exact similarity meets the threshold.

Each bucket's members are first compared with a pivot, its most representative member, which
connects a large group of near-duplicates in linear time. The pairs still in different components
are compared next, so the classes match those of an all-pairs comparison within every bucket.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    octet_length,
    struct,
    xxhash64,
)

from tollbook.llm.arrays import (
    GOLDEN_GAMMA,
    from_list_array,
    mix64,
    lengths_to_offsets,
    expand_ranges,
    sum_by_sequence,
    to_list_array,
)
from tollbook.llm.linking import (
    compare_in_tiles,
    hash_content,
    with_class_ids,
    with_components,
)
from tollbook.llm.shingles import compute_tfidf_vectors
from tollbook.llm.staging import staged
from tollbook.llm.texts import sanitize_text
from tollbook.operators.relational import skew_join
from tollbook.scratch import materialize, materialize_measured

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Near-duplicates inflate the document frequency of their own shingles. Without an IDF floor, those
# weights would approach zero, making larger clusters more likely to split.
IDF_FLOOR = 0.5
# The LSH false-negative rate is about 1 in 14,000 for a pair with similarity 0.8.
BANDS, BAND_ROWS = 24, 5

_SHINGLE_BATCH_SIZE = 256
_CHUNK_SHINGLES = 400_000
# Allow for floating-point error in weight sums, so a pair exactly at the threshold still matches.
_ROUNDING_FACTOR = 1 - 1e-12


def draw_consistent_samples(
    elements: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw samples from a weighted set, each as a hash of the element and its quantized weight.

    Random variables are derived from each element's hash, so they are consistent across sets.
    """
    salts, multipliers = (
        mix64(np.arange(2 * num_samples)).astype(np.uint32).reshape(2, num_samples) | 1
    )
    min_cost = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    columns = np.arange(num_samples)
    for start in range(0, len(elements), _SHINGLE_BATCH_SIZE):
        batch = elements[start : start + _SHINGLE_BATCH_SIZE]
        seeds = mix64(batch + np.arange(5, dtype=np.uint64)[:, None]).astype(np.uint32)
        bits = (seeds[:, :, None] ^ salts) * multipliers >> 9
        uniform = (bits.view(np.int32).astype(np.float32) + 0.5) / 2**23
        rate = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        log_weights = np.log(
            weights[start : start + _SHINGLE_BATCH_SIZE, None], dtype=np.float32
        )
        level = np.floor(log_weights / rate + uniform[4])
        cost = np.log(scale) - rate * (level - uniform[4] + 1)
        best = cost.argmin(axis=0)
        batch_samples = (
            batch[best]
            + level[best, columns].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
        )
        samples = np.where(cost[best, columns] < min_cost, batch_samples, samples)
        min_cost = np.minimum(min_cost, cost[best, columns])
    return samples


def _with_bands(vectors: DataFrame, bands: int, band_rows: int) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_band_hashes(
        shingles: pa.Array,
        weights: pa.Array,
        unique_hashes: pa.Array,
        unique_weights: pa.Array,
    ) -> pa.Array:
        hashes = np.zeros((len(shingles), bands), np.uint64)
        for row, (unique_hash, unique_weight) in enumerate(
            zip(unique_hashes.to_numpy(), unique_weights.to_numpy())
        ):
            # Shingles unique to this text are collapsed into one element with their total weight.
            elements = np.append(shingles[row].values.to_numpy(), unique_hash).view(
                np.uint64
            )
            element_weights = np.append(
                weights[row].values.to_numpy(), max(unique_weight, 1e-9)
            )
            samples = draw_consistent_samples(
                elements, element_weights, bands * band_rows
            )
            positions = np.arange(bands * band_rows, dtype=np.uint64)
            hashes[row] = (
                mix64(samples + positions).reshape(bands, band_rows).sum(axis=1)
            )
        return to_list_array(
            hashes.view(np.int64).ravel(), np.arange(len(shingles) + 1) * bands
        )

    unique_cols = xxhash64("node"), col("total") - col("shared")
    return vectors.withColumn(
        "bands", compute_band_hashes("shingles", "weights", *unique_cols)
    )


def _link_tile(
    tile: pa.Table, firsts: np.ndarray, seconds: np.ndarray, threshold: float
) -> pa.Table:
    """Return enough verified edges to connect all components with a matching pair in the tile."""
    (shingles, offsets), weights = (
        from_list_array(tile["shingles"]),
        from_list_array(tile["weights"])[0],
    )
    shared = tile["shared"].to_numpy()
    total = tile["total"].to_numpy()
    sizes = np.diff(offsets)
    prior_bands = from_list_array(tile["bands"])[0].reshape(len(tile), -1)[
        :, : tile["band"][0].as_py()
    ]
    labels = pd.factorize(tile["component"].to_numpy())[0]
    columns = pd.factorize(shingles)[0]
    dense_weights, edges = np.zeros(len(shingles)), []

    def meets_threshold(
        intersection: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return intersection >= threshold * (
            total[row] + total[candidates] - intersection
        )

    for row in firsts:
        candidates = seconds[(seconds > row) & (labels[seconds] != labels[row])]
        candidates = candidates[
            meets_threshold(
                np.minimum(shared[row], shared[candidates]), row, candidates
            )
        ]
        candidates = candidates[
            ~(prior_bands[candidates] == prior_bands[row]).any(axis=1)
        ]
        if not len(candidates):
            continue
        row_slice = slice(*offsets[row : row + 2])
        candidate_idx = expand_ranges(offsets[candidates], sizes[candidates])
        dense_weights[columns[row_slice]] = weights[row_slice]
        min_weights = np.minimum(
            dense_weights[columns[candidate_idx]], weights[candidate_idx]
        )
        dense_weights[columns[row_slice]] = 0
        matches = candidates[
            meets_threshold(
                sum_by_sequence(min_weights, lengths_to_offsets(sizes[candidates])),
                row,
                candidates,
            )
        ]
        matched_labels, first_match_idx = np.unique(labels[matches], return_index=True)
        edges += [(row, other) for other in matches[first_match_idx]]
        labels[np.isin(labels, matched_labels)] = labels[row]
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        [tile["node"].take(indices) for indices in endpoints], ["src", "dst"]
    )


def _links(vectors: DataFrame, threshold: float, chunk_shingles: int) -> DataFrame:
    def compare_members(members: DataFrame) -> DataFrame:
        link_fn = partial(_link_tile, threshold=threshold)
        edge_schema = "src binary, dst binary"
        projected = members.select(
            "node", "bucket", "band", "size", "component", "settled"
        )
        return materialize(
            compare_in_tiles(projected, vectors, link_fn, edge_schema, chunk_shingles)
        )

    members = vectors.selectExpr(
        "node",
        "size(shingles) + size(bands) AS size",
        "shared / total AS typical",
        "posexplode(bands) AS (band, bucket)",
    )
    pivots = members.groupBy("bucket").agg(
        F.max(struct("typical", "node"))["node"].alias("pivot"),
        count("*").alias("crowd"),
    )
    members = materialize(skew_join(members, pivots.where("crowd > 1"), ["bucket"]))
    pivot_groups = members.selectExpr(
        "node",
        "pivot AS bucket",
        "0 AS band",
        "size",
        "node AS component",
        "node != pivot settled",
    )
    edges = compare_members(pivot_groups.distinct())

    remaining = with_components(members.where("node != pivot AND crowd > 2"), edges)
    bucket_stats = (
        remaining.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("largest"),
            count("*").alias("components"),
        )
    )
    remaining = materialize(
        skew_join(remaining, bucket_stats.where("components > 1"), ["bucket"])
    )
    return edges.union(
        compare_members(remaining.withColumn("settled", expr("component = largest")))
    )


@staged
def _text_classes(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    width: int = SHINGLE_WORDS,
    idf_floor: float = IDF_FLOOR,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
    chunk_shingles: int = _CHUNK_SHINGLES,
) -> DataFrame:
    """Return each distinct text's `node`, minimum id (`first_id`), `component` and `class_id`."""
    texts = docs.select("doc_id", sanitize_text()).withColumn(
        "node", hash_content("text")
    )
    distinct_texts = texts.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.max(octet_length("text")).alias("bytes")
    )
    nodes, (num_texts, total_bytes) = materialize_measured(
        distinct_texts, array(count("*"), F.sum("bytes"))
    )
    # A text cannot match any other if its fraction of shared weight is below the threshold.
    min_similarity = threshold * _ROUNDING_FACTOR
    vectors = compute_tfidf_vectors(
        texts.drop("doc_id"),
        num_texts,
        total_bytes or 0,
        width,
        idf_floor,
        min_similarity,
    )
    signatures = materialize(
        _with_bands(materialize(vectors).hint("rebalance"), bands, band_rows)
    )
    return with_class_ids(
        nodes.drop("bytes"), _links(signatures, min_similarity, chunk_shingles)
    )


def find_near_duplicate_classes(docs: DataFrame, **settings) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the minimum id in its class) and `kept` flag.

    A class is a connected component of the similarity graph. `settings` accepts the similarity
    `threshold`, the shingle `width`, `idf_floor` (0 for plain IDF), `bands` and `band_rows`.
    Document frequencies count distinct texts, so exact duplicates do not change the result.

    Identical texts always share a class, and null is treated as the empty string. A text of fewer
    than `width` words is one shingle. Duplicate rows get the same result. A row with a null id is
    kept only if all ids in its class are null. Empty input returns no rows.
    """
    hashed_docs = docs.select("doc_id", hash_content(sanitize_text()).alias("node"))
    clustered_docs = skew_join(hashed_docs, _text_classes(docs, **settings), ["node"])
    return clustered_docs.selectExpr(
        "doc_id", "class_id", "doc_id <=> class_id AS kept"
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Deduplicate `docs` to one unchanged `kept` row per class of `find_near_duplicate_classes`."""
    min_id_texts = _text_classes(docs, **settings).where("first_id <=> class_id")
    canonical_keys = min_id_texts.groupBy("component").agg(
        F.min(struct("node", "first_id")).alias("key")
    )
    key = struct(
        hash_content(sanitize_text()).alias("node"), col("doc_id").alias("first_id")
    )
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return keyed_docs.join(canonical_keys, "key", "semi").select("row.*")
