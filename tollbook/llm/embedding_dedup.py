"""Find near-duplicate embeddings with random-hyperplane LSH (Charikar, 2002).

A vector's *sketch* holds the sign bits of 512 random projections, and each hash table buckets it by
a subset of those bits. Only the 64-byte sketch is shuffled for every table. The full vector is
fetched for a bucket only if a similar sketch collides with it there for the first time. Candidate
pairs are verified by exact cosine similarity, and matches are merged into connected components.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    count,
    exists,
    first,
    isnan,
    isnull,
    when,
)

from tollbook.llm.arrays import from_list_array
from tollbook.llm.linking import (
    compare_in_tiles,
    hash_content,
    find_local_roots,
    with_class_ids,
)
from tollbook.llm.staging import staged
from tollbook.llm.texts import Texts, get_fields_ddl, map_batches
from tollbook.operators.relational import skew_join, union_all
from tollbook.scratch import materialize, materialize_measured

SKETCH_BITS = 512

_BUCKET_ROWS, _CHUNK_ROWS = 256, 1_024
_MIN_BITS = 6
# Fraction of the false-negative budget for the Hamming distance filter. LSH bucketing gets the rest.
_SCREEN_SHARE = 0.1
# Process the hash tables in batches to limit shuffle data on disk.
_TABLES_PER_PASS = 16

_CandidatePairsFn = Callable[
    [pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def _compute_distance_probabilities(threshold: float) -> np.ndarray:
    """Return the probability of each Hamming distance for a pair exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    mismatch_prob = math.acos(threshold) / math.pi
    distances = np.arange(SKETCH_BITS + 1)
    combinations = np.array(
        [math.comb(SKETCH_BITS, distance) for distance in distances], float
    )
    return (
        combinations * mismatch_prob**distances * (1 - mismatch_prob) ** distances[::-1]
    )


def compute_max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Return the maximum Hamming distance between the sketches of a candidate pair."""
    tail_probs = np.cumsum(_compute_distance_probabilities(threshold)[::-1])
    return int((tail_probs > _SCREEN_SHARE * miss_rate).sum()) - 1


def choose_lsh_params(
    vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Choose enough key bits to keep buckets small and enough tables to stay within `miss_rate`."""
    if not 0 < miss_rate < 1:
        raise ValueError("The miss rate must lie between 0 and 1.")
    bits = max(_MIN_BITS, math.ceil(math.log2(max(vectors, 1) / _BUCKET_ROWS)))
    combinations = np.array(
        [math.comb(n, bits) for n in range(SKETCH_BITS, -1, -1)], float
    )
    miss_probs = _compute_distance_probabilities(threshold)
    tables = 0
    while miss_probs.sum() > (1 - _SCREEN_SHARE) * miss_rate:
        miss_probs = miss_probs * (1 - combinations / combinations[0])
        tables = tables + 1
    return bits, tables


def compute_sketch_signs(vectors: np.ndarray) -> np.ndarray:
    """Compute one sign bit per random hyperplane for each row of `vectors`."""
    return (
        vectors
        @ np.random.default_rng(0).standard_normal((vectors.shape[1], SKETCH_BITS))
        > 0
    )


@cache
def _select_hyperplanes(table: int, bits: int) -> np.ndarray:
    return np.random.default_rng(table).choice(SKETCH_BITS, bits, replace=False)


def compute_bucket_keys(signs: np.ndarray, table: int, bits: int) -> np.ndarray:
    """Compute a hash table's bucket key for each row returned by `compute_sketch_signs`."""
    return signs[:, _select_hyperplanes(table, bits)] @ (1 << np.arange(bits))


def _to_scaled_matrix(column: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    vectors = from_list_array(column)[0].astype(np.float64).reshape(len(column), -1)
    return np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])


def _compute_sketch(vector_col: str) -> Column:
    @arrow_udf("binary")
    def sketch_udf(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        signs = np.zeros((len(vectors), SKETCH_BITS), bool)
        for length in np.unique(lengths):
            signs[lengths == length] = compute_sketch_signs(
                _to_scaled_matrix(vectors.filter(lengths == length))
            )
        return pa.array(map(bytes, np.packbits(signs, axis=1)), pa.binary())

    return sketch_udf(vector_col)


def _sketches_to_bytes(sketches: pa.Array) -> np.ndarray:
    return Texts.of(sketches).data.reshape(-1, SKETCH_BITS // 8)


def _assign_buckets(vectors: DataFrame, tables: range, bits: int) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            signs = np.unpackbits(_sketches_to_bytes(batch["sketch"]), axis=1)
            for table in tables:
                bucket_cols = np.full(len(batch), table), compute_bucket_keys(
                    signs, table, bits
                )
                yield batch["node"], batch["length"], *bucket_cols

    sketches = vectors.selectExpr("node", "size(embedding) AS length", "sketch")
    bucketed = map_batches(
        sketches, hash_batches, "node binary, length int, table int, signs long"
    )
    return bucketed.selectExpr("node", "struct(signs, table, length) AS bucket")


def _find_candidate_pairs(
    tile: pa.Table, firsts: np.ndarray, seconds: np.ndarray, bits: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs within Hamming distance `reach` that did not collide in an earlier table."""
    sketches = _sketches_to_bytes(tile["sketch"].combine_chunks())
    distances = np.zeros((len(firsts), len(seconds)), np.uint16)
    for words in sketches.view(np.uint64).T:
        distances += np.bitwise_count(words[firsts, None] ^ words[seconds])
    rows, columns = np.nonzero((distances <= reach) & (firsts[:, None] < seconds))
    left = firsts[rows]
    right = seconds[columns]
    signs = np.unpackbits(sketches, axis=1)
    for table in range(tile["bucket"][0]["table"].as_py()):
        if not len(left):
            break
        keys = compute_bucket_keys(signs, table, bits)
        is_new = keys[left] != keys[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _screen_tile(
    tile: pa.Table,
    firsts: np.ndarray,
    seconds: np.ndarray,
    candidates: _CandidatePairsFn,
) -> pa.Table:
    """Return the bucket members that appear in a candidate pair and so need their full vectors."""
    endpoints = np.concatenate(candidates(tile, firsts, seconds))
    return tile.select(["node", "bucket"]).take(np.flatnonzero(np.bincount(endpoints)))


def _link_tile(
    tile: pa.Table,
    firsts: np.ndarray,
    seconds: np.ndarray,
    candidates: _CandidatePairsFn,
    threshold: float,
) -> pa.Table:
    """Return each linked node's component root and number of linked rows within the tile."""
    vectors = _to_scaled_matrix(tile["embedding"])
    copies = tile["copies"].to_numpy()
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    cosines = (
        vectors[firsts] @ vectors[seconds].T / np.outer(norms[firsts], norms[seconds])
    )
    left, right = candidates(tile, firsts, seconds)
    is_similar = (
        cosines[firsts.searchsorted(left), seconds.searchsorted(right)] >= threshold
    )
    left, right = left[is_similar], right[is_similar]
    degrees = np.bincount(
        np.r_[left, right], copies[np.r_[right, left]], len(tile)
    ).astype(np.int64)
    linked = np.flatnonzero(degrees)
    roots = find_local_roots(len(tile), left, right)
    edges = {"src": tile["node"].take(linked), "dst": tile["node"].take(roots[linked])}
    return pa.table(edges | {"links": degrees[linked]})


@staged
def _links(
    vectors: DataFrame,
    tables: range,
    bits: int,
    reach: int,
    threshold: float,
    chunk_rows: int,
) -> DataFrame:
    """Return the `_link_tile` output for pairs whose first collision is in one of `tables`."""

    def run_tiled(
        members: DataFrame, payloads: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        sized = materialize(members).selectExpr("*", "1 AS size", "false AS settled")
        return compare_in_tiles(sized, payloads, func, schema, chunk_rows)

    candidates = partial(_find_candidate_pairs, bits=bits, reach=reach)
    screen = partial(_screen_tile, candidates=candidates)
    link = partial(_link_tile, candidates=candidates, threshold=threshold)
    members = _assign_buckets(vectors, tables, bits)
    sketches = vectors.select("node", "sketch")
    screened = run_tiled(
        members, sketches, screen, get_fields_ddl(members, "node", "bucket")
    ).distinct()
    return run_tiled(
        screened, vectors.drop("first_id"), link, "src binary, dst binary, links long"
    )


def _is_valid_vector(vector_col: str) -> Column:
    min_value = array_min(vector_col)
    max_value = array_max(vector_col)
    is_finite = (min_value > -math.inf) & (max_value < math.inf) & ~isnan(max_value)
    return (
        is_finite & ((min_value != 0) | (max_value != 0)) & ~exists(vector_col, isnull)
    )


@staged
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    chunk_rows: int = _CHUNK_ROWS,
) -> DataFrame:
    """Group near-duplicate (`vec_id`, `embedding`) rows into connected components.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. Two rows are linked
    if their double-precision cosine similarity is at least `threshold`. Regardless of input size,
    the false-negative rate is at most `miss_rate` at the threshold and far lower for more similar
    pairs. Each component is identified by its smallest ID, and that row is marked as `kept`.

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, are never
    linked. Neither are vectors of different lengths. Duplicate rows link to each other like any
    identical vectors. Rows with a null ID are also linked, but are kept only if every ID in their
    component is null. An empty input returns no rows.
    """
    node = when(_is_valid_vector("embedding"), hash_content("embedding")).alias("node")
    hashed = embeddings.select("vec_id", node, "embedding")
    vectors, num_vectors = materialize_measured(
        hashed.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(count("*"), F.min("vec_id"), first("embedding"))
        .toDF("node", "copies", "first_id", "embedding")
        .withColumn("sketch", _compute_sketch("embedding"))
    )
    bits, tables = choose_lsh_params(num_vectors, threshold, miss_rate)
    max_distance = compute_max_hamming_distance(threshold, miss_rate)
    links = union_all(
        _links(
            vectors,
            range(start, tables)[:_TABLES_PER_PASS],
            bits,
            max_distance,
            threshold,
            chunk_rows,
        )
        for start in range(0, tables, _TABLES_PER_PASS)
    )
    degrees = links.groupBy(col("src").alias("node")).agg(F.sum("links").alias("links"))
    nodes = with_class_ids(
        vectors.drop("embedding").join(degrees, "node", "left"), links
    )
    return skew_join(hashed.drop("embedding"), nodes, ["node"], "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(class_id, vec_id) AS component_id",
        "vec_id <=> component_id AS kept",
    )
