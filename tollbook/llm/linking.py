"""Shared near-duplicate helpers: compare pairs within buckets, then cluster the matches.

Exact duplicates are collapsed into one *node* first, so they add no cost to later steps.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    lpad,
    unhex,
    when,
    xxhash64,
)

from tollbook.llm.texts import map_batches
from tollbook.operators.components import connected_components
from tollbook.operators.relational import skew_join

# Distributed graph contraction stops at this many edges, and a single task resolves the rest.
_MAX_LOCAL_EDGES = 200_000


def hash_content(content: Column | str) -> Column:
    """Return a 16-byte fingerprint of `content`."""
    hex_hashes = (lpad(F.hex(xxhash64(lit(seed), content)), 16, "0") for seed in (1, 2))
    return unhex(concat(*hex_hashes))


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given (`src`, `dst`) edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _resolve_components_locally(edges: DataFrame) -> DataFrame:
    def find_leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        table = pa.Table.from_batches(batches)
        endpoints = pc.dictionary_encode(
            pa.concat_arrays(table["src"].chunks + table["dst"].chunks)
        )
        roots = find_local_roots(
            len(endpoints.dictionary), *endpoints.indices.to_numpy().reshape(2, -1)
        )
        yield endpoints.dictionary, endpoints.dictionary.take(roots)

    return map_batches(edges.repartition(1), find_leaders, "node binary, leader binary")


def with_components(
    nodes: DataFrame, edges: DataFrame, last_edges: int = _MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each node with its connected `component` in the graph of (`src`, `dst`) edges."""
    labels = connected_components(edges, _resolve_components_locally, last_edges)
    labelled = nodes.join(labels, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def with_class_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `class_id`, the minimum `first_id` in each node's connected component."""
    labelled = with_components(nodes, edges)
    class_ids = labelled.groupBy("component").agg(F.min("first_id").alias("class_id"))
    return skew_join(labelled, class_ids, ["component"])


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
    chunk_size: int,
) -> DataFrame:
    """Compare each pair of members of a `bucket` in exactly one tile, unless both are `settled`.

    Each bucket is hash-partitioned into chunks with a total `size` of about `chunk_size`. A tile is
    a pair of chunks, so a bucket of any size is distributed across tasks without materializing a
    row per pair. `compare` receives a tile's members joined with their `payloads`, and the row
    indices of both chunks. The first chunk's rows come first, and chunks also pair with themselves.
    """

    def count_chunks(settled: bool) -> Column:
        capped_size = when(
            col("settled") == settled, least("size", lit(chunk_size))
        ).otherwise(0)
        return ceil(F.sum(capped_size) / chunk_size)

    bucket_stats = members.groupBy("bucket").agg(
        count_chunks(False).alias("open"),
        count_chunks(True).alias("closed"),
        count("*").alias("count"),
    )
    replicated = skew_join(
        members, bucket_stats.filter("count > 1 AND open > 0"), ["bucket"]
    ).selectExpr(
        *members.columns,
        "if(settled, open + pmod(hash(node), closed), pmod(hash(node), open)) AS chunk",
        "explode(sequence(0, if(settled, open, open + closed) - 1)) AS other",
    )
    tiles = replicated.withColumns(
        {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("chunk")
        chunk, low, high = (tile[name].to_numpy() for name in ("chunk", "low", "high"))
        return compare(
            tile, np.flatnonzero(chunk == low), np.flatnonzero(chunk == high)
        )

    tiles_with_payloads = tiles.drop("other", "size", "settled").join(payloads, "node")
    return tiles_with_payloads.groupBy("bucket", "low", "high").applyInArrow(
        compare_tile, schema
    )
