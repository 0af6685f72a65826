"""Tests for weighted MinHash and random hyperplane LSH against brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import frame
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    documents,
    prose,
)
from tollbook.llm.arrays import mix64
from tollbook.llm.embedding_dedup import (
    choose_lsh_params,
    compute_max_hamming_distance,
    near_duplicate_vectors,
    compute_sketch_signs,
    compute_bucket_keys,
)
from tollbook.llm.linking import with_components
from tollbook.llm.weighted_minhash import (
    draw_consistent_samples,
    drop_near_duplicates,
    find_near_duplicate_classes,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def find_component_ids(num_nodes: int, edges) -> list[int]:
    component_ids = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(component_ids[node] for node in edge)
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return component_ids


def compute_expected_classes(texts: list[str | None]) -> list[int]:
    def count_shingles(text: str) -> Counter:
        words = text.lower().encode().split()
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    counts_by_text = {text or "": count_shingles(text or "") for text in texts}
    doc_frequency = Counter(
        shingle for counts in counts_by_text.values() for shingle in counts
    )

    def compute_weight(counts: Counter) -> float:
        idf_weights = (
            1 - math.log(doc_frequency[shingle], 1 + len(counts_by_text)) / 2
            for shingle in counts
        )
        return math.sumprod(counts.values(), idf_weights)

    total_weights = {
        text: compute_weight(counts) for text, counts in counts_by_text.items()
    }

    def is_near_duplicate(left: str, right: str) -> bool:
        smaller, larger = sorted((counts_by_text[left], counts_by_text[right]), key=len)
        intersection = compute_weight(smaller & larger)
        return (
            left == right
            or intersection
            >= 0.8 * (total_weights[left] + total_weights[right] - intersection)
            > 0
        )

    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if is_near_duplicate(texts[a] or "", texts[b] or "")
    ]
    return find_component_ids(len(texts), edges)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words, rng = text.split(), Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("size", [4, 600])
def test_sample_collision_rate_matches_weighted_jaccard_similarity(size):
    left, right = np.random.default_rng(size).lognormal(0, 1, (2, size))
    samples = [
        draw_consistent_samples(mix64(np.arange(size)), weights, 8_000)
        for weights in (left, right)
    ]
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.equal(*samples).mean() == pytest.approx(similarity, abs=0.02)


@pytest.mark.parametrize("chunk_shingles", [400_000, 900])
def test_clusters_match_brute_force_including_transitive_duplicates(
    spark, chunk_shingles
):
    texts = [
        apply_random_edits(prose(1, 200), seed % 4, seed) for seed in range(60)
    ] + [prose(2, 200)]
    for seed in range(60):
        texts.append(apply_random_edits(texts[-1], 1 + seed % 4, seed))
    clusters_df = find_near_duplicate_classes(
        documents(spark, texts), chunk_shingles=chunk_shingles
    )
    expected = compute_expected_classes(texts)
    assert 2 < len(set(expected)) < 60
    assert sorted(clusters_df.collect()) == [
        (n, class_id, n == class_id) for n, class_id in enumerate(expected)
    ]


def test_large_cluster_stays_intact_and_boilerplate_causes_no_matches(spark):
    near_duplicates = [f"{prose(1, 100)} {prose(100 + n, 5)}" for n in range(100)]
    # Any two of these have an unweighted Jaccard similarity of 0.83.
    boilerplate_texts = [f"{prose(2, 100)} {prose(300 + n, 10)}" for n in range(200)]
    actual = sorted(
        find_near_duplicate_classes(
            documents(spark, near_duplicates + boilerplate_texts)
        ).collect()
    )
    assert [row.class_id for row in actual] == [0] * 100 + [*range(100, 300)]


def test_clusters_edge_case_texts_and_keeps_one_row_per_cluster(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        "12  345 ?!",
        LONG_TEXT,
        f"{LONG_TEXT} more",
        LONG_TEXT[:900_000],
    ]
    docs = make_edge_case_documents(spark, texts, "node", "class_id", "key", "row")
    expected = compute_expected_classes(texts)
    actual = Counter(row[:2] for row in find_near_duplicate_classes(docs).collect())
    assert actual == Counter([*enumerate(expected), (0, 0), (None, 0)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        set(expected)
    )


@pytest.mark.parametrize("chunk_rows", [1_024, 16])
def test_near_duplicate_vectors_match_brute_force(spark, chunk_rows):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((40, 16))[
        np.r_[np.zeros(120, int), np.arange(160) % 40]
    ]
    vectors = (centroids + rng.random((280, 1)) * rng.normal(0, 0.6, (280, 16))).astype(
        "f4"
    )
    vectors = np.concatenate([vectors, vectors[[3] * 20]])
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    class_ids = find_component_ids(len(vectors), zip(*np.nonzero(adjacency)))
    embeddings_df = frame(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    assert sorted(
        near_duplicate_vectors(embeddings_df, chunk_rows=chunk_rows).collect()
    ) == [
        (n, adjacency[n].sum() - 1, class_id, n == class_id)
        for n, class_id in enumerate(class_ids)
    ]


def test_invalid_vectors_never_match_and_cosine_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [-math.inf],
    ] * 2
    rows = [
        (20, [1, 0, 0, 0]),
        (21, [9, 3, 3, 1]),
        (22, [9, -3, -3, -1.001]),
        (23, [1, 0, 0]),
    ]
    rows += [
        (24, [3e38, 3e38]),
        (24, [3e38, 3e38]),
        (None, [1e-40, 1e-40]),
        *enumerate(invalid_vectors),
    ]
    embeddings_df = frame(spark, rows, VECTORS_SCHEMA).withColumns(
        {"node": lit(1), "kept": lit(2)}
    )
    assert Counter(near_duplicate_vectors(embeddings_df).collect()) == Counter(
        [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 22, 23)]
        + [(20, 1, 20, True), (21, 1, 20, False), (None, 2, 24, False)]
        + [(24, 2, 24, True)] * 2
    )


@pytest.mark.parametrize("vectors", [0, 10**5, 10**10])
def test_miss_probability_does_not_grow_with_table_size(vectors):
    num_bits, num_tables = choose_lsh_params(vectors, 0.9, 1e-4)
    assert (
        vectors / 2**num_bits <= 256
        and (1 - 0.85643**num_bits) ** num_tables <= 1.01e-4
    )


@pytest.mark.parametrize("vectors", [10**3, 10**9])
def test_miss_rate_at_threshold_matches_target(vectors):
    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    anchors, negatives = map(
        normalize, np.random.default_rng(1).standard_normal((2, 20_000, 64))
    )
    orthogonal = normalize(
        negatives - anchors * (anchors * negatives).sum(axis=1, keepdims=True)
    )
    anchor_signs = compute_sketch_signs(anchors)
    positive_signs = compute_sketch_signs(
        0.9 * anchors + math.sqrt(1 - 0.9**2) * orthogonal
    )
    (num_bits, num_tables), max_distance = choose_lsh_params(
        vectors, 0.9, 0.01
    ), compute_max_hamming_distance(0.9, 0.01)
    collisions = [
        compute_bucket_keys(anchor_signs, n, num_bits)
        == compute_bucket_keys(positive_signs, n, num_bits)
        for n in range(num_tables)
    ]
    matched = np.any(collisions, axis=0) & (
        (anchor_signs != positive_signs).sum(axis=1) <= max_distance
    )
    assert 1 - matched.mean() == pytest.approx(0.008, abs=0.004)
    assert (anchor_signs != compute_sketch_signs(negatives)).sum(
        axis=1
    ).min() > max_distance


@pytest.mark.parametrize(
    "threshold, miss_rate", [(0, 0.01), (1.1, 0.01), (0.9, 0), (0.9, 1)]
)
def test_rejects_invalid_lsh_settings(threshold, miss_rate):
    with pytest.raises(ValueError):
        choose_lsh_params(100, threshold, miss_rate)


def test_long_chain_remains_one_component_after_graph_contraction(spark):
    node_ids = [number.to_bytes(2) for number in range(300)]
    edges = [(node_ids[n], node_ids[n + 2]) for n in range(297)]
    nodes_df = frame(spark, [(node_id,) for node_id in node_ids], "node binary")
    components_df = with_components(
        nodes_df, frame(spark, edges, "src binary, dst binary"), last_edges=60
    )
    assert sorted(
        Counter(row.component for row in components_df.collect()).values()
    ) == [1, 149, 150]


def test_empty_inputs_return_no_rows(spark):
    assert find_near_duplicate_classes(documents(spark, [])).isEmpty()
    assert near_duplicate_vectors(frame(spark, [], VECTORS_SCHEMA)).isEmpty()
