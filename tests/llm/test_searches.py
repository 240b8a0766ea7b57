"""Test exact and approximate vector search against brute force."""

import math

import numpy as np
import pytest

from tests.llm.corpus import create_df, with_conflicting_columns
from zoneflow.llm.neighbours import PartitionIndex
from zoneflow.llm.routing import (
    MAX_IMBALANCE,
    partition_graph,
    normalize_vectors,
    build_knn_graph,
)
from zoneflow.llm.top_k import top_k_inner_products
from zoneflow.llm.vectors import Tiling

SMALL_TILES = Tiling(rows=40, queries=7)
INVALID_VECTORS = [
    (1000, None),
    (1010, [1.0, None]),
    (1020, [math.nan] * 8),
    (1030, [-math.inf, 1.0]),
    (None, [1.0] * 8),
]


def embeddings(session, rows):
    return with_conflicting_columns(
        create_df(session, rows, "vec_id long, embedding array<double>")
    )


def generate_edge_case_vectors() -> dict[int, list[float]]:
    """Generate vectors by ID. A third are duplicates of one vector; some are zero, empty or short."""
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(150, 8)).tolist()))
    vectors |= dict.fromkeys(range(0, 150, 3), vectors[0])
    return vectors | {200: [0.0] * 8, 210: [], 220: [1.0, -2.0], -10: [-1.0] * 8}


def brute_force_top_k(vectors, query_ids, k, similarity_fn):
    padded = {
        vec_id: np.pad(vector, (0, 8 - len(vector)))
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id in sorted(query_ids):
        scores = [
            (-similarity_fn(padded[query_id], vector), vec_id)
            for vec_id, vector in padded.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def cosine(a, b):
    return (a * b).sum() / (np.linalg.norm(a) * np.linalg.norm(b))


@pytest.mark.parametrize(("scale", "buckets"), [(256, 1024), (1, 4), (1e8, 1 << 16)])
def test_top_k_is_exact_with_ties_and_edge_case_rows(session, scale, buckets):
    vectors = generate_edge_case_vectors()
    df = embeddings(session, [*vectors.items(), *INVALID_VECTORS, (20, vectors[20])])
    result_df = top_k_inner_products(
        df, df.filter("vec_id % 10 = 0"), 5, scale, buckets, SMALL_TILES
    )

    def quantized_inner_product(a, b):
        return sum(math.floor(scale * x) * math.floor(scale * y) for x, y in zip(a, b))

    expected = brute_force_top_k(
        vectors,
        [vec_id for vec_id in vectors if vec_id % 10 == 0],
        5,
        quantized_inner_product,
    )
    assert sorted(result_df.collect()) == expected


def test_top_k_handles_small_and_empty_inputs_and_raises_on_overflow(session):
    small_df = embeddings(session, [(1, [1.0]), (2, [-1.0]), (3, [0.5])])
    empty_df = embeddings(session, [])
    result_df = top_k_inner_products(small_df, small_df.filter("vec_id = 1"), 5)
    assert sorted(result_df.collect()) == [(1, 1, 3, 256 * 128), (1, 2, 2, -256 * 256)]
    assert top_k_inner_products(empty_df, empty_df, 5).collect() == []
    overflow_df = embeddings(session, [(1, [1e30]), (2, [1e30])])
    with pytest.raises(ValueError, match="64 bits"):
        top_k_inner_products(overflow_df, overflow_df, 1)


def test_outliers_are_scored_when_inner_product_does_not_overflow(session):
    df = embeddings(
        session,
        [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 1e15]), (3, [-1.0, 1e300])],
    )
    result_df = top_k_inner_products(df, df.filter("vec_id = 0"), 5)
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 32_768),
        (0, 2, 2, 0),
        (0, 3, 3, -65_536),
    ]


def test_probing_all_partitions_is_exact_with_ties_and_edge_case_rows(session):
    vectors = generate_edge_case_vectors()
    df = embeddings(session, [*vectors.items(), *INVALID_VECTORS, (20, vectors[20])])
    index = PartitionIndex.build(df, n_parts=4, sample_size=60, tiling=SMALL_TILES)
    actual = sorted(index.search(df.filter("vec_id % 10 = 0"), 5, probes=4).collect())

    nonzero_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if any(vector)
    }
    expected = brute_force_top_k(
        nonzero_vectors,
        [vec_id for vec_id in nonzero_vectors if vec_id % 10 == 0],
        5,
        cosine,
    )
    assert index.rows.count() == len(nonzero_vectors)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_few_probes_reach_high_recall_on_clustered_data(session):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 8))[np.arange(1500) % 20] + 0.3 * rng.normal(
        size=(1500, 8)
    )
    vectors = dict(enumerate(points.tolist()))
    df = embeddings(session, list(vectors.items()))
    index = PartitionIndex.build(df, n_parts=16, sample_size=600)
    n_probes = index.probes_for(5, recall=0.95)
    result_df = index.search(df.filter("vec_id % 29 = 0"), 5, n_probes).select(
        "query_id", "vec_id"
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(
            vectors, range(0, 1500, 29), 5, cosine
        )
    }
    assert n_probes <= 4
    assert len(expected.intersection(result_df.collect())) >= 0.9 * len(expected)


def test_multilevel_index_keeps_rows_scanned_sublinear(session):
    scan_counts = []
    for n_rows in (1000, 8000):
        rng = np.random.default_rng(3)
        points = rng.normal(size=(n_rows // 20, 8)).repeat(20, axis=0)
        points = normalize_vectors(points + 0.1 * rng.normal(size=points.shape))
        df = embeddings(session, list(enumerate(points.tolist())))
        index = PartitionIndex.build(df, sample_size=256, part_size=150)
        n_probes = index.probes_for(5, recall=0.95)
        queries_df = df.filter("vec_id % 10 = 0")
        actual = set(
            index.search(queries_df, 5, n_probes).select("query_id", "vec_id").collect()
        )
        expected = [
            (i, vec_id)
            for i in range(0, n_rows, 10)
            for vec_id in np.argsort(-points @ points[i])[1:6]
        ]
        assert (
            len(actual.intersection(expected)) >= 0.9 * len(expected)
            and index.rows.count() == n_rows
        )
        scan_counts.append(index.rows_scanned(queries_df, n_probes))
    assert index.levels and scan_counts[1] < 2 * scan_counts[0]


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = normalize_vectors(np.random.default_rng(2).normal(size=(1000, 4)))
    neighbours = build_knn_graph(points, 8)
    partition_ids = partition_graph(points, neighbours, 10)
    assert np.abs(np.bincount(partition_ids) - 100).max() <= 100 * MAX_IMBALANCE + 1
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.2


def test_search_handles_small_and_empty_indexes(session):
    small_df = embeddings(
        session, [(1, [1e300, 0.0]), (2, [-1e-300, 0.0]), (3, [0.0, 2.0])]
    )
    result_df = PartitionIndex.build(small_df, n_parts=3).search(
        small_df.filter("vec_id = 1"), 5, probes=1
    )
    assert sorted(result_df.collect()) == [(1, 1, 3, 0.0), (1, 2, 2, -1.0)]
    empty_index = PartitionIndex.build(embeddings(session, []))
    assert (
        empty_index.search(small_df, 5, empty_index.probes_for(5, 0.9)).collect() == []
    )
