"""Test near-duplicate vector detection against a brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.llm.corpus import create_df, with_conflicting_columns
from zoneflow.llm import embedding_dedup
from zoneflow.llm.cross_polytope import (
    CrossPolytopeHash,
    first_shared_bucket,
    hadamard_transform,
    normalize_rows,
)
from zoneflow.llm.embedding_dedup import near_duplicate_vectors

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, kind string"


def random_vectors_at_cosine(rng, centres: np.ndarray, cosine: float) -> np.ndarray:
    """Return one random unit vector per centre with exactly the given cosine similarity to it."""
    centres, orthogonal = normalize_rows(centres), rng.standard_normal(centres.shape)
    orthogonal = normalize_rows(
        orthogonal - centres * (centres * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * centres + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(
    vectors: np.ndarray, labels: np.ndarray, threshold: float = 0.93
) -> list[tuple]:
    unit_vectors = normalize_rows(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    component_ids, previous_ids = np.arange(len(unit_vectors)), None
    while not np.array_equal(component_ids, previous_ids):
        component_ids, previous_ids = (
            np.where(adjacency, component_ids, len(unit_vectors)).min(axis=1),
            component_ids,
        )
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(unit_vectors))
    ]


def found(spark, rows, **options) -> list[tuple]:
    options = {"label": "kind", **options}
    result_df = near_duplicate_vectors(
        with_conflicting_columns(create_df(spark, rows, EMBEDDING_SCHEMA)), **options
    )
    return [tuple(row) for row in result_df.orderBy("vec_id").collect()]


def build_embedding_rows(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    return [
        (i, vector.tolist(), str(label))
        for i, (vector, label) in enumerate(zip(vectors, labels))
    ]


@pytest.fixture(scope="module")
def crowds():
    """Return labelled test vectors.

    Includes a dense cluster inside a loose one, exact duplicates, a chain of near-duplicates,
    pairs just below and above the threshold, and unrelated vectors.
    """
    rng = np.random.default_rng(0)
    centre = rng.standard_normal((1, 48))
    unrelated = rng.standard_normal((150, 48))
    chain = [unrelated[:1]]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.95))
    loose_cluster = random_vectors_at_cosine(rng, centre.repeat(60, axis=0), 0.96)
    vectors = np.vstack(
        [
            random_vectors_at_cosine(rng, centre.repeat(120, axis=0), 0.999),
            loose_cluster,
            loose_cluster[:2].repeat(20, axis=0),
            *chain,
            random_vectors_at_cosine(rng, unrelated[50:100], 0.929),
            3 * random_vectors_at_cosine(rng, unrelated[100:], 0.931),
            unrelated,
        ]
    )
    return rng.permutation(vectors), rng.choice(["a", "b"], len(vectors), p=[0.9, 0.1])


@pytest.mark.parametrize("block_size", [16, 512])
def test_links_and_components_match_brute_force(session, crowds, block_size):
    rows = found(
        session, build_embedding_rows(*crowds), recall=0.99999, block_size=block_size
    )
    assert rows == brute_force_dedup(*crowds)


def test_passes_process_disjoint_buckets_without_losing_links(
    session, crowds, monkeypatch
):
    original_in_tiles = embedding_dedup._in_tiles
    buckets_per_pass = []

    def record_buckets(entries, block_size):
        buckets_per_pass.append(set(entries.select("label", "bucket").collect()))
        return original_in_tiles(entries, block_size)

    monkeypatch.setattr(embedding_dedup, "_in_tiles", record_buckets)
    monkeypatch.setattr(embedding_dedup, "_COMPONENTS_PER_CALL", 1)
    monkeypatch.setattr(embedding_dedup, "_COPIES_PER_PASS", 7)
    assert found(
        session, build_embedding_rows(*crowds), recall=0.99999, block_size=16
    ) == brute_force_dedup(*crowds)
    n_buckets = len(set.union(*buckets_per_pass))
    assert (
        sum(map(len, buckets_per_pass))
        == n_buckets
        > 2 * max(map(len, buckets_per_pass))
    )
    assert [
        session.conf.get(name, None)
        for name in embedding_dedup._SHUFFLE_CLEANUP_SETTINGS
    ] == [None]


def test_matches_brute_force_without_broadcast_joins(spark, crowds, no_broadcast):
    vectors, labels = (array[:200] for array in crowds)
    rows = found(
        spark, build_embedding_rows(vectors, labels), recall=0.99999, block_size=16
    )
    assert rows == brute_force_dedup(vectors, labels)


def test_recall_at_similarity_threshold(session):
    rng = np.random.default_rng(1)
    originals = rng.standard_normal((1500, 64))
    vectors = np.vstack([originals, random_vectors_at_cosine(rng, originals, 0.9301)])
    rows = found(session, build_embedding_rows(vectors, np.arange(3000)), label=None)
    assert {row[1] for row in rows} <= {0, 1}
    assert sum(row[1] for row in rows) / 3000 >= 0.97


def test_dense_cluster_skips_pairwise_comparison(session, monkeypatch):
    rng = np.random.default_rng(2)
    original_in_tiles = embedding_dedup._in_tiles
    split_counts = []

    def count_split_rows(*args):
        split_counts.append(
            (tiles_df := original_in_tiles(*args)).filter("is_cut").count()
        )
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_in_tiles", count_split_rows)
    vectors = random_vectors_at_cosine(
        rng, rng.standard_normal((1, 64)).repeat(3000, axis=0), 0.999
    )
    rows = found(session, build_embedding_rows(vectors, np.zeros(3000)), block_size=50)
    assert rows == [(i, 2999, 0, i == 0) for i in range(3000)]
    assert set(split_counts) == {0}


def test_handles_edge_case_rows(session):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(i, vector, "a") for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], "b")]
    rows += [
        (30, [1e300, 1e299], "a"),
        (31, [1e-300], "a"),
        (31, [1e-300], "a"),
        (31, None, "a"),
    ]
    rows += [(32, [-1.0, 0.0], "a"), (None, [1.0, 0.0], "a")]
    singletons = [(i, 0, i, True) for i in (*range(12), 20, 21, 22)]
    assert found(session, rows) == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
        (32, 0, 32, True),
    ]
    assert found(session, rows[:1]) == singletons[:1]
    assert found(session, []) == []


def test_hadamard_transform_matches_matrix_product():
    matrix = (-1.0) ** np.bitwise_count(np.arange(16)[:, None] & np.arange(16))
    values = np.random.default_rng(3).standard_normal((16, 5))
    assert hadamard_transform(values) == pytest.approx(matrix @ values)


@pytest.mark.parametrize("n_vectors", [10**4, 10**8])
def test_bucket_count_scales_with_input_size_and_preserves_recall(n_vectors):
    rng = np.random.default_rng(4)
    lsh = CrossPolytopeHash.fitting(n_vectors, 64, 0.93, 0.98)
    vectors = rng.standard_normal((1000, 64))
    buckets = lsh.buckets(vectors)
    assert n_vectors / (2 * lsh.width) ** lsh.n_hashes <= 64
    assert (
        first_shared_bucket(
            buckets, lsh.buckets(random_vectors_at_cosine(rng, vectors, 0.93))
        )
        >= 0
    ).mean() > 0.96
    assert (
        first_shared_bucket(buckets, np.roll(buckets, 1, axis=0)) >= 0
    ).mean() < 0.01
    assert np.array_equal(lsh.buckets(vectors[7:8]), buckets[7:8])
