"""Find near-duplicate embeddings by bucketing them with LSH and verifying the candidate pairs.

Pairs are never materialized. For each vector, a task returns its number of verified links and one
edge of their spanning forest. A pair that collides in several buckets counts only in the first.

Skewed buckets stay cheap. Exact duplicates are hashed once. Vectors within half the threshold angle
of the same pivot form a *clique*: the triangle inequality guarantees that all its pairs are linked,
so they are counted without being compared. The rest of an oversized bucket is split into blocks,
and each pair of blocks (a *tile*) is compared separately.

The number of buckets per vector grows with the table. Buckets are therefore verified in several
passes, each cleaning up its shuffle files, so disk usage stays a fixed multiple of the table size.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.cross_polytope import (
    CrossPolytopeHash,
    first_shared_bucket,
    normalize_rows,
)
from zoneflow.llm.texts import with_computed_columns
from zoneflow.llm.vectors import as_matrix
from zoneflow.operators.graphs import connected_components
from zoneflow.operators.joins import broadcast_if_small, join_lookup
from zoneflow.workspace import materialize, session_settings, stored_for_now

_BUCKET_KEYS = ["label", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_block", "high_block"]
_LINKS_SCHEMA = "node long, n_links long, root long"

# Small buckets are batched into UDF calls of roughly this many vector components.
_COMPONENTS_PER_CALL = 500_000
_ROWS_PER_PRODUCT = 64
# Approximate number of copies of the vectors shuffled in each pass.
_COPIES_PER_PASS = 2

# Each step is materialized, so its shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    label: str | None = "label",
    recall: float = 0.98,
    block_size: int = 512,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each id in ``(vec_id, embedding)``.

    Two vectors are linked if they share a bucket, match on the ``label`` column (if given) and have
    a double-precision cosine similarity of at least ``threshold``. A pair exactly at the threshold
    collides with probability ``recall``, and closer pairs almost always do. ``component_id`` is the
    smallest id in the connected component, and ``kept`` flags that vector.

    A vector is invalid and has no links if it is null, empty or zero, has a null or non-finite
    component, or has a null label. Short vectors are zero-padded. Rows with a null id are dropped.
    For duplicate ids, the smallest valid ``(label, embedding)`` is used. Other columns are not
    read, and empty input yields no rows. ``block_size`` bounds the work per task and does not
    affect the hashing.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            f"Threshold and recall lie between 0 and 1, got {threshold}, {recall}"
        )
    with session_settings(embeddings.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        label_col = F.col(label) if label else F.lit(0)
        with stored_for_now(_deduplicate_by_id(embeddings, label_col)) as vectors:
            valid_df = vectors.filter("digest IS NOT NULL")
            lsh = _configure_lsh(valid_df, threshold, recall)
            nodes = materialize(
                _with_buckets(_collapse_exact_duplicates(valid_df), lsh)
            )
            digests = materialize(vectors.select("vec_id", "digest"))
        cliques = materialize(_find_cliques(nodes, threshold, block_size))
        verified_links = _verify_links_in_passes(
            nodes, cliques, lsh, threshold, block_size
        )
        links = reduce(DataFrame.unionByName, verified_links, _clique_links(cliques))
    return _assign_components(digests, nodes, links)


def _configure_lsh(
    vectors: DataFrame, threshold: float, recall: float
) -> CrossPolytopeHash:
    """Choose LSH parameters with buckets fine enough for the most frequent label."""
    sizes = vectors.groupBy("label").agg(
        F.expr("count(*) n"), F.expr("max(size(vector)) width")
    )
    n_vectors, width = sizes.selectExpr("nvl(max(n), 1)", "nvl(max(width), 1)").first()
    return CrossPolytopeHash.fitting(n_vectors, width, threshold, recall)


def _verify_links_in_passes(
    nodes: DataFrame,
    cliques: DataFrame,
    lsh: CrossPolytopeHash,
    threshold: float,
    block_size: int,
) -> Iterator[DataFrame]:
    """Verify one hash partition of the buckets per pass and yield its materialized links.

    Fewer passes are used if cores would otherwise be idle. The pass count does not affect the links.
    """
    entries = _explode_buckets(
        nodes.join(broadcast_if_small(cliques.drop("copies")), "node", "left")
    )
    n_copies = lsh.n_tables * lsh.n_probes
    n_calls = 1 + nodes.count() * n_copies * lsh.width // _COMPONENTS_PER_CALL
    n_cores = nodes.sparkSession.sparkContext.defaultParallelism
    n_passes = math.ceil(min(n_copies / _COPIES_PER_PASS, n_calls / n_cores))
    tile_hash = F.xxhash64(*_TILE_KEYS)
    group_key = F.when(F.col("is_cut"), tile_hash).otherwise(
        F.pmod(tile_hash, math.ceil(n_calls / n_passes))
    )
    for pass_idx in range(n_passes):
        pass_entries = entries.filter(
            F.pmod(F.xxhash64(*_BUCKET_KEYS), n_passes) == pass_idx
        )
        grouped = (
            _in_tiles(pass_entries, block_size)
            .withColumn("call", group_key)
            .groupBy("call")
        )
        links = grouped.applyInArrow(
            lambda tiles: _verify_links(tiles, lsh, threshold), _LINKS_SCHEMA
        )
        yield materialize(links)


def _deduplicate_by_id(embeddings: DataFrame, label: Column) -> DataFrame:
    """Return one ``(vec_id, label, vector, digest)`` per id; the last three are null if invalid."""
    # Cast float32 to float64 only inside the tasks, which halves the size of every shuffle.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark orders NaN above infinity, so this check rejects both.
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    content = F.when(is_valid, F.struct(label.alias("label"), vector.alias("vector")))
    return (
        embeddings.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(content).alias("content"))
        .selectExpr(
            "vec_id", "content.*", "unhex(sha2(to_json(content), 256)) AS digest"
        )
    )


def _collapse_exact_duplicates(vectors: DataFrame) -> DataFrame:
    """Collapse all ``copies`` of a label and vector into one ``node``, keyed by the smallest id."""
    return vectors.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.first("label").alias("label"),
        F.first("vector").alias("vector"),
    )


def _with_buckets(nodes: DataFrame, lsh: CrossPolytopeHash) -> DataFrame:
    def compute_buckets(vectors: pa.Array) -> list:
        buckets = lsh.buckets(as_matrix(vectors)).ravel()
        return [pa.FixedSizeListArray.from_arrays(buckets, lsh.n_tables * lsh.n_probes)]

    return with_computed_columns(
        nodes, compute_buckets, F.col("vector"), "buckets array<long>"
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", F.explode("buckets")).drop("buckets", "digest")


def _find_cliques(nodes: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Return ``(node, copies, clique)`` for nodes close to the pivot of an oversized bucket.

    A bucket's pivot is its first node in hash order, and each node is assigned to the first pivot
    within range. A dense cluster therefore forms one clique even if it spans several buckets.
    """
    sort_key = F.struct(F.xxhash64("node").alias("order"), "node")
    oversized_buckets = materialize(
        _explode_buckets(nodes)
        .groupBy(_BUCKET_KEYS)
        .agg(F.count("*").alias("size"), F.min(sort_key["order"]).alias("order"))
        .filter(F.col("size") > block_size)
        .drop("size")
    )
    candidates = nodes.select(
        sort_key["order"].alias("order"),
        sort_key.alias("lot"),
        F.col("vector").alias("at"),
    )
    pivots = materialize(
        candidates.join(broadcast_if_small(oversized_buckets), "order")
    )

    def compute_cosines(pairs: pa.StructArray) -> list:
        unit_vectors = normalize_rows(as_matrix(pa.concat_arrays(pairs.flatten())))
        return [(unit_vectors[: len(pairs)] * unit_vectors[len(pairs) :]).sum(axis=1)]

    pivot_pairs = join_lookup(_explode_buckets(nodes), pivots, _BUCKET_KEYS)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9
    return (
        with_computed_columns(
            pivot_pairs, compute_cosines, F.struct("vector", "at"), "cosine double"
        )
        .filter(F.col("cosine") >= half_angle_cosine)
        .groupBy("node", "copies")
        .agg(F.min("lot")["node"].alias("clique"))
    )


def _clique_links(cliques: DataFrame) -> DataFrame:
    sizes = cliques.groupBy("clique").agg(F.sum("copies").alias("size"))
    joined_df = join_lookup(cliques, sizes, ["clique"])
    return joined_df.selectExpr("node", "size - copies AS n_links", "clique AS root")


def _in_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Replicate each entry to every tile ``(low_block, high_block)`` that includes its block.

    The largest clique of an oversized bucket gets dedicated blocks, which are paired only with
    blocks outside that clique.
    """
    largest_clique = F.expr(
        "max(struct(IF(clique IS NULL, 0, count) AS n, clique)) AS top"
    )
    layouts = materialize(
        entries.groupBy(*_BUCKET_KEYS, "clique")
        .count()
        .groupBy(_BUCKET_KEYS)
        .agg(F.sum("count").alias("n"), largest_clique)
        .filter(F.col("n") > block_size)
        .selectExpr(
            *_BUCKET_KEYS,
            "top.clique AS main_clique",
            f"ceil(top.n / {block_size}) AS n_main",
            f"ceil((n - top.n) / {block_size}) AS n_other",
        )
    )
    block = "IF(in_main, n_other + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_other))"
    n_partners = "IF(in_main, n_other, nvl(n_other + n_main, 1))"
    return (
        join_lookup(entries, layouts, _BUCKET_KEYS, "left")
        .selectExpr("*", "nvl(clique = main_clique, false) AS in_main")
        .filter(f"{n_partners} > 0")
        .selectExpr("*", f"nvl({block}, 0) AS block")
        .selectExpr("*", f"explode(sequence(0, {n_partners} - 1)) AS partner")
        .selectExpr(
            *entries.columns,
            "block",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
            "n_other IS NOT NULL AS is_cut",
        )
    )


def _verify_links(
    tiles: pa.Table, lsh: CrossPolytopeHash, threshold: float
) -> pa.Table:
    """Return each linked node's link count and spanning-forest root within a batch of tiles."""
    tiles = tiles.sort_by([(name, "ascending") for name in _TILE_KEYS])
    vectors = as_matrix(tiles["vector"])
    node, copies, bucket = (
        tiles[name].to_numpy() for name in ("node", "copies", "bucket")
    )
    buckets = np.full((len(tiles), lsh.n_tables, lsh.n_probes), -1)
    n_links = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for first, second in _find_similar_pairs(tiles, normalize_rows(vectors), threshold):
        # Few vectors have links, so rehashing them is cheaper than shuffling all the hashes.
        endpoints = np.union1d(first, second)
        unhashed = endpoints[buckets[endpoints, 0, 0] < 0]
        buckets[unhashed] = lsh.buckets(vectors[unhashed])
        is_first_collision = (
            first_shared_bucket(buckets[first], buckets[second]) == bucket[first]
        )
        first = first[is_first_collision]
        second = second[is_first_collision]
        np.add.at(n_links, first, copies[second])
        np.add.at(n_links, second, copies[first])
        roots = _union_roots(roots, first, second)
    is_linked = n_links > 0
    return pa.table(
        {
            "node": node[is_linked],
            "n_links": n_links[is_linked],
            "root": node[roots[is_linked]],
        }
    )


def _find_similar_pairs(
    tiles: pa.Table, unit_vectors: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of same-tile pairs that reach the threshold, skipping same-clique pairs."""
    key_changed = [
        pc.not_equal(tiles[name][1:], tiles[name][:-1]).to_numpy()
        for name in _TILE_KEYS
    ]
    tile_id = np.append(0, np.cumsum(np.any(key_changed, axis=0)))
    block = tiles["block"].to_numpy()
    clique = tiles["clique"].fill_null(0).to_numpy()
    has_no_clique = tiles["clique"].is_null().to_numpy()
    is_diagonal_tile = pc.equal(tiles["low_block"], tiles["high_block"]).to_numpy()
    for start in range(0, len(tiles), _ROWS_PER_PRODUCT):
        batch = slice(start, start + _ROWS_PER_PRODUCT)
        end = np.searchsorted(tile_id, tile_id[batch][-1], side="right")
        first, second = (
            start
            + np.argwhere(
                unit_vectors[batch] @ unit_vectors[start:end].T >= threshold
            ).T
        )
        mask = (first < second) & (tile_id[first] == tile_id[second])
        mask &= is_diagonal_tile[first] | (block[first] != block[second])
        mask &= (
            has_no_clique[first]
            | has_no_clique[second]
            | (clique[first] != clique[second])
        )
        if mask.any():
            yield first[mask], second[mask]


def _union_roots(
    roots: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Merge the pairs with union-find and return each row's root; the lowest index becomes the root."""
    while (roots[first] != roots[second]).any():
        pair_roots = roots[first], roots[second]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _assign_components(
    digests: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    edges = links.filter("node != root").selectExpr("node AS a", "root AS b").distinct()
    duplicates = materialize(
        nodes.select("digest", "node", "copies")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .filter("copies > 1 OR n_links > 0")
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + nvl(n_links, 0) AS n_links",
            "nvl(component, node) AS lowest",
        )
    )
    return join_lookup(digests, duplicates, ["digest"], "left").selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(lowest, vec_id) AS component_id",
        "nvl(lowest, vec_id) = vec_id AS kept",
    )
