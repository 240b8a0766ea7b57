"""Approximate nearest neighbour search by cosine similarity, over learned partitions.

A classifier assigns each row to its most probable partition. A query probes several of its most
probable partitions, whose rows are reranked by exact cosine similarity. The number of probes needed
for a given recall depends on the data, so the index measures recall against brute-force search.

Oversized partitions are split recursively, each by its own classifier that a task trains on a
sample of that partition. Queries traverse these levels with beam search. This bounds the partition
size, and the number of levels grows logarithmically with the row count.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.routing import Router, rescale_vectors
from zoneflow.llm.texts import with_computed_columns
from zoneflow.llm.training import sample_rows
from zoneflow.llm.vectors import (
    Tile,
    Tiling,
    as_matrix,
    top_k_per_query,
    finite_vectors,
)
from zoneflow.operators.joins import join_lookup
from zoneflow.workspace import materialize

# Upper bound on the rounding error of cosine similarities computed by a matrix product.
_ROUNDING_TOLERANCE = 1e-12
_PAIRS_PER_BATCH = 16_384
_SAMPLES_PER_PARTITION = 32
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PartitionIndex:
    """A partitioned vector index. ``rows`` holds ``(vec_id, vector, part)`` for each valid vector.

    For both indexed rows and queries, null ids are skipped, as are vectors that are null, empty,
    all zero or contain a null or non-finite component. Ids are deduplicated, and short vectors are
    zero-padded. Other columns are not read, and an empty index returns no results.

    ``router`` assigns the top-level partitions. Each of ``levels`` has one row per child partition
    ``vec_id`` of a parent ``part``, with the bias and weights of the child's class in ``vector``.
    """

    rows: DataFrame
    router: Router
    tiling: Tiling
    levels: tuple[DataFrame, ...] = ()

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        n_parts: int | None = None,
        sample_size: int = 8192,
        degree: int = 10,
        tiling: Tiling = Tiling(),
        part_size: int = 4096,
    ) -> "PartitionIndex":
        """Index all vectors, training each classifier on at most about ``sample_size`` of them.

        By default the top level has sqrt(rows) / 4 partitions, capped to leave 32 sampled vectors
        per partition. Levels are added until partitions average at most ``part_size`` rows.
        """
        vectors = materialize(_filter_nonzero_vectors(embeddings))
        n_rows = vectors.count()
        fan_out = max(2, sample_size // _SAMPLES_PER_PARTITION)
        if n_parts is None:
            n_parts = min(math.isqrt(n_rows) // 4, fan_out)
        sample = sample_rows(vectors, F.col("vec_id"), sample_size).toArrow()
        router = Router.fit(as_matrix(sample["vector"]), n_parts, degree)
        rows = materialize(
            _route_to_partitions(vectors, router, 1).drop("probe", "log_p")
        )
        index = cls(rows, router, tiling)
        n_parts = router.n_parts
        prev_n_parts = 0
        # Duplicate vectors cannot be separated, so stop if a level adds no partitions.
        while n_rows > n_parts * part_size and n_parts > prev_n_parts:
            index = index._deepened(part_size, fan_out, sample_size, degree)
            n_parts, prev_n_parts = index.n_parts(), n_parts
        return index

    def n_parts(self) -> int:
        """Return the number of leaf partitions."""
        return self.levels[-1].count() if self.levels else self.router.n_parts

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` in ``probes`` partitions.

        ``queries`` has ``vec_id`` and ``embedding``. Rows are ranked by cosine similarity,
        self-matches are excluded, and ties go to the smaller id. ``probes`` is raised if the
        smallest partitions together hold too few rows, so a query gets fewer than ``k`` results
        only when the whole index is too small.
        """
        part_sizes = self.rows.groupBy("part").count()
        smallest_sizes = [size for _, size in part_sizes.orderBy("count").take(k + 1)]
        non_empty_parts = self.levels[0] if self.levels else part_sizes
        n_empty = (
            self.router.n_parts - non_empty_parts.select("part").distinct().count()
        )
        probes = max(
            probes, n_empty + 1 + int(np.searchsorted(np.cumsum(smallest_sizes), k + 1))
        )
        return self._nearest(self.rows, self._probed(_as_queries(queries), probes), k)

    def rows_scanned(self, queries: DataFrame, probes: int) -> float:
        """Return the average number of rows scanned per query."""
        probed_parts = self._probed(_as_queries(queries), probes).select(
            "query_id", "part"
        )
        with_sizes = join_lookup(
            probed_parts, self.rows.groupBy("part").count(), ["part"]
        )
        return with_sizes.selectExpr(
            "nvl(sum(count) / count(DISTINCT query_id), 0)"
        ).first()[0]

    def recall_by_probes(self, k: int, n_queries: int = 512) -> np.ndarray:
        """Return recall@k for 1, 2, ... probes.

        The ground truth comes from a brute-force search for ``n_queries`` sampled rows.
        """
        sample_key = F.struct("vec_id", F.lit("recall"))
        queries = sample_rows(self.rows, sample_key, n_queries).selectExpr(
            "vec_id AS query_id", "vector"
        )
        queries = materialize(queries)
        single_part = {"part": F.lit(0)}
        ground_truth = self._nearest(
            self.rows.withColumns(single_part), queries.withColumns(single_part), k
        )
        # Safe to broadcast: the ground truth has at most n_queries * k rows.
        neighbour_parts = self.rows.select("vec_id", "part").join(
            F.broadcast(ground_truth), "vec_id"
        )
        retrieved = neighbour_parts.join(
            self._probed(queries, self.n_parts()), ["query_id", "part"]
        )
        hits_by_probe = dict(retrieved.groupBy("probe").count().collect())
        cumulative_hits = np.bincount(
            [0, *hits_by_probe], [0, *hits_by_probe.values()]
        ).cumsum()
        return (
            cumulative_hits / cumulative_hits[-1]
            if hits_by_probe
            else np.ones(len(cumulative_hits))
        )

    def probes_for(self, k: int, recall: float) -> int:
        """Return the minimum number of probes whose measured recall is at least ``recall``."""
        return 1 + int(np.searchsorted(self.recall_by_probes(k), recall))

    def _nearest(self, rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        return top_k_per_query(
            self.tiling.apply(rows, queries, partial(_rerank, k=k), _MATCHES_SCHEMA), k
        )

    def _probed(self, queries: DataFrame, probes: int) -> DataFrame:
        beam = _route_to_partitions(queries, self.router, probes)
        for level in self.levels:
            beam = _expand_beam(beam, level, probes).join(queries, "query_id")
        return beam

    def _deepened(
        self, part_size: int, fan_out: int, sample_size: int, degree: int
    ) -> "PartitionIndex":
        """Return the index with one more level, targeting ``part_size / 2`` rows per partition."""

        def fit_child_router(sample: pa.Table) -> pa.Table:
            parent_id = sample["part"][0].as_py()
            n_children = sample["n_smaller"][0].as_py()
            weights = Router.fit(
                as_matrix(sample["vector"]), n_children, degree
            ).weights
            child_ids = parent_id * fan_out + np.arange(weights.shape[1])
            child_weights = np.roll(weights, 1, axis=0).T.tolist()
            return pa.table(
                {
                    "part": [parent_id] * len(child_ids),
                    "vec_id": child_ids,
                    "vector": child_weights,
                }
            )

        n_children = F.least(F.lit(fan_out), F.ceil(2 * F.col("count") / part_size))
        part_sizes = (
            self.rows.groupBy("part").count().withColumn("n_smaller", n_children)
        )
        uniform_hash = F.shiftrightunsigned(F.xxhash64("vec_id", "part"), 11) / 2.0**53
        level = materialize(
            join_lookup(self.rows, materialize(part_sizes), ["part"])
            .filter(uniform_hash * F.col("count") < sample_size)
            .groupBy("part")
            .applyInArrow(
                fit_child_router, "part long, vec_id long, vector array<double>"
            )
        )
        row_queries = self.rows.selectExpr(
            "vec_id AS query_id", "vector", "part", "0D AS log_p"
        )
        assignments = _expand_beam(row_queries, level, 1).selectExpr(
            "query_id AS vec_id", "part"
        )
        rows = materialize(self.rows.drop("part").join(assignments, "vec_id"))
        level = level.join(
            assignments.selectExpr("part AS vec_id").distinct(), "vec_id"
        )
        return replace(self, rows=rows, levels=(*self.levels, materialize(level)))


def _expand_beam(beam: DataFrame, level: DataFrame, probes: int) -> DataFrame:
    """Return ``(query_id, probe, part, log_p)`` for each query's most probable child partitions."""

    def route_tile(tile: Tile) -> list:
        router = Router(np.roll(tile.vectors.T, -1, axis=0))
        child_idx, log_p = router.likeliest(tile.query_vectors, probes)
        log_p += tile.per_query("log_p")[:, None]
        query_ids = np.repeat(tile.per_query("query_id"), child_idx.shape[1])
        return [query_ids, tile.ids[child_idx].ravel(), log_p.ravel()]

    beam = beam.withColumn("part", F.col("part").cast("long"))
    top_children = top_k_per_query(
        Tiling().apply(level, beam, route_tile, _MATCHES_SCHEMA), probes
    )
    return materialize(
        top_children.selectExpr(
            "query_id", "rank - 1 probe", "vec_id part", "score log_p"
        )
    )


def _as_queries(embeddings: DataFrame) -> DataFrame:
    return _filter_nonzero_vectors(embeddings).withColumnRenamed("vec_id", "query_id")


def _filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return finite_vectors(embeddings.filter(F.exists("embedding", lambda x: x != 0)))


def _route_to_partitions(vectors: DataFrame, router: Router, probes: int) -> DataFrame:
    """Explode each vector into its most probable partitions, with a zero-based ``probe`` rank."""

    def route_batch(batch: pa.Array) -> list:
        ranked = router.likeliest(as_matrix(batch), probes)
        return [
            pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
            for matrix in ranked
        ]

    routed = with_computed_columns(
        vectors, route_batch, F.col("vector"), "parts array<int>, odds array<double>"
    )
    exploded = routed.select("*", F.posexplode("parts").alias("probe", "part"))
    return exploded.selectExpr(
        *vectors.columns, "probe", "part", "odds[probe] AS log_p"
    )


def _rerank(tile: Tile, k: int) -> list:
    """Return each query's top ``k`` matches within a tile.

    Rounding in a matrix product varies by position, so it is only used to select candidates. Their
    similarities are recomputed pairwise, so identical vectors get identical scores in any tile.
    """
    queries = rescale_vectors(tile.query_vectors)
    vectors = rescale_vectors(tile.vectors)
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    )
    approx_scores = np.where(
        tile.is_own(), -np.inf, queries @ vectors.T / norm_products
    )
    kth = max(0, len(vectors) - k)
    thresholds = (
        np.maximum(np.partition(approx_scores, kth, axis=1)[:, kth], -1)
        - _ROUNDING_TOLERANCE
    )
    query_idx, row_idx = np.nonzero(approx_scores >= thresholds[:, None])

    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
        batch_slice = slice(start, start + _PAIRS_PER_BATCH)
        scores[batch_slice] = (
            queries[query_idx[batch_slice]] * vectors[row_idx[batch_slice]]
        ).sum(axis=1)
    scores /= norm_products[query_idx, row_idx]
    order = np.lexsort((row_idx, -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return [
        tile.per_query("query_id")[query_idx[top_k]],
        tile.ids[row_idx[top_k]],
        scores[top_k],
    ]
