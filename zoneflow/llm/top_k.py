"""Exact top-k search by distributed histogram selection.

Scores are computed locally per tile and never shuffled. Each pass aggregates a histogram per query
over all tiles and narrows the range containing the query's kth score, until it is a single value.
A final pass keeps the rows above that value and breaks ties at it by smallest id.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.vectors import Tile, Tiling, top_k_per_query, finite_vectors
from zoneflow.workspace import materialize

# Below these limits, doubles represent integers exactly and a score range fits in 64 bits.
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = 2**61


def top_k_inner_products(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 256,
    n_buckets: int = 1024,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return each query's top ``k`` integer inner products as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; each component x is quantized to
    floor(``scale`` * x). A query is scored against every row except the one with its own id, and
    returns all of them if there are fewer than ``k``. Ties are broken by smallest id. Null ids and
    vectors with null or non-finite components are ignored, ids are deduplicated, and short or
    empty vectors are zero-padded. Other columns are not read, and empty input returns no rows.
    Large components are allowed, but ValueError is raised if the absolute values of an actual
    score's terms sum to 2^61 or more.
    """
    if k < 1 or n_buckets < 2:
        raise ValueError("k must be at least 1 and buckets at least 2")
    corpus_df = _quantize(embeddings, scale)
    query_df = _quantize(queries, scale).withColumnRenamed("vec_id", "query_id")
    # Cauchy-Schwarz upper bound on the scores, with a margin for rounding error.
    bound = math.ceil(_max_norm(corpus_df) * _max_norm(query_df) * (1 + 1e-9))
    number_type = np.float64 if bound < _MAX_EXACT_DOUBLE_INT else np.int64
    if bound >= _MAX_SCORE:
        # Outliers may never be multiplied by a large query component; an extra pass tightens the bound.
        tile_bounds = tiling.apply(
            corpus_df, query_df, _max_score_bound, "reach double"
        )
        bound = math.ceil(
            (tile_bounds.agg(F.max("reach")).first()[0] or 0) * (1 + 1e-9)
        )
    if bound >= _MAX_SCORE:
        raise ValueError(
            "The inner products may not fit in 64 bits; use a smaller scale"
        )

    # Invariant: each query needs `wanted` more results, all with scores in [low, low + span).
    state = query_df.withColumns(
        {"low": F.lit(-bound).cast("long"), "wanted": F.lit(k).cast("long")}
    )
    span = 1 << (2 * bound).bit_length()
    while span > 1:
        width = max(1, span >> (n_buckets.bit_length() - 1))
        histogram_kernel = partial(
            _score_histograms, span=span, width=width, number_type=number_type
        )
        histograms = tiling.apply(
            corpus_df, state, histogram_kernel, "query_id long, low long, n long"
        )
        state = materialize(_narrow_score_ranges(state, histograms))
        span = width

    select_kernel = partial(_select_top_scores, number_type=number_type)
    candidates = tiling.apply(
        corpus_df, state, select_kernel, "query_id long, vec_id long, score long"
    )
    return top_k_per_query(candidates, k)


def _quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    vector = F.transform("vector", lambda x: F.floor(x * scale))
    return materialize(
        finite_vectors(embeddings).withColumns({"vector": vector, "part": F.lit(0)})
    )


def _max_norm(df: DataFrame) -> float:
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return df.agg(F.sqrt(F.max(squared_norm))).first()[0] or 0.0


def _max_score_bound(tile: Tile) -> list:
    """Return the tile's largest inner product of absolute values, excluding self-matches."""
    abs_queries, abs_vectors = (
        np.abs(matrix.astype(float)) for matrix in (tile.query_vectors, tile.vectors)
    )
    return [[np.where(tile.is_own(), 0, abs_queries @ abs_vectors.T).max()]]


def _narrow_score_ranges(state: DataFrame, histograms: DataFrame) -> DataFrame:
    """Narrow each query's score range to the bucket containing its lowest-ranked result."""
    descending_window = Window.partitionBy("query_id").orderBy(F.desc("low"))
    buckets = histograms.groupBy("query_id", "low").agg(F.sum("n").alias("n"))
    buckets = buckets.join(state.select("query_id", "wanted"), "query_id")
    remaining = F.col("wanted") - (F.sum("n").over(descending_window) - F.col("n"))
    top_buckets = buckets.withColumn("wanted", remaining).filter("wanted > 0")
    cutoffs = top_buckets.groupBy("query_id").agg(
        *(F.min(name).alias(name) for name in ("low", "wanted"))
    )
    return state.drop("low", "wanted").join(cutoffs, "query_id")


def _relative_scores(tile: Tile, number_type: type) -> np.ndarray:
    """Return each score minus its query's ``low``, with self-matches set to -1."""
    scores = tile.query_vectors.astype(number_type) @ tile.vectors.T.astype(number_type)
    rel_scores = scores.astype(np.int64) - tile.per_query("low")[:, None]
    rel_scores[tile.is_own()] = -1
    return rel_scores


def _score_histograms(tile: Tile, span: int, width: int, number_type: type) -> list:
    """Count the tile's scores per query and bucket, keying each bucket by its lower bound.

    Once higher buckets hold enough scores, lower ones cannot contain the kth and are pruned.
    """
    rel_scores = _relative_scores(tile, number_type)
    n_buckets = span // width
    bin_ids = rel_scores // width + n_buckets * np.arange(len(rel_scores))[:, None]
    counts = np.bincount(
        bin_ids[(rel_scores >= 0) & (rel_scores < span)],
        minlength=len(rel_scores) * n_buckets,
    )
    counts = counts.reshape(len(rel_scores), n_buckets)
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bucket_idx = np.nonzero(
        (counts > 0) & (n_above < tile.per_query("wanted")[:, None])
    )
    low = tile.per_query("low")[query_idx] + bucket_idx * width
    return [tile.per_query("query_id")[query_idx], low, counts[query_idx, bucket_idx]]


def _select_top_scores(tile: Tile, number_type: type) -> list:
    """Select each query's scores above the kth, plus the first ``wanted`` scores tied with it."""
    rel_scores = _relative_scores(tile, number_type)
    is_tied = rel_scores == 0
    selected_ties = is_tied & (
        is_tied.cumsum(axis=1) <= tile.per_query("wanted")[:, None]
    )
    query_idx, row_idx = np.nonzero((rel_scores > 0) | selected_ties)
    scores = rel_scores[query_idx, row_idx] + tile.per_query("low")[query_idx]
    return [tile.per_query("query_id")[query_idx], tile.ids[row_idx], scores]
