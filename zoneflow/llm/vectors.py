"""Tiled vector comparison: score a bounded block of queries against a block of candidates."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Number of scores a task holds in memory at once.
_SCORES_PER_BATCH = 1_000_000


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``(vec_id, vector)`` with vectors cast to doubles, deduplicated by id.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. If an id
    has several vectors, the lexicographically smallest is kept.
    """
    vector = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so this comparison rejects both.
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_df = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    valid_df = valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 1) -> np.ndarray:
    """Stack vectors as the rows of a zero-padded matrix with at least ``width`` columns."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


@dataclass(frozen=True)
class Tile:
    """A batch of queries paired with a block of candidates sorted by id."""

    queries: pa.Table
    query_vectors: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray

    def per_query(self, column: str) -> np.ndarray:
        """Return a column of the query table as a NumPy array."""
        return self.queries[column].to_numpy()

    def is_own(self) -> np.ndarray:
        """Return a query-by-candidate mask of self-matches, where the two ids are equal."""
        return self.per_query("query_id")[:, None] == self.ids


@dataclass(frozen=True)
class Tiling:
    """Approximate number of candidate rows and queries per block. Does not affect results."""

    rows: int = 8192
    queries: int = 32_768

    def apply(
        self,
        rows: DataFrame,
        queries: DataFrame,
        kernel: Callable[[Tile], list],
        schema: str,
    ) -> DataFrame:
        """Run ``kernel`` on tiles that cover each query-row pair within a ``part`` exactly once.

        ``rows`` has ``part``, ``vec_id`` and ``vector``; ``queries`` has ``part``, ``query_id``,
        ``vector`` and any extra columns. Both are scanned twice. Blocks are assigned by hashing the
        id, so a skewed part, even one of identical vectors, is spread over as many tasks as needed.
        """
        arrow_schema = pa.schema(list(to_arrow_type(StructType.fromDDL(schema))))

        def process_blocks(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
            tiles = _iter_tiles(row_block, query_block)
            results = [pa.table(kernel(tile), schema=arrow_schema) for tile in tiles]
            return pa.concat_tables([arrow_schema.empty_table(), *results])

        def group_blocks(
            df: DataFrame, row_key: Column, query_key: Column
        ) -> GroupedData:
            columns = [F.col(name).alias(name) for name in df.columns]
            keyed_df = df.select(
                *columns, row_key.alias("down"), query_key.alias("across")
            )
            return keyed_df.groupBy("part", "down", "across")

        n_down = _n_blocks(rows, self.rows)
        n_across = _n_blocks(queries, self.queries)
        row_blocks = group_blocks(
            rows, _hash_to_block(n_down, "vec_id"), _explode_blocks(n_across)
        )
        query_blocks = group_blocks(
            queries, _explode_blocks(n_down), _hash_to_block(n_across, "query_id")
        )
        return row_blocks.cogroup(query_blocks).applyInArrow(process_blocks, schema)


def top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` as ``(query_id, rank, vec_id, score)``; lower ids win ties."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scores.select(
        "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def _n_blocks(df: DataFrame, block_size: int) -> Column:
    """Return the number of blocks needed for each row's part.

    With an index, a part fits in one block unless it holds many duplicate vectors.
    """
    sizes = df.groupBy("part").count().where(F.col("count") > block_size).collect()
    oversized = [(part, math.ceil(size / block_size)) for part, size in sizes]
    if not oversized:
        return F.lit(1)
    return F.nvl(
        F.create_map(*map(F.lit, chain.from_iterable(oversized)))[F.col("part")],
        F.lit(1),
    )


def _hash_to_block(n_blocks: Column, key: str) -> Column:
    return F.pmod(F.xxhash64(key), n_blocks).cast("int")


def _explode_blocks(n_blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_blocks - 1))


def _iter_tiles(rows: pa.Table, queries: pa.Table) -> Iterator[Tile]:
    if not len(rows) or not len(queries):
        return
    rows = rows.sort_by("vec_id")
    query_vectors = as_matrix(queries["vector"])
    vectors = as_matrix(rows["vector"], query_vectors.shape[1])
    query_vectors = np.pad(
        query_vectors, [(0, 0), (0, vectors.shape[1] - query_vectors.shape[1])]
    )
    ids = rows["vec_id"].to_numpy()
    step = max(1, _SCORES_PER_BATCH // max(len(rows), 1024))
    for start in range(0, len(queries), step):
        yield Tile(
            queries.slice(start, step),
            query_vectors[start : start + step],
            ids,
            vectors,
        )
