"""Run vectorised functions over whole texts, in Arrow batches of a few megabytes.

Texts are never split, so task memory scales with the batch size or the longest text. Oversized
batches are processed in slices, so the operators neither require nor modify any session config.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""

# A task flushes its partial counts once it has buffered this many rows.
_MAX_PENDING_COUNTS = 600_000


def valid_utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    kernel: Callable[[pa.Array], Sequence],
    input_col: Column,
    output_ddl: str,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from batches of ``input_col``, without a shuffle.

    ``output_ddl`` is the schema of the arrays it returns. Existing columns with the same names are
    replaced. Only ``input_col`` is sent to Python, and only once, however the results are used.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply_kernel(values: pa.Array) -> pa.StructArray:
        arrays = [
            _to_arrow_array(array, field.type)
            for array, field in zip(kernel(values), arrow_fields)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(schema)
    def compute(values: pa.Array) -> pa.Array:
        results = [apply_kernel(chunk) for chunk in slice_batches([values])]
        return results[0] if len(results) == 1 else pa.concat_arrays(results)

    renames = {temp_column_name(): name for name in schema.names}
    computed = df.select("*", F.inline(F.array(compute(input_col))).alias(*renames))
    return computed.drop(*schema.names).withColumnsRenamed(renames)


def count_keys(
    df: DataFrame, extract_keys: Callable[[pa.RecordBatch], Sequence], key_ddl: str
) -> DataFrame:
    """Count the keys from ``extract_keys``, returning the ``key_ddl`` columns and ``count``.

    Keys are pre-aggregated within each task, so frequent keys do not skew the shuffle.
    """
    partial_counts = count_keys_per_partition(df, extract_keys, key_ddl)
    return partial_counts.groupBy(partial_counts.columns[:-1]).agg(
        F.sum("count").alias("count")
    )


def count_keys_per_partition(
    df: DataFrame, extract_keys: Callable[[pa.RecordBatch], Sequence], key_ddl: str
) -> DataFrame:
    """Return the map-side partial counts of :func:`count_keys`; a key may span several rows."""
    schema = pa.schema(list(to_arrow_type(StructType.fromDDL(key_ddl))))

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(schema.names, use_threads=False)
        sums = groups.aggregate([("count_all", "sum")]).rename_columns(
            {"count_all_sum": "count"}
        )
        return sums.to_batches(max_chunksize=65_536)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in slice_batches(batches):
            arrays = [
                _to_arrow_array(array, dtype)
                for array, dtype in zip(extract_keys(batch), schema.types)
            ]
            groups = pa.table(arrays, schema=schema).group_by(
                schema.names, use_threads=False
            )
            pending.append(groups.aggregate([([], "count_all")]))
            if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    return df.mapInArrow(count_partition, f"{key_ddl}, count long")


def slice_batches(
    batches: Iterable[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split batches, in order, into chunks of one row or at most twice :data:`BATCH_BYTES`.

    Kernels need tens of bytes of memory per byte of text. Each chunk has its own buffers, so
    kernels can read them from offset zero.
    """
    for batch in batches:
        if len(batch) <= 1 or batch.nbytes <= 2 * BATCH_BYTES:
            yield batch
        else:
            yield from slice_batches(
                map(batch.take, np.array_split(np.arange(len(batch)), 2))
            )


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Lower-case A-Z, split each text on ASCII whitespace and append the :data:`END` token."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or ``len(vocabulary)`` for unknown words."""
    indices = pc.index_in(words, value_set=vocabulary.cast(words.type))
    return indices.fill_null(len(vocabulary)).to_numpy().astype(np.int64)


def sum_per_text(values: np.ndarray, tokens: pa.ListArray) -> np.ndarray:
    """Sum per-token values for each text, where ``tokens`` is the output of :func:`tokenize`."""
    return np.add.reduceat(values, tokens.offsets.to_numpy()[:-1])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def _to_arrow_array(values: pa.Array | Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of the Arrow batches the JVM sends; intended for application entry points.

    This avoids the memory cost of large batches. An existing limit is not overridden.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
