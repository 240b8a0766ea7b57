"""Tests that kernel input is bounded regardless of the session's batch size, which is not modified."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from zoneflow.llm import plans
from zoneflow.llm.texts import (
    BATCH_BYTES,
    BATCH_SETTING,
    count_keys,
    slice_batches,
    with_computed_columns,
)


@pytest.fixture
def one_large_batch(spark):
    """Return a 12 MB single-partition DataFrame in a session with Spark's default batch size."""
    df = spark.newSession().range(0, 60, numPartitions=1)
    return df.selectExpr("id", "repeat('x', 200000 + int(id)) AS text")


def test_slice_batches_preserves_rows_without_splitting_texts():
    texts = pa.array([None, "", "a" * 3 * BATCH_BYTES, *["b" * BATCH_BYTES] * 5, "c"])
    slices = list(slice_batches([texts, texts[:0]]))
    assert pa.concat_arrays(slices).equals(texts)
    assert all(len(batch) == 1 or batch.nbytes <= 2 * BATCH_BYTES for batch in slices)
    assert {batch.offset for batch in slices} == {0}


def test_kernel_receives_bounded_slices_and_results_align_with_rows(one_large_batch):
    def compute_sizes(texts):
        return [pc.utf8_length(texts), [texts.nbytes] * len(texts)]

    result_df = with_computed_columns(
        one_large_batch, compute_sizes, F.col("text"), "length long, seen long"
    )
    rows = result_df.drop("text").collect()
    assert (
        [row.length - 200_000 for row in rows]
        == [row.id for row in rows]
        == list(range(60))
    )
    assert max(row.seen for row in rows) <= 2 * BATCH_BYTES
    assert one_large_batch.sparkSession.conf.get(BATCH_SETTING, None) is None


def test_count_keys_aggregates_across_slices(one_large_batch):
    counts = count_keys(
        one_large_batch, lambda batch: [[batch.nbytes] * len(batch)], "seen long"
    )
    max_batch_bytes, n_rows = counts.agg(F.max("seen"), F.sum("count")).first()
    assert max_batch_bytes <= 2 * BATCH_BYTES and n_rows == 60
    assert one_large_batch.sparkSession.conf.get(BATCH_SETTING, None) is None


@pytest.mark.parametrize("chosen", [None, "12345"])
def test_read_table_sets_small_batch_size_unless_configured(spark, data_root, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_SETTING, chosen)
    plans.read_table(session, data_root / "sf0.001", "documents")
    assert session.conf.get(BATCH_SETTING) == (chosen or str(BATCH_BYTES))
