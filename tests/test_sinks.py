"""Test write/read round trips through the Parquet sinks."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.build import at, create_df, rows_of
from zoneflow import (
    CaseBook,
    ParquetStore,
    TimeRange,
    files,
)
from zoneflow.plans import steps
from zoneflow.sinks import batches
from zoneflow.sinks.batches import BatchTable, MergedTable, id_range_partition_expr
from zoneflow.sinks.cases import RESULTS_TABLE, Case
from zoneflow.sinks.partitions import overwrite_partitions
from zoneflow.sources.schemas import TABLE_SCHEMAS


def test_appended_results_reference_registered_case(
    spark, data_root, tmp_path, monkeypatch
):
    book = CaseBook(ParquetStore(spark, tmp_path))
    monkeypatch.setattr(steps, "copy_of_cases", lambda site: book)
    results_df = steps.append_case_results(spark, str(data_root / "sf0.001"))
    assert (
        rows_of(results_df.select("case_id").distinct())
        == rows_of(book.registry(), "id")
        != []
    )


def test_new_case_id_does_not_collide_with_orphaned_results(spark, tmp_path):
    book = CaseBook(ParquetStore(spark, tmp_path))
    book.store.append(
        RESULTS_TABLE, create_df(spark, [(41,), (None,)], "case_id BIGINT")
    )
    assert book.register(Case("", [10], TimeRange())) == 42


def test_next_id_does_not_scan_results_of_registered_cases(spark, tmp_path):
    book = CaseBook(ParquetStore(spark, tmp_path))
    book.append_rows(
        book.register(Case("", [10], TimeRange())), spark.range(1).toDF("climac")
    )
    # Write a file with corrupt pages so that only its footer is readable.
    path = tmp_path / f"{RESULTS_TABLE}.parquet" / "damaged.parquet"
    pq.write_table(pa.table({"case_id": [1] * 100}), path)
    path.write_bytes(b"PAR1" + b"\xff" * 20 + path.read_bytes()[24:])
    assert book.next_id() == 2
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        book.results().collect()


def test_append_does_not_read_existing_data_files(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    store.append("visits", spark.range(1))
    # Add a corrupt file so that reading the existing data would fail.
    (tmp_path / "visits.parquet" / "damaged.parquet").write_bytes(b"not Parquet")
    store.append("visits", spark.range(1).toDF("a_total"))
    assert store.read("visits").columns == ["id", "a_total"]


def test_missing_or_truncated_schema_file_loses_no_columns(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    spark.range(1).write.parquet(store.path("visits"))
    store.append("visits", spark.range(1, 2).toDF("a_total"))
    # Write a truncated schema file to simulate an interrupted write.
    files.create_if_absent(
        spark, f"{store.path('visits')}/_schemas/000001.json", b'{"fields": ['
    )
    assert rows_of(store.read("visits")) == [(None, 1), (0, None)]
    store.append("visits", spark.range(2, 3).selectExpr("id", "7L AS b_total"))
    assert rows_of(store.read("visits")) == [
        (None, 1, None),
        (0, None, None),
        (2, None, 7),
    ]
    assert len(files.list_names(spark, f"{store.path('visits')}/_schemas")) == 3


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, tmp_path)
    table.write(0, spark.range(1))
    with pytest.raises(PySparkException):
        table.write(1, spark.range(50).filter(F.assert_true(F.col("id") < 49).isNull()))
    assert rows_of(table.read()) == [(0, 0)]
    for _ in range(2):
        table.write(1, spark.range(1, 2))
    assert rows_of(table.read()) == [(0, 0), (1, 1)]


def test_upsert_reads_and_writes_only_affected_partitions(spark, tmp_path):
    table = MergedTable(spark, tmp_path, ["id"], id_range_partition_expr("id", 10))
    table.upsert(
        create_df(spark, [(key, "old") for key in (1, 2, 11, 25)], "id INT, v STRING")
    )
    # Corrupt an unaffected partition during the upsert so that reading it would fail.
    (unaffected_file,) = tmp_path.glob("rows/part=2/*.parquet")
    original_bytes = unaffected_file.read_bytes()
    unaffected_file.write_bytes(b"not Parquet")

    changes = [
        (2, "new", False),
        (11, None, True),
        (31, "new", False),
        (32, None, True),
    ]
    reopened_table = MergedTable(
        spark, tmp_path, ["id"], id_range_partition_expr("id", 7)
    )
    reopened_table.upsert(
        create_df(spark, changes, "id INT, v STRING, gone BOOLEAN"), removed="gone"
    )
    reopened_table.upsert(create_df(spark, [], "id INT, v STRING"))
    unaffected_file.write_bytes(original_bytes)
    expected = [(1, "old"), (2, "new"), (25, "old"), (31, "new")]
    assert rows_of(spark.read.parquet(str(tmp_path / "rows")), "id", "v") == expected
    assert rows_of(table.read()) == expected


def test_interrupted_merge_is_atomic(spark, tmp_path, monkeypatch):
    def sum_by_id(existing_df, changes_df):
        return changes_df.union(existing_df).groupBy("id").agg(F.sum("n").alias("n"))

    def sum_and_fail(existing_df, changes_df):
        return sum_by_id(existing_df, changes_df).filter(
            F.assert_true(F.col("n") < 0).isNull()
        )

    def overwrite_one_partition_and_fail(df, *args):
        overwrite_partitions(df.filter("part = 0"), *args)
        raise OSError("made-up outage")

    table = MergedTable(spark, tmp_path, ["id"], layout="id")
    increments_df = spark.range(2).selectExpr("id", "1L AS n")
    table.merge(increments_df, sum_by_id, 1)
    with pytest.raises(PySparkException):
        table.merge(increments_df, sum_and_fail, 2)
    assert rows_of(table.read()) == [(0, 1), (1, 1)]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(batches, "overwrite_partitions", overwrite_one_partition_and_fail)
        table.merge(increments_df, sum_by_id, 2)
    assert rows_of(table.read()) == [(0, 2), (1, 2)]
    assert [
        table.merge(increments_df, sum_by_id, batch_id) for batch_id in (2, 1, 3)
    ] == [False, False, True]
    assert rows_of(table.read()) == [(0, 3), (1, 3)]
