"""Test case storage: concurrent writes, partition pruning and single-case overwrites."""

import os
import subprocess
import sys
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.build import T0, at, create_df, rows_of
from zoneflow import (
    Case,
    CaseBook,
    CatalogStore,
    ParquetStore,
    ShelvedCaseBook,
    Site,
    TimeRange,
    area_transitions,
    asked_about,
    files,
)
from zoneflow.sinks.cases import REGISTRY_TABLE, RESULTS_TABLE
from zoneflow.sources.schemas import TABLE_SCHEMAS

RESULT_SCHEMA = "climac STRING, area1_total BIGINT"

# Case ID -> (origin area ID, time range start, time range end).
CASE_HISTORY = {
    1: (10, 0, 100),
    2: (20, 0, 100),
    130: (20, 0, 100),
    300: (10, 100, 200),
    301: (10, None, 0),
    302: (10, 150, 50),
    303: (10, 201, 300),
}
SAVED_ROWS = [("a", n, n) for n in CASE_HISTORY] + [
    ("a", 1, 1),
    ("lost", 0, None),
    ("orphan", 0, 900),
]


@pytest.fixture
def book(spark, tmp_path):
    records = [
        (case_id, "", origin, "[]", None if start is None else at(start), at(end))
        for case_id, (origin, start, end) in CASE_HISTORY.items()
    ]
    results_df = create_df(spark, SAVED_ROWS, f"{RESULT_SCHEMA}, case_id BIGINT")
    empty_book = ShelvedCaseBook(ParquetStore(spark, tmp_path))
    return empty_book.start_from(
        create_df(spark, records, TABLE_SCHEMAS[REGISTRY_TABLE]), results_df
    )


def read_data_files(folder):
    return {
        path: path.read_bytes()
        for path in folder.glob(f"{RESULTS_TABLE}.parquet/*/part-*")
    }


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_create_if_absent_succeeds_exactly_once_per_path(spark, tmp_path, scheme):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.claims.link./shared", tmp_path.as_uri())
    folder = tmp_path.as_uri() if scheme == "file" else "viewfs://claims/shared"
    with ThreadPoolExecutor(8 if scheme == "file" else 1) as pool:
        created = list(
            pool.map(
                lambda n: files.create_if_absent(spark, f"{folder}/a/{n // 8}"),
                range(40),
            )
        )
    assert [sum(created[n : n + 8]) for n in range(0, 40, 8)] == [1] * 5


def in_catalog(session, folder):
    return CatalogStore(session, "racing_writers", folder)


@pytest.mark.parametrize(
    ("book_type", "store"),
    [(CaseBook, ParquetStore), (ShelvedCaseBook, ParquetStore), (CaseBook, in_catalog)],
)
def test_writers_racing_for_same_id_lose_no_rows_or_columns(
    spark, tmp_path, book_type, store
):
    barrier = threading.Barrier(3, timeout=120)

    class RacingBook(book_type):
        def next_id(self):
            candidate_id = super().next_id()
            barrier.wait()
            return candidate_id

    def save_case(n_slots):
        session = spark.newSession()
        case_book = RacingBook(store(session, tmp_path))
        case_id = case_book.register(Case(str(n_slots), [10] * n_slots, TimeRange()))
        total_exprs = [f"{n_slots}L AS area{slot + 1}_total" for slot in range(n_slots)]
        barrier.wait()
        case_book.append_rows(
            case_id, session.range(0, 2, 1, 2).selectExpr("id AS climac", *total_exprs)
        )
        return case_id

    with ThreadPoolExecutor(3) as pool:
        case_ids = list(pool.map(save_case, (1, 2, 3)))
    assert sorted(case_ids) == [1, 2, 3]
    saved_df = book_type(store(spark, tmp_path)).rows_with_records(case_ids)
    assert rows_of(
        saved_df, "case_describe", "area1_total", "area2_total", "area3_total"
    ) == sorted([("1", 1, None, None), ("2", 2, 2, None), ("3", 3, 3, 3)] * 2)


def test_concurrent_catalog_initialization_copies_history_once(spark, tmp_path):
    def initialize_and_count(session):
        case_book = CaseBook(CatalogStore(session, "started_together", tmp_path))
        case_book.start_from(session.range(3), session.range(5).toDF("case_id"))
        return case_book.registry().count(), case_book.results().count()

    with ThreadPoolExecutor(3) as pool:
        assert (
            list(pool.map(initialize_and_count, [spark.newSession() for _ in range(3)]))
            == [(3, 5)] * 3
        )


def test_separate_applications_write_concurrently_to_new_output_dir(
    spark, data_root, tmp_path
):
    site = Site(spark, data_root / "sf0.001")
    routes = [[102, 103], [102, 103, 105]]
    submit_args = (
        "--master local[2] -c spark.ui.enabled=false -c spark.sql.shuffle.partitions=2"
    )
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell"}

    def run_transitions_cli(route):
        cli_args = [
            "transitions",
            "--input",
            site.folder,
            "--output",
            tmp_path,
            "--areas",
            *route,
        ]
        command = [sys.executable, "-m", "zoneflow", *map(str, cli_args)]
        subprocess.run(
            command, cwd=Path(__file__).parents[1], env=env, check=True, timeout=600
        )

    with ThreadPoolExecutor(len(routes)) as pool:
        list(pool.map(run_transitions_cli, routes))
    shared_book = ShelvedCaseBook(ParquetStore(spark, tmp_path))
    first_id = CaseBook(ParquetStore(spark, site.folder)).next_id()
    # Both applications seed the output with the site's existing cases, which must be copied only once.
    assert rows_of(shared_book.registry().filter(F.col("id") < first_id)) == rows_of(
        site.table(REGISTRY_TABLE)
    )
    case_ids = dict(
        rows_of(
            shared_book.registry().filter(F.col("id") >= first_id),
            "destination_id",
            "id",
        )
    )
    assert sorted(case_ids.values()) == [first_id, first_id + 1]
    for route in routes:
        expected_df = area_transitions(site.points(), site.route(route))
        saved_df = shared_book.rows_of([case_ids[str(route[1:])]])
        assert rows_of(saved_df, *expected_df.columns) == rows_of(expected_df) != []


def test_case_lookup_prunes_unrelated_partitions(book, tmp_path):
    assert book.results().count() == len(SAVED_ROWS)
    # Corrupt all other partitions so that reading them would fail.
    for path in read_data_files(tmp_path):
        if path.parent.name not in ("cases=0..127", "cases=256..383"):
            path.write_bytes(b"not Parquet")

    def fetch_case_ids(start, end):
        df = book.fetch(asked_about([10], TimeRange(start, end)))
        return [case_id for (case_id,) in rows_of(df, "case_id")]

    assert fetch_case_ids(T0 + 100, T0 + 200) == [1, 1, 300, 301]
    assert fetch_case_ids(None, None) == [1, 1, 300, 301, 303]
    assert fetch_case_ids(T0 + 60, T0 + 50) == []
    assert rows_of(book.rows_of([2, None])) == [("a", 2, 2)]


def test_resaving_overwrites_one_case_and_leaves_other_partitions_unchanged(
    spark, book, tmp_path
):
    other_files = {
        p: data
        for p, data in read_data_files(tmp_path).items()
        if "=0..127" not in str(p)
    }
    new_id = book.register(Case("new", [10, 20], TimeRange()))
    wider_df = create_df(
        spark, [("b", 5, 6)] * 2, f"{RESULT_SCHEMA}, area2_total BIGINT"
    )
    for case_id in (1, new_id, new_id):
        book.append_rows(case_id, wider_df)
    assert rows_of(book.rows_of([1, 2, 901])) == [
        ("a", 2, 2, None),
        *[("b", 5, 1, 6)] * 2,
        *[("b", 5, 901, 6)] * 2,
    ]
    book.append_rows(new_id, wider_df.limit(0))
    assert book.results().count() == len(SAVED_ROWS)
    assert other_files.items() <= read_data_files(tmp_path).items()
    with pytest.raises(ValueError, match="partitioned"):
        book.store.append(RESULTS_TABLE, wider_df)


def test_lock_is_exclusive_and_released_on_failure(spark, tmp_path):
    path = f"{tmp_path}/lock"
    with pytest.raises(TimeoutError), files.locked(spark, path), files.locked(
        spark, path, 0
    ):
        pass
    assert not files.exists(spark, path)
