"""Tests for batch job output, input rejection, failure recovery and idempotency."""

from datetime import date

import pytest

from tests.build import (
    T0,
    A,
    B,
    create_areas_df,
    at,
    document,
    create_df,
    create_pings_df,
    position,
    rows_of,
)
from zoneflow import (
    CaseBook,
    ParquetStore,
    Route,
)
from zoneflow.jobs.feed import (
    QUARANTINE_TABLE,
    DocumentArchive,
    PingTable,
    read_exported_pings,
)
from zoneflow.jobs.incremental import DailyPresence, IncrementalPresence
from zoneflow.jobs.requests import PROFILES_TABLE, RequestRun, get_requested_cases
from zoneflow.jobs.upkeep import retire_superseded_cases
from zoneflow.sinks.cases import LEDGER_TABLE, REGISTRY_TABLE, RESULTS_TABLE
from zoneflow.sources.schemas import TABLE_SCHEMAS

DAY = 86_400

REQUESTS = [
    (1, 2, None, None, [10, 20], None, "first", "Y"),
    (2, 2, None, None, [10, 50], None, "nobody", "Y"),
    (3, 2, None, None, [10, 20, 30], None, "longer", "N"),
    (4, 1, None, None, [10], "Visits", None, "N"),
    (5, 1, None, None, [10, 20], "visits", None, "N"),
    (6, 1, "2020-01-01 00:00:00", "2020-01-02 00:00:00", [10], "empty", None, "N"),
    (7, 1, None, None, [10], "rejected", None, "perhaps"),
]


class SimulatedFailure(Exception):
    pass


class FailingStore(ParquetStore):
    """Store that fails on an append to ``table`` after writing the first ``n_rows`` rows."""

    def __init__(self, spark, folder, table, n_rows=0):
        super().__init__(spark, folder)
        self._table, self._n_rows = table, n_rows

    def append(self, name, df):
        if name != self._table:
            return super().append(name, df)
        if self._n_rows:
            super().append(name, df.limit(self._n_rows))
        raise SimulatedFailure


def list_part_files(folder):
    return sorted(path for path in folder.rglob("part-*"))


def create_request_run(spark, store):
    requests_df = create_df(spark, REQUESTS, TABLE_SCHEMAS["job_requests"])
    return RequestRun(
        requests_df, create_pings_df(spark), create_areas_df(spark), CaseBook(store)
    )


def create_feed_df(spark, *messages):
    rows = [
        (message_id, ping_id, at(0), body) for message_id, ping_id, body in messages
    ]
    return create_df(spark, rows, TABLE_SCHEMAS["ping_feed"])


@pytest.fixture
def faulty_pings(spark):
    # The malformed positions are synthetic test data.
    rows = [
        ("a", T0, position(A)),
        ("a", T0 + 60, "no fix"),
        (None, T0, "?"),
        ("b", None, "?"),
    ]
    return create_df(spark, rows, "climac STRING, time BIGINT, position STRING")


def test_requests_write_presence_tables_cases_and_profiles(spark, tmp_path):
    case_store, presence_store = (
        ParquetStore(spark, tmp_path / name) for name in ("cases", "presence")
    )
    outcomes_df = create_request_run(spark, case_store).run_all(presence_store)
    assert [row[1] for row in rows_of(outcomes_df)] == [
        *("written", "no_match", "written"),
        *("written", "written", "no_pings", "rejected"),
    ]
    assert [path.name for path in (tmp_path / "presence").iterdir()] == [
        "visits.parquet"
    ]
    assert rows_of(
        presence_store.read("visits").filter("climac = 'a'"),
        "main_total",
        "area2_total",
    ) == [
        (120, None),
        (120, 1),
    ]
    assert rows_of(case_store.read(RESULTS_TABLE), "case_id", "climac") == [
        (1, "a"),
        (1, "g"),
        (2, "a"),
    ]
    assert rows_of(case_store.read(PROFILES_TABLE)) == [
        (1, "area1_first_seen", at(0), 2),
        (1, "area2_first_seen", at(0), 1),
        (1, "area2_first_seen", at(3600), 1),
    ]


def test_save_cases_recovers_from_partial_write_to_each_table(spark, tmp_path):
    for table in (LEDGER_TABLE, REGISTRY_TABLE, RESULTS_TABLE):
        with pytest.raises(SimulatedFailure):
            create_request_run(
                spark, FailingStore(spark, tmp_path, table, n_rows=1)
            ).save_cases()
    store = ParquetStore(spark, tmp_path)
    registry_rows = rows_of(store.read(REGISTRY_TABLE))

    create_request_run(spark, store).save_cases()
    assert rows_of(store.read(REGISTRY_TABLE)) == registry_rows
    assert rows_of(
        get_requested_cases(CaseBook(store)), "request_id", "case_describe", "n_rows"
    ) == [
        (1, "first", 2),
        (3, "longer", 1),
    ]
    files_after_recovery = list_part_files(tmp_path)
    create_request_run(spark, store).save_cases()
    assert list_part_files(tmp_path) == files_after_recovery


def test_feed_load_is_idempotent(spark, tmp_path):
    # The truncated body is synthetic test data.
    messages = [
        (1, 1, document("a", 0)),
        (2, 1, document("a", DAY, None)),
        (3, 2, '{"CLI'),
    ]
    archive = DocumentArchive(spark, tmp_path)
    for _ in range(2):
        archive.load(create_feed_df(spark, *messages, *messages))
    assert rows_of(archive.messages(), "message_id", "status") == [
        (1, "ok"),
        (2, "no_point"),
        (3, "unreadable"),
    ]
    assert rows_of(archive.quarantined(), "body", "fault") == [('{"CLI', "unreadable")]
    assert sorted(path.name for path in tmp_path.glob("*/day=*")) == [
        "day=2024-03-04",
        "day=2024-03-05",
    ]


def test_merge_ignores_stale_versions(spark, tmp_path):
    table = PingTable(spark, tmp_path).start_from(
        create_pings_df(spark, {"old": [(A, 0), (A, 30)]})
    )
    feed_df = create_feed_df(
        spark, (5, 1, document("new", 0)), (6, 9, document("new", 0)), (7, 0, None)
    )
    for batch_df in (
        feed_df,
        feed_df,
        create_feed_df(
            spark, (4, 1, document("stale", 0)), (8, 9, document("newer", 0))
        ),
    ):
        table.merge(batch_df)
    assert rows_of(table.read(), "ping_id", "climac", "change") == [
        (0, "old", "kept"),
        (1, "new", "updated"),
        (9, "newer", "inserted"),
    ]
    assert rows_of(
        ParquetStore(spark, tmp_path).read(QUARANTINE_TABLE), "message_id"
    ) == [(7,)]


def test_quarantines_malformed_lines_and_skips_empty_lines(spark, tmp_path):
    (export_dir := tmp_path / "export").mkdir()
    # The malformed line is synthetic test data.
    (export_dir / "pings.jsonl").write_text(f"{document(7, 0.5)}\n\nexport broke off\n")
    store = ParquetStore(spark, tmp_path)
    assert rows_of(read_exported_pings(str(export_dir), store), "climac", "time") == [
        ("7", T0 + 0.5)
    ]
    assert rows_of(store.read(QUARANTINE_TABLE)) == [("export broke off", "unreadable")]


def test_incremental_loads_are_idempotent_and_order_independent(spark, tmp_path):
    def apply_load(load_id, time):
        sightings_df = create_df(
            spark, [("a", 10, T0 + time)], "climac STRING, area_id BIGINT, time BIGINT"
        )
        return IncrementalPresence(spark, tmp_path).apply(load_id, sightings_df)

    assert [apply_load(3, 60), apply_load(1, 0), apply_load(3, 60)] == [
        True,
        True,
        False,
    ]
    assert rows_of(IncrementalPresence(spark, tmp_path).read()) == [
        ("a", 10, 2, at(0), at(60), 1, "1-9", 3)
    ]


def test_refresh_overwrites_only_affected_partitions(spark, tmp_path):
    pings_df = create_pings_df(
        spark, {"a": [(A, 0), (B, 30, 3 * DAY), (A, DAY)], "b": [(A, 60)]}
    )
    table = DailyPresence(
        pings_df, Route.load(create_areas_df(spark), [10, 20]), tmp_path
    )
    table.backfill(at(2 * DAY))
    unaffected_files = list_part_files(tmp_path / "day=2024-03-05")
    for _ in range(2):
        assert table.refresh(at(2 * DAY)) == [date(2024, 3, 4)]
    assert list_part_files(tmp_path / "day=2024-03-05") == unaffected_files
    assert rows_of(table.read(), "day", "climac", "area2_total", "refreshed") == [
        (date(2024, 3, 4), "a", 0, True),
        (date(2024, 3, 4), "b", None, True),
        (date(2024, 3, 5), "a", None, False),
    ]


def test_retiring_cases_keeps_orphaned_rows_and_is_idempotent(spark, tmp_path):
    registry_df = create_df(
        spark,
        [(n, "", 10, "[20]", None, None) for n in (1, 2, 3)],
        TABLE_SCHEMAS[REGISTRY_TABLE],
    )
    results_df = create_df(spark, zip([1, 2, 2, 9, 9, None, None]), "case_id BIGINT")
    first_pass, second_pass = (
        CaseBook(ParquetStore(spark, tmp_path / name)) for name in ("once", "twice")
    )
    assert rows_of(retire_superseded_cases(registry_df, results_df, first_pass)) == [
        (1, 2, 1, 0),
        (2, 2, 2, 1),
        (3, 2, 0, 0),
    ]
    assert rows_of(first_pass.results()) == [(None,), (None,), (2,), (9,), (9,)]
    assert rows_of(
        retire_superseded_cases(
            first_pass.registry(), first_pass.results(), second_pass
        )
    ) == [(2, 2, 1, 1)]
