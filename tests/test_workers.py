"""Test that workers sharing a request table create one case per request, even after a failure."""

import threading

import pytest

from tests.build import create_areas_df, create_df, create_pings_df, rows_of
from zoneflow import CaseBook, ParquetStore, SharedRequests, ShelvedCaseBook
from zoneflow.sinks.cases import LEDGER_TABLE
from zoneflow.sources.schemas import TABLE_SCHEMAS

# Request 3 matches no device, 5 is a presence request, and 6 references an unknown area.
ROUTES = {1: [10, 20], 2: [20, 10], 3: [30, 10], 4: [10, 20, 30], 5: [10], 6: [99]}
EXPECTED_ROUTE_MATCHES = [(1, "a"), (1, "g"), (2, "b"), (2, "f"), (4, "a")]


def create_shared_requests(case_book: CaseBook) -> SharedRequests:
    spark = case_book.store.spark
    rows = [
        (n, 1 if n == 5 else 2, None, None, route, "t", "", "N")
        for n, route in ROUTES.items()
    ]
    requests_df = create_df(spark, rows, TABLE_SCHEMAS["job_requests"])
    return SharedRequests(
        requests_df, create_pings_df(spark), create_areas_df(spark), case_book
    )


def assert_each_case_is_saved_once(case_book: CaseBook) -> None:
    saved_df = case_book.ledger().filter("saved").join(case_book.results(), "case_id")
    assert rows_of(saved_df, "request_id", "climac") == EXPECTED_ROUTE_MATCHES
    assert case_book.results().count() == len(EXPECTED_ROUTE_MATCHES)
    assert rows_of(case_book.registry(), "id") == [(1,), (2,), (3,)]


def test_concurrent_workers_claim_disjoint_requests(spark, tmp_path):
    barrier = threading.Barrier(2, timeout=120)

    class RacingCaseBook(ShelvedCaseBook):
        def next_id(self):
            case_id = super().next_id()
            barrier.wait()
            return case_id

    case_book = RacingCaseBook(ParquetStore(spark, tmp_path))
    request_queue = create_shared_requests(case_book)
    completed = request_queue.work_together(["one", "two"], batch_size=2)
    assert (
        sorted(completed["one"] + completed["two"]) == [1, 2, 3, 4]
        and len(completed["one"]) == 2
    )
    assert_each_case_is_saved_once(case_book)
    assert request_queue.work("late") == []


def test_failed_worker_retains_claims_and_completes_them_on_restart(spark, tmp_path):
    class FailingCaseBook(ShelvedCaseBook):
        def complete_rows(self, rows, lowest_id):
            raise OSError("made-up outage")

    store = ParquetStore(spark, tmp_path)
    with pytest.raises(ExceptionGroup, match="one"):
        create_shared_requests(FailingCaseBook(store)).work_together(
            ["one"], batch_size=2
        )
    case_book = ShelvedCaseBook(store)
    request_queue = create_shared_requests(case_book)
    assert request_queue.work("two") == [3, 4] and request_queue.open_ids() == [1, 2]
    assert request_queue.work("one") == [1, 2] and request_queue.open_ids() == []
    assert_each_case_is_saved_once(case_book)


def test_only_owner_can_reacquire_claim(spark, tmp_path):
    store = ParquetStore(spark, tmp_path)
    granted = [
        store.claim(LEDGER_TABLE, 1, owner) for owner in ("één", "two", "", "één")
    ]
    assert granted == [True, False, False, True]
    assert [store.claim(LEDGER_TABLE, 2, owner) for owner in ("", "", "two")] == [
        True,
        False,
        False,
    ]
