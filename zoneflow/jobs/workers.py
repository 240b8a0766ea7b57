"""Process one table of transition requests from several applications, each request exactly once."""

import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.jobs.requests import RequestRun
from zoneflow.operators.requests import check_requests, filter_valid_requests
from zoneflow.parameters import TRANSITION_MODE
from zoneflow.sinks.cases import LEDGER_TABLE, CaseBook

log = logging.getLogger(__name__)


class SharedRequests:
    """A work queue of valid transition requests whose cases are saved to one shared case book.

    A worker claims a request by atomically creating a file that contains its name. Claims never
    expire, so a slow worker's requests are never reassigned and no case is saved twice. Restart a
    failed worker under the same name to complete the requests it claimed. Two workers must not
    run concurrently under the same name.
    """

    def __init__(
        self, requests: DataFrame, pings: DataFrame, areas: DataFrame, book: CaseBook
    ):
        self._requests = requests
        self._pings = pings
        self._areas = areas
        self._book = book

    def open_ids(self) -> list[int]:
        """Return the ids of unfinished requests, claimed or not, in submission order."""
        valid_requests = filter_valid_requests(
            check_requests(self._requests, self._areas), TRANSITION_MODE
        )
        pending = valid_requests.join(
            self._book.ledger().filter("saved"), "request_id", "anti"
        )
        return sorted(row.request_id for row in pending.select("request_id").collect())

    def work(self, worker_name: str, batch_size: int = 16) -> list[int]:
        """Claim and process pending requests until none are available; return the completed ids.

        The pings are scanned once per batch, so smaller batches balance the load better and
        larger ones need fewer scans.
        """
        if not worker_name or batch_size < 1:
            raise ValueError("A worker needs a name and a positive batch size")
        claimed_ids = self._claims(worker_name)
        completed_ids = []
        while batch := list(islice(claimed_ids, batch_size)):
            batch_requests = self._requests.filter(F.col("request_id").isin(batch))
            RequestRun(
                batch_requests, self._pings, self._areas, self._book, TRANSITION_MODE
            ).save_cases()
            log.info("Worker %s finished the requests %s", worker_name, batch)
            completed_ids += batch
        return completed_ids

    def work_together(
        self, worker_names: Sequence[str], batch_size: int = 16
    ) -> dict[str, list[int]]:
        """Run workers concurrently in this application and return the ids each one completed.

        If some fail, the others continue, and the failures are then raised as an ``ExceptionGroup``.
        """
        if not worker_names or len(set(worker_names)) < len(worker_names):
            raise ValueError(
                f"Give one or more different names, got {list(worker_names)}"
            )
        inherit_job_group = inheritable_thread_target(self._pings.sparkSession)
        with ThreadPoolExecutor(len(worker_names)) as pool:
            futures = {
                name: pool.submit(inherit_job_group(self.work), name, batch_size)
                for name in worker_names
            }
        if failures := {
            name: future.exception()
            for name, future in futures.items()
            if future.exception()
        }:
            raise ExceptionGroup(
                f"Start these again: {list(failures)}", list(failures.values())
            )
        return {name: future.result() for name, future in futures.items()}

    def _claims(self, worker_name: str) -> Iterator[int]:
        """Claim requests lazily, so later ones stay available to other workers during a batch."""
        return (
            n
            for n in self.open_ids()
            if self._book.store.claim(LEDGER_TABLE, n, worker_name)
        )
