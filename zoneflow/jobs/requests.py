"""Process a table of requests in one batch, saving cases so that an interrupted run can resume."""

from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.positions import with_point
from zoneflow.jobs.runs import SlotReport, log_slots
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.presence import main_columns, slot_columns
from zoneflow.operators.requests import (
    check_requests,
    count_pings_by_request,
    compute_profiles_by_request,
    aggregate_by_request,
    compute_slot_counts_by_request,
    filter_valid_requests,
)
from zoneflow.parameters import PRESENCE_MODE, TRANSITION_MODE
from zoneflow.sinks.cases import (
    LEDGER_TABLE,
    PROFILES_TABLE,
    REGISTRY_TABLE,
    CaseBook,
    build_registry_columns,
)
from zoneflow.sinks.stores import TableStore
from zoneflow.sources.pings import filter_valid_pings, decode_valid_points
from zoneflow.workspace import materialize


class RequestRun:
    """A batch run over a table of requests that decodes the pings once for all of them.

    Saving a case takes two writes, the registry record and the result rows, with no transaction
    across them. The ledger therefore tracks progress: a request's case id is reserved there before
    any other write, and marked as saved after the last. Each step is idempotent, so saving cases
    can be retried after a failure at any point. Presence requests append their rows on every run.
    """

    def __init__(
        self,
        requests: DataFrame,
        pings: DataFrame,
        areas: DataFrame,
        book: CaseBook,
        mode: int | None = None,
    ):
        self._checked = materialize(check_requests(requests, areas))
        self._valid = filter_valid_requests(self._checked, mode)
        self._transitions = filter_valid_requests(self._valid, TRANSITION_MODE)
        self._pings = pings
        self._areas = areas
        self._book = book
        self._store = book.store

    @cached_property
    def _tallies(self) -> DataFrame:
        return materialize(
            aggregate_by_request(
                decode_valid_points(self._pings), self._valid, self._areas
            )
        )

    @cached_property
    def _answered(self) -> DataFrame:
        """The requests that have result rows, with their row counts."""
        row_counts = self._tallies.groupBy("request_id").agg(
            F.count("*").alias("n_rows")
        )
        return materialize(self._valid.join(row_counts, "request_id"))

    def run_all(self, presence_store: TableStore | None = None) -> DataFrame:
        """Write the results of every request and return their outcomes."""
        self.write_presence(presence_store)
        self.save_cases()
        self.write_profiles()
        return self.outcomes()

    def write_presence(self, store: TableStore | None = None) -> None:
        """Append the results of the presence requests, with one write per target table.

        Unless a different store is given, the tables go to the ``presence`` section of the case
        book's store, so requested table names cannot collide with the case tables.
        """
        if store is None or store is self._store:
            store = self._store.section("presence")
        target_tables = (
            filter_valid_requests(self._answered, PRESENCE_MODE)
            .groupBy(F.lower("table_name"))
            .agg(F.collect_list("request_id"), F.max("n_slots"))
        )
        for table_name, request_ids, n_slots in target_tables.collect():
            rows = self._tallies.filter(F.col("request_id").isin(request_ids))
            store.append(
                table_name,
                rows.select("climac", *main_columns(), *slot_columns(n_slots)),
            )

    def save_cases(self) -> None:
        """Save a case for each unsaved transition request that has matching devices."""
        saved_entries = self._book.ledger().filter("saved")
        if not self._transitions.join(saved_entries, "request_id", "anti").isEmpty():
            self.register_cases()
            self.complete_cases()

    def register_cases(self) -> None:
        """Reserve case ids in the ledger, then append the registry records (save phase 1)."""
        ledger = self._book.ledger()
        new_requests = self._transitions.select("request_id").join(
            ledger, "request_id", "anti"
        )
        if not new_requests.isEmpty():
            matched_requests = new_requests.join(
                self._answered, "request_id", "semi"
            ).collect()
            request_ids = sorted(row["request_id"] for row in matched_requests)
            id_lists = (request_ids, self._book.reserve_ids(len(request_ids)))
            case_id_map = F.map_from_arrays(
                *[F.lit(values).cast("array<bigint>") for values in id_lists]
            )
            entries = new_requests.withColumn(
                "case_id", F.try_element_at(case_id_map, F.col("request_id"))
            )
            # A request with no matching devices gets no case, so mark it as saved immediately.
            self._store.append(
                LEDGER_TABLE, entries.withColumn("saved", F.col("case_id").isNull())
            )

        request_columns = [
            F.col(name) for name in ("case_description", "route", "start_at", "end_at")
        ]
        records = self._unsaved().select(
            F.col("case_id").alias("id"), *build_registry_columns(*request_columns)
        )
        if self._store.exists(REGISTRY_TABLE):
            records = records.join(self._book.registry(), "id", "anti")
        if not (records := materialize(records)).isEmpty():
            self._store.append(REGISTRY_TABLE, records)

    def complete_cases(self) -> None:
        """Append any missing result rows, then mark the cases as saved (save phase 2)."""
        unsaved = materialize(
            self._unsaved().select("request_id", "case_id", "n_slots")
        )
        min_case_id, n_slots = unsaved.agg(F.min("case_id"), F.max("n_slots")).first()
        if min_case_id is None:
            return
        unsaved = unsaved.drop("n_slots")
        rows = join_lookup(self._tallies, unsaved, ["request_id"])
        rows = rows.select("climac", *slot_columns(n_slots), "case_id")
        self._book.complete_rows(rows, min_case_id)
        self._store.append(LEDGER_TABLE, unsaved.withColumn("saved", F.lit(True)))

    def _unsaved(self) -> DataFrame:
        return self._transitions.join(
            self._book.ledger().filter("NOT saved"), "request_id"
        )

    def write_profiles(self) -> None:
        """Write the requested arrival profiles of saved cases, skipping those already written."""
        cases = self._book.ledger().filter("saved AND case_id IS NOT NULL")
        pending = self._transitions.filter("wants_profile").join(cases, "request_id")
        if self._store.exists(PROFILES_TABLE):
            pending = pending.join(
                self._store.read(PROFILES_TABLE), "request_id", "anti"
            )
        if not (pending := materialize(pending)).isEmpty():
            self._store.append(
                PROFILES_TABLE,
                compute_profiles_by_request(self._book.results(), pending),
            )

    def outcomes(self) -> DataFrame:
        """Return each request's outcome and counts of slots, valid pings in range and results."""
        request_counts = (
            self._valid.select("request_id", "n_slots")
            .join(
                count_pings_by_request(filter_valid_pings(self._pings), self._valid),
                "request_id",
                "left",
            )
            .join(self._answered.select("request_id", "n_rows"), "request_id", "left")
            .fillna(0, ["n_pings", "n_rows"])
        )
        outcome = (
            F.when(F.col("n_slots").isNull(), "rejected")
            .when(F.col("n_pings") == 0, "no_pings")
            .when(F.col("n_rows") == 0, "no_match")
            .otherwise("written")
        )
        return (
            self._checked.select("request_id")
            .join(request_counts, "request_id", "left")
            .select(
                "request_id", outcome.alias("outcome"), "n_slots", "n_pings", "n_rows"
            )
        )


def report_transition_requests(
    requests: DataFrame, pings: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return the slot counts of each valid transition request, logging them as a single run does."""
    valid_requests = materialize(
        filter_valid_requests(check_requests(requests, areas), TRANSITION_MODE)
    )
    report = materialize(
        compute_slot_counts_by_request(with_point(pings), valid_requests, areas)
    )
    rows = report.orderBy("request_id", "slot").toLocalIterator()
    for request_id, slots in groupby(rows, key=lambda row: row.request_id):
        log_slots([SlotReport(*row[1:]) for row in slots], f"Request {request_id}")
    return report


def get_requested_cases(book: CaseBook) -> DataFrame:
    """Return the registry record and result row count for each request that has a case."""
    row_counts = book.results().groupBy("case_id").agg(F.count("*").alias("n_rows"))
    records = book.registry().withColumnRenamed("id", "case_id")
    return (
        book.ledger()
        .join(records, "case_id")
        .join(row_counts, "case_id", "left")
        .select(
            "request_id",
            *records.columns,
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        )
    )
