"""Saved origin-destination cases: a registry of case definitions and a shared results table."""

import itertools
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.slots import encode_route
from zoneflow.functions.times import timestamp_literal
from zoneflow.parameters import TimeRange, checked_table_name
from zoneflow.sinks.stores import TableStore, cast_lossless
from zoneflow.sources.schemas import no_rows
from zoneflow.workspace import materialize

REGISTRY_TABLE = "odcase"
RESULTS_TABLE = "wifi_main"
LEDGER_TABLE = "case_requests"
PROFILES_TABLE = "arrival_profiles"


def validate_user_table_name(name: str) -> str:
    """Validate a user-supplied table name, rejecting the reserved area and case table names."""
    name = checked_table_name(name)
    if name in ("area", REGISTRY_TABLE, RESULTS_TABLE, LEDGER_TABLE, PROFILES_TABLE):
        raise ValueError(f"The table name {name} is reserved")
    return name


@dataclass(frozen=True)
class Case:
    """A query for the devices that followed a route within a time range."""

    description: str | None
    route: Sequence[int]
    time_range: TimeRange

    def columns(self) -> list[Column]:
        """Return the case's registry columns as literals."""
        start = timestamp_literal(self.time_range.start)
        end = timestamp_literal(self.time_range.end)
        route = F.array(*[F.lit(area_id).cast("long") for area_id in self.route])
        return build_registry_columns(
            F.lit(self.description).cast("string"), route, start, end
        )


def build_registry_columns(
    description: Column, route: Column, start: Column, end: Column
) -> list[Column]:
    """Build all registry columns except the id. Entrance and exit are the requested time bounds."""
    return [
        description.alias("case_describe"),
        *encode_route(route),
        start.alias("origin_entrance"),
        end.alias("origin_exit"),
    ]


def attach_case_id(df: DataFrame, case_id: int) -> DataFrame:
    """Add ``case_id`` to result rows as the last column."""
    return df.withColumn("case_id", F.lit(case_id).cast("long"))


class CaseBook:
    """Repository for the case registry and results tables in a store.

    New ids continue from the maximum in use. In a directory or catalog store, each id is reserved
    by creating a marker file exclusively, so multiple applications can save concurrently.
    :class:`~zoneflow.sinks.database.DatabaseCaseBook` gets its ids from the database instead.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def start_from(self, registry_df: DataFrame, results_df: DataFrame) -> "CaseBook":
        """Seed the store with historical cases, skipping tables that already exist."""
        for table_name, df in (
            (REGISTRY_TABLE, registry_df),
            (RESULTS_TABLE, results_df),
        ):
            self.store.save_if_absent(table_name, df)
        return self

    def registry(self) -> DataFrame:
        """Read the registry table, which has one row per case."""
        return self.store.read(REGISTRY_TABLE)

    def results(self) -> DataFrame:
        """Read the result rows of all cases."""
        return self.store.read(RESULTS_TABLE)

    def ledger(self) -> DataFrame:
        """Return each request's case and completion status as ``(request_id, case_id, saved)``."""
        if not self.store.exists(LEDGER_TABLE):
            return no_rows(
                self.store.spark, "request_id BIGINT, case_id BIGINT, saved BOOLEAN"
            )
        grouped_entries = self.store.read(LEDGER_TABLE).groupBy("request_id", "case_id")
        return grouped_entries.agg(F.max("saved").alias("saved"))

    def next_id(self) -> int:
        """Return an id above all ids in use, including reservations and orphaned result rows.

        The results table is scanned last, and only for ids above the maximum found so far, so
        file statistics let the scan skip the rows of all registered cases.
        """
        max_id = 0
        for table_name, id_col in ((REGISTRY_TABLE, "id"), (LEDGER_TABLE, "case_id")):
            if self.store.exists(table_name):
                higher_ids_df = self.store.read(table_name).filter(
                    F.col(id_col) > max_id
                )
                max_id = higher_ids_df.agg(F.max(id_col)).first()[0] or max_id
        if self.store.exists(RESULTS_TABLE):
            max_id = (
                self._results_above(max_id).agg(F.max("case_id")).first()[0] or max_id
            )
        return max_id + 1

    def reserve_ids(self, count: int) -> list[int]:
        """Reserve new ids that are unique across writers. Ids never registered leave gaps."""
        reserved_ids = (
            n
            for n in itertools.count(self.next_id())
            if self.store.claim(REGISTRY_TABLE, n)
        )
        return list(itertools.islice(reserved_ids, count))

    def register(self, case: Case) -> int:
        """Append a case to the registry and return its new id."""
        (case_id,) = self.reserve_ids(1)
        id_df = self.store.spark.range(case_id, case_id + 1, numPartitions=1)
        self.store.append(REGISTRY_TABLE, id_df.select("id", *case.columns()))
        return case_id

    def append_rows(self, case_id: int, df: DataFrame) -> None:
        """Append the rows of a registered case, evolving the results schema if needed."""
        self.store.append(RESULTS_TABLE, attach_case_id(df, case_id))

    def complete_rows(self, df: DataFrame, min_case_id: int) -> None:
        """Save the rows of new cases with ids from ``min_case_id``, skipping rows already saved."""
        if self.store.exists(RESULTS_TABLE):
            join_keys = ["case_id", "climac"]
            existing_keys_df = materialize(
                self._results_above(min_case_id - 1).select(join_keys)
            )
            missing_df = cast_lossless(df, existing_keys_df.schema).join(
                existing_keys_df, join_keys, "anti"
            )
            df = missing_df.select(df.columns)
        self.store.append(RESULTS_TABLE, df)

    def rows_of(self, case_ids: Iterable[int | None]) -> DataFrame:
        """Return the result rows of the given cases. ``None`` matches nothing."""
        return self.results().filter(F.col("case_id").isin(*case_ids))

    def rows_with_records(self, case_ids: Sequence[int | None]) -> DataFrame:
        """Join the given cases' result rows to their registry records. ``None`` matches nothing."""
        case_filter = F.col("case_id").isin(*case_ids)
        # Safe to broadcast: there is at most one record per requested id.
        registry_df = F.broadcast(
            self.registry().withColumnRenamed("id", "case_id").filter(case_filter)
        )
        results_df = self.rows_of(case_ids)
        return results_df.join(registry_df, "case_id").select(
            *results_df.drop("case_id").columns, *registry_df.columns
        )

    def _results_above(self, case_id: int) -> DataFrame:
        return self.results().filter(F.col("case_id") > case_id)
