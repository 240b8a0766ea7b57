"""Saved cases in a directory, partitioned so each can be read and overwritten independently.

The results table is plain Parquet, partitioned by case id or id range. A newly saved case gets its
own partition, ``cases=1601``, so writers never conflict. Bulk-loaded historical cases go into range
partitions of consecutive ids, ``cases=128..255``, so that millions of small cases do not produce
millions of small files.
"""

from collections.abc import Iterable
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow import files
from zoneflow.functions.times import timestamp_literal
from zoneflow.operators.joins import broadcast_if_small, join_lookup
from zoneflow.parameters import ALL_TIME, TimeRange, checked_area_ids
from zoneflow.sinks.cases import REGISTRY_TABLE, RESULTS_TABLE, CaseBook, attach_case_id
from zoneflow.sinks.partitions import empty_partition, overwrite_partitions
from zoneflow.sinks.stores import ParquetStore, lowercase_columns

_PARTITION_COLUMN = "cases"
_MIN_CASES_PER_PARTITION = 128
_MAX_PARTITIONS = 4096


class ShelvedCaseBook(CaseBook):
    """A partitioned case repository that supports concurrent writes from multiple applications."""

    store: ParquetStore

    def start_from(
        self, registry_df: DataFrame, results_df: DataFrame
    ) -> "ShelvedCaseBook":
        """Load historical cases into range partitions once. Null case ids get their own partition."""
        with self._locked("start"):
            if not self.store.exists(REGISTRY_TABLE):
                self.store.append(REGISTRY_TABLE, registry_df)
            if not self.store.exists(RESULTS_TABLE):
                width = max(
                    _MIN_CASES_PER_PARTITION, registry_df.count() // _MAX_PARTITIONS
                )
                results_df = lowercase_columns(results_df)
                self._overwrite(
                    results_df.withColumn(
                        _PARTITION_COLUMN, _case_partition_expr(width)
                    )
                )
                self.store.note_columns(RESULTS_TABLE, results_df.schema)
        return self

    def append_rows(self, case_id: int, df: DataFrame) -> None:
        """Save the rows of a registered case, replacing any existing ones so retries are safe.

        Only the case's own partition, or the range partition that contains it, is written.
        """
        df = self.store.conform(RESULTS_TABLE, attach_case_id(df, case_id))
        self.store.note_columns(RESULTS_TABLE, df.schema)
        existing_row = (
            self._partitions_of([case_id]).filter(F.col("case_id") == case_id).first()
        )
        partition = existing_row[_PARTITION_COLUMN] if existing_row else str(case_id)
        # Only range partitions need a lock, as they are shared with other cases and their writers.
        with nullcontext() if partition == str(case_id) else self._locked(partition):
            other_cases_df = self._partitioned().filter(
                f"{_PARTITION_COLUMN} = '{partition}' AND case_id != {case_id}"
            )
            df = other_cases_df.unionByName(
                df.withColumn(_PARTITION_COLUMN, F.lit(partition)),
                allowMissingColumns=True,
            )
            if existing_row and df.isEmpty():
                empty_partition(
                    df, self.store.path(RESULTS_TABLE), _PARTITION_COLUMN, partition
                )
            else:
                self._overwrite(df)

    def complete_rows(self, df: DataFrame, min_case_id: int) -> None:
        df = self.store.conform(RESULTS_TABLE, df)
        self.store.note_columns(RESULTS_TABLE, df.schema)
        self._overwrite(
            df.withColumn(_PARTITION_COLUMN, F.col("case_id").cast("string"))
        )

    def rows_of(self, case_ids: Iterable[int | None]) -> DataFrame:
        case_ids = [case_id for case_id in case_ids if case_id is not None]
        return (
            self._partitions_of(case_ids)
            .filter(F.col("case_id").isin(case_ids))
            .drop(_PARTITION_COLUMN)
        )

    def fetch(self, condition: Column) -> DataFrame:
        """Return result rows joined to the registry records that match ``condition``.

        Cases are selected within the query, so dynamic partition pruning reads only the partitions
        that may contain them. A selection too large to broadcast causes a full table scan.
        """
        registry_df = (
            self.registry().filter(condition).withColumnRenamed("id", "case_id")
        )
        candidate_partitions = F.array(
            F.col("case_id").cast("string"), _case_partition_expr(self._shelf_width())
        )
        partitions_df = broadcast_if_small(
            registry_df.select(F.explode(candidate_partitions).alias(_PARTITION_COLUMN))
        )
        results_df = (
            self._partitioned()
            .join(partitions_df, _PARTITION_COLUMN, "semi")
            .drop(_PARTITION_COLUMN)
        )
        joined_df = join_lookup(results_df, registry_df, ["case_id"])
        return joined_df.select(
            *results_df.drop("case_id").columns, *registry_df.columns
        )

    def _results_above(self, case_id: int) -> DataFrame:
        partition_max_id = F.substring_index(_PARTITION_COLUMN, "..", -1).try_cast(
            "long"
        )
        return self._partitioned().filter(
            (partition_max_id > case_id) & (F.col("case_id") > case_id)
        )

    def _partitioned(self) -> DataFrame:
        schema = (
            self.results()
            .drop(_PARTITION_COLUMN)
            .withColumn(_PARTITION_COLUMN, F.lit(""))
            .schema
        )
        return self.store.spark.read.schema(schema).parquet(
            self.store.path(RESULTS_TABLE)
        )

    def _partitions_of(self, case_ids: list[int]) -> DataFrame:
        width = self._shelf_width()
        range_partitions = [
            f"{n - n % width}..{n - n % width + width - 1}" for n in case_ids
        ]
        return self._partitioned().filter(
            F.col(_PARTITION_COLUMN).isin([*range_partitions, *map(str, case_ids)])
        )

    def _shelf_width(self) -> int:
        names = files.list_names(self.store.spark, self.store.path(RESULTS_TABLE))
        range_partition = next(
            (name for name in names if ".." in name), f"{_PARTITION_COLUMN}=0..0"
        )
        first_id, last_id = map(
            int, range_partition.removeprefix(f"{_PARTITION_COLUMN}=").split("..")
        )
        return last_id - first_id + 1

    def _overwrite(self, df: DataFrame) -> None:
        # Rebalance to coalesce small partitions and split a very large case across tasks.
        rebalanced_df = df.hint("rebalance", _PARTITION_COLUMN).sortWithinPartitions(
            _PARTITION_COLUMN, "case_id"
        )
        overwrite_partitions(
            rebalanced_df, self.store.path(RESULTS_TABLE), _PARTITION_COLUMN
        )

    def _locked(self, lock_name: str) -> AbstractContextManager:
        return files.locked(self.store.spark, f"{self.store.folder}/_locks/{lock_name}")


def open_case_repository(store: ParquetStore) -> CaseBook:
    """Open a store's case repository: partitioned, unless its existing results are unpartitioned."""
    is_unpartitioned = files.has_data(
        store.spark, store.path(RESULTS_TABLE)
    ) and not store.is_partitioned(RESULTS_TABLE)
    return CaseBook(store) if is_unpartitioned else ShelvedCaseBook(store)


def asked_about(origin_ids: Iterable[int], time_range: TimeRange = ALL_TIME) -> Column:
    """Build a predicate for cases that start in one of ``origin_ids`` and overlap ``time_range``.

    A range missing either bound covers all time, and a range that starts after it ends is empty.
    """
    case_start = F.col("origin_entrance")
    case_end = F.col("origin_exit")
    is_all_time = case_start.isNull() | case_end.isNull()
    overlaps = case_start <= case_end
    if time_range.is_bounded:
        range_start = timestamp_literal(time_range.start)
        range_end = timestamp_literal(time_range.end)
        is_all_time &= range_start <= range_end
        overlaps &= F.greatest(case_start, range_start) <= F.least(case_end, range_end)
    return F.col("origin_id").isin(checked_area_ids(origin_ids)) & (
        is_all_time | overlaps
    )


def _case_partition_expr(width: int) -> Column:
    first_id = F.col("case_id").cast("decimal(20,0)") - F.pmod("case_id", F.lit(width))
    return F.nvl(F.concat(first_id, F.lit(".."), first_id + (width - 1)), F.lit("none"))
