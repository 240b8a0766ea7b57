"""Query any route and time range from daily aggregates, without rescanning those days' pings."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from zoneflow.functions.times import DAY, to_day
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.presence import (
    device_tallies,
    main_columns,
    overall_aggregates,
    slot_columns,
)
from zoneflow.operators.routes import Route
from zoneflow.operators.transitions import follows
from zoneflow.parameters import ALL_TIME, TimeRange
from zoneflow.sinks.stores import CatalogStore
from zoneflow.sources.pings import (
    prune_day_partitions,
    filter_valid_pings,
    decode_valid_points,
)
from zoneflow.workspace import materialize

TALLIES = "daily_tallies"
TALLIED_AREAS = "tallied_areas"

# Sets the default bucket count: one bucket per this many rows, and at least one per core.
_AGGREGATE_ROWS_PER_BUCKET = 20_000_000


class DailyTallies:
    """Daily aggregates of one ping dataset: ``daily_tallies(climac, area_id, first, last, n_pings, day)``.

    A row with a null area covers all of a device's pings that day. Minima, maxima and counts roll
    up across days, so a query reads full days from the table and scans the raw pings only for
    partial days and days not yet aggregated. The results equal those computed from the raw pings.

    The table is partitioned by day, bucketed by device to avoid shuffling its rows, and sorted by
    area so that a route query skips most other areas. The areas are fixed when it is created.
    """

    def __init__(self, store: CatalogStore, pings: DataFrame):
        self._store = store
        self._spark = store.spark
        self._pings = pings
        self._table = store.qualified(TALLIES)

    def start_from(self, areas: DataFrame) -> "DailyTallies":
        """Save the areas used to aggregate every day, unless they are already saved."""
        self._store.save_if_absent(TALLIED_AREAS, areas)
        return self

    def update(
        self, days: TimeRange = ALL_TIME, n_buckets: int | None = None
    ) -> "DailyTallies":
        """Aggregate in full each day that overlaps the range, overwriting its partition.

        Run this once a day has ended, and again after late-arriving pings or a failure; until then
        queries use the stored aggregates. ``n_buckets`` applies only when the table is created.
        """
        first_day, last_day = (
            (days.start // DAY, days.end // DAY) if days.is_bounded else (None, None)
        )
        if days.is_bounded and days.start > days.end:
            return self
        pings = prune_day_partitions(self._pings, days)
        if days.is_bounded:
            pings = pings.filter(_in_day_range(first_day, last_day))
        aggregates = materialize(
            _aggregate_pings(pings, self._store.read(TALLIED_AREAS))
        )
        if not self._store.exists(TALLIES):
            self._create(aggregates, n_buckets)

        existing_days = {
            n
            for n in self._day_numbers()
            if not days.is_bounded or first_day <= n <= last_day
        }
        days_with_data = {
            n for (n,) in aggregates.select(F.unix_date("day")).distinct().collect()
        }
        # One task per bucket writes a single sorted file for each bucket and day.
        self._in_buckets(aggregates).write.insertInto(self._table, overwrite=True)
        for epoch_day in existing_days - days_with_data:
            stale_partition = (
                f"{self._table} PARTITION (day = '{_epoch_day_to_date(epoch_day)}')"
            )
            empty_df = aggregates.drop("day").limit(0)
            self._spark.sql(
                f"INSERT OVERWRITE {stale_partition} SELECT * FROM {{rows}}",
                rows=empty_df,
            )
        return self

    def presence(
        self, area_ids: Iterable[int], time_range: TimeRange = ALL_TIME
    ) -> DataFrame:
        """Return one wide row for each device with a valid ping in the range."""
        route = Route.load(self._store.read(TALLIED_AREAS), area_ids)
        aggregates = self._per_device(route, time_range)
        return aggregates.select("climac", *main_columns(), *slot_columns(len(route)))

    def transitions(
        self, area_ids: Iterable[int], time_range: TimeRange = ALL_TIME
    ) -> DataFrame:
        """Return one row for each device that follows the route within the range."""
        route = Route.load(self._store.read(TALLIED_AREAS), area_ids)
        route.require_slots(1)
        matching_devices = self._per_device(route, time_range).filter(
            follows(len(route))
        )
        return matching_devices.select("climac", *slot_columns(len(route)))

    def _per_device(self, route: Route, time_range: TimeRange) -> DataFrame:
        covered_days = self._whole_days_of(time_range)
        remaining_points = decode_valid_points(
            _exclude_days(self._pings, covered_days), time_range
        )
        fresh_aggregates = device_tallies(remaining_points, route)
        if not covered_days:
            return fresh_aggregates
        daily_aggregates = self._store.read(TALLIES).filter(
            F.col("day").isin(*map(_epoch_day_to_date, covered_days))
        )
        return _merge_aggregates(
            _roll_up_for_route(daily_aggregates, route),
            self._in_buckets(fresh_aggregates),
        )

    def _whole_days_of(self, time_range: TimeRange) -> list[int]:
        """Return the aggregated days fully in range. Fractional times can fall after 23:59:59."""
        epoch_days = self._day_numbers()
        if not time_range.is_bounded:
            return epoch_days
        is_integer_time = isinstance(self._pings.schema["time"].dataType, IntegralType)
        upper_bound = time_range.end + 1 if is_integer_time else time_range.end
        return [
            n
            for n in epoch_days
            if time_range.start <= n * DAY and (n + 1) * DAY <= upper_bound
        ]

    def _day_numbers(self) -> list[int]:
        if not self._store.exists(TALLIES):
            return []
        partitions = self._spark.sql(f"SHOW PARTITIONS {self._table}").collect()
        days = (date.fromisoformat(name.removeprefix("day=")) for (name,) in partitions)
        return sorted((day - _epoch_day_to_date(0)).days for day in days)

    def _create(self, aggregates: DataFrame, n_buckets: int | None) -> None:
        if n_buckets is None:
            n_cores = self._spark.sparkContext.defaultParallelism
            n_buckets = max(n_cores, aggregates.count() // _AGGREGATE_ROWS_PER_BUCKET)
        self._spark.sql(
            f"CREATE TABLE {self._table} ({aggregates.schema.toNullable().toDDL()}) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (day) "
            f"CLUSTERED BY (climac) SORTED BY (area_id) INTO {int(n_buckets)} BUCKETS"
        )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        table_metadata = self._spark.sql(f"DESCRIBE EXTENDED {self._table}").collect()
        n_buckets = next(
            int(row.data_type)
            for row in table_metadata
            if row.col_name == "Num Buckets"
        )
        return df.repartition(n_buckets, "climac")


def _aggregate_pings(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate by device, area and day. Null-area totals need no positions, so decode only once."""
    all_pings = filter_valid_pings(pings).selectExpr(
        "climac", "bigint(NULL) AS area_id", "time"
    )
    area_pings = (
        AreaIndex.build(areas)
        .join(decode_valid_points(pings))
        .select(all_pings.columns)
    )
    return (
        all_pings.union(area_pings)
        .groupBy("climac", "area_id", to_day(F.col("time")).alias("day"))
        .agg(*overall_aggregates())
        .select("climac", "area_id", "first", "last", "n_pings", "day")
    )


def _roll_up_for_route(daily_aggregates: DataFrame, route: Route) -> DataFrame:
    """Roll up daily aggregates to the schema returned by ``device_tallies``."""

    def aggregate_where(
        condition: Column, first_alias: str, last_alias: str, count_alias: str
    ) -> list[Column]:
        agg_specs = (
            (F.min, "first", first_alias),
            (F.max, "last", last_alias),
            (F.sum, "n_pings", count_alias),
        )
        return [
            agg_func(F.when(condition, F.col(source))).alias(name)
            for agg_func, source, name in agg_specs
        ]

    area_id = F.col("area_id")
    columns = aggregate_where(area_id.isNull(), "first", "last", "n_pings")
    for slot in route.slots:
        columns += aggregate_where(
            area_id == route.area(slot), f"first_{slot}", f"last_{slot}", f"n_{slot}"
        )
    route_rows = daily_aggregates.filter(
        area_id.isNull() | area_id.isin(*route.area_ids)
    )
    return route_rows.groupBy("climac").agg(*columns)


def _merge_aggregates(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge two sets of per-device aggregates. A count stays null if it is null in both."""

    def merge_column(name: str) -> Column:
        stored_col = F.col(f"stored.{name}")
        fresh_col = F.col(f"fresh.{name}")
        if name.startswith("n_"):
            return F.coalesce(stored_col + fresh_col, stored_col, fresh_col).alias(name)
        return (F.least if name.startswith("first") else F.greatest)(
            stored_col, fresh_col
        ).alias(name)

    joined = stored.alias("stored").join(fresh.alias("fresh"), "climac", "full")
    return joined.select("climac", *map(merge_column, stored.drop("climac").columns))


def _exclude_days(pings: DataFrame, epoch_days: Sequence[int]) -> DataFrame:
    """Filter out the given days, with one pushed-down predicate per run of consecutive days."""
    for _, run in groupby(enumerate(epoch_days), key=lambda entry: entry[1] - entry[0]):
        days = [epoch_day for _, epoch_day in run]
        pings = pings.filter(~_in_day_range(days[0], days[-1]))
        if ("day", "date") in pings.dtypes:
            is_excluded = F.col("day").between(
                _epoch_day_to_date(days[0]), _epoch_day_to_date(days[-1])
            )
            pings = pings.filter(~is_excluded | F.col("day").isNull())
    return pings


def _in_day_range(first_day: int, last_day: int) -> Column:
    return (F.col("time") >= first_day * DAY) & (F.col("time") < (last_day + 1) * DAY)


def _epoch_day_to_date(number: int) -> date:
    return date.fromordinal(date(1970, 1, 1).toordinal() + number)
