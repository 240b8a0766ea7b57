"""Presence tables that are updated incrementally instead of fully recomputed."""

import heapq
from datetime import date, datetime
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.dwell import stay_columns
from zoneflow.functions.times import DAY, timestamp_literal, to_day
from zoneflow.operators.presence import area_presence, area_tallies
from zoneflow.operators.routes import Route
from zoneflow.parameters import to_epoch_seconds
from zoneflow.sinks.batches import DEVICE_BUCKETS, MergedTable, hash_partition_expr
from zoneflow.sources.pings import filter_valid_pings, decode_valid_points


class IncrementalPresence:
    """Presence per device and area, merged from successive loads of pings.

    The table stores raw counts, which are additive, and derives minutes at read time. It is
    hash-partitioned by device, and a load rewrites only the buckets containing its devices. Loads
    are idempotent: one that is redelivered or retried after a failure is applied only once.
    """

    def __init__(
        self, spark: SparkSession, folder: str, n_buckets: int = DEVICE_BUCKETS
    ):
        partition_expr = hash_partition_expr("climac", n_buckets)
        self._table = MergedTable(spark, folder, ["climac", "area_id"], partition_expr)

    def applied_loads(self) -> list[int]:
        """Return the sorted ids of the loads merged so far."""
        return sorted(map(int, self._table.applied()))

    def apply(self, load_id: int, sightings: DataFrame) -> bool:
        """Merge a load's sightings. Return False and change nothing if it was already applied."""

        def merge_aggregates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            agg_funcs = {
                "first": F.min,
                "last": F.max,
                "n_pings": F.sum,
                "last_load": F.max,
            }
            grouped = incoming.unionByName(existing).groupBy(self._table.keys)
            return grouped.agg(
                *[func(name).alias(name) for name, func in agg_funcs.items()]
            )

        aggregates = area_tallies(sightings).withColumn("last_load", F.lit(load_id))
        return self._table.merge(aggregates, merge_aggregates, load_id)

    def read(self) -> DataFrame:
        """Return one row per device and area."""
        return self._table.read().select(
            *self._table.keys, "n_pings", *stay_columns(), "last_load"
        )


class DailyPresence:
    """Daily presence along a route, stored in a Parquet table partitioned by calendar day."""

    def __init__(self, pings: DataFrame, route: Route, folder: str):
        self._pings = pings
        self._route = route
        self._folder = str(folder)

    def backfill(self, stored_before: str | datetime) -> None:
        """Build the table from the pings stored before the given timestamp."""
        self._replace_days(
            self._rows(self._pings.filter(~_stored_since(stored_before)), False)
        )

    def refresh(self, stored_since: str | datetime) -> list[date]:
        """Rebuild the days that have pings stored since the given timestamp, and return them.

        Other partitions are left untouched. The result has at most one entry per calendar day.
        """
        recent = filter_valid_pings(self._pings).filter(_stored_since(stored_since))
        epoch_day = F.floor(F.col("time") / DAY)
        days = dict(
            recent.select(epoch_day, to_day(F.col("time"))).distinct().collect()
        )
        if days:
            # The range predicate is pushed down for file skipping; isin is the exact filter.
            affected = self._pings.filter(
                _day_ranges_predicate(sorted(days)) & epoch_day.isin(*days)
            )
            self._replace_days(self._rows(affected, True))
        return sorted(days.values())

    def read(self) -> DataFrame:
        """Return one row per day and device. ``refreshed`` flags days written by a refresh."""
        schema = self._rows(self._pings, False).schema
        reader = self._pings.sparkSession.read.schema(schema)
        return reader.parquet(self._folder).select(schema.names)

    def _rows(self, pings: DataFrame, refreshed: bool) -> DataFrame:
        points = decode_valid_points(pings).withColumn("day", to_day(F.col("time")))
        presence = area_presence(points, self._route, by=["day", "climac"])
        return presence.withColumn("refreshed", F.lit(refreshed))

    def _replace_days(self, df: DataFrame) -> None:
        writer = df.hint("rebalance", "day").write.partitionBy("day")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self._folder
        )


def _day_ranges_predicate(days: list[int], max_ranges: int = 32) -> Column:
    """Return a predicate on raw ``time`` covering the sorted days, excluding the largest gaps."""
    gaps = sorted(
        heapq.nlargest(max_ranges - 1, pairwise(days), key=lambda gap: gap[1] - gap[0])
    )
    bounds = [days[0], *chain.from_iterable(gaps), days[-1]]
    ranges = [
        f"(time >= {first * DAY} AND time < {(last + 1) * DAY})"
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    return F.expr(" OR ".join(ranges))


def _stored_since(cutoff: str | datetime) -> Column:
    return F.col("stored_at") >= timestamp_literal(to_epoch_seconds(cutoff))
