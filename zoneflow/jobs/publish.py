"""Publish a site's data to the Spark catalog so that analysts can query it with SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.geometry import in_polygon_sql
from zoneflow.functions.times import to_day, to_epoch, to_timestamp
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.presence import pivot_presence
from zoneflow.parameters import checked_area_ids
from zoneflow.sinks.stores import CatalogStore
from zoneflow.sources.areas import parse_area_polygons

# By default, aggregate tables get one bucket per this many pings, and at least one per core.
_PINGS_PER_BUCKET = 200_000_000

_FIRST_AND_LAST_AREAS_SQL = """
WITH visited AS (
    SELECT area_id, sum(stay.n_pings) AS n_pings, count(*) AS n_devices,
        count_if(stay.first_seen = device.first_seen) AS n_appeared,
        count_if(stay.last_seen = device.last_seen) AS n_vanished
    FROM `{database}`.area_tallies stay JOIN `{database}`.device_tallies device USING (climac)
    GROUP BY area_id
)
SELECT area_id, nvl(n_pings, 0) AS n_pings, nvl(n_devices, 0) AS n_devices,
    nvl(n_appeared, 0) AS n_appeared, nvl(n_vanished, 0) AS n_vanished
FROM `{database}`.areas LEFT JOIN visited USING (area_id)
"""


class SqlTables:
    """Four tables and one function in a catalog database.

    - ``pings(ping_id, climac, seen_at, x, y, day)``: valid pings, partitioned by day.
    - ``areas(area_id, vertices)``: all areas; ``vertices`` is null if an area has no polygon.
    - ``device_tallies(climac, first_seen, last_seen, n_pings)``, and ``area_tallies``, which adds
      ``area_id``. Both are bucketed and sorted by device, so joining them needs no shuffle.
    - ``in_polygon(x, y, vertices)``: the point-in-polygon test used by the jobs, as a SQL UDF.
    """

    def __init__(self, store: CatalogStore):
        self._store, self._spark = store, store.spark

    def publish(
        self, points: DataFrame, areas: DataFrame, n_buckets: int | None = None
    ) -> "SqlTables":
        """Create the tables and function from valid, decoded pings. The tables must not exist."""
        self._spark.sql(
            f"CREATE OR REPLACE FUNCTION {self._store.qualified('in_polygon')}"
            "(x DOUBLE, y DOUBLE, vertices ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>) RETURNS BOOLEAN "
            "COMMENT 'Whether a point is inside a polygon, by the even-odd rule; never null' "
            f"RETURN {in_polygon_sql('x', 'y', 'vertices')}"
        )
        self._store.save("areas", parse_area_polygons(areas))

        seen_at = to_timestamp("time").alias("seen_at")
        day = to_day(F.col("time")).alias("day")
        by_day = points.select("ping_id", "climac", seen_at, "x", "y", day).hint(
            "rebalance", "day"
        )
        by_day.write.partitionBy("day").saveAsTable(self._store.qualified("pings"))

        pings = self._store.read("pings")
        if n_buckets is None:
            n_cores = self._spark.sparkContext.defaultParallelism
            n_buckets = max(n_cores, pings.count() // _PINGS_PER_BUCKET)
        sightings = AreaIndex.build(areas).join(pings)
        self._save_tallies("device_tallies", pings, ["climac"], n_buckets)
        self._save_tallies("area_tallies", sightings, ["climac", "area_id"], n_buckets)
        return self

    def first_and_last_areas(self) -> DataFrame:
        """Count each area's pings, devices, and devices first or last seen there."""
        return self._spark.sql(
            _FIRST_AND_LAST_AREAS_SQL.format(database=self._store.database)
        )

    def presence(self, area_ids: Sequence[int]) -> DataFrame:
        """Return all-time presence for a route from the aggregate tables, without a shuffle."""
        area_ids = checked_area_ids(area_ids)
        known_ids = (
            self._store.read("areas")
            .filter(F.col("area_id").isin(area_ids))
            .select("area_id")
        )
        known_ids = {row.area_id for row in known_ids.collect()}
        epoch_cols = {
            bound: to_epoch(F.col(f"{bound}_seen")) for bound in ("first", "last")
        }
        by_device = self._store.read("device_tallies").withColumns(epoch_cols)
        by_area = self._store.read("area_tallies").withColumns(epoch_cols)
        return pivot_presence(
            by_device, by_area, [n for n in area_ids if n in known_ids]
        )

    def _save_tallies(
        self, name: str, pings: DataFrame, keys: list[str], n_buckets: int
    ) -> None:
        aggregates = pings.groupBy(keys).agg(
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            F.count("*").alias("n_pings"),
        )
        # Use one task per bucket so that each bucket is written as a single sorted file.
        writer = aggregates.repartition(n_buckets, "climac").write.bucketBy(
            n_buckets, "climac"
        )
        writer.sortBy(*keys).saveAsTable(self._store.qualified(name))
