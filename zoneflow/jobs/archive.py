"""Ping archive clustered by location and time so that searches can skip most of the data."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.curves import Axis, with_z_order
from zoneflow.functions.geometry import Ring
from zoneflow.functions.positions import with_point
from zoneflow.functions.times import DAY, to_day, to_timestamp
from zoneflow.jobs.feed import get_latest_pings
from zoneflow.operators.joins import broadcast_if_small, anti_join
from zoneflow.operators.routes import Route, select_areas
from zoneflow.parameters import ALL_TIME, TimeRange
from zoneflow.sinks.partitions import empty_partition
from zoneflow.sinks.stores import ParquetStore
from zoneflow.sources.areas import serialize_polygon, parse_area_polygons
from zoneflow.sources.pings import decode_valid_points
from zoneflow.workspace import materialize

_ARCHIVE_SCHEMA = "ping_id BIGINT, climac STRING, time DOUBLE, position STRUCT<x: DOUBLE, y: DOUBLE>, day DATE"

# The Z-order curve quantizes time of day into 32 bins and each spatial axis into 4,096.
_TIME_BITS, _SPACE_BITS = 5, 12
# Fraction of points at each end of an axis treated as outliers and excluded from the grid bounds.
_OUTLIER_FRACTION = 0.02
_QUANTILE_ACCURACY = 200
_ROWS_PER_ROW_GROUP = 250_000


@dataclass(frozen=True)
class MergeReport:
    """Merge summary: versions written, outdated versions dropped, and day partitions rewritten."""

    n_written: int
    n_dropped: int
    rewritten_days: list[date]


class PingArchive:
    """One valid ping per document, partitioned by day and Z-ordered within each partition.

    Rows are Z-ordered by time of day, x and y, so each Parquet row group covers a small bounding
    box. Searches push their bounds down to the scan, which skips row groups by their statistics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._store = ParquetStore(spark, folder)
        self._path = self._store.path("pings_by_day")

    def write(
        self,
        stored_pings: DataFrame,
        feed: DataFrame | None = None,
        rows_per_group: int = _ROWS_PER_ROW_GROUP,
    ) -> "PingArchive":
        """Create the archive from each document's latest valid message, or else its stored ping."""
        latest = None if feed is None else self._newest_in(feed)
        if latest is not None:
            stored_pings = anti_join(stored_pings, latest, "ping_id")
        points = decode_valid_points(stored_pings).withColumn(
            "message_id", F.lit(None).cast("long")
        )
        points = _to_versioned_rows(points)
        if latest is not None:
            points = points.unionByName(latest)
        observed_bounds = Observation()
        points = materialize(points.observe(observed_bounds, *_coordinate_bounds()))
        _create_z_order_writer(points, rows_per_group, observed_bounds.get).parquet(
            self._path
        )
        return self

    def merge(
        self, feed: DataFrame, rows_per_group: int = _ROWS_PER_ROW_GROUP
    ) -> MergeReport:
        """Upsert feed messages into the archive. Messages may arrive in any order.

        New documents, including late arrivals, are appended as new files. Only partitions with an
        outdated version are rewritten; at most the ids are read from the rest. Assumes a single
        writer. After a failure, a document may be duplicated or missing until the merge is rerun.
        """
        incoming = self._newest_in(feed)
        existing = self._held_versions(incoming)
        new = materialize(
            incoming.join(existing.filter("NOT is_outdated"), "ping_id", "anti")
        )
        outdated = existing.filter("is_outdated").select("ping_id", "day")
        new_counts = _count_rows_per_day(new)
        outdated_counts = _count_rows_per_day(outdated)
        is_rewritten = F.col("day").isin(list(outdated_counts))

        if new_counts.keys() - outdated_counts.keys():
            writer = _create_z_order_writer(new.filter(~is_rewritten), rows_per_group)
            writer.mode("append").parquet(self._path)
        if outdated_counts:
            current = self._versions().filter(is_rewritten)
            retained = current.join(
                broadcast_if_small(outdated), ["ping_id", "day"], "anti"
            )
            merged = materialize(new.filter(is_rewritten).unionByName(retained))
            writer = _create_z_order_writer(merged, rows_per_group).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.mode("overwrite").parquet(self._path)
            for day in outdated_counts.keys() - _count_rows_per_day(merged).keys():
                empty_partition(_to_archive_rows(merged), self._path, "day", day)
        return MergeReport(
            sum(new_counts.values()),
            sum(outdated_counts.values()),
            sorted(outdated_counts),
        )

    def pings(self) -> DataFrame:
        """Return the archive as a ping DataFrame. Time range filters skip other days and hours."""
        return self._spark.read.schema(_ARCHIVE_SCHEMA).parquet(self._path)

    def search(self, time_range: TimeRange) -> DataFrame:
        """Return ``(ping_id, climac, seen_at, x, y)`` for all pings in range, located or not."""
        return _to_search_results(decode_valid_points(self.pings(), time_range))

    def search_area(
        self, areas: DataFrame, area_id: int, time_range: TimeRange = ALL_TIME
    ) -> DataFrame:
        """Like :meth:`search`, within an area. Empty if the area is unknown or has no polygon."""
        route = Route.load(areas, [area_id])
        candidates = self.pings().filter(
            _in_bounding_box(select_areas(areas, [area_id]))
        )
        return _to_search_results(
            route.flag_inside(decode_valid_points(candidates, time_range))
        )

    def search_polygon(self, ring: Ring, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Like :meth:`search`, within an ad hoc polygon given as ``(x, y)`` vertices."""
        area = self._spark.range(0, 1, 1, 1).withColumn(
            "cordinate", F.lit(serialize_polygon(ring))
        )
        return self.search_area(area, 0, time_range)

    def _newest_in(self, feed: DataFrame) -> DataFrame:
        return materialize(
            _to_versioned_rows(with_point(get_latest_pings(feed, self._store)))
        )

    def _versions(self) -> DataFrame:
        df = self._spark.read.schema(f"message_id BIGINT, {_ARCHIVE_SCHEMA}").parquet(
            self._path
        )
        return df.select("*", "position.*").drop("position")

    def _held_versions(self, incoming: DataFrame) -> DataFrame:
        """Return ``(ping_id, day, is_outdated)`` for archived versions of incoming documents."""
        # Ids increase over time, so Parquet statistics let this filter skip older data.
        min_id = incoming.agg(F.min("ping_id")).first()[0]
        incoming_ids = broadcast_if_small(
            incoming.selectExpr("ping_id", "message_id AS offered")
        )
        existing = (
            self._versions()
            .filter(F.col("ping_id") >= min_id)
            .join(incoming_ids, "ping_id")
        )
        is_outdated = F.expr(
            "message_id IS NULL OR message_id < offered AS is_outdated"
        )
        return materialize(existing.select("ping_id", "day", is_outdated))


def _to_versioned_rows(points: DataFrame) -> DataFrame:
    """Select the archive columns with ``message_id`` as the version (null for stored pings)."""
    time = F.col("time").cast("double")
    day = to_day(F.col("time")).alias("day")
    return points.select(
        "ping_id", "message_id", "climac", time.alias("time"), "x", "y", day
    )


def _to_archive_rows(versions: DataFrame) -> DataFrame:
    position = F.struct("x", "y").alias("position")
    return versions.select("ping_id", "message_id", "climac", "time", position, "day")


def _count_rows_per_day(rows: DataFrame) -> dict[date, int]:
    return dict(rows.groupBy("day").count().collect())


def _coordinate_bounds() -> list[Column]:
    """Return aggregates for the ``x`` and ``y`` bounds, excluding outliers; null if no points."""
    quantiles = [_OUTLIER_FRACTION, 1 - _OUTLIER_FRACTION]
    return [
        F.percentile_approx(name, quantiles, _QUANTILE_ACCURACY).alias(name)
        for name in "xy"
    ]


def _create_z_order_writer(
    versions: DataFrame, rows_per_group: int, bounds: dict | None = None
) -> DataFrameWriter:
    """Return a writer that partitions rows by day and sorts them in Z-order.

    Materialize the input first: range partitioning and the write each scan it. Computing the grid
    takes another scan unless ``bounds`` holds the observed :func:`_coordinate_bounds`.
    """
    bounds = bounds or versions.agg(*_coordinate_bounds()).first().asDict()
    xy_axes = [Axis(name, *(bounds[name] or (0.0, 1.0)), _SPACE_BITS) for name in "xy"]
    indexed = with_z_order(
        versions, "curve", [Axis(f"time % {DAY}", 0.0, DAY, _TIME_BITS), *xy_axes]
    )
    # ping_id breaks ties, so rows with the same position and time can be split across tasks.
    sort_keys = ("day", "curve", "time", "ping_id")
    ordered = _to_archive_rows(
        indexed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    return ordered.write.partitionBy("day").option(
        "parquet.block.row.count.limit", rows_per_group
    )


def _in_bounding_box(area: DataFrame) -> Column:
    """Return a bounding-box predicate on stored positions for a single-row area table."""
    bounds = [
        f"array(array_min(vertices.{axis}), array_max(vertices.{axis}))"
        for axis in "xy"
    ]
    bbox = (
        parse_area_polygons(area)
        .filter("vertices IS NOT NULL")
        .selectExpr(*bounds)
        .first()
    )
    if bbox is None:
        return F.lit(False)
    (left, right), (bottom, top) = bbox
    # Rounding can put the ray intersection with a slanted edge slightly left of both endpoints.
    left -= 1e-9 * max(abs(left), abs(right))
    return F.col("position.x").between(left, right) & F.col("position.y").between(
        bottom, top
    )


def _to_search_results(points: DataFrame) -> DataFrame:
    return points.select(
        "ping_id", "climac", to_timestamp("time").alias("seen_at"), "x", "y"
    )
