"""Access to a site's tables and the derived views that most jobs use as input."""

from collections.abc import Iterable
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.routes import Route, select_areas
from zoneflow.parameters import ALL_TIME, TimeRange
from zoneflow.sources import schemas
from zoneflow.sources.pings import normalize_ping_columns, decode_valid_points

# Maps each ping collection to its position column.
POSITION_COLUMN_BY_COLLECTION = {
    "pings": "position_text",
    "decoded_pings": "position_xy",
}


class Site:
    """A directory with one Parquet file or subdirectory, ``<table>.parquet``, per table.

    Reports that share a ``Site`` also share its area index.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a raw table using its declared schema."""
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def areas(self) -> DataFrame:
        """The area table."""
        return self.table("area")

    @cached_property
    def index(self) -> AreaIndex:
        """The spatial index of all areas, built on first use."""
        return AreaIndex.build(self.areas)

    def route(self, area_ids: Iterable[int]) -> Route:
        """Load the route through the given areas."""
        return Route.load(self.areas, area_ids)

    def pings(self, collection: str = "pings") -> DataFrame:
        """Read a full collection as a ping DataFrame, including invalid pings."""
        return normalize_ping_columns(
            self.table(collection), position=POSITION_COLUMN_BY_COLLECTION[collection]
        )

    def points(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Return the valid pings in a time range, with decoded ``x`` and ``y`` columns."""
        return decode_valid_points(self.pings(), time_range)

    def sightings(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Join the valid pings in a time range to their containing areas, one row per match."""
        return self.index.join(self.points(time_range))

    def index_along(self, routes: Iterable[Iterable[int]]) -> AreaIndex:
        """Build a spatial index of only the areas on the given routes."""
        return AreaIndex.build(select_areas(self.areas, chain.from_iterable(routes)))

    def sightings_along(self, routes: Iterable[Iterable[int]]) -> DataFrame:
        """Return all sightings in the areas on the given routes."""
        return self.index_along(routes).join(self.points())
