"""Routes: ordered lists of areas, resolved against the area table.

Ids missing from the area table are dropped and later slots are renumbered. Duplicate ids are kept,
as are areas without a polygon, which match no points.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.decoding import with_fields
from zoneflow.functions.geometry import Ring, non_horizontal_edges, point_in_ring
from zoneflow.functions.slots import slot_numbers
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.joins import join_lookup
from zoneflow.parameters import checked_area_ids
from zoneflow.sources.areas import parse_area_polygons

log = logging.getLogger(__name__)

# Inlining more edges than this as literals makes the generated method too large for the JVM to
# compile, and the grid index is faster. Horizontal edges are never crossed, so they do not count.
MAX_INLINE_EDGES = 20


@dataclass(frozen=True)
class Route:
    """The resolved areas of a route, prepared for point-in-polygon tests.

    Polygons with few edges are stored in ``rings`` and inlined as literals in the query plan, so a
    typical route needs no join. The others are looked up through ``index``.
    """

    area_ids: tuple[int, ...]
    rings: Mapping[int, Ring]
    index: AreaIndex | None

    @classmethod
    def load(
        cls, areas: DataFrame, area_ids: Iterable[int], *, strict: bool = False
    ) -> "Route":
        """Look up the requested areas. Unknown ids log a warning, or raise if ``strict`` is set."""
        requested_ids = checked_area_ids(area_ids)
        exceeds_limit = F.array_size("vertices") > 2 * MAX_INLINE_EDGES
        rows = (
            parse_area_polygons(select_areas(areas, requested_ids))
            .select("area_id", exceeds_limit, F.when(~exceeds_limit, F.col("vertices")))
            .collect()
        )

        known_ids = {area_id for area_id, _, _ in rows}
        if unknown_ids := [
            area_id for area_id in requested_ids if area_id not in known_ids
        ]:
            if strict:
                raise ValueError(f"Unknown area ids: {unknown_ids}")
            log.warning(
                "Unknown area ids %s are left out; later slots move up", unknown_ids
            )

        rings, edge_budget = {}, MAX_INLINE_EDGES
        for area_id, is_oversized, ring in rows:
            n_edges = len(non_horizontal_edges(ring or []))
            if not is_oversized and n_edges <= edge_budget:
                rings[area_id], edge_budget = ring or [], edge_budget - n_edges
        indexed_ids = known_ids - rings.keys()
        index = (
            AreaIndex.build(select_areas(areas, indexed_ids)) if indexed_ids else None
        )
        return cls(
            tuple(area_id for area_id in requested_ids if area_id in known_ids),
            rings,
            index,
        )

    def __len__(self) -> int:
        return len(self.area_ids)

    @property
    def slots(self) -> range:
        """The route's 1-based slot numbers."""
        return slot_numbers(len(self))

    @property
    def hops(self) -> range:
        """The route's 1-based hop numbers. Hop h goes from slot h to slot h + 1."""
        return range(1, len(self))

    def require_slots(self, min_slots: int) -> None:
        """Raise ``ValueError`` if the route has fewer than ``min_slots`` slots."""
        if len(self) < min_slots:
            raise ValueError(
                f"The route needs at least {min_slots} known area(s), got {self.area_ids}"
            )

    def hop_columns(self, hop: int) -> list[Column]:
        """Return the literal columns ``hop``, ``from_area`` and ``to_area``."""
        return [
            F.lit(hop).alias("hop"),
            self.area(hop).alias("from_area"),
            self.area(hop + 1).alias("to_area"),
        ]

    def area(self, slot: int) -> Column:
        """Return a slot's area id as a literal column."""
        return F.lit(self.area_ids[slot - 1]).cast("long")

    def flag(self, points: DataFrame) -> DataFrame:
        """Add a boolean ``in_<slot>`` for each slot. Areas are independent and may overlap."""
        if not self.area_ids:
            return points
        flags, input_cols = [], points.columns
        # NaN falls inside no polygon, and avoids a null check per comparison in the generated code.
        points = points.selectExpr(
            "*", *[f"nvl({a}, double('NaN')) AS _{a}" for a in "xy"]
        )
        for slot, area_id in zip(self.slots, self.area_ids):
            if area_id in self.rings:
                is_inside = point_in_ring("_x", "_y", self.rings[area_id])
            else:
                points = self.index.only(area_id).join(points, "left", f"_area_{slot}")
                is_inside = F.col(f"_area_{slot}").isNotNull()
            flags.append(is_inside.alias(f"in_{slot}"))
        flagged = with_fields(points, F.struct(*flags))
        return flagged.select(*input_cols, *[f"in_{slot}" for slot in self.slots])

    def flag_inside(self, points: DataFrame) -> DataFrame:
        """Apply :meth:`flag` and keep only the points inside at least one slot's area."""
        inside_any = F.lit(False)
        for slot in self.slots:
            inside_any |= F.col(f"in_{slot}")
        return self.flag(points).filter(inside_any)


def select_areas(areas: DataFrame, area_ids: Iterable[int]) -> DataFrame:
    """Filter the area table to the given ids. The predicate is pushed down to the source."""
    return areas.filter(F.col("id").isin(sorted(set(area_ids))))


def resolve_routes(routes: DataFrame, key: str, areas: DataFrame) -> DataFrame:
    """Resolve a table of routes, mapping ``(key, area_ids)`` to ``(key, route)``.

    ``key`` must be unique. A row with no known areas gets an empty route.
    """
    exploded = routes.select(
        key, F.posexplode_outer("area_ids").alias("place", "area_id")
    )
    known_areas = areas.select(F.col("id").alias("area_id"), F.lit(True).alias("known"))
    matched_areas = F.collect_list(F.when(F.col("known"), F.struct("place", "area_id")))
    return (
        join_lookup(exploded, known_areas, ["area_id"], "left")
        .groupBy(key)
        .agg(F.sort_array(matched_areas)["area_id"].alias("route"))
    )


def explode_route_slots(routes: DataFrame, key: str) -> DataFrame:
    """Explode resolved routes into one ``(key, slot, area_id)`` row per slot."""
    exploded = routes.selectExpr(key, "posexplode(route) AS (at, area_id)")
    return exploded.selectExpr(key, "at + 1 AS slot", "area_id")
