"""Exact point-in-polygon spatial join, implemented as an equi-join on grid cells.

Each polygon is split into horizontal slabs at its vertices' y coordinates, and each slab into tiles
along the grid lines. When ray casting from a tile, most edges are crossed either for every point or
for none, so a tile stores only a parity bit and the two or three edges that pass through it. Each
point then needs a hash lookup, a y-range check per tile in its cell and a test against those few
edges, all in generated code.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from zoneflow.operators.grid import Grid
from zoneflow.operators.joins import join_lookup
from zoneflow.sources.areas import parse_area_polygons
from zoneflow.workspace import materialize

# If any tile has more edges than this, use a loop instead of unrolled crossing tests, which would
# grow too large for the JVM to compile.
_MAX_UNROLLED_EDGES = 6

# Field values for a placeholder edge that no ray crosses.
_PADDING_EDGE = {
    "x1": "0D",
    "y1": "0D",
    "dx": "0D",
    "dy": "1D",
    "x_max": "double('-inf')",
}

_CELL_KEYS = ["_cell_x", "_cell_y"]


@dataclass(frozen=True)
class AreaIndex:
    """A spatial index for finding the areas that contain each point.

    The tiles are broadcast when their measured size allows, which avoids shuffling the points.
    Larger indexes use a salted shuffle join.
    """

    tiles: DataFrame
    grid: Grid
    odd_crossings_sql: str
    n_bytes: int

    @classmethod
    def build(cls, areas: DataFrame) -> "AreaIndex":
        """Build an index from the polygons in an area table."""
        polygons = _polygons_with_bounds(areas)
        grid = Grid.fitting(polygons)
        observation = Observation()
        metrics = F.expr("struct(count(*), nvl(max(size(_edges)), 0)) AS counts")
        tiles = materialize(_build_tiles(polygons, grid).observe(observation, metrics))
        n_tiles, max_edges = observation.get["counts"]
        n_bytes = n_tiles * (128 + 56 * max_edges)
        if max_edges > _MAX_UNROLLED_EDGES:
            loop_sql = f"aggregate(_edges, _odd, (odd, edge) -> odd != {_crosses_sql('edge.')})"
            return cls(tiles, grid, loop_sql, n_bytes)

        edge_columns, parity_sql = [], "_odd"
        for i in range(max_edges):
            for name, default in _PADDING_EDGE.items():
                edge_columns.append(
                    f"nvl(get(_edges, {i}).{name}, {default}) AS _edge{i}_{name}"
                )
            parity_sql = f"({parity_sql} != {_crosses_sql(f'_edge{i}_')})"
        return cls(tiles.selectExpr("*", *edge_columns), grid, parity_sql, n_bytes)

    def only(self, *area_ids: int) -> "AreaIndex":
        """Return a copy of the index filtered to the given areas."""
        return replace(self, tiles=self.tiles.filter(F.col("_area_id").isin(*area_ids)))

    def area_sizes(self) -> DataFrame:
        """Return ``(area_id, box_size)`` for each area that can contain a point."""
        return self.tiles.selectExpr(
            "_area_id AS area_id", "_box_size AS box_size"
        ).distinct()

    def join(
        self, points: DataFrame, how: str = "inner", name: str = "area_id"
    ) -> DataFrame:
        """Join ``points`` to the areas containing their ``x`` and ``y``, one row per match.

        Each match is a *sighting*. With ``how="left"``, unmatched rows appear once with a null
        area.
        """
        return self._match(points, how).select(
            *points.columns, F.col("_area_id").alias(name)
        )

    def join_with_size(self, points: DataFrame) -> DataFrame:
        """Like :meth:`join`, but also add ``box_size``, the bounding box width times height."""
        area_columns = (
            F.col("_area_id").alias("area_id"),
            F.col("_box_size").alias("box_size"),
        )
        return self._match(points, "inner").select(*points.columns, *area_columns)

    def with_inside(self, points: DataFrame) -> DataFrame:
        """Add an ``inside`` flag: whether the point is in the area given by its ``area_id``."""
        joined_df = self._match(points, "left", "_area_id = area_id")
        return joined_df.select(
            *points.columns, F.col("_area_id").isNotNull().alias("inside")
        )

    def outside(self, points: DataFrame) -> DataFrame:
        """Return the rows whose point is non-null and outside every area."""
        return self._match(points.filter("x IS NOT NULL"), "anti").select(
            points.columns
        )

    def repeat_outside(self, points: DataFrame) -> DataFrame:
        """Return all rows with ``outside`` false, plus the :meth:`outside` rows with it true.

        Unlike a union, this scans and decodes the points only once.
        """
        exploded_df = points.selectExpr("*", "explode(array(false, true)) AS outside")
        exploded_df = exploded_df.filter("NOT outside OR x IS NOT NULL")
        return self._match(exploded_df, "anti", "outside").select(exploded_df.columns)

    def _match(
        self, points: DataFrame, how: str, extra_condition: str = "true"
    ) -> DataFrame:
        cell_columns = [
            f"{self.grid.cell_sql(axis, axis)} AS _cell_{axis}" for axis in "xy"
        ]
        in_slab = "y > _low AND y <= _high AND NOT isnan(x)"
        return join_lookup(
            points.selectExpr("*", *cell_columns),
            self.tiles,
            _CELL_KEYS,
            how,
            condition=F.expr(
                f"{extra_condition} AND {in_slab} AND {self.odd_crossings_sql}"
            ),
            lookup_bytes=self.n_bytes,
        )


def _intersection_sql(prefix: str, y: str) -> str:
    """Return SQL for the x coordinate at ``y`` of the edge whose fields start with ``prefix``.

    The expression is monotonic in ``y`` even with floating-point rounding, so its values at the
    bottom and top of a slab are exact bounds for all values in between.
    """
    return f"({y} - {prefix}y1) * {prefix}dx / {prefix}dy + {prefix}x1"


def _crosses_sql(prefix: str) -> str:
    return f"(x <= {prefix}x_max AND x <= {_intersection_sql(prefix, 'y')})"


def _polygons_with_bounds(areas: DataFrame) -> DataFrame:
    bounds = [
        f"array_{agg}(vertices.{a}) AS {a}_{agg}"
        for a in "xy"
        for agg in ("min", "max")
    ]
    return (
        parse_area_polygons(areas)
        .filter("vertices IS NOT NULL")
        .selectExpr("*", *bounds)
    )


def _build_tiles(polygons: DataFrame, grid: Grid) -> DataFrame:
    def edge_cell_sql(y: str) -> str:
        return grid.cell_sql("x", f"least(edge.x_max, {_intersection_sql('edge.', y)})")

    edges = (
        polygons.selectExpr("*", "sort_array(array_distinct(vertices.y)) AS heights")
        .selectExpr("*", "posexplode(vertices) AS (at, a)")
        .selectExpr("*", "vertices[(at + 1) % size(vertices)] AS b")
        .filter("a.y != b.y")
        .selectExpr(
            "area_id AS _area_id",
            "(x_max - x_min) * (y_max - y_min) AS _box_size",
            f"{grid.cell_sql('x', 'x_min')} - 1 AS leftmost",
            "heights",
            "struct(a.x AS x1, a.y AS y1, b.x - a.x AS dx, b.y - a.y AS dy,"
            " greatest(a.x, b.x) AS x_max) AS edge",
            "explode(sequence(array_position(heights, least(a.y, b.y)),"
            " array_position(heights, greatest(a.y, b.y)) - 1)) AS slab",
        )
    )
    bottom_row = grid.cell_sql("y", "_low")
    top_row = grid.cell_sql("y", "_high")
    tile_edges = (
        edges.selectExpr("*", "heights[slab - 1] AS _low", "heights[slab] AS _high")
        .selectExpr(
            "*",
            f"{edge_cell_sql('_low')} AS at_low",
            f"{edge_cell_sql('_high')} AS at_high",
            f"explode(sequence({bottom_row}, {top_row})) AS _cell_y",
        )
        .selectExpr(
            "*", "explode(sequence(leftmost, greatest(at_low, at_high))) AS _cell_x"
        )
    )
    always_crossed = "_cell_x < least(at_low, at_high)"
    return (
        tile_edges.groupBy(*_CELL_KEYS, "_low", "_high", "_area_id", "_box_size")
        .agg(
            F.expr(f"count_if({always_crossed}) % 2 = 1 AS _odd"),
            F.expr(f"collect_list(IF({always_crossed}, NULL, edge)) AS _edges"),
        )
        .filter("_odd OR size(_edges) > 0")
    )
