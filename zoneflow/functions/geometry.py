"""Planar geometry expressions for polygons.

Point-in-polygon tests use ray casting: a point is inside if a ray in the positive x direction
crosses an odd number of edges. An edge includes its upper endpoint but not its lower one, so a
rectangle contains only its right and top sides, and a point on a shared boundary never matches both
adjacent areas. The intersection is always computed with the same order of operations, so points
exactly on an edge get consistent results across implementations.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Ring = Sequence[tuple[float, float]]


def ring_edges(vertices: Column) -> Column:
    """Return a non-empty ring's edges as ``struct<x1, y1, x2, y2>``, including the closing edge."""

    def build_edge(start: Column, index: Column) -> Column:
        end = vertices[(index + 1) % F.size(vertices)]
        fields = {"x1": start["x"], "y1": start["y"], "x2": end["x"], "y2": end["y"]}
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    return F.transform(vertices, build_edge)


def non_horizontal_edges(ring: Ring) -> list[tuple[float, float, float, float]]:
    """Return a ring's non-horizontal edges as ``(x1, y1, x2, y2)`` tuples."""
    edges = zip(ring, [*ring[1:], *ring[:1]])
    return [(x1, y1, x2, y2) for (x1, y1), (x2, y2) in edges if y1 != y2]


def point_in_ring(x: str, y: str, ring: Ring) -> Column:
    """Test whether columns ``x`` and ``y`` lie inside a polygon known at plan time; never null.

    The edges are inlined as literals in a single expression, the fastest option for small rings.
    """
    crossings = []
    for x1, y1, x2, y2 in non_horizontal_edges(ring):
        crosses = f"{y} > {min(y1, y2)!r}D AND {y} <= {max(y1, y2)!r}D AND {x} <= {max(x1, x2)!r}D"
        if x1 != x2:
            crosses += (
                f" AND {x} <= ({y} - {y1!r}D) * {x2 - x1!r}D / {y2 - y1!r}D + {x1!r}D"
            )
        crossings.append(f"({crosses})")
    if not crossings:
        return F.lit(False)
    xs, ys = zip(*ring)
    bounds_check = f"{y} > {min(ys)!r}D AND {y} <= {max(ys)!r}D AND {x} <= {max(xs)!r}D"
    parity = reduce(lambda acc, crossing: f"({acc} != {crossing})", crossings)
    return F.expr(f"coalesce({bounds_check} AND {parity}, false)")


def in_polygon_sql(x: str, y: str, vertices: str) -> str:
    """Return SQL that tests whether a point is inside the polygon in ``vertices``; never null.

    This scans every edge for each row. To join many points to many areas, use the area index.
    """
    crosses = (
        f"{y} > least(a.y, b.y) AND {y} <= greatest(a.y, b.y) AND {x} <= greatest(a.x, b.x) "
        f"AND (a.x = b.x OR {x} <= try_divide(({y} - a.y) * (b.x - a.x), b.y - a.y) + a.x)"
    )
    next_vertices = (
        f"concat(slice({vertices}, 2, array_size({vertices})), slice({vertices}, 1, 1))"
    )
    crossings = f"zip_with({vertices}, {next_vertices}, (a, b) -> {crosses})"
    return (
        f"nvl(aggregate({crossings}, false, (odd, crossed) -> odd != crossed), false)"
    )


def squared_length(dx: Column, dy: Column) -> Column:
    """Return the squared length of the vector ``(dx, dy)``."""
    return dx * dx + dy * dy


def edge_distance(x: Column, y: Column, edge: Column) -> Column:
    """Return the shortest distance from a point to an edge. Zero-length edges are supported."""
    dx = edge["x2"] - edge["x1"]
    dy = edge["y2"] - edge["y1"]
    offset_x = x - edge["x1"]
    offset_y = y - edge["y1"]
    projection = F.try_divide(offset_x * dx + offset_y * dy, squared_length(dx, dy))
    projection = F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0))
    return F.sqrt(
        squared_length(offset_x - projection * dx, offset_y - projection * dy)
    )


def cells_between(low: Column, high: Column, cell_size: float) -> Column:
    """Return the indices of all grid cells that overlap the interval from ``low`` to ``high``."""
    return F.sequence(F.floor(low / cell_size), F.floor(high / cell_size))
