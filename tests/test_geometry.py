"""Tests for inlined and indexed point-in-polygon checks against brute-force ray casting."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.build import RINGS, create_areas_df, create_df, rows_of
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.routes import Route

POINT_SCHEMA = "x DOUBLE, y DOUBLE"


def brute_force_matches(rings, points) -> list[tuple]:
    x, y = np.array(points, float).T[:, :, None]
    matches = []
    for area_id, ring in rings.items():
        (x1, y1), (x2, y2) = (
            np.array(ring, float).T,
            np.roll(np.array(ring, float), -1, 0).T,
        )
        with np.errstate(all="ignore"):
            left_of_edge = (x <= np.maximum(x1, x2)) & (
                x <= (y - y1) * (x2 - x1) / (y2 - y1) + x1
            )
        crossings = (left_of_edge & ((y1 < y) != (y2 < y))).sum(axis=1)
        matches += [(*points[i], area_id) for i in np.flatnonzero(crossings % 2)]
    return sorted(matches)


def generate_rings_and_points(
    n_rings: int, n_vertices: int, unit: float = 1, origin: float = 0
):
    """Generate random, mostly self-intersecting rings on a grid, and points at half its spacing."""
    rng = random.Random(n_vertices)
    point_coords = [origin + unit * step / 2 for step in range(-26, 27)]
    vertex_coords = point_coords[2:-2:2]
    rings = {
        area_id: [
            (rng.choice(vertex_coords), rng.choice(vertex_coords))
            for _ in range(n_vertices)
        ]
        for area_id in range(n_rings)
    }
    return rings, [(x, y) for x in point_coords for y in point_coords]


def test_rectangle_includes_only_right_and_top_edges(spark):
    inside = [(5, 5), (5, 10), (10, 5), (10, 10)]
    outside = [
        (0, 5),
        (5, 0),
        (0, 0),
        (10, 0),
        (0, 10),
        (11, 5),
        (float("nan"), 5),
        (None, None),
    ]
    points_df = create_df(spark, inside + outside, POINT_SCHEMA)
    areas_df = create_areas_df(spark, {10: RINGS[10]})
    assert (
        rows_of(Route.load(areas_df, [10]).flag_inside(points_df), "x", "y") == inside
    )
    assert rows_of(AreaIndex.build(areas_df).join(points_df), "x", "y") == inside


@pytest.mark.parametrize(
    "n_vertices, unit, origin",
    [(3, 1, 0), (6, 0.1, 0), (5, 1e-5, 41.2), (5, 7e7, 0), (60, 1, 0)],
)
def test_index_join_matches_brute_force(spark, n_vertices, unit, origin):
    rings, points = generate_rings_and_points(12, n_vertices, unit, origin)
    actual_df = AreaIndex.build(create_areas_df(spark, rings)).join(
        create_df(spark, points, POINT_SCHEMA)
    )
    assert rows_of(actual_df) == brute_force_matches(rings, points)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.floats(-1e8, 1e8)] * 2), min_size=3, max_size=9, unique=True
    )
)
def test_containment_is_invariant_to_ring_rotation_and_closure(spark, ring):
    rings = {0: ring, 1: ring[2:] + ring[:2], 2: ring + ring[:1]}
    points = [
        ((a[0] + b[0]) / 2, y)
        for a in ring
        for b in ring
        for y in (a[1], (a[1] + b[1]) / 2)
    ]
    actual_df = AreaIndex.build(create_areas_df(spark, rings)).join(
        create_df(spark, points, POINT_SCHEMA)
    )
    assert rows_of(actual_df) == brute_force_matches(dict.fromkeys(rings, ring), points)


def test_oversized_area_does_not_inflate_cell_size(spark):
    rings, points = generate_rings_and_points(8, 4)
    rings[99] = [(-9e8, -9e8), (9e8, 9e8), (-9e8, 9e8)]
    points += [(x * 7e7, y * 7e7) for x, y in points]
    index = AreaIndex.build(create_areas_df(spark, rings))
    assert index.grid.cell_size < 5
    assert rows_of(
        index.join(create_df(spark, points, POINT_SCHEMA))
    ) == brute_force_matches(rings, points)


def test_index_matches_brute_force_without_broadcast(spark, no_broadcast):
    rings, points = generate_rings_and_points(5, 5)
    points += [(0.5, 0.5)] * len(points)
    index = AreaIndex.build(create_areas_df(spark, rings))
    points_df = create_df(spark, points, POINT_SCHEMA)
    expected = brute_force_matches(rings, points)
    assert rows_of(index.join(points_df)) == expected
    matched_points = {row[:2] for row in expected}
    assert rows_of(index.outside(points_df)) == sorted(
        point for point in points if point not in matched_points
    )


def test_route_combines_inlined_and_indexed_polygons(spark):
    rings, points = generate_rings_and_points(4, 9)
    route = Route.load(create_areas_df(spark, rings), [0, 1, 2, 3])
    assert route.rings and route.index is not None
    flagged_rows = rows_of(route.flag(create_df(spark, points, POINT_SCHEMA)))
    actual = [
        (x, y, area_id)
        for x, y, *flags in flagged_rows
        for area_id in range(4)
        if flags[area_id]
    ]
    assert actual == brute_force_matches(rings, points)


def test_degenerate_polygons_contain_no_points(spark):
    areas_df = create_areas_df(spark, {1: [], 2: [(1, 1)], 3: [(0, 1), (5, 1)]})
    points_df = create_df(spark, [(1, 1)], POINT_SCHEMA)
    assert rows_of(AreaIndex.build(areas_df).join(points_df, "left")) == [(1, 1, None)]
    assert rows_of(Route.load(areas_df, [1, 2, 3]).flag(points_df)) == [
        (1, 1, False, False, False)
    ]


def test_route_drops_unknown_area_ids_with_warning(spark, caplog):
    assert Route.load(create_areas_df(spark), [20, 99, 10, 20]).area_ids == (20, 10, 20)
    assert "[99]" in caplog.text
    with pytest.raises(ValueError, match="99"):
        Route.load(create_areas_df(spark), [10, 99], strict=True)
