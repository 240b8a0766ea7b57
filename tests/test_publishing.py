"""Test the tables and the SQL function published to the catalog."""

import uuid
from itertools import product

import pytest

from tests.build import (
    RINGS,
    WALKS,
    create_areas_df,
    create_df,
    create_pings_df,
    rows_of,
)
from zoneflow import AreaIndex, CatalogStore, Route, SqlTables, area_presence
from zoneflow.functions.geometry import point_in_ring
from zoneflow.sources.pings import decode_valid_points

AREAS = {**RINGS, 60: [], 70: [(0, 0), (9, 7), (9, 0), (0, 7)]}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return CatalogStore(
        session, f"test_{uuid.uuid4().hex}", tmp_path_factory.mktemp("published")
    )


@pytest.fixture(scope="module")
def points(store):
    return decode_valid_points(
        create_pings_df(store.spark, {**WALKS, "h": [(None, 0), ((42, 2), 30)]})
    )


@pytest.fixture(scope="module")
def tables(store, points):
    return SqlTables(store).publish(
        points, create_areas_df(store.spark, AREAS), n_buckets=3
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_and_last_area_counts(tables):
    assert rows_of(tables.first_and_last_areas()) == [
        (10, 12, 6, 4, 4),
        (20, 7, 5, 3, 2),
        (30, 2, 2, 0, 2),
        (40, 12, 6, 4, 4),
        *[(area_id, 0, 0, 0, 0) for area_id in (50, 60, 70)],
    ]


def test_bucketed_aggregates_join_without_shuffle(store, tables, points):
    route = [20, 99, 10, 60]
    expected_df = area_presence(
        points, Route.load(create_areas_df(store.spark, AREAS), route)
    )
    presence_df = tables.presence(route)
    assert "Exchange" not in get_executed_plan(
        presence_df
    ) and "SortMergeJoin" in get_executed_plan(presence_df)
    assert presence_df.dtypes == expected_df.dtypes and rows_of(presence_df) == rows_of(
        expected_df
    )
    assert "hashpartitioning(climac" not in get_executed_plan(
        tables.first_and_last_areas()
    )


def test_in_polygon_sql_function_matches_dataframe_api_including_boundaries(
    spark, store, tables
):
    axis_values = [n / 2 for n in range(-1, 143)]
    coordinates = [
        *product(axis_values, axis_values[:32]),
        (None, 5.0),
        (float("nan"), 5.0),
        (5.0, float("nan")),
    ]
    grid_df = create_df(spark, coordinates, "x DOUBLE, y DOUBLE")
    result_df = spark.sql(
        f"SELECT area_id, x, y, {store.database}.in_polygon(x, y, vertices) AS inside "
        f"FROM {{grid}} CROSS JOIN {store.database}.areas",
        grid=grid_df,
    )
    assert (
        "Python" not in get_executed_plan(result_df)
        and result_df.filter("inside IS NULL").isEmpty()
    )
    inside_rows = rows_of(result_df.filter("inside"), "x", "y", "area_id")
    assert inside_rows == rows_of(
        AreaIndex.build(create_areas_df(spark, AREAS)).join(grid_df)
    )
    triangle_rows = rows_of(grid_df.filter(point_in_ring("x", "y", AREAS[30])))
    assert [row[:2] for row in inside_rows if row[2] == 30] == triangle_rows
