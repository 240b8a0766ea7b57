"""Tests for day-partitioned ping archives and for updating saved followers when an area is redrawn."""

import re

import pytest

from tests.build import (
    RINGS,
    T0,
    create_areas_df,
    at,
    document,
    create_df,
    create_pings_df,
    rows_of,
)
from tests.usage import measured
from zoneflow import ParquetStore, TimeRange, area_presence
from zoneflow.jobs.archive import PingArchive
from zoneflow.jobs.feed import DocumentArchive
from zoneflow.jobs.redraw import RedrawableResults
from zoneflow.operators.requests import check_requests, aggregate_by_request
from zoneflow.sources.pings import decode_valid_points
from zoneflow.sources.schemas import TABLE_SCHEMAS

DAY = 86_400
SECOND_DAY = TimeRange(T0 + DAY, T0 + 2 * DAY - 1)
STORED_SCHEMA = "ping_id BIGINT, climac STRING, time BIGINT, position STRING"


@pytest.fixture
def feed(spark):
    """Return a feed that moves document 1 from day two to day one; invalid document 2 must be ignored."""
    payloads = [(1, document("a", DAY)), (1, document("a", 5)), (2, None)]
    payloads += [(8, document("b", DAY + 0.25)), (9, document("b", 2 * DAY - 0.5))]
    rows = [
        (n, ping_id, at(0), payload) for n, (ping_id, payload) in enumerate(payloads)
    ]
    return create_df(spark, rows, TABLE_SCHEMAS["ping_feed"])


def test_spatial_bounds_are_computed_without_extra_scan(spark, tmp_path):
    n_pings = 4000
    position_expr = "struct(id % 70 AS x, id % 90 AS y) AS position"
    pings = spark.range(n_pings).selectExpr(
        "id ping_id", "'a' climac", f"{T0} + id AS time", position_expr
    )
    with measured(spark) as usage:
        archive = PingArchive(spark, tmp_path).write(pings)
    # Three passes over the pings: decode, sample for range partition bounds, and write.
    assert usage.rows_read == 3 * n_pings
    assert archive.pings().count() == n_pings


def test_null_and_duplicate_ids_are_archived_unless_replaced_by_feed(
    spark, feed, tmp_path
):
    # Synthetic bad records. Each row is duplicated.
    rows = [(None, "n", T0, None), (1, "old", T0, None), (2, "c", T0, "no position")]
    rows += [(3, None, T0, None), (4, "d", None, None)]
    archive = PingArchive(spark, tmp_path).write(
        create_df(spark, 2 * rows, STORED_SCHEMA), feed
    )
    assert rows_of(archive.search(TimeRange()), "ping_id", "climac", "x") == [
        *2 * [(None, "n", None)],
        (1, "a", 5),
        *2 * [(2, "c", None)],
        (8, "b", 5),
        (9, "b", 5),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a", T0, None)]])
def test_archive_handles_empty_input_and_null_positions(spark, tmp_path, rows):
    empty_feed = create_df(spark, [], TABLE_SCHEMAS["ping_feed"])
    archive = PingArchive(spark, tmp_path).write(
        create_df(spark, rows, STORED_SCHEMA), empty_feed
    )
    assert rows_of(archive.pings(), "ping_id", "climac", "time", "position.x") == rows


def test_document_archive_returns_only_latest_version(spark, feed, tmp_path):
    archive = DocumentArchive(spark, tmp_path)
    archive.load(feed)
    points = decode_valid_points(archive.pings(), SECOND_DAY)
    assert rows_of(points, "climac", "time", "x") == [("b", T0 + DAY + 0.25, 5)]


def test_request_excludes_fractional_seconds_after_end_time(spark):
    end_times = ["2024-03-04 00:00:10", "2024-03-04 00:00:11"]
    rows = [
        (n, 1, "2024-03-04 00:00:10", end, [10], "t", None, "N")
        for n, end in enumerate(end_times)
    ]
    requests = check_requests(
        create_df(spark, rows, TABLE_SCHEMAS["job_requests"]), create_areas_df(spark)
    )
    rows = [("a", T0 + time, 5, 5) for time in (9.5, 10, 10.5, 11, 11.5)]
    points = create_df(spark, rows, "climac STRING, time DOUBLE, x DOUBLE, y DOUBLE")
    aggregated_df = aggregate_by_request(points, requests, create_areas_df(spark))
    assert rows_of(aggregated_df, "request_id", "n_1") == [(0, 1), (1, 3)]


def test_redraw_updates_only_affected_requests_and_is_idempotent(spark, tmp_path):
    routes = {1: [10, 30], 2: [20, 10, 999], 3: [40, 10, 20]}
    rows = [(n, 2, None, None, route, None, "", "N") for n, route in routes.items()]
    requests = create_df(spark, rows, TABLE_SCHEMAS["job_requests"])
    results = RedrawableResults(requests, create_pings_df(spark), tmp_path)
    before = rows_of(results.start_from(create_areas_df(spark)).followers.read())
    assert [row[:2] for row in before] == [(1, "a"), (2, "b"), (2, "f")]

    unaffected_files = sorted(tmp_path.glob("followers/rows/part=2/*"))
    changes = rows_of(results.redraw(30, RINGS[20]), "climac", "change")
    assert changes == [("a", "changed"), ("g", "gained")]
    after = rows_of(results.followers.read())
    assert [row[:2] for row in after[:2]] == [(1, "a"), (1, "g")] and after[
        2:
    ] == before[1:]
    assert rows_of(results.redraw(30, RINGS[20]), "change") == [("same",)] * 2
    assert len(results.followers.applied()) == 2
    assert sorted(tmp_path.glob("followers/rows/part=2/*")) == unaffected_files != []
    with pytest.raises(ValueError, match="known area"):
        results.redraw(999, RINGS[20])
