"""Tests for search results and data skipping in an archive clustered by location and time."""

import numpy as np
import pyarrow as pa
import pytest

from tests.build import T0, create_areas_df, create_df, rows_of
from zoneflow import PingArchive, Route, TimeRange
from zoneflow.functions.curves import Axis, with_z_order
from zoneflow.sources.pings import decode_valid_points

DAY, N_PINGS = 86_400, 120_000
SEARCH_POLYGON = [(20, 30), (31, 30), (27, 41), (20, 38)]


@pytest.fixture(scope="module")
def pings(spark):
    """Return two days of pings on whole metres, so many lie on edges; some have outlier or NaN coordinates."""
    rng = np.random.default_rng(0)
    x, y = rng.integers(0, 100, (2, N_PINGS)).astype(float)
    x[:300], y[300:600] = -9999, np.nan
    columns = {
        "ping_id": np.arange(N_PINGS),
        "climac": pa.array(rng.integers(0, 50, N_PINGS)).cast(pa.string()),
        "time": T0 + rng.integers(0, 2 * DAY, N_PINGS),
        "position": pa.StructArray.from_arrays([x, y], ["x", "y"]),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def archive(spark, pings, tmp_path_factory):
    return PingArchive(spark, tmp_path_factory.mktemp("archive")).write(
        pings, rows_per_group=150
    )


def get_ids_and_rows_scanned(result_df) -> tuple[list[int], int]:
    """Return the sorted ping IDs in a search result and the number of rows its scan read."""
    ping_ids = sorted(row.ping_id for row in result_df.collect())
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return ping_ids, scan.metrics().apply("numOutputRows").value()


def test_spatial_search_skips_most_rows_and_matches_full_scan_on_edges(
    spark, pings, archive
):
    areas = create_areas_df(spark, {7: SEARCH_POLYGON})
    inside_df = Route.load(areas, [7]).flag_inside(decode_valid_points(pings))
    expected = [ping_id for (ping_id,) in rows_of(inside_df, "ping_id")]
    for result_df in (
        archive.search_area(areas, 7),
        archive.search_polygon(SEARCH_POLYGON),
    ):
        ping_ids, n_scanned = get_ids_and_rows_scanned(result_df)
        assert ping_ids == expected and len(expected) < n_scanned < N_PINGS / 6


def test_hour_search_skips_most_of_partition_and_keeps_null_positions(pings, archive):
    time_range = TimeRange(T0 + 7 * 3600, T0 + 8 * 3600)
    expected = rows_of(decode_valid_points(pings, time_range), "ping_id", "x")
    ping_ids, n_scanned = get_ids_and_rows_scanned(archive.search(time_range))
    assert (
        ping_ids == [ping_id for ping_id, _ in expected] and n_scanned < N_PINGS / 2 / 4
    )
    assert None in {x for _, x in expected}


def test_search_is_empty_for_unknown_area_or_empty_polygon(spark, archive):
    areas = create_areas_df(spark, {7: []})
    assert (
        archive.search_area(areas, 7).isEmpty()
        and archive.search_area(areas, 8).isEmpty()
    )


def test_z_order_interleaves_high_bits_first_and_clamps_outliers(spark):
    values = [
        (0.0, 0.0),
        (0.0, 1.0),
        (1.0, 0.0),
        (2.0, 0.0),
        (3.5, 1.5),
        (99.0, -5.0),
        (None, 1.0),
    ]
    axes = [Axis("a", 0.0, 4.0, 2), Axis("b", 0.0, 2.0, 1)]
    result_df = with_z_order(create_df(spark, values, "a DOUBLE, b DOUBLE"), "z", axes)
    assert [row.z for row in result_df.collect()] == [
        0b000,
        0b010,
        0b001,
        0b100,
        0b111,
        0b101,
        None,
    ]
