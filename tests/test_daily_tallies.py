"""Tests that daily aggregates match results computed from raw pings while scanning few pings."""

import uuid

import pytest

from tests.build import (
    NOWHERE,
    T0,
    A,
    B,
    create_areas_df,
    at,
    create_df,
    create_pings_df,
    rows_of,
)
from zoneflow import (
    CatalogStore,
    DailyTallies,
    PingArchive,
    Route,
    TimeRange,
    area_presence,
)
from zoneflow.sources.pings import decode_valid_points

DAY = 86_400

# Spans three days, with pings on both sides of each day boundary.
WALKS = {
    "a": [
        (A, 0),
        (A, DAY - 1),
        (A, DAY),
        (B, DAY + 30),
        (B, 2 * DAY - 1),
        (B, 2 * DAY),
    ],
    "b": [(B, 60), (A, DAY + 60), (B, 2 * DAY + 60)],
    "c": [(NOWHERE, DAY + 5), (None, DAY + 95)],
    "d": [(A, 2 * DAY + 5)] * 3,
    None: [(A, DAY)],
}


def create_daily_aggregates(pings_df, directory) -> DailyTallies:
    store = CatalogStore(pings_df.sparkSession, f"test_{uuid.uuid4().hex}", directory)
    return DailyTallies(store, pings_df).start_from(create_areas_df(store.spark))


@pytest.fixture(scope="module")
def tallies(spark, tmp_path_factory):
    return create_daily_aggregates(
        create_pings_df(spark, WALKS), tmp_path_factory.mktemp("days")
    ).update(n_buckets=3)


@pytest.mark.parametrize(
    ("route", "start", "end"),
    [
        ([10, 99, 20, 10], None, None),
        ([10, 20], 1, 2 * DAY),
        ([20, 40], DAY, 2 * DAY - 1),
        ([20], DAY, 2 * DAY - 2),
        ([], 0, 2 * DAY),
        ([10], 2 * DAY, 0),
    ],
)
def test_presence_matches_raw_pings_for_any_time_range(
    spark, tallies, route, start, end
):
    time_range = TimeRange() if start is None else TimeRange(T0 + start, T0 + end)
    points_df = decode_valid_points(create_pings_df(spark, WALKS), time_range)
    expected_df = area_presence(points_df, Route.load(create_areas_df(spark), route))
    actual_df = tallies.presence(route, time_range)
    assert actual_df.dtypes == expected_df.dtypes and rows_of(actual_df) == rows_of(
        expected_df
    )


def test_transitions_depend_on_range_start(tallies):
    def get_transitions(start):
        transitions_df = tallies.transitions(
            [10, 20], TimeRange(T0 + start, T0 + 3 * DAY)
        )
        return rows_of(
            transitions_df, "climac", "area1_first_seen", "area1_total", "area2_total"
        )

    assert get_transitions(0) == [("a", at(0), 2, 2)]
    assert get_transitions(61) == [("a", at(DAY - 1), 1, 2), ("b", at(DAY + 60), 0, 0)]


def test_only_partial_day_aggregates_are_shuffled(tallies):
    presence_df = tallies.presence([10, 20], TimeRange(T0 + 1, T0 + 3 * DAY))
    plan = presence_df._jdf.queryExecution().executedPlan().toString()
    above_scan, _, below_scan = plan.partition("FileScan parquet")
    assert "Exchange" not in above_scan and "Bucketed: true" in below_scan


def test_update_overwrites_days_in_range_even_when_empty(spark, tmp_path):
    store = CatalogStore(spark, f"test_{uuid.uuid4().hex}", tmp_path)
    DailyTallies(store, create_pings_df(spark, WALKS)).start_from(
        create_areas_df(spark)
    ).update()
    corrected = DailyTallies(
        store, create_pings_df(spark, {"late": [(A, 5), (A, DAY + 7)]})
    )
    for _ in range(2):
        corrected.update(TimeRange(T0 + DAY + 3600, T0 + 2 * DAY))
    assert rows_of(
        corrected.presence([10]), "climac", "main_first_seen", "main_last_seen"
    ) == [
        ("a", at(0), at(DAY - 1)),
        ("b", at(60), at(60)),
        ("late", at(DAY + 7), at(DAY + 7)),
    ]


def test_prunes_aggregated_archive_partitions_and_handles_fractional_seconds(
    spark, tmp_path
):
    times = [5.0, DAY - 0.5, DAY + 5.0, 2 * DAY - 0.5]
    rows = [(n, "a", T0 + time, {"x": 5.0, "y": 5.0}) for n, time in enumerate(times)]
    schema = "ping_id BIGINT, climac STRING, time DOUBLE, position STRUCT<x: DOUBLE, y: DOUBLE>"
    archive = PingArchive(spark, tmp_path / "archive").write(
        create_df(spark, rows, schema)
    )
    aggregates = create_daily_aggregates(archive.pings(), tmp_path / "tallies").update()
    # Corrupt the first day's partition so that the query fails if it is read.
    paths = list(tmp_path.glob("archive/*/day=2024-03-04/part-*"))
    assert [path.write_bytes(b"not Parquet") for path in paths]
    presence_df = aggregates.presence([10], TimeRange(T0, T0 + 2 * DAY - 1))
    assert rows_of(presence_df, "main_first_seen", "main_last_seen", "area1_total") == [
        (at(5), at(DAY + 5), 2)
    ]
