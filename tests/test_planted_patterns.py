"""Test that the models recover known patterns from two weeks of synthetic data with dirty rows."""

import pytest
from pyspark.sql import functions as F

from tests.build import T0, create_areas_df, create_df, create_pings_df, rows_of
from zoneflow import AreaIndex, ParquetStore, Route
from zoneflow.learning import arrivals, devices, next_area, transit
from zoneflow.sources.pings import decode_valid_points
from zoneflow.sources.schemas import TABLE_SCHEMAS
from zoneflow.workspace import materialize

HOUR, DAY = 3600, 86_400
CUTOFF = T0 + 10 * DAY
ROOMS = {
    n: [(10 * n, 0), (10 * n + 9, 0), (10 * n + 9, 9), (10 * n, 9)] for n in range(1, 7)
}

# Device kind -> (route through the rooms, arrival hour, dwell seconds per room).
BEHAVIOUR_PROFILES = {
    "passenger": ([1, 3, 4, 6], 8, 300),
    "visitor": ([2, 3, 5, 6], 17, 1200),
}
DEVICES_PER_DAY = 12


@pytest.fixture(scope="module")
def points(spark):
    trajectories = {
        f"{kind}-{day}-{n}": [
            ((10 * room + 5, 5), day * DAY + hour * HOUR + n + step * dwell_seconds)
            for step, room in enumerate(route)
        ]
        for kind, (route, hour, dwell_seconds) in BEHAVIOUR_PROFILES.items()
        for day in range(14)
        for n in range(DEVICES_PER_DAY)
    }
    trajectories["passenger-12-0"] *= 2
    trajectories[None] = trajectories["visitor-11-0"]
    trajectories[""] = [(None, day * DAY) for day in range(14)]
    trajectories["faulty clock"] = [
        ((15, 5), -T0),
        ((15, 5), 2 * T0),
        ((-9999, -9999), 0),
    ]
    return materialize(decode_valid_points(create_pings_df(spark, trajectories)))


@pytest.fixture(scope="module")
def sightings(spark, points):
    return materialize(AreaIndex.build(create_areas_df(spark, ROOMS)).join(points))


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, tmp_path)


def test_classifier_predicts_kind_of_held_out_devices(spark, points, sightings, store):
    rows = [
        (f"{kind}-{day}-0", kind, day >= 10)
        for kind in BEHAVIOUR_PROFILES
        for day in range(14)
    ]
    labels_df = create_df(
        spark,
        [*rows, *rows, ("never heard", "staff", False)],
        TABLE_SCHEMAS["device_labels"],
    )
    predictions_df = devices.classify_devices(
        devices.device_features(points, sightings), labels_df, store
    )
    assert (
        predictions_df.filter(F.col("predicted_kind").isin(*BEHAVIOUR_PROFILES)).count()
        == 2 * 14 * DEVICES_PER_DAY + 2
    )
    assert rows_of(store.read("classifier_recall")) == [
        ("passenger", 4, 1),
        ("visitor", 4, 1),
    ]


def test_segmentation_finds_one_segment_per_behaviour(points, sightings, store):
    devices.segment_devices(devices.device_features(points, sightings), store)
    sizes = [size for (size,) in rows_of(store.read("segments"), "n_devices")]
    assert sizes == [1, 1, 1, 14 * DEVICES_PER_DAY - 1, 14 * DEVICES_PER_DAY]


def test_predicts_longer_transit_times_in_the_evening(spark, points, store):
    route = Route.load(create_areas_df(spark, ROOMS), [3, 6])
    predictions_df = transit.predict_transit_time(points, route, CUTOFF, store)
    actual, predicted = zip(
        *rows_of(predictions_df, "actual_seconds", "predicted_seconds")
    )
    assert actual == (600,) * 4 * DEVICES_PER_DAY + (2400,) * 4 * DEVICES_PER_DAY
    assert predicted == pytest.approx(actual, rel=0.05)


def test_forecast_matches_total_arrivals_and_peak_hour_per_room(sightings, store):
    forecast_df = arrivals.forecast_hourly_arrivals(sightings, CUTOFF, store).filter(
        "area_id <= 2"
    )
    by_room_df = forecast_df.groupBy("area_id").agg(
        F.sum("forecast"), F.hour(F.max_by("hour", "forecast"))
    )
    expected_total = pytest.approx(4 * DEVICES_PER_DAY)
    assert rows_of(by_room_df) == [(1, expected_total, 8), (2, expected_total, 17)]


def test_previous_area_predicts_next_area_at_junction(spark, sightings, store):
    next_area.predict_next_area(sightings, create_areas_df(spark, ROOMS), CUTOFF, store)
    assert rows_of(store.read("next_area_accuracy")) == [
        (24 * DEVICES_PER_DAY, 1, pytest.approx(5 / 6))
    ]
