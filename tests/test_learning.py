"""Model tests: holdout accuracy on the sample tables, data leakage and synthetic ground truth."""

import json
import random
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.build import (
    T0,
    A,
    B,
    C,
    create_areas_df,
    create_df,
    create_pings_df,
    rows_of,
)
from tests.compare import run_sql
from zoneflow import AreaIndex, ParquetStore, Route, Site
from zoneflow.analytics.devices import find_shared_addresses
from zoneflow.learning import (
    arrivals,
    devices,
    journeys,
    next_area,
    outlines,
    sequences,
    transit,
)
from zoneflow.learning.boundary import trace_boundary
from zoneflow.learning.viterbi import most_likely_states
from zoneflow.plans.definitions import render_sql
from zoneflow.plans.outputs import create_parquet_store
from zoneflow.plans.settings import TRAINING_CUTOFF_EPOCH as CUT
from zoneflow.sources.pings import filter_valid_pings, decode_valid_points
from zoneflow.sources.schemas import TABLE_SCHEMAS
from zoneflow.workspace import materialize

SIGHTING_SCHEMA = "climac STRING, area_id BIGINT, time BIGINT"

# Two days after the training cutoff. Dropping later pings must not change earlier predictions.
AFTER_CUTOFF = CUT + 2 * 86_400


@pytest.fixture(scope="module")
def site(spark, data_root):
    return Site(spark, data_root / "sf0.1")


@pytest.fixture(scope="module")
def sightings(site):
    return materialize(site.sightings())


@pytest.fixture(scope="module")
def features(site, sightings):
    return materialize(
        devices.device_features(filter_valid_pings(site.pings()), sightings)
    )


def predict_concurrently(predict, *input_dfs):
    """Run ``predict`` on each input concurrently and return the results as pandas DataFrames."""

    def run_prediction(df):
        return (
            predict(df, create_parquet_store(df.sparkSession, "test"))
            .toArrow()
            .to_pandas()
        )

    with ThreadPoolExecutor() as pool:
        return list(pool.map(run_prediction, input_dfs))


def test_classifies_holdout_devices_without_label_leakage(site, features):
    labels_df = site.table("device_labels")
    masked_labels_df = labels_df.withColumn(
        "device_kind", F.expr("IF(holdout, 'hidden', device_kind)")
    )
    full_pdf, masked_pdf = predict_concurrently(
        lambda df, store: devices.classify_devices(features, df, store),
        labels_df,
        masked_labels_df,
    )
    holdout_pdf = full_pdf[full_pdf.role == "test"]
    recall = (
        (holdout_pdf.known_kind == holdout_pdf.predicted_kind)
        .groupby(holdout_pdf.known_kind)
        .mean()
    )
    assert len(holdout_pdf) > 1000 and len(recall) == 4 and recall.mean() > 0.85
    joined_pdf = full_pdf.merge(masked_pdf, on="climac")
    assert len(joined_pdf) == len(full_pdf) == len(masked_pdf)
    assert joined_pdf.predicted_kind_x.equals(joined_pdf.predicted_kind_y)


def test_conflicting_labels_are_treated_as_unlabeled(spark):
    rows = [
        ("a", "staff", None),
        ("a", None, False),
        ("b", "staff", False),
        ("b", "visitor", False),
    ]
    rows += [("c", "staff", False), ("c", None, True), ("d", None, True)]
    labels_df = create_df(spark, rows, TABLE_SCHEMAS["device_labels"])
    assert rows_of(devices.assign_label_splits(labels_df)) == [
        ("a", "train", "staff"),
        ("c", "test", "staff"),
    ]


def test_segments_explain_most_of_the_variance(spark, features, tmp_path):
    store = ParquetStore(spark, tmp_path)
    segments_pdf = devices.segment_devices(features, store).toArrow().to_pandas()
    log_features = np.log1p(segments_pdf[list(devices.PROFILE_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(
        segments_pdf.segment
    ).transform("mean")
    assert (residuals**2).to_numpy().mean() < 0.15
    segment_sizes = list(enumerate(np.bincount(segments_pdf.segment)))
    assert rows_of(store.read("segments"), "segment", "n_devices") == segment_sizes


def test_segments_are_fitted_on_the_exact_profiles_of_all_devices(spark, tmp_path):
    n_pings_expr = (
        "CASE WHEN id < 3 THEN 100001 WHEN id % 2 = 0 THEN 100000 ELSE 1 END AS n_pings"
    )
    constant_exprs = ["1 AS main_total", "1 AS n_days", "1 AS n_areas"]
    profiles_df = spark.range(120_003).selectExpr(
        "string(id) AS climac", n_pings_expr, *constant_exprs
    )
    segments_df = devices.segment_devices(
        profiles_df, ParquetStore(spark, tmp_path), 3, n_starts=1
    )
    assert rows_of(segments_df.groupBy("segment").count(), "count") == [
        (3,),
        (60_000,),
        (60_000,),
    ]


def test_transit_model_beats_median_baseline_without_leakage(site):
    route = site.route([102, 105])
    points_df = site.points()
    full_pdf, truncated_pdf = predict_concurrently(
        lambda df, store: transit.predict_transit_time(df, route, CUT, store),
        points_df,
        points_df.where(F.col("time") < AFTER_CUTOFF),
    )
    baseline_error = (
        (full_pdf.actual_seconds - full_pdf.actual_seconds.median()).abs().median()
    )
    assert (
        full_pdf.actual_seconds - full_pdf.predicted_seconds
    ).abs().median() < 0.8 * baseline_error
    joined_pdf = truncated_pdf.merge(full_pdf, on="climac")
    assert len(joined_pdf) == len(truncated_pdf) > 100
    assert joined_pdf.predicted_seconds_x.equals(joined_pdf.predicted_seconds_y)


def test_arrival_forecast_beats_mean_baseline_without_leakage(sightings):
    full_pdf, truncated_pdf = predict_concurrently(
        lambda df, store: arrivals.forecast_hourly_arrivals(df, CUT, store).orderBy(
            "area_id", "hour"
        ),
        sightings,
        sightings.where(F.col("time") < CUT),
    )
    baseline = full_pdf.groupby("area_id").actual.transform("mean")
    baseline_error = np.linalg.norm(baseline - full_pdf.actual)
    assert np.linalg.norm(full_pdf.forecast - full_pdf.actual) < 0.75 * baseline_error
    assert set(full_pdf.groupby("area_id").size()) == {96}
    assert full_pdf.hour.min() == pd.Timestamp(CUT, unit="s")
    assert (
        full_pdf.forecast.equals(truncated_pdf.forecast)
        and truncated_pdf.actual.sum() == 0
    )


def test_next_area_model_beats_most_frequent_baseline_without_leakage(site, sightings):
    full_pdf, truncated_pdf = predict_concurrently(
        lambda df, store: next_area.predict_next_area(df, site.areas, CUT, store),
        sightings,
        sightings.where(F.col("time") < AFTER_CUTOFF),
    )
    baseline_sql = (
        "SELECT from_area, mode(to_area) AS favourite FROM steps "
        f"WHERE seconds > 0 AND reached + seconds < {CUT} GROUP BY ALL"
    )
    full_pdf = full_pdf.merge(
        run_sql(render_sql(baseline_sql), site.folder).to_pandas(), how="left"
    )
    assert (full_pdf.predicted_area == full_pdf.actual_area).mean() > (
        full_pdf.favourite == full_pdf.actual_area
    ).mean() + 0.03
    assert (full_pdf.predicted_area != full_pdf.from_area).all()
    joined_pdf = truncated_pdf.merge(full_pdf, on=["climac", "from_area"])
    assert len(joined_pdf) == len(
        truncated_pdf
    ) > 1000 and joined_pdf.predicted_area_x.equals(joined_pdf.predicted_area_y)


def test_models_handle_single_training_example(spark, tmp_path):
    tracks = {
        "past": [(A, 0), (B, 600)],
        "next": [(A, CUT - T0), (C, CUT - T0 + 30), (B, CUT - T0 + 60)],
    }
    pings_df = create_pings_df(spark, tracks)
    areas_df = create_areas_df(spark)
    store = ParquetStore(spark, tmp_path)
    points_df = decode_valid_points(pings_df)
    sightings_df = materialize(AreaIndex.build(areas_df).join(points_df))
    features_df = devices.device_features(pings_df, sightings_df)
    labels_df = create_df(
        spark, [("past", "staff", None)], TABLE_SCHEMAS["device_labels"]
    )

    classified_df = devices.classify_devices(features_df, labels_df, store)
    assert rows_of(classified_df, "predicted_kind") == [("staff",), ("staff",)]
    segments_df = devices.segment_devices(features_df.where("climac = 'past'"), store)
    assert rows_of(segments_df, "segment") == [(0,)]
    transits_df = transit.predict_transit_time(
        points_df, Route.load(areas_df, [10, 20]), CUT, store
    )
    assert rows_of(transits_df, "actual_seconds", "predicted_seconds") == [(60, 600)]
    next_areas_df = next_area.predict_next_area(sightings_df, areas_df, CUT, store)
    assert rows_of(next_areas_df, "from_area", "predicted_area") == [(30, 20), (40, 20)]


def test_reversed_trip_and_long_dwell_rank_as_top_anomalies(spark, tmp_path):
    def build_trip(device, path, start=0):
        return [
            (device, area_id, start + 30 * step) for step, area_id in enumerate(path)
        ]

    normal_path = [1, 1, 2, 2, 3, 3]
    rows = [row for n in range(40) for row in build_trip(f"d{n}", normal_path)]
    rows += build_trip("d0", normal_path[::-1], start=100_000) + build_trip(
        "sleeper", [1, 1, *[2] * 90, 3, 3]
    )
    scored_df = journeys.score_unusual_journeys(
        create_df(spark, rows, SIGHTING_SCHEMA), ParquetStore(spark, tmp_path)
    )
    reversed_trip, long_dwell_trip, normal_trip = scored_df.orderBy(
        "overall_rank"
    ).take(3)
    assert (reversed_trip.climac, reversed_trip.trip_no, reversed_trip.device_rank) == (
        "d0",
        2,
        1,
    )
    assert (long_dwell_trip.climac, long_dwell_trip.odd_dwell_area) == ("sleeper", 2)
    assert long_dwell_trip.score > 1 > abs(normal_trip.score)


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(6)
    bounds = [0, 1, 6, 8, 12]
    states = rng.integers(0, 4, (12, 3))
    emission_scores = rng.normal(size=(12, 3))
    transition_scores = rng.normal(size=(4, 4))
    actual = most_likely_states(
        states,
        emission_scores,
        np.isin(range(12), bounds),
        lambda a, b: transition_scores[a, b],
    )
    for rows in (np.arange(start, end) for start, end in pairwise(bounds)):
        paths = [
            (states[rows, cols], emission_scores[rows, cols])
            for cols in product(range(3), repeat=len(rows))
        ]
        best_path, _ = max(
            paths,
            key=lambda path: path[1].sum()
            + transition_scores[path[0][:-1], path[0][1:]].sum(),
        )
        assert actual[rows].tolist() == best_path.tolist()


def test_noisy_tracks_near_area_boundary_decode_to_two_true_stays(spark, tmp_path):
    rng = random.Random(7)
    rooms = {
        n: [(40 * n, 0), (40 * n + 40, 0), (40 * n + 40, 40), (40 * n, 40)]
        for n in range(4)
    }

    def sample_noisy_point(x):
        return (140, 20) if rng.random() < 0.02 else (rng.gauss(x, 1), rng.gauss(20, 1))

    tracks = {
        f"d{n}": [
            (sample_noisy_point(38 if k < 180 else 42), 30 * k) for k in range(360)
        ]
        for n in range(20)
    }
    store = ParquetStore(spark, tmp_path)
    index = AreaIndex.build(create_areas_df(spark, rooms))
    stays_pdf = (
        sequences.infer_area_sequences(
            decode_valid_points(create_pings_df(spark, tracks)), index, store
        )
        .toArrow()
        .to_pandas()
    )

    noise = store.read("position_noise").first()
    assert (noise.sigma, noise.stray_share) == pytest.approx((1, 0.02), rel=0.2)
    assert stays_pdf.n_fixes.sum() == 20 * 360
    paths = stays_pdf.sort_values("first_seen").groupby("climac").area_id.agg(tuple)
    assert (paths == (0, 1)).mean() >= 0.8


def test_suggests_unmapped_cafe_but_ignores_stationary_device_and_corridor(spark):
    rng = random.Random(8)
    seats = [(rng.uniform(100, 115), rng.uniform(50, 60)) for _ in range(60)]
    tracks = {
        f"guest{n}": [(seat, 30 * k) for k in range(6)] for n, seat in enumerate(seats)
    }
    tracks |= {
        f"walker{n}": [((200 + 20 * k + n, 80), 30 * k) for k in range(6)]
        for n in range(60)
    }
    tracks |= {
        "machine": [((300 + k % 3, 300), 30 * k) for k in range(900)],
        "lost": [(None, 0)],
    }
    areas_df = create_areas_df(spark)
    points_df = decode_valid_points(create_pings_df(spark, tracks))
    [cafe] = outlines.suggest_area_polygons(
        points_df, areas_df, AreaIndex.build(areas_df)
    ).collect()

    assert (cafe.id, cafe.n_devices, cafe.square_metres) == (51, 60, 150)
    ring = [(vertex["lat"], vertex["lng"]) for vertex in json.loads(cafe.cordinate)]
    assert ring == [(115, 60), (100, 60), (100, 50), (115, 50)]


def test_suggested_polygon_excludes_enclosed_existing_area(spark):
    areas_df = create_areas_df(spark, {1: [(5, 5), (35, 5), (35, 35), (5, 35)]})
    grid_points = [
        (5 * x + 2.5, 5 * y + 2.5) for x, y in product(range(-1, 9), repeat=2)
    ]
    border_points = [
        point
        for point in grid_points
        if max(abs(value - 20) for value in point) == 17.5
    ]
    tracks = {
        f"{point} {n}": [(point, 0), (point, 30)]
        for point in border_points
        for n in range(2)
    }
    points_df = decode_valid_points(create_pings_df(spark, tracks))
    suggested_df = materialize(
        outlines.suggest_area_polygons(points_df, areas_df, AreaIndex.build(areas_df))
    )

    assert rows_of(suggested_df, "square_metres") == [(700,)]
    inside_df = AreaIndex.build(suggested_df).join(
        create_df(spark, grid_points, "x DOUBLE, y DOUBLE")
    )
    assert rows_of(inside_df, "x", "y") == border_points


def test_traced_boundary_contains_exactly_the_input_cells():
    rng = random.Random(9)
    grid = list(product(range(7), repeat=2))
    for n_cells in range(1, 50):
        cells = set(rng.sample(grid, n_cells))
        ring = trace_boundary(cells)
        edges = list(pairwise([*ring, ring[0]]))
        for x, y in grid:
            crossings = sum(
                a[0] > x and min(a[1], b[1]) <= y < max(a[1], b[1]) for a, b in edges
            )
            assert crossings % 2 == ((x, y) in cells)


def test_ambiguous_track_decodes_to_single_stay_regardless_of_start_time(
    spark, tmp_path
):
    # The alternating pings alone favour the second area, but not enough to offset a transition.
    track = [A] * 20 + [B, A] * 20 + [B]
    tracks = {
        str(n): [(point, 0), (point, 30), (point, 60)]
        for n, point in enumerate([A, B] * 200)
    }
    for device, start in (("early", 0), ("across", 2 * 3600 - 30 * 40)):
        tracks[device] = [
            (point, start + 30 * step) for step, point in enumerate(track)
        ]
    index = AreaIndex.build(create_areas_df(spark).where("id < 30"))
    points_df = decode_valid_points(create_pings_df(spark, tracks))
    stays_df = sequences.infer_area_sequences(
        points_df, index, ParquetStore(spark, tmp_path)
    )
    actual = rows_of(
        stays_df.where("climac IN ('early', 'across')"), "climac", "area_id", "n_fixes"
    )
    assert actual == [("across", 10, 61), ("early", 10, 61)]


def test_predicts_unvisited_area_when_most_areas_are_visited(spark, tmp_path):
    areas_df = create_df(
        spark, [(area_id, None) for area_id in range(40)], TABLE_SCHEMAS["area"]
    )
    sightings_df = create_df(
        spark, [("a", area_id, CUT + area_id) for area_id in range(40)], SIGHTING_SCHEMA
    )
    next_areas_df = next_area.predict_next_area(
        sightings_df, areas_df, CUT, ParquetStore(spark, tmp_path)
    )
    assert rows_of(next_areas_df, "from_area", "predicted_area") == list(
        pairwise(range(40))
    )


def test_shared_and_high_volume_addresses_do_not_mask_anomalous_trip(spark, tmp_path):
    conflicting_pings = [
        (point, time) for point in ((0, 0), (99, 0)) for time in range(3)
    ]
    points_df = decode_valid_points(
        create_pings_df(
            spark, {"shared": conflicting_pings, "odd": conflicting_pings[1:]}
        )
    )
    trips_by_device = {f"d{n}": [[1, 2, 3]] for n in range(30)}
    trips_by_device |= {
        "odd": [[1, 4, 5]],
        "busy": [[1, 4, 3]] * 200,
        "shared": [[5, 4, 3, 2, 1]] * 3,
    }
    rows = [
        (device, area_id, 100_000 * trip_index + 30 * step)
        for device, trips in trips_by_device.items()
        for trip_index, path in enumerate(trips)
        for step, area_id in enumerate(path)
    ]
    store = ParquetStore(spark, tmp_path)
    scored_df = journeys.score_unusual_journeys(
        create_df(spark, rows, SIGHTING_SCHEMA),
        store,
        shared=find_shared_addresses(points_df),
    )
    assert scored_df.orderBy("overall_rank").first().climac == "odd"
    assert rows_of(scored_df.where("shared_address"), "climac") == [("shared",)] * 3
    assert (
        store.read("order_model").where("came_from.area_id = 5").first().order_bits > 1
    )
