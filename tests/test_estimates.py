"""Tests that compare sketch estimates and reach probabilities with exact results."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.build import T0, at, create_df, rows_of
from zoneflow.analytics import sketches
from zoneflow.analytics.network import compute_reach_probabilities

# Device count, chosen to far exceed the capacity of a sketch.
N = 120_000


@pytest.fixture(scope="module")
def sightings(spark):
    """Every k-th device visits area k on one of two days, with higher IDs arriving later."""
    visits_df = spark.range(N).selectExpr("id", "explode(array(1L, 2L, 3L)) AS area_id")
    return visits_df.filter("id % area_id = 0").selectExpr(
        "IF(id = 0, '', string(id)) AS climac",
        "area_id",
        f"{T0} + id % 2 * 86400 + (1 + id DIV 10) * area_id AS time",
    )


def test_visitor_rollup_counts_distinct_devices(sightings):
    estimates_df = sketches.roll_up_visitors(
        sketches.build_daily_visitor_sketches(sightings.union(sightings))
    )
    actual = {tuple(key): estimate for *key, estimate in estimates_df.collect()}
    first_day = at(0).date()
    second_day = at(86_400).date()
    expected = {
        ("area_day", k, day): N / k / 2
        for k in (1, 3)
        for day in (first_day, second_day)
    }
    expected |= {("area_day", 2, first_day): N / 2, ("all", None, None): N}
    expected |= {("area", k, None): N / k for k in (1, 2, 3)}
    expected |= {("day", None, day): N / 2 for day in (first_day, second_day)}
    assert actual == pytest.approx(expected, rel=0.03)


def test_visitor_overlap_covers_every_area_pair(spark, sightings):
    single_visitor_df = create_df(
        spark,
        [("", 4, T0), ("stranger", 5, T0)],
        "climac STRING, area_id BIGINT, time BIGINT",
    )
    visitors = {k: set(range(0, N, k)) for k in (1, 2, 3)} | {4: {0}, 5: {-1}}
    actual = rows_of(
        sketches.estimate_visitor_overlap(sightings.union(single_visitor_df))
    )
    assert len(actual) == 10
    for a, b, intersection_size, union_size in actual:
        expected = len(visitors[a] & visitors[b]), len(visitors[a] | visitors[b])
        assert (intersection_size, union_size) == pytest.approx(
            expected, abs=0.03 * expected[1]
        )


def test_transit_quantiles_are_within_rank_error(sightings):
    actual = rows_of(sketches.estimate_transit_quantiles(sightings))
    assert [row[:2] for row in actual] == [(1, 2), (1, 3), (2, 3)]
    for a, b, n_devices, *estimates in actual:
        durations = np.array([(1 + d // 10) * (b - a) for d in range(0, N, a * b)])
        assert n_devices == len(durations) and set(estimates) <= set(durations)
        assert [(durations <= e).mean() for e in estimates] == pytest.approx(
            [0.5, 0.9, 0.99], abs=0.005
        )


def test_finds_heavy_hitters_above_threshold(spark, sightings):
    ping_counts = {"heavy": 40_000, "just enough": 1_650, "too light": 790}
    rows = [(device, 1, T0) for device, n in ping_counts.items() for _ in range(n)]
    skewed_df = sightings.union(
        create_df(spark, rows, "climac STRING, area_id BIGINT, time BIGINT")
    )
    actual = rows_of(sketches.find_heavy_hitters(skewed_df.repartition(8)))
    total = N + len(rows)
    assert {(area_id, area_pings) for area_id, _, _, area_pings in actual} == {
        (1, total)
    }
    assert {device: n for _, device, n, _ in actual} == pytest.approx(
        {"heavy": 40_000, "just enough": 1_650}, abs=0.0025 * total
    )


def test_reach_probabilities_solve_the_linear_system(spark):
    rng = random.Random(5)
    paths = [rng.sample(range(8), rng.randint(1, 8)) for _ in range(30)] + [[3, 8], [9]]
    rows = [
        (str(d), area, t) for d, path in enumerate(paths) for t, area in enumerate(path)
    ]
    transition_matrix = np.zeros((10, 10))
    visit_counts = np.bincount(np.concatenate(paths))
    for a, b in (step for path in paths for step in pairwise(path)):
        transition_matrix[a, b] += 1 / visit_counts[a]

    actual = defaultdict(list)
    sightings_df = create_df(spark, rows, "climac STRING, area_id BIGINT, time BIGINT")
    for _, target, probability in rows_of(
        compute_reach_probabilities(sightings_df, [2, 8, 77])
    ):
        actual[target].append(probability)
    for target in (2, 8):
        absorbing_matrix = transition_matrix * (np.arange(10) != target)[:, None]
        expected = np.linalg.solve(np.eye(10) - absorbing_matrix, np.eye(10)[target])
        assert actual[target] == pytest.approx(expected, abs=1e-11)
        assert (actual[target][target], actual[target][9]) == (1, 0)
    assert actual[77] == [0] * 10
