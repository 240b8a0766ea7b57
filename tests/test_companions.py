"""Tests for companion detection in dense crowds against a brute-force pairwise reference."""

import math
import random
from itertools import combinations

import pytest

from tests.build import at, create_pings_df, rows_of
from tests.usage import measured
from zoneflow.analytics import companions
from zoneflow.analytics.companions import find_companion_pairs, travel_groups
from zoneflow.sources.pings import decode_valid_points


@pytest.mark.parametrize("crowd_size", [1, 6, 1000])
def test_deferring_crowded_points_preserves_pairs_and_meetings(spark, crowd_size):
    rng = random.Random(3)
    tracks = {
        f"d{n:02d}": {
            time: (48 * (time // 3) + rng.randint(0, 4), rng.randint(-2, 1))
            for time in rng.sample(range(14), rng.randint(4, 14))
        }
        for n in range(40)
    }
    expected = []
    for a, b in combinations(tracks, 2):
        meetings = {
            time: (x // 50, y // 50)
            for time, (x, y) in tracks[a].items()
            if time in tracks[b]
            and (x - tracks[b][time][0]) ** 2 + (y - tracks[b][time][1]) ** 2 <= 4
        }
        if len(meetings) >= 5 and len(set(meetings.values())) >= 3:
            expected.append(
                (
                    a,
                    b,
                    len(meetings),
                    len(set(meetings.values())),
                    at(min(meetings)),
                    at(max(meetings)),
                )
            )

    walks = {
        device: [(point, time) for time, point in track.items()]
        for device, track in tracks.items()
    }
    assert 20 < len(expected) < 400
    assert (
        rows_of(
            find_companion_pairs(
                decode_valid_points(create_pings_df(spark, walks)), crowd_size
            )
        )
        == expected
    )


def test_shuffle_does_not_replicate_points_to_every_neighbouring_tile(spark):
    # 100 devices move in pairs, one metre apart, for 200 steps.
    points = spark.range(20_000).selectExpr(
        "id AS ping_id",
        "format_string('d%02d', id % 100) AS climac",
        "30 * (id DIV 100) AS time",
        "double(5 * (id DIV 100)) AS x",
        "double(10 * (id % 100 DIV 2) + id % 2) AS y",
    )
    with measured(spark) as usage:
        groups = rows_of(travel_groups(points))
    assert groups == [(f"d{n:02d}", f"d{n - n % 2:02d}", 2) for n in range(100)]
    assert usage.shuffled_rows < 4 * 20_000


def test_meetings_across_block_boundaries_are_counted_once(spark):
    # Two devices pass on opposite sides of the same grid corners, exactly two metres apart.
    points = spark.range(4000).selectExpr(
        "id AS ping_id",
        "id % 2 AS climac",
        "0.5D + 7 * (id DIV 2) AS time",
        "double(10 * (id DIV 2 % 100) - 401 + 2 * (id % 2)) AS x",
        "double(50 * (id DIV 200) - 400) AS y",
    )
    with measured(spark) as usage:
        pairs = rows_of(
            find_companion_pairs(points),
            "climac_a",
            "climac_b",
            "n_meetings",
            "n_cells",
        )
    assert pairs == [(0, 1, 2000, 21 * 20)]
    assert usage.shuffled_rows < 4 * 4000


def test_incidental_meetings_are_not_shuffled(spark):
    # Each hour, 60 unrelated devices queue at one location. Only the first two move on together.
    n_queues = 25 * spark.sparkContext.defaultParallelism
    steps = spark.range(60 * n_queues).selectExpr(
        "id AS climac", "explode(sequence(0, IF(id % 60 < 2, 4, 1))) AS step"
    )
    points = steps.selectExpr(
        "5 * climac + step AS ping_id",
        "climac",
        "3600 * (climac DIV 60) + 30 * step AS time",
        "50D * (step DIV 2) AS x",
        "0D AS y",
    )
    with measured(spark) as usage:
        pairs = rows_of(
            find_companion_pairs(points),
            "climac_a",
            "climac_b",
            "n_meetings",
            "n_cells",
        )
    assert set(pairs) == {(60 * n, 60 * n + 1, 5, 3) for n in range(n_queues)}
    assert len(pairs) == n_queues
    assert usage.shuffled_rows < n_queues * (60 * 59 // 2) / 2


@pytest.mark.parametrize("max_held", [10, 1_000_000])
def test_meetings_are_aggregated_across_days(spark, monkeypatch, max_held):
    monkeypatch.setattr(companions, "MAX_HELD_TALLIES", max_held)
    rng = random.Random(5)
    tracks = {
        f"d{n:03d}": {
            86_400 * day
            + step: (48 * (step // 2) + rng.randint(0, 3), rng.randint(-1, 1))
            for day in rng.sample(range(n % 20, 60, 20), rng.randint(1, 3))
            for step in rng.sample(range(10), rng.randint(2, 10))
        }
        for n in range(300)
    }
    # An outlier device, far away at every timestamp, must not reduce distance precision for the others.
    times = {time for track in tracks.values() for time in track}
    tracks["stray"] = {time: (-999_999_999, -999_999_999) for time in times}
    expected = []
    for a, b in combinations(tracks, 2):
        meetings = {
            time: (x // 50, y // 50)
            for time, (x, y) in tracks[a].items()
            if time in tracks[b] and math.dist((x, y), tracks[b][time]) <= 2
        }
        if len(meetings) >= 5 and len(set(meetings.values())) >= 3:
            expected.append(
                (
                    a,
                    b,
                    len(meetings),
                    len(set(meetings.values())),
                    at(min(meetings)),
                    at(max(meetings)),
                )
            )

    walks = {
        device: [(point, time) for time, point in track.items()]
        for device, track in tracks.items()
    }
    assert {(last - first).days > 0 for *_, first, last in expected} == {False, True}
    assert (
        rows_of(
            find_companion_pairs(decode_valid_points(create_pings_df(spark, walks)))
        )
        == expected
    )
