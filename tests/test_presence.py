"""Test presence, transitions and profiles on seven hand-checked trajectories, plus query plans."""

import pytest
from pyspark.sql import functions as F

from tests.build import (
    T0,
    WALKS,
    create_areas_df,
    at,
    create_df,
    create_pings_df,
    rows_of,
)
from zoneflow import (
    Route,
    Site,
    TimeRange,
    area_presence,
    area_transitions,
    hourly_arrivals,
)
from zoneflow.functions.dwell import dwell_category, dwell_minutes_sql
from zoneflow.operators.presence import ping_counts
from zoneflow.operators.profiles import value_distribution
from zoneflow.operators.transitions import compute_transition_funnel
from zoneflow.sources.pings import decode_valid_points

UNVISITED_SLOT = (None, None, None, None)


@pytest.fixture(scope="module")
def points(spark):
    return decode_valid_points(create_pings_df(spark))


def route(spark, *area_ids):
    return Route.load(create_areas_df(spark), area_ids)


def seen(first_offset, last_offset, *metrics):
    return (at(first_offset), at(last_offset), *metrics)


def test_presence_keeps_every_device(spark, points):
    assert rows_of(area_presence(points, route(spark, 10, 20))) == [
        ("a", *seen(0, 7200, 120), *seen(0, 60, 2, "1-9"), *seen(3600, 3630, 1, "1-9")),
        (
            "b",
            *seen(0, 150, 2),
            *seen(150, 150, 0, "Just Seen"),
            *seen(0, 0, 0, "Just Seen"),
        ),
        ("c", *seen(0, 0, 0), *seen(0, 0, 0, "Just Seen"), *UNVISITED_SLOT),
        ("d", *seen(0, 90, 2), *UNVISITED_SLOT, *UNVISITED_SLOT),
        ("e", *seen(0, 0, 0), *seen(0, 0, 0, "Just Seen"), *seen(0, 0, 0, "Just Seen")),
        ("f", *seen(0, 60, 1), *seen(30, 30, 0, "Just Seen"), *seen(0, 60, 1, "1-9")),
        ("g", *seen(0, 120, 2), *seen(0, 120, 2, "1-9"), *seen(30, 30, 0, "Just Seen")),
    ]


@pytest.mark.parametrize(
    "area_ids, followers",
    [
        pytest.param((10, 20), "ag", id="two areas"),
        pytest.param((10, 20, 30), "a", id="three areas"),
        pytest.param((20, 10), "bf", id="reversed"),
        pytest.param((10,), WALKS, id="one area keeps all"),
        pytest.param((10, 10), "", id="repeated area"),
        pytest.param((10, 40), "", id="overlap ties"),
        pytest.param((10, 50), "", id="unvisited area"),
    ],
)
def test_transitions_keep_devices_that_follow_route(spark, points, area_ids, followers):
    actual = rows_of(area_transitions(points, route(spark, *area_ids)), "climac")
    assert actual == [(device,) for device in followers]


def test_funnel_and_ping_counts(spark, points):
    funnel_route = route(spark, 10, 20, 30)
    assert rows_of(compute_transition_funnel(points, funnel_route)) == [
        (1, 10, 20, 2),
        (2, 20, 30, 1),
    ]
    assert rows_of(ping_counts(points, funnel_route)) == [
        (0, None, 22),
        (1, 10, 12),
        (2, 20, 7),
        (3, 30, 1),
    ]


def test_time_range_is_inclusive_and_ignored_without_both_bounds(spark):
    assert (
        decode_valid_points(create_pings_df(spark), TimeRange(T0 + 30, T0 + 60)).count()
        == 6
    )
    assert (
        decode_valid_points(create_pings_df(spark), TimeRange(T0 + 30, None)).count()
        == 22
    )


def test_dwell_minutes_round_half_to_even_before_categorization(spark):
    expected = [
        (1, 0, "Just Seen"),
        (2, 1, "1-9"),
        (5, 2, "1-9"),
        (18, 9, "1-9"),
        (19, 10, "10-19"),
        (39, 20, "20-29"),
        (59, 30, "30-39"),
        (79, 40, "40-49"),
        (98, 49, "40-49"),
        (99, 50, "50+"),
    ]
    dwell_df = create_df(spark, expected, "n BIGINT").withColumn(
        "total", F.expr(dwell_minutes_sql("n"))
    )
    assert rows_of(dwell_df.select("*", dwell_category("total"))) == expected


def test_hourly_arrivals_applies_time_range_to_first_slot_only(spark, points):
    results_df = area_transitions(points, route(spark, 10, 20)).withColumn(
        "case_id", F.lit(4)
    )
    assert hourly_arrivals(
        results_df, TimeRange(T0, T0 + 7200), case_id=4
    ).collect() == [
        ("area1_first_seen", at(0), 2),
        ("area2_first_seen", at(0), 1),
        ("area2_first_seen", at(3600), 1),
    ]
    assert rows_of(hourly_arrivals(results_df, TimeRange(T0, T0 + 60)), "hour") == [
        (at(0),),
        (at(3600),),
    ]
    assert hourly_arrivals(results_df, case_id=5).isEmpty()


def test_value_distribution_rejects_unknown_column(points):
    with pytest.raises(ValueError, match="Unknown column"):
        value_distribution(points, "area9_category")


@pytest.mark.parametrize("job", [area_presence, area_transitions])
def test_query_plan_has_one_pruned_scan_one_parse_and_one_shuffle(
    spark, data_root, capsys, job
):
    site = Site(spark, data_root / "sf0.001")
    job(site.points(TimeRange(T0, T0 + 3600)), site.route([102, 103, 105])).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        plan.count(") Scan parquet")
        == plan.count(") Exchange")
        == plan.count("from_json")
        == 1
    )
    assert f"GreaterThanOrEqual(window_start,{T0})" in plan
    assert (
        "ReadSchema: struct<climac:string,window_start:bigint,position_text:string>"
        in plan
    )
    assert "Join" not in plan and "Python" not in plan


def test_spatial_join_does_not_shuffle_pings(spark, data_root, capsys):
    Site(spark, data_root / "sf0.001").sightings().explain("formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and ") Exchange" not in plan
    assert plan.count("from_json") == 1
