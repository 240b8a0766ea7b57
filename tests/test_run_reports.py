"""Test run diagnostics: area membership labels and the result preview."""

from tests.build import A, B, create_areas_df, create_pings_df, rows_of
from zoneflow import CaseBook, ParquetStore, Route, area_transitions
from zoneflow.operators.presence import label_membership
from zoneflow.operators.transitions import preview
from zoneflow.sources.pings import decode_valid_points
from zoneflow.workspace import materialize


def test_membership_is_labelled_independently_per_slot(spark):
    trajectory = [(A, 0), ((10, 2), 30), ((0, 2), 60), (B, 90), (None, 120)]
    route = Route.load(create_areas_df(spark), [10, 40])
    labelled_df = label_membership(
        decode_valid_points(create_pings_df(spark, {"a": trajectory})), route
    )
    labels = [
        row[1:] for row in rows_of(labelled_df, "ping_id", "area1_in", "area2_in")
    ]
    assert labels == [("in", "in"), ("in", "out"), *[("out", "out")] * 3]


def test_preview_returns_first_five_matching_devices_by_id(spark):
    trajectories = {
        "a": [(B, 0), (A, 30)],
        **dict.fromkeys("gfedcb", [(A, 0), (B, 30)]),
    }
    route = Route.load(create_areas_df(spark), [10, 20])
    preview_df = preview(
        area_transitions(
            decode_valid_points(create_pings_df(spark, trajectories)), route
        )
    )
    assert [row.climac for row in preview_df.collect()] == list("bcdef")
