"""Tests for decoding positions, documents, polygons and parameters. Malformed data is synthetic."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.build import T0, create_df, rows_of
from zoneflow.functions.positions import COMMON_LAYOUTS, with_point
from zoneflow.functions.slots import decode_route, encode_route
from zoneflow.functions.times import to_epoch, to_timestamp, truncate_to_hour
from zoneflow.parameters import TimeRange, checked_area_ids, checked_table_name
from zoneflow.sources.areas import explode_polygon_vertices
from zoneflow.sources.documents import decode_documents
from zoneflow.sources.pings import read_collection

NO_POINT = (None, None)


def decode_points(spark, values, position_type="STRING"):
    pings_df = create_df(spark, enumerate(values), f"n INT, position {position_type}")
    return [row[1:] for row in rows_of(with_point(pings_df))]


def test_decodes_valid_position_strings(spark):
    cases = {
        "{'X': '5.0', 'Y': '3.0'}": (5, 3),
        '{"X": 5, "Y": 3.5}': (5, 3.5),
        "{'Y': '+.5', 'Z': 'a', 'X': ' 1e1 '}": (10, 0.5),
        "{'X': 1, 'Y': 2, 'X': 7}": (7, 2),
        " {'N': {'X': 9, 'Y': 9}, 'X': -1, 'Y': 999999999.5}\n": (-1, 999999999.5),
    }
    assert decode_points(spark, cases) == list(cases.values())


def test_invalid_position_strings_decode_to_null(spark):
    texts = [
        None,
        "",
        "no fix",
        "[5, 3]",
        "[{'X': 5, 'Y': 3}]",
        "{'x': 5, 'y': 3}",
        "{'X': 5}",
    ]
    texts += [
        "{'X': '5.0', 'Y': '3.0'" + suffix
        for suffix in ("", ",}", "}}", "}]", "} x", "},{}")
    ]
    invalid_values = "None null true 1+1 05.0 1e9 'nan' '1d' '0x1p3' '5,5' ''".split()
    texts += ['{"X": ' + value + ', "Y": 3.0}' for value in invalid_values]
    assert decode_points(spark, texts) == [NO_POINT] * len(texts)


def test_common_layouts_match_json_parser(spark):
    rng = random.Random(1)
    numbers = [
        "".join(rng.choices("00123456789..-", k=rng.randint(1, 14))) for _ in range(500)
    ]
    texts = [
        layout.replace("#", number) for layout in COMMON_LAYOUTS for number in numbers
    ]
    actual = decode_points(spark, texts)
    assert actual == decode_points(spark, [f" {text}" for text in texts])
    assert 200 < actual.count(NO_POINT) < len(actual) - 200


@pytest.mark.parametrize(
    "position_type, good, bad",
    [
        ("STRUCT<x: DOUBLE, y: DOUBLE>", {"x": 5, "y": 3}, {"x": 5, "y": float("inf")}),
        ("STRUCT<X: STRING, Y: INT>", {"X": "5.0", "Y": 3}, {"X": "five", "Y": 3}),
        ("MAP<STRING, STRING>", {"X": "5", "Y": "3"}, {"X": "5"}),
    ],
)
def test_decodes_struct_and_map_positions(spark, position_type, good, bad):
    assert decode_points(spark, [good, bad, None], position_type) == [
        (5, 3),
        NO_POINT,
        NO_POINT,
    ]


def test_decodes_documents_with_mixed_field_types(spark):
    cases = {
        '{"CLIMAC": "a", "WINDOW_START": 5.25}': ("a", 5.25, None),
        '{"CLIMAC": 123456789012345678901234, "WINDOW_START": " 5 "}': (
            "123456789012345678901234",
            5,
            None,
        ),
        '{"CLIMAC": "1.5", "WINDOW_START": 0, "WINDOW_START": 5e0}': ("1.5", 5, None),
        '{"CLIMAC": 12.0, "WINDOW_START": 5}': (None, 5, "no_device"),
        '{"CLIMAC": ["a"], "WINDOW_START": "soon"}': (None, None, "no_device"),
        '{"climac": "a", "WINDOW_START": 5}': (None, 5, "no_device"),
        '{"CLIMAC": "", "WINDOW_START": 4102444800}': ("", 4102444800, "bad_time"),
        '{"CLIMAC": "a", "WINDOW_START": 5} and more': (None, None, "unreadable"),
        "null": (None, None, "unreadable"),
    }
    decoded_df = decode_documents(
        create_df(spark, enumerate(cases), "n INT, body STRING")
    )
    actual = [row[1:] for row in rows_of(decoded_df, "n", "climac", "time", "fault")]
    assert actual == list(cases.values())


def test_invalid_vertex_invalidates_polygon(spark):
    valid_vertex = '{"lng": "2", "lat": 1, "alt": 0}'
    texts = [
        f"[{valid_vertex}]",
        valid_vertex,
        "[]",
        f"[{valid_vertex}, null]",
        f"[{valid_vertex}, 5]",
        f'[{valid_vertex}, {{"lat": 1}}]',
    ]
    areas_df = create_df(spark, enumerate(texts), "id INT, cordinate STRING")
    invalid_rows = [(area_id, 0, None, None) for area_id in range(1, 6)]
    assert rows_of(explode_polygon_vertices(areas_df)) == [(0, 1, 1, 2), *invalid_rows]


def test_rejects_input_that_closes_the_json_array_wrapper(spark):
    suffixes = [",{}] junk", ",null]", ',{"X":"0"}]', "]", ',{"Z":[1']
    assert (
        decode_points(spark, ["{'X': 1, 'Y': 2}" + suffix for suffix in suffixes])
        == [NO_POINT] * 5
    )
    areas_df = create_df(
        spark, [(1, '[{"lat":1,"lng":2}],[]] junk')], "id INT, cordinate STRING"
    )
    assert rows_of(explode_polygon_vertices(areas_df)) == [(1, 0, None, None)]
    bodies_df = create_df(
        spark, [('{"CLIMAC":"a","WINDOW_START":5},{"CLIMAC":"b"}]',)], "body STRING"
    )
    assert rows_of(decode_documents(bodies_df), "fault") == [("unreadable",)]


def test_accepts_already_decoded_polygons(spark):
    schema = "id INT, cordinate ARRAY<STRUCT<lat: DOUBLE, lng: DOUBLE>>"
    areas_df = create_df(spark, [(7, [{"lat": 0.1, "lng": 1e-7}])], schema)
    assert rows_of(explode_polygon_vertices(areas_df)) == [(7, 1, 0.1, 1e-7)]


def test_routes_round_trip_through_registry_format(spark):
    routes_df = create_df(spark, [([10],), ([10, 20, -30],)], "route ARRAY<BIGINT>")
    encoded_df = routes_df.select(encode_route(F.col("route")))
    assert rows_of(encoded_df) == [(10, "[20, -30]"), (10, "[]")]
    assert rows_of(
        encoded_df.select(decode_route(*map(F.col, encoded_df.columns)))
    ) == rows_of(routes_df)


def test_time_conversions_ignore_session_time_zone_dst(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    epoch_seconds = timestamp.replace(tzinfo=UTC).timestamp()
    converted_df = create_df(spark, [(epoch_seconds,)], "time DOUBLE").select(
        to_timestamp("time").alias("at")
    )
    round_trip_df = converted_df.select(
        "at", truncate_to_hour(F.col("at")), to_epoch(F.col("at"))
    )
    assert rows_of(round_trip_df) == [
        (timestamp, datetime(2024, 3, 10, 2), epoch_seconds)
    ]


def test_read_collection_accepts_custom_format(spark, tmp_path):
    (tmp_path / "part.json").write_text(
        '{"_id": 1, "CLIMAC": 7, "WINDOW_START": 5, "POSITION": {"X": 1, "Y": "2"}}'
    )
    assert rows_of(with_point(read_collection(spark, str(tmp_path), "json"))) == [
        ("7", 5, 1, 2)
    ]


def test_parses_time_range_bounds():
    end = datetime(2024, 3, 4, 0, 0, 1, 999)
    assert TimeRange.of("2024-03-04 00:00:00", end) == TimeRange(T0, T0 + 1)
    assert TimeRange.of(
        "2024-03-04 03:00:00", None, zone="Europe/Istanbul"
    ) == TimeRange(T0, None)
    assert not TimeRange(T0, None).is_bounded


@pytest.mark.parametrize(
    "check, arguments",
    [
        (TimeRange.of, ("2024-03-04", None)),
        (TimeRange.of, (None, "2024-3-4 0:00:00")),
        (TimeRange.of, ("2024-03-04 00:00:00", None, "Nowhere/Town")),
        (checked_table_name, ("a; b",)),
        (checked_table_name, ("name\n",)),
        (checked_table_name, (None,)),
        (checked_area_ids, ([1, None],)),
        (checked_area_ids, ("12",)),
    ],
)
def test_invalid_parameters_are_rejected(check, arguments):
    with pytest.raises(ValueError):
        check(*arguments)
