"""Test the table of pre-parsed JSON documents, using synthetic valid and malformed bodies."""

import json
from collections import defaultdict

import pytest

from tests.build import T0, at, document, create_df, rows_of
from zoneflow import ParquetStore, Site
from zoneflow.functions.positions import with_point
from zoneflow.jobs.documents import ParsedDocuments
from zoneflow.sources.documents import decode_documents
from zoneflow.sources.schemas import TABLE_SCHEMAS

MALFORMED_BODIES = [
    None,
    "",
    '{"CLI',
    "{'X': 1}",
    '{"a": 1} x',
    "1, 2",
    '1, "x"]',
    '{"a": NaN}',
    "[1,]",
]
DEVICES = [
    "7",
    "7.0",
    "7e0",
    "-7",
    "1" * 25,
    "1" * 45,
    "true",
    '"true"',
    "null",
    "[1]",
    '""',
]
POSITIONS = [
    '{"X": 1, "Y": " 2e0 "}',
    '{"x": 1, "Y": 2}',
    '{"X": 1e9, "Y": 2}',
    "[1, 2]",
    "3",
]
TIMES = [f"{T0}.25", f'" {T0} "', "1.7095104e9", '"noon"', "true", "1e999"]
PARSEABLE_BODIES = [
    *("null", "3", '"text"', '[{"a": 1}]', "{}", ' {"a": {}} '),
    '{"a/b": {"~": {"": [1], "deep": {"deeper": null}}}, "A/B": "{\\"k\\": 1}"}',
    f'{{"CLIMAC": {{"old": 1}}, "climac": "z", "CLIMAC": "a", "WINDOW_START": {T0}}}',
    document("a", 0),
    *(f'{{"CLIMAC": {device}, "WINDOW_START": {T0}}}' for device in DEVICES),
    *(
        f'{{"CLIMAC": "a", "WINDOW_START": {T0}, "POSITION": {position}}}'
        for position in POSITIONS
    ),
    *(f'{{"CLIMAC": "a", "WINDOW_START": {time}}}' for time in TIMES),
]
MESSAGES = [
    (n, n // 2, at(n * 600), body)
    for n, body in enumerate(MALFORMED_BODIES + PARSEABLE_BODIES)
]
PING_COLUMNS = ("message_id", "climac", "fault", "x", "y")


@pytest.fixture(scope="module")
def feed(spark):
    return create_df(spark, MESSAGES, TABLE_SCHEMAS["ping_feed"])


@pytest.fixture(scope="module")
def documents(spark, feed, tmp_path_factory):
    empty_table = ParsedDocuments(
        ParquetStore(spark, tmp_path_factory.mktemp("documents"))
    )
    return empty_table.load(feed.filter("message_id < 20")).load(feed.union(feed))


def iter_typed_paths(value, path=""):
    type_names = {
        dict: "object",
        list: "list",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    yield path, type_names.get(type(value), "number")
    for key, child in value.items() if isinstance(value, dict) else ():
        yield from iter_typed_paths(
            child, f"{path}/{key.replace('~', '~0').replace('/', '~1')}"
        )


def assert_same_pings(documents, feed):
    parsed_df = with_point(documents.pings())
    raw_df = with_point(decode_documents(feed.distinct()))
    assert rows_of(parsed_df, *PING_COLUMNS) == rows_of(raw_df, *PING_COLUMNS)
    times = [
        rows_of(df.filter("fault IS NULL"), "message_id", "time")
        for df in (parsed_df, raw_df)
    ]
    assert times[0] == times[1] != []


def test_profile_matches_python_json_traversal(documents):
    ids_by_key = defaultdict(list)
    for message_id, _, sent_at, body in MESSAGES:
        for typed_path in (
            [("", "unreadable")]
            if body in MALFORMED_BODIES
            else iter_typed_paths(json.loads(body))
        ):
            ids_by_key[sent_at.replace(minute=0), *typed_path].append(message_id)
    expected = [
        (*key, len(message_ids), message_ids[0])
        for key, message_ids in ids_by_key.items()
    ]
    assert rows_of(documents.profile()) == sorted(expected)


def test_load_deduplicates_messages_and_keeps_only_malformed_raw_bodies(documents):
    expected = [
        (message_id, body if body in MALFORMED_BODIES else None)
        for message_id, _, _, body in MESSAGES
    ]
    assert rows_of(documents.read(), "message_id", "raw_body") == expected


def test_parsed_pings_match_decoded_raw_bodies(documents, feed):
    assert_same_pings(documents, feed)


def test_parsed_pings_match_decoded_sample_feed(spark, data_root, tmp_path):
    feed = Site(spark, data_root / "sf0.01").table("ping_feed")
    assert_same_pings(ParsedDocuments(ParquetStore(spark, tmp_path)).load(feed), feed)
