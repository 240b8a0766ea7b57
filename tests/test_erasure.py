"""Tests for writing table copies that exclude opted-out devices."""

import pytest

from tests.build import at, document, create_df, rows_of
from zoneflow import ParquetStore
from zoneflow.jobs.erasure import erase_devices
from zoneflow.sources.schemas import TABLE_SCHEMAS


@pytest.mark.parametrize("list_is_large", [False, True])
def test_erases_only_rows_matching_normalized_opt_out_addresses(
    spark, tmp_path, request, list_is_large
):
    if list_is_large:
        request.getfixturevalue("no_broadcast")
    retained_rows = [(None, 1), ("", 2), ("\taa", 3), *[("shared", 4)] * 50, ("É", 5)]
    sightings_df = create_df(
        spark, [*retained_rows, ("aa", 6), (" AA ", 7)], "climac STRING, address INT"
    )
    # The truncated body is synthetic test data.
    bodies = [
        document("Aa", -(10**10)),
        document(7, 0),
        document("b", 0),
        '{"CLIMAC": "aa", "W',
    ]
    messages = [(n, n, at(0), body) for n, body in enumerate(bodies)]
    feed_df = create_df(spark, messages * 2, TABLE_SCHEMAS["ping_feed"])
    opted_out_df = create_df(
        spark, zip(["AA", "aa ", "7", "é", " ", None]), "climac STRING"
    )

    store = ParquetStore(spark, tmp_path)
    report = erase_devices({"seen": sightings_df, "feed": feed_df}, opted_out_df, store)
    assert rows_of(store.read("seen")) == retained_rows
    assert rows_of(store.read("feed")) == sorted(messages[2:] * 2)
    assert report.n_unaddressed == {"seen": 2, "feed": 2}
    assert rows_of(report.receipts) == [
        *[
            ("feed", None, 4, 4),
            ("feed", "7", 2, 0),
            ("feed", "aa", 2, 0),
            ("feed", "é", 0, 0),
        ],
        *[
            ("seen", None, 54, 54),
            ("seen", "7", 0, 0),
            ("seen", "aa", 2, 0),
            ("seen", "é", 0, 0),
        ],
    ]
