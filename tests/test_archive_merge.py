"""Tests for upserting the feed into an archive: keep the latest version, rewrite only stale partitions."""

import pytest

from tests.build import A, B, at, document, create_df, create_pings_df, rows_of
from zoneflow import PingArchive, TimeRange
from zoneflow.jobs import archive as archive_job
from zoneflow.jobs.archive import MergeReport
from zoneflow.sources.schemas import TABLE_SCHEMAS

DAY = 86_400

# Documents 0 and 1 are in the first day's partition, 2 in the second and 3 in the third.
STORED_WALKS = {"a": [(A, 0), (A, 30), (A, DAY), (A, 2 * DAY)]}
# Document 1 is updated within its partition, 2 moves to the third day, and 9 arrives late.
MESSAGES = [(11, 1, "b", 60), (12, 2, "a", 2 * DAY + 30), (13, 9, "c", 2 * DAY + 60)]
EXPECTED_MERGED_ROWS = [
    (0, "a", at(0), 5.0),
    (1, "b", at(60), 25.0),
    (2, "a", at(2 * DAY + 30), 25.0),
    (3, "a", at(2 * DAY), 5.0),
    (9, "c", at(2 * DAY + 60), 25.0),
]


@pytest.fixture
def archive(spark, tmp_path):
    return PingArchive(spark, tmp_path).write(create_pings_df(spark, STORED_WALKS))


def create_feed_df(spark, messages):
    rows = [
        (n, ping_id, at(0), document(device, time, B))
        for n, ping_id, device, time in messages
    ]
    return create_df(spark, rows, TABLE_SCHEMAS["ping_feed"])


def content(archive):
    return rows_of(archive.search(TimeRange()), "ping_id", "climac", "seen_at", "x")


def read_partition_files(root, day="*"):
    return {path: path.read_bytes() for path in root.glob(f"*/day={day}/part-*")}


def test_merge_rewrites_only_partitions_with_stale_rows(spark, archive, tmp_path):
    third_day_files = read_partition_files(tmp_path, "2024-03-06")
    report = archive.merge(create_feed_df(spark, MESSAGES * 2))
    assert report == MergeReport(3, 2, [at(0).date(), at(DAY).date()])
    assert content(archive) == EXPECTED_MERGED_ROWS
    assert (
        third_day_files
        and third_day_files.items()
        < read_partition_files(tmp_path, "2024-03-06").items()
    )

    files_after_merge = read_partition_files(tmp_path)
    assert archive.merge(create_feed_df(spark, MESSAGES)) == MergeReport(0, 0, [])
    assert read_partition_files(tmp_path) == files_after_merge


def test_merge_ignores_stale_and_invalid_messages(spark, tmp_path):
    archive = PingArchive(spark, tmp_path).write(
        create_pings_df(spark, STORED_WALKS), create_feed_df(spark, MESSAGES)
    )
    for messages in ([(10, 1, "older", DAY), (14, 0, None, 0)], []):
        assert archive.merge(create_feed_df(spark, messages)) == MergeReport(0, 0, [])
    assert content(archive) == EXPECTED_MERGED_ROWS


def test_retry_completes_interrupted_merge(spark, archive, monkeypatch):
    def fail(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(archive_job, "empty_partition", fail)
        archive.merge(create_feed_df(spark, MESSAGES))
    assert archive.merge(create_feed_df(spark, MESSAGES)) == MergeReport(
        0, 1, [at(DAY).date()]
    )
    assert content(archive) == EXPECTED_MERGED_ROWS
