"""Tests for streaming jobs with late pings, restarts and replayed micro-batches."""

import pyarrow.parquet as pq
import pytest

from tests.build import (
    NOWHERE,
    RINGS,
    T0,
    A,
    B,
    create_areas_df,
    create_arrow_table,
    at,
    document,
    build_ping_rows,
    position,
    rows_of,
)
from tests.usage import measured
from zoneflow import AreaIndex, Route
from zoneflow.sources.pings import normalize_ping_columns
from zoneflow.sources.schemas import TABLE_SCHEMAS
from zoneflow.streaming.bucketed import STATE_BUCKETS, merge_sightings
from zoneflow.streaming.events import AreaCrossingsJob, DwellAlertsJob, TransitTimesJob
from zoneflow.streaming.rules import PartitionAccumulatorParam
from zoneflow.streaming.running import (
    HourlyArrivalsJob,
    PingIngestionJob,
    TransitionsJob,
)
from zoneflow.streaming.windows import AreaOccupancyJob, AreaVisitsJob

HOUR = 3600

# Synthetic data quality issues. Each row is duplicated, including its id.
EDGE_CASE_PINGS = 2 * [
    (1, "a", T0, position(A), at(0)),
    (2, "a", T0 + 30, None, at(30)),
    (3, "a", T0 + 60, "no position", at(60)),
    (4, "a", T0 + 90, position(B), None),
    (5, "a", None, position(B), at(90)),
    (6, None, T0, position(B), at(2 * HOUR)),
    (7, "a", T0 + 120, position(A), at(120 + HOUR)),
    (8, "a", T0 + 150, position(B), at(150.5 + HOUR)),
    (9, "a", T0 + 180, None, at(2 * HOUR)),
    (10, "a", T0 + 99 * HOUR, position(NOWHERE), at(2 * HOUR)),
]


class FileStreamSource:
    """A directory-backed streaming source that receives one Parquet file per micro-batch."""

    def __init__(self, spark, folder, table="pings"):
        self._folder = folder / "inbox"
        self._schema = TABLE_SCHEMAS[table]
        self._folder.mkdir()
        self.stream = spark.readStream.schema(self._schema).parquet(str(self._folder))
        self.pings = normalize_ping_columns(self.stream, position="position_text")

    def put(self, rows):
        file_name = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(rows, self._schema), self._folder / file_name)

    def deliver(self, job, **walks):
        self.put(build_ping_rows(walks))
        return job.catch_up()


def recover_after_crash(job):
    """Fail between a micro-batch's write and commit, then restart so that Spark replays it."""
    original_write = job._write

    def write_and_fail(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise OSError("made-up outage")

    job._write = write_and_fail
    with pytest.raises(Exception, match="made-up outage"):
        job.catch_up()
    job._write = original_write
    return job.catch_up()


def get_first_batch_usage(job):
    original_process, batch_metrics = job._process, []

    def process_and_measure(batch_df, batch_id):
        with measured(job.spark) as metrics:
            original_process(batch_df, batch_id)
        batch_metrics.append(metrics)

    job._process = process_and_measure
    job.catch_up()
    return batch_metrics[0]


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="module")
def index(session):
    return AreaIndex.build(create_areas_df(session, {10: RINGS[10], 20: RINGS[20]}))


@pytest.fixture
def inbox(session, tmp_path):
    return FileStreamSource(session, tmp_path)


def test_late_pings_retract_and_add_route_matches(session, inbox, tmp_path):
    job = TransitionsJob(
        inbox.pings, Route.load(create_areas_df(session), [10, 20]), tmp_path
    )
    inbox.deliver(job, a=[(A, 60), (B, 90)], b=[(B, 60), (A, 90)])
    assert rows_of(job.read(), "climac", "transit_seconds") == [("a", 30)]
    inbox.put(build_ping_rows({"a": [(B, 0, 99 * HOUR)], "b": [(A, 0, 99 * HOUR)]}))
    recover_after_crash(job)
    assert rows_of(job.read(), "climac", "transit_seconds", "area1_total") == [
        ("b", 60, 1)
    ]


def test_late_ping_updates_arrival_and_removes_empty_hour(inbox, index, tmp_path):
    job = HourlyArrivalsJob(inbox.pings, index, tmp_path)
    inbox.deliver(job, a=[(A, 2 * HOUR)], b=[(A, 0)])
    assert rows_of(job.read()) == [(10, at(0), 1), (10, at(2 * HOUR), 1)]
    inbox.put(build_ping_rows({"a": [(A, 30)], "b": [(A, HOUR)]}))
    recover_after_crash(job)
    assert rows_of(job.read()) == [(10, at(0), 2)]


def test_stale_versions_and_redeliveries_do_not_overwrite_documents(session, tmp_path):
    source = FileStreamSource(session, tmp_path, "ping_feed")
    job = PingIngestionJob(source.stream, tmp_path)
    first_batch = [(5, 1, at(0), document("new", 0)), (6, 1, at(0), None)]
    source.put(first_batch)
    job.catch_up()
    source.put([*first_batch, (4, 1, at(0), document("old", 0))])
    recover_after_crash(job)
    assert rows_of(job.read()) == [(1, 5, "new", at(0), 5, 5, 2)]
    assert rows_of(job.quarantined()) == [(6, 1, None, "unreadable")]


def test_ping_at_max_allowed_lateness_merges_two_visits(inbox, index, tmp_path):
    job = AreaVisitsJob(inbox.pings, index, tmp_path)
    inbox.deliver(job, a=[(A, 0), (A, 600)], clock=[(B, 300 + HOUR)])
    dropped_counts = inbox.deliver(
        job,
        a=[(A, 300, HOUR), (A, 300, HOUR + 1)],
        clock=[(B, 9 * HOUR, -1), (B, 9 * HOUR)],
    )
    assert dropped_counts == {"too_late": 1, "too_early": 1}
    finalized_visits = [("a", at(0), 3), ("clock", at(300 + HOUR), 1)]
    assert rows_of(job.read(), "climac", "first_seen", "n_pings") == finalized_visits
    job.close()
    assert rows_of(job.read(), "climac", "first_seen", "n_pings") == [
        *finalized_visits,
        ("clock", at(9 * HOUR), 1),
    ]
    with pytest.raises(RuntimeError, match="closed"):
        job.catch_up()


def test_writes_visits_and_counts_dropped_pings_in_one_pass(inbox, index, tmp_path):
    job = AreaVisitsJob(inbox.pings, index, tmp_path)
    inbox.put(build_ping_rows({"a": [(A, 0), (A, 30, HOUR + 1)]}))
    # One stage on each side of the shuffle, plus one to write the dropped-ping counts.
    assert get_first_batch_usage(job).n_stages == 3
    assert rows_of(job.left_out()) == [(0, 0, 1), (1, 0, 0)]


def test_visits_handle_empty_batch_edge_cases_and_crash_recovery(
    inbox, index, tmp_path
):
    job = AreaVisitsJob(inbox.pings, index, tmp_path)
    inbox.deliver(job)
    inbox.put(EDGE_CASE_PINGS)
    assert recover_after_crash(job) == {"too_late": 4, "too_early": 2}
    job.close()
    visits = rows_of(
        job.read(), "climac", "area_id", "first_seen", "last_seen", "n_pings"
    )
    assert visits == [("a", 10, at(0), at(120), 4)]
    assert rows_of(job.left_out()) == [(0, 0, 0), (0, 0, 2), (4, 2, 1)]
    assert job.left_out().dtypes[:2] == [
        ("too_late", "bigint"),
        ("too_early", "bigint"),
    ]


def test_catch_up_resumes_from_processing_time_query_state(inbox, index, tmp_path):
    job = AreaOccupancyJob(inbox.pings, index, tmp_path)
    inbox.put(build_ping_rows({"a": [(A, 0), (A, 299)]}))
    query = job.start(processingTime="1 second")
    query.processAllAvailable()
    query.stop()
    assert job.read().isEmpty() and job.pending().count() == 3
    inbox.deliver(job, a=[(A, 300)], b=[(A, 300)], clock=[(B, 9 * HOUR)])
    assert rows_of(job.read(), "period_start", "n_devices", "n_pings") == [
        (at(-600), 1, 2),
        (at(-300), 2, 4),
        (at(0), 2, 4),
        (at(300), 2, 2),
    ]


def test_crossings_use_event_time_order_and_retain_idle_state(inbox, index, tmp_path):
    job = AreaCrossingsJob(inbox.pings, index, tmp_path)
    inbox.deliver(job, a=[(A, 0), (A, 60)], clock=[(NOWHERE, 30 + HOUR)])
    assert rows_of(job.read()) == [("a", 10, at(0), "enter")]
    inbox.put(
        build_ping_rows({"a": [(NOWHERE, 30, HOUR)], "clock": [(NOWHERE, 9 * HOUR)]})
    )
    recover_after_crash(job)
    inbox.deliver(job, a=[(A, 50 * HOUR), (B, 51 * HOUR)])
    job.close()
    assert rows_of(job.read(), "crossed_at", "area_id", "direction") == [
        (at(0), 10, "enter"),
        (at(30), 10, "leave"),
        (at(60), 10, "enter"),
        (at(51 * HOUR), 10, "leave"),
        (at(51 * HOUR), 20, "enter"),
    ]


def test_crossings_scan_each_batch_once(inbox, index, tmp_path):
    job = AreaCrossingsJob(inbox.pings, index, tmp_path)
    n_pings = 1000
    inbox.put(build_ping_rows({"a": [(A, 0), (A, 30, HOUR + 1)] * (n_pings // 2)}))
    metrics = get_first_batch_usage(job)
    assert (metrics.rows_read // n_pings, metrics.n_stages) == (1, 3)
    assert rows_of(job.left_out()) == [(0, 0, 1), (n_pings // 2, 0, 0)]


def test_crossings_handle_empty_batch_edge_cases_and_crash_recovery(
    inbox, index, tmp_path
):
    job = AreaCrossingsJob(inbox.pings, index, tmp_path)
    inbox.deliver(job)
    inbox.put(EDGE_CASE_PINGS)
    assert recover_after_crash(job) == {"too_late": 4, "too_early": 2}
    # A dropped ping does not advance the watermark, so the enter event is not final yet.
    assert inbox.deliver(job, a=[(B, 99 * HOUR, -HOUR)]) == {"too_early": 1}
    assert job.read().isEmpty()
    job.close()
    assert rows_of(job.read()) == [("a", 10, at(0), "enter")]
    assert rows_of(job.left_out()) == [(0, 0, 0), (0, 0, 2), (0, 1, 3), (4, 2, 1)]


def test_recomputed_tasks_do_not_double_count_dropped_pings(spark):
    dropped_counts = spark.sparkContext.accumulator({}, PartitionAccumulatorParam())
    delay_expr = "CASE id % 4 WHEN 0 THEN -1D WHEN 1 THEN NULL ELSE 3601D END AS delay"
    sightings_df = spark.range(0, 8, 1, 2).selectExpr(
        "'a' climac", "10 area_id", "id AS time", delay_expr
    )
    merged_df = merge_sightings(sightings_df, left_out=dropped_counts)
    assert rows_of(merged_df, "time") == rows_of(merged_df, "time") == [(1,), (5,)]
    assert dropped_counts.value == {0: (2, 1), 1: (2, 1)}


def test_dwell_alert_fires_once_at_99th_ping_by_event_time(inbox, index, tmp_path):
    job = DwellAlertsJob(inbox.pings, index, tmp_path)
    inbox.deliver(job, a=[(A, 0)] * 98 + [(A, 2 * HOUR)])
    inbox.deliver(job, a=[(A, HOUR, HOUR), (A, 5 * HOUR)])
    expected_alerts = [("a", at(0), at(HOUR))]
    assert rows_of(job.read(), "climac", "first_seen", "alert_at") == expected_alerts
    inbox.deliver(job, a=[(A, 9 * HOUR)] * 99)
    job.close()
    assert rows_of(job.read(), "climac", "first_seen", "alert_at") == expected_alerts


def test_transit_starts_at_sighting_from_earlier_batch(inbox, index, tmp_path):
    job = TransitTimesJob(inbox.pings, index, tmp_path, [(10, 20)])
    inbox.deliver(job, a=[(A, 0), (A, 1), (A, 2 * HOUR + 1)])
    inbox.deliver(job, a=[(B, HOUR + 1, HOUR), (B, 2 * HOUR + 1)])
    job.close()
    assert rows_of(job.read()) == [("a", 10, 20, at(1), at(HOUR + 1), HOUR)]


def test_dwell_count_resets_at_midnight(inbox, index, tmp_path):
    job = DwellAlertsJob(inbox.pings, index, tmp_path)
    midnight = 24 * HOUR
    inbox.deliver(job, a=[(A, midnight - 1)] * 98, b=[(A, midnight - 1)] * 99)
    inbox.deliver(
        job, a=[(A, midnight)] * 98, b=[(A, midnight)] * 98 + [(A, midnight + 30)]
    )
    job.close()
    assert rows_of(job.read(), "climac", "first_seen", "alert_at") == [
        ("b", at(midnight - 1), at(midnight - 1)),
        ("b", at(midnight), at(midnight + 30)),
    ]


@pytest.mark.parametrize("job_type", [AreaOccupancyJob, DwellAlertsJob])
def test_dropped_pings_are_counted_once_across_restart_and_crash(
    inbox, index, tmp_path, job_type
):
    job = job_type(inbox.pings, index, tmp_path)
    inbox.put(build_ping_rows({"a": [(A, 0, HOUR + 1), (A, 0, -1)]}))
    query = job.start(processingTime="1 second")
    query.processAllAvailable()
    query.stop()
    inbox.put(
        build_ping_rows({"a": [(A, 0, 2 * HOUR), (None, 30, 2 * HOUR), (A, 2 * HOUR)]})
    )
    recover_after_crash(job)
    assert job.left_out().groupBy().sum("too_late", "too_early").first() == (3, 1)


def test_shared_mac_address_state_is_bounded_and_expires(
    session, inbox, index, tmp_path
):
    def read_state_sizes():
        state_df = session.read.format("statestore").load(job.checkpoint)
        return rows_of(
            state_df.selectExpr("key.climac", "size(value.groupState.times)")
        )

    job = DwellAlertsJob(inbox.pings, index, tmp_path)
    inbox.deliver(job, shared=[(A, second // 2) for second in reversed(range(5000))])
    assert read_state_sizes() == [("shared", 99)]
    inbox.deliver(job, clock=[(B, 30 * HOUR)])
    assert read_state_sizes() == [("clock", 1)]
    assert rows_of(job.read(), "climac", "first_seen", "alert_at") == [
        ("shared", at(0), at(49))
    ]


def crowd(*walk):
    """Replicate a walk across three times as many devices as there are state buckets."""
    return {f"d{n}": walk for n in range(3 * STATE_BUCKETS)}


def count_state_rows(job):
    return job.spark.read.format("statestore").load(job.checkpoint).count()


def test_crossing_state_rows_are_bounded_by_bucket_count(inbox, index, tmp_path):
    job = AreaCrossingsJob(inbox.pings, index, tmp_path)
    walks = crowd((A, 0), (B, 2 * HOUR))
    inbox.deliver(job, **walks)
    assert count_state_rows(job) <= STATE_BUCKETS
    job.close()
    events = [
        (10, at(0), "enter"),
        (10, at(2 * HOUR), "leave"),
        (20, at(2 * HOUR), "enter"),
    ]
    assert rows_of(job.read()) == [
        (device, *event) for device in sorted(walks) for event in events
    ]


def test_alert_state_rows_are_bounded_by_bucket_count(inbox, index, tmp_path):
    job = DwellAlertsJob(inbox.pings, index, tmp_path, n_buckets=2)
    inbox.deliver(
        job, **{f"d{n}": [(A, n)] * (90 + n) + [(B, n)] * 50 for n in range(10)}
    )
    assert count_state_rows(job) <= 2
    inbox.deliver(job, d7=[(A, 60)], d8=[(A, 2 * HOUR)], d9=[(A, 2 * HOUR)])
    job.close()
    expected_alerts = [("d8", 10, at(8), at(2 * HOUR)), ("d9", 10, at(9), at(9))]
    assert (
        rows_of(job.read(), "climac", "area_id", "first_seen", "alert_at")
        == expected_alerts
    )


def test_arrival_state_rows_are_bounded_by_bucket_count(inbox, index, tmp_path):
    job = HourlyArrivalsJob(inbox.pings, index, tmp_path)
    walks = crowd((A, HOUR))
    inbox.deliver(job, **walks)
    assert count_state_rows(job) <= STATE_BUCKETS
    inbox.deliver(job, d1=[(A, 0)], d2=[(A, HOUR)], d3=[(A, 2 * HOUR), (B, 0)])
    assert rows_of(job.read()) == [
        (10, at(0), 1),
        (10, at(HOUR), len(walks) - 1),
        (20, at(0), 1),
    ]


def test_transit_state_rows_are_bounded_by_bucket_count(inbox, index, tmp_path):
    job = TransitTimesJob(inbox.pings, index, tmp_path, [(10, 20), (20, 10)])
    walks = crowd((A, 0), (A, 30), (B, 90), (B, 90), (B, 120))
    inbox.deliver(job, **walks, tied=[(A, 60), (B, 60)], back=[(B, 0), (A, 1)])
    assert count_state_rows(job) <= STATE_BUCKETS
    job.close()
    forward_transits = [(device, 10, 20, at(0), at(90), 90) for device in sorted(walks)]
    assert rows_of(job.read()) == [("back", 20, 10, at(0), at(1), 1), *forward_transits]


def test_occupancy_state_rows_are_bounded_by_bucket_count(inbox, index, tmp_path):
    job = AreaOccupancyJob(inbox.pings, index, tmp_path)
    walks = crowd((A, 0), (A, 1), (A, 600))
    inbox.deliver(job, **walks, clock=[(B, HOUR + 601)])
    assert count_state_rows(job) <= STATE_BUCKETS
    pings_by_window = {-600: 2, -300: 2, 0: 3, 300: 1, 600: 1}
    windows = [
        (10, at(start), len(walks), n * len(walks))
        for start, n in pings_by_window.items()
    ]
    assert rows_of(job.read()) == windows[:2]
    job.close()
    assert rows_of(job.read().filter("area_id = 10")) == windows
