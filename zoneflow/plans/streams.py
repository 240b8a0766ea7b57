"""Streaming jobs, backfilled from the stored tables.

Each table is replayed in several batches. The job stops after each batch and resumes from its
checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from zoneflow.plans import settings
from zoneflow.site import POSITION_COLUMN_BY_COLLECTION, Site
from zoneflow.sources.pings import normalize_ping_columns
from zoneflow.streaming.bucketed import STATE_BUCKETS
from zoneflow.streaming.events import AreaCrossingsJob, DwellAlertsJob, TransitTimesJob
from zoneflow.streaming.job import StreamJob
from zoneflow.streaming.replay import StreamReplayer
from zoneflow.streaming.running import (
    HourlyArrivalsJob,
    PingIngestionJob,
    PresenceJob,
    TransitionsJob,
)
from zoneflow.streaming.timely import WatermarkedJob
from zoneflow.streaming.windows import AreaOccupancyJob, AreaVisitsJob
from zoneflow.workspace import generate_unique_path


def _run_backfill(
    site: Site, job_class: type[StreamJob], **job_kwargs: object
) -> DataFrame:
    replayer = StreamReplayer(site.table("pings"), "stored_at")
    pings_df = normalize_ping_columns(
        replayer.stream, position=POSITION_COLUMN_BY_COLLECTION["pings"]
    )
    job = job_class(
        pings_df, folder=generate_unique_path(site.spark, "stream"), **job_kwargs
    )
    replayer.through(job)
    if isinstance(job, WatermarkedJob):
        job.close()
    return job.read()


def stream_ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the change feed into a typed table that holds the latest version of each ping."""
    replayer = StreamReplayer(Site(spark, data_dir).table("ping_feed"), "sent_at")
    job = PingIngestionJob(replayer.stream, generate_unique_path(spark, "stream"))
    replayer.through(job)
    return job.read()


def stream_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the presence table for the check-in to lounge route."""
    site = Site(spark, data_dir)
    return _run_backfill(
        site, PresenceJob, route=site.route(settings.CHECK_IN_TO_LOUNGE)
    )


def stream_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the check-in to lounge route matches, including late pings."""
    site = Site(spark, data_dir)
    return _run_backfill(
        site, TransitionsJob, route=site.route(settings.CHECK_IN_TO_LOUNGE)
    )


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update first arrivals per area and hour, correcting for late pings."""
    site = Site(spark, data_dir)
    return _run_backfill(site, HourlyArrivalsJob, index=site.index)


def stream_area_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct devices per area over a 15-minute window that slides every 5 minutes."""
    site = Site(spark, data_dir)
    return _run_backfill(site, AreaOccupancyJob, index=site.index)


def stream_area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pings into area visits, merging two visits when a late ping closes the gap."""
    site = Site(spark, data_dir)
    return _run_backfill(site, AreaVisitsJob, index=site.index)


def stream_area_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a device enters or leaves an area, in event-time order."""
    site = Site(spark, data_dir)
    return _run_backfill(site, AreaCrossingsJob, index=site.index)


def stream_long_dwell_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a device's dwell in an area reaches the top category within a day."""
    site = Site(spark, data_dir)
    return _run_backfill(
        site, DwellAlertsJob, index=site.index, n_buckets=STATE_BUCKETS
    )


def stream_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lounge arrival's transit time from the device's recent pings at security."""
    site = Site(spark, data_dir)
    area_pairs = settings.SECURITY_TO_LOUNGE
    return _run_backfill(
        site, TransitTimesJob, index=site.index_along(area_pairs), pairs=area_pairs
    )
