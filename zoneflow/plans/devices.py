"""Reports on devices and their tracks."""

from pyspark.sql import DataFrame, SparkSession

from zoneflow.analytics import companions, devices, tracks
from zoneflow.operators.transitions import area_transitions
from zoneflow.plans import settings
from zoneflow.site import Site
from zoneflow.sources.pings import filter_valid_pings
from zoneflow.workspace import materialize


def returning_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily device retention, with cohorts defined by first-seen date."""
    return devices.returning_devices(filter_valid_pings(Site(spark, data_dir).pings()))


def suspect_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that belong to stationary equipment or are shared by multiple phones."""
    return devices.suspect_devices(Site(spark, data_dir).points())


def device_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize distance walked, walking speed and implausible position jumps per device."""
    return tracks.device_track_summary(Site(spark, data_dir).points())


def smoothed_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute presence in all areas after smoothing outlier positions in each track."""
    site = Site(spark, data_dir)
    return tracks.smoothed_presence(site.points(), site.index)


def fill_track_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute presence in all areas after filling short gaps in each track."""
    site = Site(spark, data_dir)
    return tracks.compute_gap_filled_presence(site.points(), site.index)


def companion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of devices that move through the site together."""
    return companions.find_companion_pairs(Site(spark, data_dir).points())


def travel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to a travel group, so that groups can be counted instead of devices."""
    return companions.travel_groups(Site(spark, data_dir).points())


def link_rotated_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each phone's rotated addresses, so that its journey is counted once."""
    return companions.link_rotated_addresses(Site(spark, data_dir).points())


def passenger_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute check-in to lounge transitions, excluding suspect devices.

    Rotated addresses are resolved first, because plain route matching misses a passenger whose
    phone changes its address mid-route.
    """
    site = Site(spark, data_dir)
    points = materialize(site.points().select("ping_id", "climac", "time", "x", "y"))
    resolved_points = companions.resolve_rotated_addresses(
        devices.exclude_suspect_devices(points)
    )
    return area_transitions(resolved_points, site.route(settings.CHECK_IN_TO_LOUNGE))
