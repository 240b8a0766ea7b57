"""Presence, transitions and transit times along given routes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.analytics import curves, transit
from zoneflow.functions.positions import with_point
from zoneflow.operators import presence, requests, transitions
from zoneflow.parameters import TRANSITION_MODE
from zoneflow.plans import settings
from zoneflow.site import Site
from zoneflow.workspace import materialize


def area_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's sighting times and dwell, overall and from check-in to the lounge."""
    site = Site(spark, data_dir)
    return presence.area_presence(
        site.points(), site.route(settings.CHECK_IN_TO_LOUNGE)
    )


def area_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that first reached check-in, security and the lounge in that order."""
    site = Site(spark, data_dir)
    return transitions.area_transitions(
        site.points(), site.route(settings.CHECK_IN_TO_LOUNGE)
    )


def preview_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five baggage-to-exit transitions as a full run would save them."""
    site = Site(spark, data_dir)
    route = site.route(settings.BAGGAGE_TO_EXIT)
    return transitions.preview(transitions.area_transitions(site.points(), route))


def ping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a run's input pings, in total and inside each area of its route."""
    site = Site(spark, data_dir)
    pings_in_range = site.pings().filter(
        settings.REPORTING_RANGE.contains(F.col("time"))
    )
    return presence.ping_counts(
        with_point(pings_in_range), site.route([102, 103, 105, 110, 905])
    )


def transition_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices remaining after each hop from the forecourt to the far pier."""
    site = Site(spark, data_dir)
    return transitions.compute_transition_funnel(
        site.points(), site.route(settings.FORECOURT_TO_FAR_PIER)
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the submitted requests and resolve their time ranges and routes."""
    site = Site(spark, data_dir)
    return requests.build_validation_report(
        requests.check_requests(site.table("job_requests"), site.areas)
    )


def transitions_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all valid transition requests in one batch and return a long-format table."""
    site = Site(spark, data_dir)
    checked_requests = requests.check_requests(site.table("job_requests"), site.areas)
    valid_requests = materialize(
        requests.filter_valid_requests(checked_requests, TRANSITION_MODE)
    )
    return requests.compute_transitions_by_request(
        site.points(), valid_requests, site.areas
    )


def route_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's transit time for each hop from check-in to the pier."""
    site = Site(spark, data_dir)
    return transit.route_transit_times(
        site.points(), site.route(settings.CHECK_IN_TO_PIER)
    )


def route_dropout_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why devices seen at check-in did not complete the route to the pier."""
    site = Site(spark, data_dir)
    return transit.route_dropout_reasons(
        site.points(), site.route(settings.CHECK_IN_TO_PIER)
    )


def transitions_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute check-in to lounge transitions per trip, so returning passengers count each time."""
    site = Site(spark, data_dir)
    return transit.transitions_per_trip(
        site.points(), site.route(settings.CHECK_IN_TO_LOUNGE)
    )


def transit_time_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly transit times from check-in to security and on to the lounge, per terminal."""
    routes = settings.DEPARTURE_ROUTES
    return transit.transit_time_by_hour(
        Site(spark, data_dir).sightings_along(routes), routes
    )


def slow_transit_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when security took much longer than the previous week's same-hour baseline."""
    area_pairs = settings.SECURITY_TO_LOUNGE
    return transit.slow_transit_hours(
        Site(spark, data_dir).sightings_along(area_pairs), area_pairs
    )


def timed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every check-in to lounge transit completed within an hour, per terminal."""
    area_pairs = settings.CHECK_IN_AND_LOUNGE
    return transit.timed_passages(
        Site(spark, data_dir).sightings_along(area_pairs), area_pairs
    )


def transit_completion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative share of devices reaching the lounge by time since check-in.

    Devices that are lost on the way are treated as censored.
    """
    site = Site(spark, data_dir)
    area_pairs = settings.CHECK_IN_AND_LOUNGE
    return curves.compute_completion_curve(
        site.points(), site.index_along(area_pairs), area_pairs
    )


def congestion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute security transit time as a function of the occupancy when a device arrives."""
    area_pairs = settings.SECURITY_TO_LOUNGE
    return curves.congestion_curve(
        Site(spark, data_dir).sightings_along(area_pairs), area_pairs
    )
