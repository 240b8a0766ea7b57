"""Individual steps of the presence, transition and profile jobs, each run on a full table.

They expose a job's intermediate results, which helps when debugging unexpected output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.analytics import saved
from zoneflow.functions import dwell, slots, times
from zoneflow.functions.positions import with_point
from zoneflow.operators import presence, profiles, transitions
from zoneflow.operators.routes import resolve_routes
from zoneflow.parameters import ALL_TIME
from zoneflow.plans import routes, settings
from zoneflow.plans.outputs import (
    copy_of_cases,
    create_catalog_store,
    create_parquet_store,
)
from zoneflow.sinks import cases, stores
from zoneflow.sinks.cases import REGISTRY_TABLE, RESULTS_TABLE, Case
from zoneflow.site import Site
from zoneflow.sources.areas import explode_polygon_vertices
from zoneflow.sources.pings import filter_valid_pings
from zoneflow.workspace import materialize


def scan_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ping collection with its declared schema."""
    return Site(spark, data_dir).table("pings")


def project_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three ping columns that the jobs need; all other columns are pruned."""
    return Site(spark, data_dir).pings().select("climac", "time", "position")


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter pings to the reporting range, inclusive of both bounds."""
    in_range = settings.REPORTING_RANGE.contains(F.col("time"))
    return project_positions(spark, data_dir).filter(in_range)


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the epoch time of each valid ping to a UTC timestamp."""
    pings_df = filter_valid_pings(Site(spark, data_dir).pings())
    return pings_df.select("ping_id", times.to_timestamp("time").alias("seen_at"))


def parse_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the coordinates of every ping and flag malformed positions."""
    points_df = with_point(Site(spark, data_dir).pings())
    return points_df.select(
        "ping_id", F.col("x").isNotNull().alias("has_point"), "x", "y"
    )


def parse_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ordered vertices of every area and flag areas with no parsable polygon."""
    return explode_polygon_vertices(Site(spark, data_dir).areas)


def filter_area_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the area table to the areas referenced by any saved case."""
    site = Site(spark, data_dir)
    area_ids_df = saved.get_requested_routes(site.table(REGISTRY_TABLE)).select(
        F.explode("area_ids").alias("id")
    )
    return site.areas.join(area_ids_df.distinct(), "id", "semi")


def scan_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polygon vertices of the areas referenced by saved cases."""
    return explode_polygon_vertices(filter_area_ids(spark, data_dir))


def resolve_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the slots of every saved case, dropping unknown areas and renumbering the rest."""
    site = Site(spark, data_dir)
    return saved.get_case_slots(site.table(REGISTRY_TABLE), site.areas)


def encode_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each saved case's resolved route in the format used for new registry records."""
    site = Site(spark, data_dir)
    resolved_df = resolve_routes(
        saved.get_requested_routes(site.table(REGISTRY_TABLE)), "case_id", site.areas
    )
    return resolved_df.filter(F.size("route") > 0).select(
        "case_id", *slots.encode_route(F.col("route"))
    )


def datetime_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each saved case's time range to the whole epoch seconds used to filter pings."""
    bounds = {"start_epoch": "origin_entrance", "end_epoch": "origin_exit"}
    epoch_cols = [
        F.floor(times.to_epoch(F.col(bound))).alias(name)
        for name, bound in bounds.items()
    ]
    return (
        Site(spark, data_dir)
        .table(REGISTRY_TABLE)
        .select(F.col("id").alias("case_id"), *epoch_cols)
    )


def point_in_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each ping is inside the concave check-in hall polygon."""
    site = Site(spark, data_dir)
    flagged_df = site.route([102]).flag(with_point(site.pings()))
    return flagged_df.selectExpr("ping_id", "in_1 AS inside")


def filter_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid pings inside the lounge."""
    site = Site(spark, data_dir)
    return (
        site.route([105])
        .flag_inside(site.points())
        .select("ping_id", "climac", "time", "x", "y")
    )


def label_area_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every ping as in or out of one concave, two nested and one self-intersecting area."""
    site = Site(spark, data_dir)
    labelled_df = presence.label_membership(
        with_point(site.pings()), site.route([102, 105, 110, 903])
    )
    return labelled_df.drop("stored_at", "x", "y").withColumnRenamed(
        "time", "window_start"
    )


def spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ping to every area that contains it."""
    site = Site(spark, data_dir)
    sightings_df = site.index.join(with_point(site.pings()))
    return sightings_df.selectExpr(
        "ping_id", "area_id", "climac", "time AS window_start"
    )


def distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct devices that have at least one valid ping."""
    return filter_valid_pings(Site(spark, data_dir).pings()).select("climac").distinct()


def device_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's first and last seen times, including pings outside any area."""
    return (
        _aggregate_overall_presence(Site(spark, data_dir))
        .select("climac", *presence.main_columns())
        .drop("main_total")
    )


def span_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes between each device's first and last seen times."""
    return _aggregate_overall_presence(Site(spark, data_dir)).select(
        "climac", dwell.span_minutes().alias("main_total")
    )


def area_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last seen times per device and area."""
    return _aggregate_area_stays(Site(spark, data_dir)).select(
        "climac", "area_id", "first_seen", "last_seen"
    )


def area_dwell_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dwell time per device and area, counting 30 seconds per ping."""
    return _aggregate_area_stays(Site(spark, data_dir)).select(
        "climac", "area_id", "total"
    )


def dwell_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dwell category per device and area."""
    return _aggregate_area_stays(Site(spark, data_dir)).select(
        "climac", "area_id", "category"
    )


def join_device_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide presence table from per-device and per-device-and-area aggregates."""
    site = Site(spark, data_dir)
    route = settings.CHECK_IN_TO_LOUNGE
    area_stats_df = presence.area_tallies(site.sightings_along([route]))
    return presence.pivot_presence(
        _aggregate_overall_presence(site), area_stats_df, route
    )


def filter_ordered_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter presence rows to the devices that match the route."""
    presence_df = routes.area_presence(spark, data_dir)
    return transitions.filter_route_matches(
        presence_df, len(slots.get_slots_from_columns(presence_df.columns))
    )


def attach_case_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the devices that match a route with the site's next available case id."""
    case_id = cases.CaseBook(stores.ParquetStore(spark, data_dir)).next_id()
    return cases.attach_case_id(routes.area_transitions(spark, data_dir), case_id)


def register_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a new case in a copy of the registry and return that copy."""
    repository = copy_of_cases(Site(spark, data_dir))
    repository.register(
        Case(
            "Check-in to lounge", settings.CHECK_IN_TO_LOUNGE, settings.REPORTING_RANGE
        )
    )
    return repository.registry()


def append_case_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a new case's rows to a copy of the results table and return that copy."""
    repository = copy_of_cases(Site(spark, data_dir))
    case_id = repository.register(
        Case("Check-in to lounge", settings.CHECK_IN_TO_LOUNGE, ALL_TIME)
    )
    repository.append_rows(case_id, routes.area_transitions(spark, data_dir))
    return repository.results()


def create_or_append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a presence result twice: the first write creates the table, the second appends."""
    store = create_catalog_store(spark, "presence")
    presence_df = materialize(routes.area_presence(spark, data_dir))
    store.append("Presence", presence_df)
    store.append("Presence", presence_df)
    return store.read("presence")


def append_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append route presence to an overall presence table, adding slot columns to its schema."""
    store = create_parquet_store(spark, "presence")
    store.append(
        "presence",
        _aggregate_overall_presence(Site(spark, data_dir)).select(
            "climac", *presence.main_columns()
        ),
    )
    store.append("presence", routes.area_presence(spark, data_dir))
    return store.read("presence")


def filter_origin_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved rows whose first-slot stay is entirely within the profile's time range."""
    return profiles.filter_by_origin_interval(
        Site(spark, data_dir).table(RESULTS_TABLE), settings.SAVED_CASES_RANGE
    )


def select_first_seen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first-seen columns of all saved rows."""
    results_df = Site(spark, data_dir).table(RESULTS_TABLE)
    return results_df.select(profiles.first_seen_columns(results_df))


def truncate_to_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the first-seen times of all saved rows to the hour."""
    return profiles.arrival_hours(Site(spark, data_dir).table(RESULTS_TABLE))


def scan_case_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival profile's input: the arrival hours of saved rows in its time range."""
    return profiles.arrival_hours(
        Site(spark, data_dir).table(RESULTS_TABLE), settings.SAVED_CASES_RANGE
    )


def multi_area_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved rows per slot and dwell category."""
    results_df = Site(spark, data_dir).table(RESULTS_TABLE)
    return profiles.value_counts_by_column(
        results_df.select(results_df.colRegex("`.*_category`"))
    )


def sort_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the row counts per slot and dwell category for display in a bar chart."""
    return profiles.sort_for_chart(multi_area_distribution(spark, data_dir))


def _aggregate_overall_presence(site: Site) -> DataFrame:
    return (
        filter_valid_pings(site.pings())
        .groupBy("climac")
        .agg(*presence.overall_aggregates())
    )


def _aggregate_area_stays(site: Site) -> DataFrame:
    return presence.area_tallies(site.sightings()).select(
        "climac", "area_id", *dwell.stay_columns()
    )
