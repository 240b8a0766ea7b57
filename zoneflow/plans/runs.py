"""End-to-end presence and transition runs, from stored pings to output tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from zoneflow.jobs.archive import PingArchive
from zoneflow.jobs.feed import get_latest_pings
from zoneflow.jobs.redraw import RedrawableResults
from zoneflow.jobs.requests import (
    RequestRun,
    report_transition_requests,
    get_requested_cases,
)
from zoneflow.jobs.runs import (
    presence_table,
    save_cases_at_once,
    save_presence,
    save_transition_case,
)
from zoneflow.jobs.tallies import DailyTallies
from zoneflow.jobs.workers import SharedRequests
from zoneflow.operators import profiles
from zoneflow.operators.transitions import area_transitions
from zoneflow.parameters import TRANSITION_MODE, TimeRange
from zoneflow.plans import settings
from zoneflow.plans.outputs import (
    copy_of_cases,
    create_catalog_store,
    create_parquet_store,
)
from zoneflow.sinks.cases import REGISTRY_TABLE, RESULTS_TABLE, Case, CaseBook
from zoneflow.sinks.database import DatabaseCaseBook, DatabaseStore, embedded_database
from zoneflow.site import Site
from zoneflow.sources.pings import decode_valid_points
from zoneflow.sources.schemas import TABLE_SCHEMAS, no_rows
from zoneflow.workspace import generate_unique_path


def run_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each device's presence from check-in to the lounge in a named table."""
    site = Site(spark, data_dir)
    store = create_parquet_store(spark, "presence")
    pings = site.pings()
    route = settings.CHECK_IN_TO_LOUNGE
    save_presence(pings, site.areas, store, "presence", route, settings.REPORTING_RANGE)
    return presence_table(store, "presence", pings, len(route))


def run_presence_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append presence for several routes and time ranges to one table, evolving its schema."""
    site = Site(spark, data_dir)
    store = create_catalog_store(spark, "presence")
    runs = [
        ((102,), "2024-03-04", "2024-03-07"),
        (settings.CHECK_IN_TO_LOUNGE, "2024-03-08", "2024-03-12"),
        (settings.BAGGAGE_TO_EXIT, "2024-03-13", "2024-03-17"),
        (settings.BAGGAGE_TO_EXIT, "2024-03-13", "2024-03-17"),
    ]
    for route, first_day, last_day in runs:
        time_range = TimeRange.of(f"{first_day} 00:00:00", f"{last_day} 23:59:59")
        save_presence(site.pings(), site.areas, store, "presence", route, time_range)
    return presence_table(
        store, "presence", site.pings(), max(len(run[0]) for run in runs)
    )


def run_presence_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save presence from decoded pings, with integer device ids, fractional times and typed points."""
    site = Site(spark, data_dir)
    store = create_parquet_store(spark, "presence")
    pings = site.pings("decoded_pings")
    route = settings.CHECK_IN_TO_LOUNGE
    save_presence(
        pings,
        site.areas,
        store,
        "presence",
        route,
        TimeRange.of("2024-03-10 00:00:00", None),
    )
    return presence_table(store, "presence", pings, len(route))


def run_transition_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the devices that went from check-in through security to the lounge as a new case."""
    site = Site(spark, data_dir)
    case_store = copy_of_cases(site)
    case_id = save_transition_case(
        site.pings(),
        site.areas,
        case_store,
        "Check-in to lounge",
        settings.CHECK_IN_TO_LOUNGE,
        settings.REPORTING_RANGE,
    )
    return case_store.rows_with_records([case_id])


def run_transition_case_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a case with more slots than the results table, then profile all saved arrivals."""
    site = Site(spark, data_dir)
    case_store = copy_of_cases(site)
    route = settings.CHECK_IN_TO_PIER
    time_range = TimeRange.of("2024-02-05 00:00:00", "2024-03-17 18:00:00")
    save_transition_case(
        site.pings(), site.areas, case_store, "Check-in to pier", route, time_range
    )
    return profiles.hourly_arrivals(case_store.results(), time_range)


def save_cases_concurrently(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concurrently save four cases of varying route length to one store, each with a unique id."""
    site = Site(spark, data_dir)
    routes = {
        "Terminal 1": settings.CHECK_IN_TO_PIER,
        "Terminal 2": (202, 203, 205, 206),
        "Terminal 3": (302, 303, 305),
        "Arrivals": settings.BAGGAGE_TO_EXIT,
    }
    case_store = copy_of_cases(site)
    cases = [
        Case(name, route, settings.TWO_WEEK_RANGE) for name, route in routes.items()
    ]
    case_ids = save_cases_at_once(site.pings(), site.areas, case_store, cases)
    # Keep all four slots in the output schema even if no device completed the longer routes.
    case_store.store.widen_to_slots(RESULTS_TABLE, max(map(len, routes.values())))
    return case_store.rows_with_records(case_ids)


def run_case_on_database(
    spark: SparkSession, data_dir: str, database: DatabaseStore | None = None
) -> DataFrame:
    """Save two arrival cases to a relational database, which stores the areas and assigns the ids.

    If ``database`` is omitted, an embedded one is created, which only works with a local session.
    """
    site = Site(spark, data_dir)
    database = database or embedded_database(spark)
    if not database.exists("area"):
        database.append("area", site.areas)
    case_store = DatabaseCaseBook(database).create_tables()
    routes = {
        "Pier to exit": settings.PIER_TO_EXIT,
        "Baggage to exit": settings.BAGGAGE_TO_EXIT,
    }
    database.widen_to_slots(RESULTS_TABLE, max(map(len, routes.values())))
    case_ids = [
        save_transition_case(
            site.pings(),
            database.read("area"),
            case_store,
            name,
            route,
            settings.TWO_WEEK_RANGE,
        )
        for name, route in routes.items()
    ]
    return case_store.rows_with_records(case_ids)


def run_transitions_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save check-in to lounge transitions directly from the raw feed documents."""
    site = Site(spark, data_dir)
    store = create_parquet_store(spark, "transitions")
    points = decode_valid_points(
        get_latest_pings(site.table("ping_feed"), store), settings.FEED_DAY_RANGE
    )
    transitions = area_transitions(points, site.route(settings.CHECK_IN_TO_LOUNGE))
    return store.save("transitions", transitions)


def run_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and run every submitted request, write its results, and report its outcome."""
    site = Site(spark, data_dir)
    run = RequestRun(
        site.table("job_requests"), site.pings(), site.areas, copy_of_cases(site)
    )
    return run.run_all(create_parquet_store(spark, "presence"))


def resume_transition_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all requested cases, resuming after an interruption between registry and result writes.

    The first run stops after registering the cases. The second recovers its state from the tables
    and completes them, and the third is a no-op.
    """
    site = Site(spark, data_dir)
    case_store = copy_of_cases(site)

    def create_run() -> RequestRun:
        return RequestRun(
            site.table("job_requests"),
            site.pings(),
            site.areas,
            case_store,
            TRANSITION_MODE,
        )

    create_run().register_cases()
    create_run().save_cases()
    create_run().save_cases()
    return get_requested_cases(case_store)


def share_requests_among_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each requested case exactly once, using two concurrent workers.

    Case ids depend on worker scheduling, so they are dropped from the output.
    """
    site = Site(spark, data_dir)
    case_store = copy_of_cases(site)
    request_queue = SharedRequests(
        site.table("job_requests"), site.pings(), site.areas, case_store
    )
    request_queue.work_together(["north", "south"])
    return get_requested_cases(case_store).drop("case_id")


def transitions_from_daily_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate the pings by day, then compute each terminal's transitions from the aggregates.

    Only the first and last day, which the range partially covers, are re-read from the raw pings.
    """
    site = Site(spark, data_dir)
    daily_aggregates = DailyTallies(
        create_catalog_store(spark, "tallies"), site.pings()
    )
    daily_aggregates.start_from(site.areas).update(settings.TWO_WEEK_RANGE)

    def compute_terminal_transitions(route: tuple[int, ...]) -> DataFrame:
        transitions = daily_aggregates.transitions(route, settings.REPORTING_RANGE)
        return transitions.selectExpr(f"{route[0] // 100} AS terminal", "*")

    # An unknown area shortens its route, but the output schema must always have three slots.
    all_transitions = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(compute_terminal_transitions, settings.DEPARTURE_ROUTES),
        no_rows(spark, f"terminal INT, {TABLE_SCHEMAS[RESULTS_TABLE]}"),
    )
    return all_transitions.drop("case_id")


def run_case_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a weekend case using separate stores, pruning the ping archive to the relevant days."""
    site = Site(spark, data_dir)
    area_store = create_parquet_store(spark, "areas")
    archive = PingArchive(spark, generate_unique_path(spark, "archive"))
    archive.write(site.pings(), site.table("ping_feed"))
    areas = area_store.save("area", site.areas)
    case_store = CaseBook(create_parquet_store(spark, "cases"))
    weekend = TimeRange.of("2024-03-15 06:00:00", "2024-03-18 18:00:00")
    route = settings.CHECK_IN_TO_LOUNGE
    case_store.start_from(
        *(
            no_rows(spark, TABLE_SCHEMAS[name])
            for name in (REGISTRY_TABLE, RESULTS_TABLE)
        )
    )
    case_id = save_transition_case(
        archive.pings(), areas, case_store, "Long weekend", route, weekend
    )
    return case_store.rows_with_records([case_id])


def report_transition_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ping counts per area and devices remaining per hop for each transition request."""
    site = Site(spark, data_dir)
    return report_transition_requests(
        site.table("job_requests"), site.pings(), site.areas
    )


def redraw_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the security polygon, refresh saved transitions, and report added or removed devices."""
    site = Site(spark, data_dir)
    output_path = generate_unique_path(spark, "followers")
    results = RedrawableResults(site.table("job_requests"), site.pings(), output_path)
    return results.start_from(site.areas).redraw(*settings.UPDATED_SECURITY_AREA)
