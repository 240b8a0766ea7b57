"""Command-line interface for running zoneflow jobs."""

import argparse
import json
import logging
import time
from collections.abc import Sequence
from dataclasses import asdict
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from zoneflow.functions.times import timestamp_literal
from zoneflow.jobs.archive import PingArchive
from zoneflow.jobs.documents import ParsedDocuments
from zoneflow.jobs.erasure import TABLES_WITH_DEVICES, erase_devices
from zoneflow.jobs.feed import DocumentArchive, read_exported_pings, get_latest_versions
from zoneflow.jobs.publish import SqlTables
from zoneflow.jobs.requests import RequestRun
from zoneflow.jobs.runs import run_transitions, save_presence
from zoneflow.jobs.tallies import DailyTallies
from zoneflow.jobs.workers import SharedRequests
from zoneflow.operators.profiles import build_chart_data, hourly_arrivals
from zoneflow.operators.routes import Route
from zoneflow.operators.transitions import area_transitions, preview
from zoneflow.parameters import TimeRange
from zoneflow.plans import get_all_plans
from zoneflow.sinks.cases import (
    REGISTRY_TABLE,
    RESULTS_TABLE,
    CaseBook,
    validate_user_table_name,
)
from zoneflow.sinks.database import DatabaseCaseBook, DatabaseStore
from zoneflow.sinks.shelves import ShelvedCaseBook, asked_about, open_case_repository
from zoneflow.sinks.stores import CatalogStore, ParquetStore, TableStore
from zoneflow.site import POSITION_COLUMN_BY_COLLECTION, Site
from zoneflow.sources.pings import (
    normalize_ping_columns,
    read_collection,
    decode_valid_points,
)
from zoneflow.sources.schemas import TABLE_SCHEMAS
from zoneflow.streaming.bucketed import STATE_BUCKETS
from zoneflow.streaming.events import AreaCrossingsJob, DwellAlertsJob, TransitTimesJob
from zoneflow.streaming.job import StreamJob
from zoneflow.streaming.running import (
    HourlyArrivalsJob,
    PingIngestionJob,
    PresenceJob,
    TransitionsJob,
)
from zoneflow.streaming.windows import AreaOccupancyJob, AreaVisitsJob

log = logging.getLogger(__name__)

_PROFILE_TABLE = "arrival_profile"

_ARCHIVE_TYPES = {"archive": PingArchive, "documents": DocumentArchive}

_STREAM_JOB_TYPES = {
    "documents": PingIngestionJob,
    "presence": PresenceJob,
    "transitions": TransitionsJob,
    "arrivals": HourlyArrivalsJob,
    "occupancy": AreaOccupancyJob,
    "visits": AreaVisitsJob,
    "crossings": AreaCrossingsJob,
    "alerts": DwellAlertsJob,
    "transits": TransitTimesJob,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Invalid parameters exit with status 2; job failures propagate."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, plan in get_all_plans().items():
            print(f"{name}: {plan.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("zoneflow").setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        options.run(SparkSession.builder.appName("zoneflow").getOrCreate(), options)
    except ValueError as error:
        parser.error(str(error))
    log.info("Finished in %.1f seconds", time.monotonic() - start_time)
    return 0


def _run_presence(spark: SparkSession, options: argparse.Namespace) -> None:
    store = _store(spark, options)
    time_range = _parse_time_range(options)
    pings, areas = _load_inputs(store, options)
    save_presence(
        pings,
        areas,
        store,
        options.table,
        options.areas,
        time_range,
        strict=options.strict,
    )


def _transitions(spark: SparkSession, options: argparse.Namespace) -> None:
    store = _store(spark, options)
    time_range = _parse_time_range(options)
    pings, areas = _load_inputs(store, options)
    if options.preview:
        points = decode_valid_points(pings, time_range, strict=options.strict)
        _show_preview(
            preview(area_transitions(points, Route.load(areas, options.areas)))
        )
        return
    case_repo = _book(store, options)
    report = run_transitions(
        pings,
        areas,
        case_repo,
        options.description,
        options.areas,
        time_range,
        strict=options.strict,
    )
    print(json.dumps(asdict(report)))
    if options.profile and store.exists(RESULTS_TABLE):
        _save_profile(
            store, _PROFILE_TABLE, hourly_arrivals(case_repo.results(), time_range)
        )


def _run_profile(spark: SparkSession, options: argparse.Namespace) -> None:
    store = _store(spark, options)
    arrivals = hourly_arrivals(
        store.read(options.table), _parse_time_range(options), options.case
    )
    _save_profile(store, options.into, arrivals)


def _save_profile(store: TableStore, table_name: str, arrivals: DataFrame) -> None:
    """Append a full arrival profile, with ``profiled_at`` to distinguish it from earlier runs."""
    profile_df = arrivals.withColumn("profiled_at", timestamp_literal(time.time()))
    store.append(validate_user_table_name(table_name), profile_df)
    log.info("The arrival profile is in the table %s", table_name)
    _show_preview(arrivals)


def _run_chart(spark: SparkSession, options: argparse.Namespace) -> None:
    store = _store(spark, options)
    chart_df = build_chart_data(
        store.read(options.table), options.columns, _parse_time_range(options)
    )
    _show_preview(
        store.save(validate_user_table_name(options.into), chart_df).orderBy(
            "column_name", "bar_no"
        )
    )


def _requests(spark: SparkSession, options: argparse.Namespace) -> None:
    store = _store(spark, options)
    requests = _load_site(spark, options, "requests").table("job_requests")
    runner = RequestRun(requests, *_load_inputs(store, options), _book(store, options))
    store.append("request_outcomes", runner.run_all())
    _show_preview(store.read("request_outcomes").orderBy("request_id"))


def _run_worker(spark: SparkSession, options: argparse.Namespace) -> None:
    store = _store(spark, options)
    requests = _load_site(spark, options, "requests").table("job_requests")
    request_queue = SharedRequests(
        requests, *_load_inputs(store, options), _book(store, options)
    )
    finished = request_queue.work(options.name, options.batch_size)
    print(json.dumps({"finished": finished, "open": request_queue.open_ids()}))


def _run_tally(spark: SparkSession, options: argparse.Namespace) -> None:
    store = CatalogStore(spark, options.database)
    pings, areas = _load_inputs(store, options)
    DailyTallies(store, pings).start_from(areas).update(
        _parse_time_range(options), options.buckets
    )


def _answer(spark: SparkSession, options: argparse.Namespace) -> None:
    store = CatalogStore(spark, options.database)
    daily_aggregates = DailyTallies(store, _pings(store, options))
    query_fn = (
        daily_aggregates.transitions if options.followers else daily_aggregates.presence
    )
    result_df = query_fn(options.areas, _parse_time_range(options))
    _show_preview(
        _store(spark, options).save(validate_user_table_name(options.into), result_df)
    )


def _run_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    site = _load_site(spark, options, "pings")
    PingArchive(spark, options.output).write(site.pings(), site.table("ping_feed"))


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> None:
    feed = _load_site(spark, options, "feed").table("ping_feed")
    print(
        json.dumps(asdict(PingArchive(spark, options.archive).merge(feed)), default=str)
    )


def _run_search(spark: SparkSession, options: argparse.Namespace) -> None:
    archive = PingArchive(spark, options.archive)
    time_range = _parse_time_range(options)
    if options.area is not None:
        result_df = archive.search_area(
            _load_site(spark, options, "areas").areas, options.area, time_range
        )
    elif options.polygon is not None:
        result_df = archive.search_polygon(options.polygon, time_range)
    else:
        result_df = archive.search(time_range)
    _show_preview(
        _store(spark, options).save(validate_user_table_name(options.into), result_df)
    )


def _run_fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    case_repo = open_case_repository(ParquetStore(spark, options.cases))
    if not (
        isinstance(case_repo, ShelvedCaseBook) and case_repo.store.exists(RESULTS_TABLE)
    ):
        raise ValueError(f"{options.cases} holds no results that are laid out by case")
    result_df = case_repo.fetch(
        asked_about(options.origins, _parse_time_range(options))
    )
    _show_preview(
        _store(spark, options).save(validate_user_table_name(options.into), result_df)
    )


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    site = _load_site(spark, options, "pings")
    tables = SqlTables(CatalogStore(spark, options.database))
    _show_preview(
        tables.publish(
            site.points(), site.areas, options.buckets
        ).first_and_last_areas()
    )


def _run_parse(spark: SparkSession, options: argparse.Namespace) -> None:
    store = ParquetStore(spark, options.output)
    documents = ParsedDocuments(store).load(
        _load_site(spark, options, "feed").table("ping_feed")
    )
    if options.profile_into:
        _show_preview(
            store.save(
                validate_user_table_name(options.profile_into), documents.profile()
            )
        )


def _run_erase(spark: SparkSession, options: argparse.Namespace) -> None:
    source = ParquetStore(spark, _load_site(spark, options, "tables").folder)
    tables = {name: source.read(name) for name in TABLES_WITH_DEVICES}
    target = _store(spark, options)
    report = erase_devices(
        tables, spark.read.text(options.addresses).toDF("climac"), target
    )
    _show_preview(target.save("erasure_receipts", report.receipts))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _create_stream_job(_load_site(spark, options, "areas"), options)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def _create_stream_job(site: Site, options: argparse.Namespace) -> StreamJob:
    job_type = _STREAM_JOB_TYPES[options.job]
    table_name = "ping_feed" if job_type is PingIngestionJob else "pings"
    reader = site.spark.readStream.schema(TABLE_SCHEMAS[table_name])
    source = reader.option("maxBytesPerTrigger", options.batch_bytes).parquet(
        options.inbox
    )
    if job_type is PingIngestionJob:
        return PingIngestionJob(source, options.output)
    pings = normalize_ping_columns(
        source, position=POSITION_COLUMN_BY_COLLECTION["pings"]
    )
    if job_type in (PresenceJob, TransitionsJob):
        return job_type(pings, site.route(options.areas), options.output)
    if job_type is TransitTimesJob:
        area_pairs = list(pairwise(options.areas))
        return TransitTimesJob(
            pings, site.index_along(area_pairs), options.output, area_pairs
        )
    if job_type is DwellAlertsJob:
        return DwellAlertsJob(pings, site.index, options.output, STATE_BUCKETS)
    return job_type(pings, site.index, options.output)


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = get_all_plans()[options.plan](
        spark, _load_site(spark, options, "tables").folder
    )
    _store(spark, options).append(options.plan, result_df)


def _load_site(
    spark: SparkSession, options: argparse.Namespace, dataset_name: str
) -> Site:
    if options.input is None:
        raise ValueError(f"--input is needed to read the {dataset_name}")
    return Site(spark, options.input)


def _store(spark: SparkSession, options: argparse.Namespace) -> TableStore:
    return _open_store(spark, options.output, options.jdbc_options)


def _open_store(
    spark: SparkSession, location: str, jdbc_options: dict[str, str]
) -> TableStore:
    if location.startswith("jdbc:"):
        return DatabaseStore(spark, location, jdbc_options)
    if location.startswith("catalog:"):
        return CatalogStore(spark, location.removeprefix("catalog:"))
    return ParquetStore(spark, location)


def _load_inputs(
    store: TableStore, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    areas = _areas(store, options)
    return _pings(store, options), areas


def _pings(store: TableStore, options: argparse.Namespace) -> DataFrame:
    source_type, _, folder = options.pings.partition(":")
    if source_type in POSITION_COLUMN_BY_COLLECTION:
        return _load_site(store.spark, options, "pings").pings(source_type)
    if source_type in _ARCHIVE_TYPES:
        return _ARCHIVE_TYPES[source_type](store.spark, folder).pings()
    if source_type == "parsed":
        messages = ParsedDocuments(ParquetStore(store.spark, folder)).pings()
        return get_latest_versions(messages.filter("fault IS NULL"))
    if source_type == "lines":
        return read_exported_pings(folder, store)
    return read_collection(
        store.spark, source_format=options.pings, **options.ping_options
    )


def _areas(store: TableStore, options: argparse.Namespace) -> DataFrame:
    """Read areas from ``--area-store``, falling back to the output store, then to ``--input``."""
    if options.area_store:
        return _open_store(store.spark, options.area_store, options.area_options).read(
            "area"
        )
    if store.exists("area"):
        return store.read("area")
    return _load_site(store.spark, options, "areas").areas


def _book(store: TableStore, options: argparse.Namespace) -> CaseBook:
    """Open the output case repository. Non-JDBC stores are seeded with any cases in the input."""
    if isinstance(store, DatabaseStore):
        return DatabaseCaseBook(store).create_tables()
    case_repo = (
        open_case_repository(store)
        if isinstance(store, ParquetStore)
        else CaseBook(store)
    )
    if options.input is not None:
        input_store = ParquetStore(store.spark, options.input)
        if input_store.exists(REGISTRY_TABLE) and input_store.exists(RESULTS_TABLE):
            case_repo.start_from(
                input_store.read(REGISTRY_TABLE), input_store.read(RESULTS_TABLE)
            )
    return case_repo


def _parse_time_range(options: argparse.Namespace) -> TimeRange:
    return TimeRange.of(options.start, options.end, options.zone)


def _show_preview(df: DataFrame) -> None:
    """Print the first rows. Results that may exceed the preview are also saved in full."""
    df.show(truncate=False)


def _read_options_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    file_kwargs = {"type": _read_options_file, "default": {}, "metavar": "FILE"}
    site, pings, output, period, route = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    site.add_argument("--input", help="folder with the site's Parquet tables")
    pings.add_argument(
        "--pings",
        default="pings",
        help="a collection of the input (pings, decoded_pings), archive:FOLDER or documents:FOLDER "
        "for pings laid out by day, parsed:FOLDER for parsed documents, lines:FOLDER for JSON "
        "lines, or a Spark data source",
    )
    pings.add_argument(
        "--ping-options", help="JSON file with that source's options", **file_kwargs
    )
    pings.add_argument(
        "--area-store", help="folder, catalog:DATABASE or JDBC URL with the areas"
    )
    pings.add_argument(
        "--area-options", help="JSON file with its JDBC options", **file_kwargs
    )
    output.add_argument(
        "--output", required=True, help="a folder, catalog:DATABASE or a JDBC URL"
    )
    output.add_argument(
        "--jdbc-options", help="JSON file with user, password etc.", **file_kwargs
    )
    period.add_argument(
        "--start", help="YYYY-MM-DD HH:MM:SS; filters only together with --end"
    )
    period.add_argument("--end", help="YYYY-MM-DD HH:MM:SS, included")
    period.add_argument("--zone", default="UTC", help="time zone of --start and --end")
    route.add_argument(
        "--areas", type=int, nargs="*", required=True, help="area ids in order"
    )
    route.add_argument(
        "--strict", action="store_true", help="stop at a malformed position"
    )

    parser = argparse.ArgumentParser(
        prog="zoneflow", description="Wi-Fi location analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    job_parents = (site, pings, output, period, route)
    presence = add_command(
        "presence",
        _run_presence,
        "append presence along a route to a table",
        *job_parents,
    )
    presence.add_argument("--table", required=True, help="table to create or append to")

    transitions = add_command(
        "transitions", _transitions, "save a route's followers as a case", *job_parents
    )
    transitions.add_argument(
        "--description", default="", help="free text for the registry"
    )
    transitions.add_argument(
        "--preview", action="store_true", help="show five rows, save nothing"
    )
    transitions.add_argument(
        "--profile", action="store_true", help="save hourly arrivals after"
    )

    profile = add_command(
        "profile", _run_profile, "save hourly arrivals of saved results", output, period
    )
    profile.add_argument(
        "--table", default=RESULTS_TABLE, help="a results or presence table"
    )
    profile.add_argument("--case", type=int, help="count only this case")
    profile.add_argument(
        "--into", default=_PROFILE_TABLE, help="table to append the profile to"
    )

    chart = add_command(
        "chart",
        _run_chart,
        "save every bar of columns of saved results",
        output,
        period,
    )
    chart.add_argument(
        "--table", default=RESULTS_TABLE, help="a results or presence table"
    )
    chart.add_argument(
        "--columns", nargs="*", default=[], help="by default, those of all slots"
    )
    chart.add_argument("--into", required=True, help="new table for the bars")

    archive = add_command(
        "archive", _run_archive, "lay out pings and feed by place and time", site
    )
    archive.add_argument("--output", required=True, help="new folder for the archive")

    merge = add_command(
        "merge", _run_merge, "bring an archive up to date with the feed", site
    )
    merge.add_argument("--archive", required=True, help="folder of the archive")

    tally = add_command(
        "tally", _run_tally, "tally the days of a range anew", site, pings, period
    )
    tally.add_argument(
        "--database", required=True, help="catalog database of the daily tallies"
    )
    tally.add_argument(
        "--buckets", type=int, help="of a new table; by default, by its size"
    )

    query_parents = (site, pings, output, period)
    answer = add_command(
        "answer", _answer, "presence along a route, from daily tallies", *query_parents
    )
    answer.add_argument(
        "--database", required=True, help="catalog database of the daily tallies"
    )
    answer.add_argument(
        "--areas", type=int, nargs="*", required=True, help="area ids in order"
    )
    answer.add_argument(
        "--followers", action="store_true", help="only those who follow the route"
    )
    answer.add_argument("--into", required=True, help="new table for the rows")

    search = add_command(
        "search", _run_search, "look up pings in an archive", site, output, period
    )
    search.add_argument("--archive", required=True, help="folder of the archive")
    spatial_filter = search.add_mutually_exclusive_group()
    spatial_filter.add_argument(
        "--area", type=int, help="only pings inside this area of the input"
    )
    spatial_filter.add_argument(
        "--polygon", type=json.loads, help="only pings inside [[x, y], ...]"
    )
    search.add_argument("--into", required=True, help="new table for the pings")

    fetch = add_command(
        "fetch", _run_fetch, "look up saved cases by origin and period", output, period
    )
    fetch.add_argument(
        "--cases", required=True, help="folder that the cases were saved to"
    )
    fetch.add_argument(
        "--origins", type=int, nargs="+", required=True, help="first area ids"
    )
    fetch.add_argument("--into", required=True, help="new table for their rows")

    publish = add_command(
        "publish", _run_publish, "publish pings, areas and tallies for SQL", site
    )
    publish.add_argument(
        "--database", required=True, help="catalog database for the new tables"
    )
    publish.add_argument(
        "--buckets", type=int, help="of the tallies; by default, by the pings"
    )

    parse = add_command(
        "parse", _run_parse, "add the feed to a table of parsed documents", site
    )
    parse.add_argument("--output", required=True, help="folder of that table")
    parse.add_argument(
        "--profile-into", help="new table for the hourly fields and types"
    )

    erase = add_command(
        "erase", _run_erase, "copy the tables without opted-out devices", site, output
    )
    erase.add_argument(
        "--addresses", required=True, help="text files with one address per line"
    )

    add_command(
        "requests", _requests, "run every request of the input", site, pings, output
    )

    work = add_command(
        "work",
        _run_worker,
        "save requested cases beside other workers",
        site,
        pings,
        output,
    )
    work.add_argument(
        "--name", required=True, help="this worker's own, and the same on a restart"
    )
    work.add_argument(
        "--batch-size", type=int, default=16, help="requests per pass over the pings"
    )

    stream = add_command(
        "stream", _stream, "follow a folder of new Parquet files", site
    )
    stream.add_argument("job", choices=list(_STREAM_JOB_TYPES))
    stream.add_argument(
        "--inbox", required=True, help="folder where new pings or messages land"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the checkpoint and the tables"
    )
    stream.add_argument(
        "--areas", type=int, nargs="*", default=[], help="the route, if one is used"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up once and stop"
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=2**30,
        help="most input per micro-batch; the newer files wait for the next one",
    )

    plan = add_command(
        "run", _run_plan, "run a ready-made plan and save its result", site, output
    )
    plan.add_argument(
        "plan",
        choices=list(get_all_plans()),
        metavar="PLAN",
        help="see the list command",
    )
    add_command("list", None, "list the ready-made plans")
    return parser
