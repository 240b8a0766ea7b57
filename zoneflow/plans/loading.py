"""Plans for feed ingestion, incremental updates, data quality checks and cleanup."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.analytics import quality
from zoneflow.jobs import upkeep
from zoneflow.jobs.archive import PingArchive
from zoneflow.jobs.documents import ParsedDocuments
from zoneflow.jobs.erasure import TABLES_WITH_DEVICES, erase_devices
from zoneflow.jobs.feed import DocumentArchive, PingTable
from zoneflow.jobs.incremental import DailyPresence, IncrementalPresence
from zoneflow.jobs.publish import SqlTables
from zoneflow.parameters import ALL_TIME, TimeRange
from zoneflow.plans import settings
from zoneflow.plans.outputs import create_catalog_store, create_parquet_store
from zoneflow.site import Site
from zoneflow.workspace import generate_unique_path


def ingest_ping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a typed table partitioned by day, quarantining invalid messages."""
    archive = DocumentArchive(spark, generate_unique_path(spark, "archive"))
    archive.load(Site(spark, data_dir).table("ping_feed"))
    return archive.messages()


def merge_ping_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the stored pings, keeping one row per document."""
    site = Site(spark, data_dir)
    table = PingTable(spark, generate_unique_path(spark, "pings")).start_from(
        site.pings()
    )
    table.merge(site.table("ping_feed"))
    return table.read()


def upsert_presence_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build presence in all areas incrementally from three ping batches, replaying the second."""
    sightings = Site(spark, data_dir).sightings()
    output_path = generate_unique_path(spark, "presence")
    stored_at = F.col("stored_at")
    second_batch_start, third_batch_start = (
        F.lit(cutoff).cast("timestamp_ntz")
        for cutoff in ("2024-03-08 07:00:00", "2024-03-13 17:00:00")
    )
    batch_filters = {
        1: stored_at < second_batch_start,
        2: (stored_at >= second_batch_start) & (stored_at < third_batch_start),
        3: stored_at >= third_batch_start,
    }
    for batch_id in (1, 2, 2, 3):
        IncrementalPresence(spark, output_path).apply(
            batch_id, sightings.filter(batch_filters[batch_id])
        )
    return IncrementalPresence(spark, output_path).read()


def refresh_daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily presence, then overwrite only the days affected by pings stored later."""
    site = Site(spark, data_dir)
    backfill_cutoff = "2024-03-15 00:00:00"
    route = site.route(settings.CHECK_IN_TO_SECURITY)
    table = DailyPresence(
        site.pings(), route, generate_unique_path(spark, "daily-presence")
    )
    table.backfill(stored_before=backfill_cutoff)
    table.refresh(stored_since=backfill_cutoff)
    return table.read()


def collapse_repeated_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one ping per device and 30-second window, so that duplicates do not inflate dwell."""
    deduplicated_pings = upkeep.collapse_repeated_pings(Site(spark, data_dir).points())
    return create_parquet_store(spark, "pings").save("pings", deduplicated_pings)


def ping_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late, duplicate and unmatched pings per day."""
    site = Site(spark, data_dir)
    return quality.ping_quality_report(site.pings(), site.index)


def profile_ping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the parsed feed documents and profile their fields and types by hour."""
    documents = ParsedDocuments(create_parquet_store(spark, "documents"))
    return documents.load(Site(spark, data_dir).table("ping_feed")).profile()


def search_ping_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pings by location and time, then query an area, an hour and an ad hoc polygon."""
    site = Site(spark, data_dir)
    archive = PingArchive(spark, generate_unique_path(spark, "archive")).write(
        site.pings()
    )
    polygon = [(190, 150), (240, 150), (230, 180), (190, 180)]
    search_results = [
        archive.search_area(site.areas, settings.PASSPORT_CONTROL_AREA_ID),
        archive.search(TimeRange.of("2024-03-15 07:00:00", "2024-03-15 08:00:00")),
        archive.search_polygon(
            polygon, TimeRange.of("2024-03-04 06:00:00", "2024-03-15 18:00:00")
        ),
    ]
    numbered_results = [
        df.selectExpr(f"{n} AS search_no", "*")
        for n, df in enumerate(search_results, 1)
    ]
    return reduce(DataFrame.union, numbered_results)


def merge_feed_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the archive, appending new pings and rewriting days with corrections."""
    site = Site(spark, data_dir)
    archive = PingArchive(spark, generate_unique_path(spark, "archive")).write(
        site.pings()
    )
    archive.merge(site.table("ping_feed"))
    return archive.search(ALL_TIME)


def publish_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pings, polygons and aggregates for SQL, and report devices' first and last areas."""
    site = Site(spark, data_dir)
    tables = SqlTables(create_catalog_store(spark, "published"))
    return tables.publish(site.points(), site.areas).first_and_last_areas()


def erase_opted_out_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device-level tables without staff devices and return a receipt for each address."""
    site = Site(spark, data_dir)
    staff_devices = site.table("device_labels").filter("device_kind = 'staff'")
    tables = {name: site.table(name) for name in TABLES_WITH_DEVICES}
    return erase_devices(
        tables, staff_devices, create_parquet_store(spark, "erased")
    ).receipts
