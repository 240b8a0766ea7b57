"""Reporting and maintenance plans for saved cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.analytics import saved
from zoneflow.jobs import upkeep
from zoneflow.operators import profiles
from zoneflow.parameters import TimeRange
from zoneflow.plans import settings
from zoneflow.plans.outputs import (
    copy_of_cases,
    create_catalog_store,
    create_parquet_store,
)
from zoneflow.sinks.cases import REGISTRY_TABLE, RESULTS_TABLE, CaseBook
from zoneflow.sinks.shelves import asked_about
from zoneflow.site import Site


def hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved first arrivals per slot and calendar hour."""
    return profiles.hourly_arrivals(
        Site(spark, data_dir).table(RESULTS_TABLE), settings.SAVED_CASES_RANGE
    )


def area_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved rows per dwell category of the second slot, for a bar chart."""
    return profiles.value_distribution(
        Site(spark, data_dir).table(RESULTS_TABLE), "area2_category"
    )


def export_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bar chart data for every slot column of the saved results to a table."""
    time_range = TimeRange.of("2024-01-08 00:00:00", "2024-03-03 23:59:59")
    chart_data = profiles.build_chart_data(
        Site(spark, data_dir).table(RESULTS_TABLE), time_range=time_range
    )
    return create_parquet_store(spark, "charts").save("bars", chart_data)


def fetch_saved_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch one week's check-in cases from a store partitioned by case.

    The latest matching case is first saved again to simulate a retry. The write is idempotent, so
    no rows change.
    """
    site = Site(spark, data_dir)
    case_store = copy_of_cases(site)
    week = TimeRange.of("2024-02-26 00:00:00", "2024-03-03 23:59:59")
    case_filter = asked_about([route[0] for route in settings.DEPARTURE_ROUTES], week)
    if (
        latest_case_id := case_store.fetch(case_filter).agg(F.max("case_id")).first()[0]
    ) is not None:
        case_store.append_rows(
            latest_case_id,
            site.table(RESULTS_TABLE).filter(F.col("case_id") == latest_case_id),
        )
    return case_store.fetch(case_filter)


def saved_results_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the saved results to one row per slot, resolve each slot's area, and write them."""
    site = Site(spark, data_dir)
    by_area = saved.unpivot_results_by_area(
        site.table(RESULTS_TABLE), site.table(REGISTRY_TABLE), site.areas
    )
    return create_parquet_store(spark, "results").save("by_area", by_area)


def saved_arrivals_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved arrivals per area and hour, resolving slots against each case's route."""
    site = Site(spark, data_dir)
    return saved.count_arrivals_by_area(
        site.table(RESULTS_TABLE), site.table(REGISTRY_TABLE), site.areas
    )


def saved_case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each case's device count and transit time with the previous case on its route."""
    site = Site(spark, data_dir)
    return saved.summarize_cases(site.table(RESULTS_TABLE), site.table(REGISTRY_TABLE))


def audit_saved_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that are partially written, duplicated or modified."""
    site = Site(spark, data_dir)
    return saved.audit_cases(site.table(RESULTS_TABLE), site.table(REGISTRY_TABLE))


def retire_superseded_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one case per distinct query, with its rows deduplicated, and report the changes."""
    site = Site(spark, data_dir)
    target = CaseBook(create_parquet_store(spark, "cases"))
    return upkeep.retire_superseded_cases(
        site.table(REGISTRY_TABLE), site.table(RESULTS_TABLE), target
    )


def add_area_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen a copy of the results table to five slots; a later request for four is a no-op."""
    store = create_catalog_store(spark, "results")
    store.append(RESULTS_TABLE, Site(spark, data_dir).table(RESULTS_TABLE))
    for n_slots in (5, 4):
        store.widen_to_slots(RESULTS_TABLE, n_slots)
    return store.read(RESULTS_TABLE)
