"""Maintenance jobs that produce deduplicated copies without modifying their input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.analytics.saved import normalized_route_key
from zoneflow.functions.dwell import PING_SECONDS
from zoneflow.functions.times import floor_to
from zoneflow.operators.joins import join_lookup
from zoneflow.sinks.cases import REGISTRY_TABLE, RESULTS_TABLE, CaseBook
from zoneflow.workspace import materialize


def collapse_repeated_pings(points: DataFrame) -> DataFrame:
    """Deduplicate to one ping per device and 30-second window, with the window's ping count.

    Pings with coordinates take priority, then the latest ``stored_at``, then the highest id.
    """
    priority = F.struct(F.col("x").isNotNull(), "stored_at", "ping_id", "x", "y")
    return (
        points.groupBy(
            "climac", floor_to(F.col("time"), PING_SECONDS).alias("window_start")
        )
        .agg(F.max(priority).alias("kept"), F.count("*").alias("n_pings"))
        .select("climac", "window_start", "kept.ping_id", "kept.x", "kept.y", "n_pings")
    )


def retire_superseded_cases(
    registry: DataFrame, results: DataFrame, target: CaseBook
) -> DataFrame:
    """Deduplicate the cases and their result rows, and write them to an empty case book.

    Among cases with the same route and time range, keep the latest that has rows, or the latest
    overall if none do. Orphaned result rows are copied unchanged. Returns, for each original case,
    the id of the retained case and its own row counts before and after.
    """
    if target.store.exists(REGISTRY_TABLE) or target.store.exists(RESULTS_TABLE):
        raise ValueError("The cleaned cases need a store of their own")
    dedup_key = F.struct(
        normalized_route_key().alias("route"), "origin_entrance", "origin_exit"
    )
    cases = materialize(
        registry.select(F.col("id").alias("case_id"), dedup_key.alias("question")).join(
            _count_rows_per_case(results, "rows_before"), "case_id", "left"
        )
    )
    latest_case_id = F.expr(
        "nvl(max(IF(rows_before > 0, case_id, NULL)), max(case_id)) AS kept_id"
    )
    case_mapping = materialize(
        join_lookup(
            cases, cases.groupBy("question").agg(latest_case_id), ["question"]
        ).drop("question")
    )
    retained_ids = case_mapping.filter("case_id = kept_id").select("case_id")

    retained_rows = join_lookup(results, retained_ids, ["case_id"], "semi").distinct()
    orphaned_rows = join_lookup(
        results, case_mapping.select("case_id"), ["case_id"], "anti"
    )
    target.start_from(
        registry.join(retained_ids.toDF("id"), "id", "semi"),
        retained_rows.unionByName(orphaned_rows),
    )
    return (
        case_mapping.join(
            _count_rows_per_case(target.results(), "rows_after"), "case_id", "left"
        )
        .select("case_id", "kept_id", "rows_before", "rows_after")
        .fillna(0, ["rows_before", "rows_after"])
    )


def _count_rows_per_case(results: DataFrame, count_column: str) -> DataFrame:
    return results.groupBy("case_id").agg(F.count("*").alias(count_column))
