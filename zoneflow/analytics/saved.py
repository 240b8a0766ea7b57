"""Reports on saved cases, with each slot mapped to an area through the case's route."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.dwell import dwell_category
from zoneflow.functions.slots import (
    SLOT_FIELDS,
    decode_route,
    get_slots_from_columns,
    is_strictly_increasing,
)
from zoneflow.functions.times import seconds_between, truncate_to_hour
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.ordering import with_lag
from zoneflow.operators.quantiles import compute_exact_quantiles
from zoneflow.operators.routes import resolve_routes, explode_route_slots
from zoneflow.workspace import materialize


def get_requested_routes(registry: DataFrame) -> DataFrame:
    """Return each case's recorded route as ``(case_id, area_ids)``; malformed routes are null."""
    area_ids = decode_route(F.col("origin_id"), F.col("destination_id"))
    return registry.select(F.col("id").alias("case_id"), area_ids.alias("area_ids"))


def get_case_slots(registry: DataFrame, areas: DataFrame) -> DataFrame:
    """Return ``(case_id, slot, area_id)`` for every slot of every case."""
    return explode_route_slots(
        resolve_routes(get_requested_routes(registry), "case_id", areas), "case_id"
    )


def normalized_route_key() -> Column:
    """Build a key that identifies a registry record's route, ignoring spaces."""
    return F.expr("struct(origin_id, replace(destination_id, ' ', '') AS destinations)")


def unpivot_results_by_area(
    results: DataFrame, registry: DataFrame, areas: DataFrame
) -> DataFrame:
    """Unpivot results to one row per visited slot. The area is null if the case lacks the slot."""
    slot_structs = [
        F.struct(
            F.lit(slot).alias("slot"),
            *[F.col(f"area{slot}_{field}").alias(field) for field in SLOT_FIELDS],
        )
        for slot in get_slots_from_columns(results.columns)
    ]
    unpivoted = results.select("case_id", "climac", F.inline(F.array(*slot_structs)))
    unpivoted = unpivoted.filter("first_seen IS NOT NULL")
    with_areas = join_lookup(
        unpivoted,
        materialize(get_case_slots(registry, areas)),
        ["case_id", "slot"],
        "left",
    )
    return with_areas.select("case_id", "climac", "slot", "area_id", *SLOT_FIELDS)


def count_arrivals_by_area(
    results: DataFrame, registry: DataFrame, areas: DataFrame
) -> DataFrame:
    """Count distinct devices and cases per resolved area and arrival hour."""
    return (
        unpivot_results_by_area(results, registry, areas)
        .filter("climac IS NOT NULL AND area_id IS NOT NULL")
        .groupBy("area_id", truncate_to_hour(F.col("first_seen")).alias("hour"))
        .agg(
            F.count_distinct("climac").alias("n_devices"),
            F.count_distinct("case_id").alias("n_cases"),
        )
    )


def summarize_cases(results: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each case's device count and median end-to-end transit time.

    The median is compared with that of the previous case on the same route.
    """
    first_seen = [
        F.col(f"area{slot}_first_seen")
        for slot in get_slots_from_columns(results.columns)
    ]
    seconds = seconds_between(first_seen[0], F.coalesce(*reversed(first_seen)))
    valid_results = results.filter("climac IS NOT NULL AND case_id IS NOT NULL")
    transits = (
        valid_results.distinct()
        .select("case_id", seconds.alias("seconds"))
        .filter("seconds > 0")
    )
    medians = compute_exact_quantiles(
        transits, ["case_id"], "seconds", {"median_seconds": 0.5}
    )
    device_counts = valid_results.groupBy("case_id").agg(
        F.count_distinct("climac").alias("n_devices")
    )
    cases = materialize(
        registry.select(
            F.col("id").alias("case_id"), normalized_route_key().alias("route")
        )
        .join(device_counts, "case_id", "left")
        .join(medians, "case_id", "left")
    )
    return with_lag(cases, ["route"], "case_id", ["median_seconds"]).selectExpr(
        "case_id",
        "nvl(n_devices, 0) AS n_devices",
        "median_seconds",
        "previous.case_id AS previous_id",
        "median_seconds - previous.median_seconds AS change_seconds",
    )


def audit_cases(results: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``(case_id, problem, n)`` for partially written, duplicated or modified cases.

    Valid cases produce no rows.
    """
    checks = _row_quality_checks(get_slots_from_columns(results.columns))
    case_counts = (
        results.groupBy("case_id", "climac")
        .agg(
            F.count("*").alias("n_rows"),
            *[F.count_if(check).alias(name) for name, check in checks.items()],
        )
        .groupBy("case_id")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_rows", *checks)],
            F.expr("sum(IF(climac IS NULL, 0, n_rows - 1)) AS repeated_device"),
        )
    )
    problem_counts = {
        name: F.nullif(F.col(name), F.lit(0)) for name in (*checks, "repeated_device")
    }
    problem_counts["no_case"] = F.when(F.col("id").isNull(), F.col("n_rows"))
    problem_counts["no_rows"] = F.when(F.col("n_rows").isNull(), F.lit(0).cast("long"))
    return (
        case_counts.join(registry.select("id"), F.col("case_id") == F.col("id"), "full")
        .withColumns({"case_id": F.coalesce("case_id", "id"), **problem_counts})
        .unpivot("case_id", list(problem_counts), "problem", "n")
        .filter("n IS NOT NULL")
    )


def _row_quality_checks(slots: list[int]) -> dict[str, Column]:
    def slot_col(slot: int, field: str) -> Column:
        return F.col(f"area{slot}_{field}")

    ends_before_start = out_of_order = wrong_category = F.lit(False)
    for slot in slots:
        ends_before_start |= slot_col(slot, "last_seen") < slot_col(slot, "first_seen")
        wrong_category |= ~slot_col(slot, "category").eqNullSafe(
            dwell_category(f"area{slot}_total")
        )
    for earlier, later in pairwise(slot_col(slot, "first_seen") for slot in slots):
        out_of_order |= later.isNotNull() & ~is_strictly_increasing([earlier, later])
    return {
        "no_device": F.col("climac").isNull(),
        "ends_before_start": ends_before_start,
        "out_of_order": out_of_order,
        "wrong_category": wrong_category,
    }
