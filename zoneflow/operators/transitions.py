"""Transitions: the devices that reached the areas of a route in order.

A device *follows* a route if its first sighting in each slot is strictly earlier than that in the
next. Only first sightings count: for the route A, B the path A, B, A matches, while B, A, B and
ties do not. Other areas may be visited in between, and there is no time limit. Every device follows
a single-slot route.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.slots import slot_numbers, is_strictly_increasing
from zoneflow.operators.presence import slot_columns, slot_aggregates
from zoneflow.operators.routes import Route


def follows(n_slots: int) -> Column:
    """Return whether a row of slot aggregates follows the first ``n_slots`` slots of its route."""
    return is_strictly_increasing(
        [F.col(f"first_{slot}") for slot in slot_numbers(n_slots)]
    )


def transit_seconds(n_slots: int) -> Column:
    """Return the seconds between the first sightings in the first and last slots."""
    return (F.col(f"first_{n_slots}") - F.col("first_1")).alias("transit_seconds")


def slot_counts_expr(n_slots: int) -> Column:
    """Aggregate per-device rows into an array of ``(slot, n_pings, n_devices, n_remaining)``.

    Pings with a null device id count towards ``n_pings`` only.
    """
    has_device_id = F.col("climac").isNotNull()
    counts = [
        F.struct(
            F.lit(slot).alias("slot"),
            F.zeroifnull(F.sum(f"n_{slot}")).alias("n_pings"),
            F.count_if(has_device_id & F.col(f"n_{slot}").isNotNull()).alias(
                "n_devices"
            ),
            F.count_if(has_device_id & follows(slot)).alias("n_remaining"),
        )
        for slot in slot_numbers(n_slots)
    ]
    return F.array(*counts)


def aggregate_route_slots(points: DataFrame, route: Route) -> DataFrame:
    """Compute the slot aggregates for every device that could follow the route.

    For multi-slot routes, pings outside the route's areas cannot affect the result and are filtered
    out before the shuffle.
    """
    route.require_slots(1)
    flagged = route.flag_inside(points) if len(route) > 1 else route.flag(points)
    return flagged.groupBy("climac").agg(*slot_aggregates(len(route)))


def area_transitions(points: DataFrame, route: Route) -> DataFrame:
    """Return one row per device that follows the route, with four result columns per slot."""
    matching_devices = aggregate_route_slots(points, route).filter(follows(len(route)))
    return matching_devices.select("climac", *slot_columns(len(route)))


def filter_route_matches(presence: DataFrame, n_slots: int) -> DataFrame:
    """Filter a presence result table to the devices that follow the first ``n_slots`` slots."""
    first_seen = [F.col(f"area{slot}_first_seen") for slot in slot_numbers(n_slots)]
    return presence.filter(is_strictly_increasing(first_seen))


def compute_transition_funnel(points: DataFrame, route: Route) -> DataFrame:
    """Count the devices that still follow the route after each hop."""
    route.require_slots(2)
    hops = [
        F.struct(
            *route.hop_columns(hop), F.count_if(follows(hop + 1)).alias("n_devices")
        )
        for hop in route.hops
    ]
    return (
        aggregate_route_slots(points, route)
        .agg(F.array(*hops).alias("hops"))
        .select(F.inline("hops"))
    )


def preview(results: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows by device id, as a deterministic preview before writing."""
    return results.orderBy("climac").limit(n_rows)
