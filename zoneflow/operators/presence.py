"""Presence: each device's first and last sighting and dwell time, overall and per area.

Every aggregate here is a min, max or count. Spark partially aggregates these on the map side, so
even a hot address with a third of all pings shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.dwell import span_minutes, stay_columns
from zoneflow.functions.slots import slot_numbers
from zoneflow.functions.times import to_timestamp
from zoneflow.operators.routes import Route


def overall_aggregates() -> list[Column]:
    """Return the ``first``, ``last`` and ``n_pings`` aggregates over all pings of a group."""
    return [
        F.min("time").alias("first"),
        F.max("time").alias("last"),
        F.count("*").alias("n_pings"),
    ]


def slot_aggregates(n_slots: int) -> list[Column]:
    """Return the ``first_<slot>``, ``last_<slot>`` and ``n_<slot>`` aggregates over flagged pings.

    All three are null for a slot that the group never visited.
    """
    return [
        F.expr(f"{agg_func}(IF(in_{slot}, {value}, NULL)) AS {prefix}_{slot}")
        for slot in slot_numbers(n_slots)
        for prefix, agg_func, value in (
            ("first", "min", "time"),
            ("last", "max", "time"),
            ("n", "sum", 1),
        )
    ]


def main_columns() -> list[Column]:
    """Return the ``main_*`` result columns. Unlike a slot total, ``main_total`` is elapsed time."""
    return [
        to_timestamp("first").alias("main_first_seen"),
        to_timestamp("last").alias("main_last_seen"),
        span_minutes().alias("main_total"),
    ]


def slot_columns(n_slots: int) -> list[Column]:
    """Return the four ``area<slot>_*`` result columns per slot, from :func:`slot_aggregates`."""
    return [
        column
        for slot in slot_numbers(n_slots)
        for column in stay_columns(
            f"first_{slot}", f"last_{slot}", f"n_{slot}", f"area{slot}_"
        )
    ]


def device_tallies(
    points: DataFrame, route: Route, by: Sequence[str] = ("climac",)
) -> DataFrame:
    """Compute the overall and slot aggregates per device with one scan and one shuffle."""
    return (
        route.flag(points)
        .groupBy(*by)
        .agg(*overall_aggregates(), *slot_aggregates(len(route)))
    )


def area_presence(
    points: DataFrame, route: Route, by: Sequence[str] = ("climac",)
) -> DataFrame:
    """Return one wide row per device, including devices that were in no area.

    All four columns of an unvisited slot are null. Additional grouping columns in ``by``, such as
    a day, give one row per device and value.
    """
    return device_tallies(points, route, by).select(
        *by, *main_columns(), *slot_columns(len(route))
    )


def area_tallies(sightings: DataFrame) -> DataFrame:
    """Compute ``first``, ``last`` and ``n_pings`` per device and area."""
    return sightings.groupBy("climac", "area_id").agg(*overall_aggregates())


def first_arrivals(sightings: DataFrame) -> DataFrame:
    """Return the earliest sighting time, ``first``, per device and area."""
    return sightings.groupBy("climac", "area_id").agg(F.min("time").alias("first"))


def presence_by_area(sightings: DataFrame) -> DataFrame:
    """Return presence in long format, ranking each device's areas by arrival time."""
    arrival_no = F.rank().over(Window.partitionBy("climac").orderBy("first"))
    return area_tallies(sightings).select(
        "climac", "area_id", "n_pings", *stay_columns(), arrival_no.alias("arrival_no")
    )


def pivot_presence(
    overall: DataFrame, by_area: DataFrame, area_ids: Sequence[int]
) -> DataFrame:
    """Build wide presence rows for any route from per-device and per-device-and-area aggregates.

    This evaluates a new route from stored aggregates without rescanning the pings.
    """
    pivot_exprs = [
        F.max(F.when(F.col("area_id") == area_id, F.col(source_col))).alias(
            f"{prefix}_{slot}"
        )
        for slot, area_id in enumerate(area_ids, start=1)
        for prefix, source_col in (
            ("first", "first"),
            ("last", "last"),
            ("n", "n_pings"),
        )
    ]
    if pivot_exprs:
        slots = (
            by_area.filter(F.col("area_id").isin(*area_ids))
            .groupBy("climac")
            .agg(*pivot_exprs)
        )
        overall = overall.join(slots, "climac", "left")
    return overall.select("climac", *main_columns(), *slot_columns(len(area_ids)))


def label_membership(points: DataFrame, route: Route) -> DataFrame:
    """Add an ``area<slot>_in`` column per slot, with the value ``'in'`` or ``'out'``."""
    labels = [
        F.expr(f"IF(in_{slot}, 'in', 'out') AS area{slot}_in") for slot in route.slots
    ]
    return route.flag(points).select(*points.columns, *labels)


def ping_counts(points: DataFrame, route: Route) -> DataFrame:
    """Count the pings inside each slot's area. Slot 0 holds the total ping count."""

    def to_struct(slot: int, area_id: Column, n_pings: Column) -> Column:
        return F.struct(
            F.lit(slot).alias("slot"),
            area_id.alias("area_id"),
            n_pings.alias("n_pings"),
        )

    counts = [to_struct(0, F.lit(None).cast("long"), F.count("*"))]
    counts += [
        to_struct(slot, route.area(slot), F.count_if(f"in_{slot}"))
        for slot in route.slots
    ]
    return (
        route.flag(points)
        .agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
    )
