"""Capacity planning curves: completion rate by duration, and transit time by occupancy."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.analytics.transit import AreaPair
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.quantiles import compute_exact_quantiles
from zoneflow.operators.sessions import VISIT_GAP_SECONDS, sessions
from zoneflow.workspace import materialize


def compute_completion_curve(
    points: DataFrame, index: AreaIndex, pairs: Sequence[AreaPair]
) -> DataFrame:
    """Compute the Kaplan-Meier share of devices that reach each pair's destination by duration.

    Devices that never arrive are right-censored at their last ping, to avoid biasing the curve
    towards short transits. Devices seen in the destination first are excluded.
    """
    duration_asc_window = Window.partitionBy("from_area", "to_area").orderBy("seconds")
    duration_desc_window = Window.partitionBy("from_area", "to_area").orderBy(
        F.desc("seconds")
    )
    survival_probability = F.product(1 - F.col("n_arrived") / F.col("n_underway")).over(
        duration_asc_window
    )
    return (
        _summarize_journeys(index.join(points, "left"), pairs)
        .filter("started IS NOT NULL AND (arrived IS NULL OR arrived > started)")
        .groupBy(
            "from_area",
            "to_area",
            F.expr("nvl(arrived, last_heard) - started AS seconds"),
        )
        .agg(F.count("*").alias("n"), F.count("arrived").alias("n_arrived"))
        .select(
            "from_area",
            "to_area",
            "seconds",
            F.sum("n").over(duration_desc_window).alias("n_underway"),
            "n_arrived",
            F.expr("n - n_arrived AS n_lost"),
        )
        .withColumn("arrived_share", 1 - survival_probability)
    )


def congestion_curve(sightings: DataFrame, pairs: Sequence[AreaPair]) -> DataFrame:
    """Compute transit time quantiles by occupancy of the origin area.

    ``crowd`` is the number of other devices seen there in the last five minutes. To avoid a
    self-join, it is a running sum of visit start and end events, with at most one row per second.
    """
    visits = materialize(sessions(sightings, ["climac", "area_id"], VISIT_GAP_SECONDS))
    deltas_expr = (
        f"stack(2, first, 1, last + {VISIT_GAP_SECONDS}, -1) AS (started, change)"
    )
    running_count = F.sum("change").over(
        Window.partitionBy("from_area").orderBy("started")
    )
    occupancy = (
        visits.selectExpr("area_id AS from_area", deltas_expr)
        .groupBy("from_area", "started")
        .agg(F.sum("change").alias("change"))
        .withColumn("crowd", running_count - 1)
    )
    transits = (
        _summarize_journeys(visits.withColumnRenamed("first", "time"), pairs)
        .filter("started < arrived")
        .join(occupancy, ["from_area", "started"])
        .selectExpr("from_area", "crowd", "arrived - started AS seconds")
    )
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    return compute_exact_quantiles(
        transits, ["from_area", "crowd"], "seconds", quantiles
    ).selectExpr("from_area", "crowd", "n AS n_devices", *quantiles)


def _summarize_journeys(sightings: DataFrame, pairs: Sequence[AreaPair]) -> DataFrame:
    """Return, per device and area pair, both first arrival times (or null) and last-seen time."""
    area_ids = sorted(set(chain.from_iterable(pairs)))
    first_arrival_cols = [
        F.min(F.when(F.col("area_id") == area_id, F.col("time")))
        for area_id in area_ids
    ]
    journeys = [
        F.struct(
            F.lit(from_area).cast("long").alias("from_area"),
            F.lit(to_area).cast("long").alias("to_area"),
            F.col("firsts")[area_ids.index(from_area)].alias("started"),
            F.col("firsts")[area_ids.index(to_area)].alias("arrived"),
        )
        for from_area, to_area in pairs
    ]
    return (
        sightings.groupBy("climac")
        .agg(
            F.array(first_arrival_cols).alias("firsts"),
            F.max("time").alias("last_heard"),
        )
        .select("last_heard", F.inline(F.array(journeys)))
    )
