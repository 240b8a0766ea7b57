"""Transit times along given routes, and dropout reasons for devices that do not complete them."""

from collections.abc import Sequence
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.slots import is_strictly_increasing
from zoneflow.functions.times import DAY, HOUR, floor_to, to_timestamp
from zoneflow.operators.ordering import with_lag_within_gap
from zoneflow.operators.presence import device_tallies, slot_columns
from zoneflow.operators.quantiles import compute_exact_quantiles
from zoneflow.operators.routes import Route
from zoneflow.operators.sessions import TRIP_GAP_SECONDS, sessions
from zoneflow.operators.transitions import follows, transit_seconds

AreaPair = tuple[int, int]


def route_transit_times(points: DataFrame, route: Route) -> DataFrame:
    """Compute per-hop start, departure and arrival times and durations for devices on the route.

    Only devices that follow the whole route are included. ``left_at`` is the last sighting in the
    hop's origin before the first in its destination. Pre-aggregating to one candidate per device
    and hour means no group holds more than an hour of a device's timestamps.
    """
    route.require_slots(2)

    def last_before(times_col: str, cutoff_col: str) -> Column:
        return F.expr(
            f"array_max(filter({times_col}, t -> {cutoff_col} IS NULL OR t < {cutoff_col}))"
        )

    device_hours = (
        route.flag_inside(points)
        .groupBy("climac", floor_to(F.col("time"), HOUR))
        .agg(
            *[
                F.expr(f"min(IF(in_{slot}, time, NULL)) AS first_{slot}")
                for slot in route.slots
            ],
            *[
                F.expr(f"collect_set(IF(in_{hop}, time, NULL)) AS times_{hop}")
                for hop in route.hops
            ],
        )
        .withColumns(
            {
                f"left_{h}": last_before(f"times_{h}", f"first_{h + 1}")
                for h in route.hops
            }
        )
    )
    devices = device_hours.groupBy("climac").agg(
        *[F.min(f"first_{slot}").alias(f"first_{slot}") for slot in route.slots],
        *[
            F.collect_list(f"left_{hop}").alias(f"candidates_{hop}")
            for hop in route.hops
        ],
    )
    hop_structs = [
        F.struct(
            *route.hop_columns(hop),
            F.col(f"first_{hop}").alias("started"),
            last_before(f"candidates_{hop}", f"first_{hop + 1}").alias("left"),
            F.col(f"first_{hop + 1}").alias("arrived"),
        )
        for hop in route.hops
    ]
    return (
        devices.filter(follows(len(route)))
        .select("climac", F.inline(F.array(*hop_structs)))
        .select(
            "climac",
            "hop",
            "from_area",
            "to_area",
            *[
                to_timestamp(event).alias(f"{event}_at")
                for event in ("started", "left", "arrived")
            ],
            F.expr("arrived - started AS transit_seconds"),
            (F.col("arrived") - F.col("left")).alias("between_seconds"),
        )
    )


def compute_hop_transits(
    sightings: DataFrame, routes: Sequence[Sequence[int]]
) -> DataFrame:
    """Return ``(climac, from_area, to_area, started, seconds)`` per hop of each route followed."""
    first_seen_cols = {
        area_id: f"first_{i}" for i, area_id in enumerate(dict.fromkeys(chain(*routes)))
    }
    hop_structs = [
        F.struct(
            *_pair_columns(from_area, to_area),
            F.col(first_seen_cols[from_area]).alias("started"),
            (F.col(first_seen_cols[to_area]) - F.col(first_seen_cols[from_area])).alias(
                "seconds"
            ),
            is_strictly_increasing(
                [F.col(first_seen_cols[area_id]) for area_id in route]
            ).alias("follows"),
        )
        for route in routes
        for from_area, to_area in pairwise(route)
    ]
    if not hop_structs:
        raise ValueError("Transit times need a route of at least two areas")
    devices = sightings.groupBy("climac").agg(
        *[
            F.min(F.when(F.col("area_id") == area_id, F.col("time"))).alias(name)
            for area_id, name in first_seen_cols.items()
        ]
    )
    return (
        devices.select("climac", F.inline(F.array(*hop_structs)))
        .filter("follows")
        .drop("follows")
    )


def transit_time_by_hour(
    sightings: DataFrame, routes: Sequence[Sequence[int]]
) -> DataFrame:
    """Compute the mean, median and 90th percentile transit time per hop and start hour."""
    transits = compute_hop_transits(sightings, routes).withColumn(
        "hour", floor_to(F.col("started"), HOUR)
    )
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    return compute_exact_quantiles(
        transits, ["from_area", "to_area", "hour"], "seconds", quantiles
    ).select(
        "from_area",
        "to_area",
        to_timestamp("hour").alias("hour"),
        F.col("n").alias("n_devices"),
        F.col("mean").alias("mean_seconds"),
        *quantiles,
    )


def slow_transit_hours(
    sightings: DataFrame,
    pairs: Sequence[AreaPair],
    n_days: int = 7,
    slowdown: float = 1.5,
    min_devices: int = 3,
) -> DataFrame:
    """Compare each hour's median transit time with a baseline from the previous ``n_days`` days.

    The baseline is the pooled median for the same hour of day. An hour is ``slow`` if it has at
    least ``min_devices`` devices and its median exceeds ``slowdown`` times the baseline.
    """
    keys = ["from_area", "to_area", "hour"]
    shifted_transits = (
        compute_hop_transits(sightings, pairs)
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(n_days))))
        .withColumn(
            "hour", floor_to(F.col("started"), HOUR) + F.col("days_later") * DAY
        )
        .withColumn("own", F.col("days_later") == 0)
    )
    hourly_stats = (
        compute_exact_quantiles(
            shifted_transits, [*keys, "own"], "seconds", {"median": 0.5}
        )
        .groupBy(*keys)
        .agg(
            F.expr("max(IF(own, n, NULL)) AS n_devices"),
            F.expr("max(IF(own, median, NULL)) AS median_seconds"),
            F.expr("max(IF(own, NULL, median)) AS usual_seconds"),
        )
    )
    is_slow = (F.col("n_devices") >= min_devices) & (
        F.col("median_seconds") > slowdown * F.col("usual_seconds")
    )
    return hourly_stats.filter("n_devices IS NOT NULL").select(
        "from_area",
        to_timestamp("hour").alias("hour"),
        "n_devices",
        "median_seconds",
        "usual_seconds",
        is_slow.eqNullSafe(True).alias("slow"),
    )


def route_dropout_reasons(points: DataFrame, route: Route) -> DataFrame:
    """Return the first failed hop for each device that entered the route but did not follow it."""
    route.require_slots(2)

    def check_hop(hop: int) -> Column:
        arrival = F.col(f"first_{hop}")
        next_arrival = F.col(f"first_{hop + 1}")
        reason = (
            F.when(next_arrival.isNull(), "never_seen")
            .when(next_arrival == arrival, "tie")
            .when(next_arrival < arrival, "seen_earlier")
        )
        details = F.struct(
            *route.hop_columns(hop), reason.alias("reason"), arrival.alias("reached")
        )
        return F.when(reason.isNotNull(), details)

    return (
        device_tallies(points, route)
        .filter(F.col("first_1").isNotNull() & ~follows(len(route)))
        .withColumn("failure", F.coalesce(*[check_hop(hop) for hop in route.hops]))
        .select(
            "climac",
            "failure.hop",
            "failure.to_area",
            "failure.reason",
            to_timestamp("failure.reached").alias("reached_at"),
            to_timestamp("last").alias("last_heard"),
        )
    )


def transitions_per_trip(
    points: DataFrame, route: Route, trip_gap: int = TRIP_GAP_SECONDS
) -> DataFrame:
    """Return the trips that follow the route.

    Each trip is evaluated independently, so returning passengers are counted once per trip.
    """
    route.require_slots(1)
    trips = sessions(route.flag(points), ["climac"], trip_gap, len(route))
    return trips.filter(follows(len(route))).select(
        "climac",
        F.col("session_no").alias("trip_no"),
        to_timestamp("first").alias("trip_start"),
        to_timestamp("last").alias("trip_end"),
        *slot_columns(len(route)),
        transit_seconds(len(route)),
    )


def match_sightings_to_pairs(
    sightings: DataFrame, pairs: Sequence[AreaPair], *extra_cols: str
) -> DataFrame:
    """Match each sighting to every area pair that includes its area.

    Returns ``(climac, from_area, to_area, time, in_from, in_to, *extra_cols)``.
    """
    if not pairs:
        raise ValueError("At least one pair of areas is needed")
    pair_array = F.array(*[F.struct(*_pair_columns(*pair)) for pair in pairs])
    with_pairs = sightings.select("*", F.inline(pair_array))
    return with_pairs.selectExpr(
        "climac",
        "from_area",
        "to_area",
        "time",
        "area_id = from_area AS in_from",
        "area_id = to_area AS in_to",
        *extra_cols,
    ).filter("in_from OR in_to")


def merge_pair_sightings(pair_sightings: DataFrame) -> DataFrame:
    """Merge :func:`match_sightings_to_pairs` output into one row per device, pair and time."""
    return pair_sightings.groupBy("climac", "from_area", "to_area", "time").agg(
        F.max("in_from").alias("in_from"), F.max("in_to").alias("in_to")
    )


def timed_passages(
    sightings: DataFrame, pairs: Sequence[AreaPair], limit: int = HOUR
) -> DataFrame:
    """Return every direct transition from a sighting in a pair's origin to one in its destination.

    Unlike route matching, this ignores earlier sightings, so a device may have multiple passages.
    """
    keys = ["climac", "from_area", "to_area"]
    pair_sightings = merge_pair_sightings(match_sightings_to_pairs(sightings, pairs))
    return (
        with_lag_within_gap(pair_sightings, keys, ["in_from"], limit)
        .filter("in_to AND previous.in_from")
        .select(
            *keys,
            to_timestamp("previous.time").alias("left_at"),
            to_timestamp("time").alias("arrived_at"),
            F.expr("time - previous.time AS seconds"),
        )
    )


def _pair_columns(from_area: int, to_area: int) -> list[Column]:
    return [
        F.lit(from_area).cast("long").alias("from_area"),
        F.lit(to_area).cast("long").alias("to_area"),
    ]
