"""Movement between all areas of a site, without a predefined route.

Most reports here are based on first arrivals. A device has at most one per area, so its collected
array is bounded by the number of areas, regardless of how many pings it sends.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.analytics.tracks import deduplicate_to_fixes
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.ordering import BLOCK_SECONDS, with_lag, with_lag_within_gap
from zoneflow.operators.presence import first_arrivals
from zoneflow.operators.quantiles import compute_exact_quantiles
from zoneflow.operators.sessions import VISIT_GAP_SECONDS
from zoneflow.workspace import materialize

AREA_PAIR_KEYS = ["from_area", "to_area"]


def build_itineraries(sightings: DataFrame) -> DataFrame:
    """Collect each device's ``(first, area_id)`` into ``stops``, sorted by arrival then area id."""
    stops = F.sort_array(F.collect_list(F.struct("first", "area_id")))
    return first_arrivals(sightings).groupBy("climac").agg(stops.alias("stops"))


def get_itinerary_steps(sightings: DataFrame) -> DataFrame:
    """Return ``(from_area, to_area, seconds)`` from each stop to the next.

    ``to_area`` and ``seconds`` are null for the last stop.
    """
    return _explode_stops(sightings).selectExpr(
        "stop.area_id AS from_area",
        "get(stops, at + 1).area_id AS to_area",
        "get(stops, at + 1).first - stop.first AS seconds",
    )


def get_onward_transits(sightings: DataFrame) -> DataFrame:
    """Return ``(from_area, to_area, seconds)`` from each stop to itself and strictly later ones."""
    return (
        _explode_stops(sightings)
        .selectExpr("stop", "explode(slice(stops, at + 1, size(stops))) AS later")
        .filter("later.first > stop.first OR later.area_id = stop.area_id")
        .selectExpr(
            "stop.area_id AS from_area",
            "later.area_id AS to_area",
            "later.first - stop.first AS seconds",
        )
    )


def _explode_stops(sightings: DataFrame) -> DataFrame:
    return build_itineraries(sightings).selectExpr(
        "stops", "posexplode(stops) AS (at, stop)"
    )


def origin_destination_matrix(sightings: DataFrame) -> DataFrame:
    """Return device counts and transit times for each ordered area pair with a transit."""
    pair_stats = compute_exact_quantiles(
        get_onward_transits(sightings),
        AREA_PAIR_KEYS,
        "seconds",
        {"median_seconds": 0.5},
    )
    # An area's self-pair counts all its visitors, so it is always the maximum for that origin.
    n_visitors = F.max("n").over(Window.partitionBy("from_area"))
    return pair_stats.select(
        *AREA_PAIR_KEYS,
        F.col("n").alias("n_devices"),
        (F.col("n") / n_visitors).alias("share"),
        F.col("min").alias("min_seconds"),
        F.col("mean").alias("mean_seconds"),
        "median_seconds",
    ).filter("from_area != to_area")


def compare_transits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare transit times per area pair between the sightings of two periods.

    Returns exact medians and a Mann-Whitney U test for each pair with transits in both periods.
    ``slower_share`` is the probability that an ``after`` transit is longer than a ``before`` one,
    with ties counting half. ``z_score`` is its tie-corrected distance from 0.5 in standard
    deviations, or null if all transits are equal. To avoid a cross join, the statistics come from
    cumulative sums over a histogram, whose size is bounded by the data's time range.
    """
    periods = {"before": before, "after": after}
    before_transits, after_transits = (
        get_onward_transits(df).withColumn("side", F.lit(period))
        for period, df in periods.items()
    )
    histogram = (
        before_transits.union(after_transits)
        .filter("from_area != to_area")
        .groupBy(*AREA_PAIR_KEYS, "seconds")
        .agg(*[F.count_if(F.col("side") == period).alias(period) for period in periods])
    )
    cumulative_window = Window.partitionBy(*AREA_PAIR_KEYS).orderBy("seconds")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_sums = {
        f"{period}_{suffix}": F.sum(period).over(window)
        for period in periods
        for suffix, window in (("up_to", cumulative_window), ("total", full_window))
    }

    def median(period: str) -> Column:
        lower = f"min(IF(2 * {period}_up_to >= {period}_total, seconds, NULL))"
        upper = f"min(IF(2 * {period}_up_to > {period}_total, seconds, NULL))"
        return F.expr(f"({lower} + {upper}) / 2 AS median_{period}")

    # Cast counts to double before multiplying, as their cubes can overflow 64-bit integers.
    n_pairs = F.expr("double(n_before) * n_after")
    n = F.expr("double(n_before + n_after)")
    variance = n_pairs / 12 * (n + 1 - F.col("ties") / (n * (n - 1)))
    z_score = F.when(
        F.col("n_values") > 1, (F.col("u") - n_pairs / 2) / F.sqrt(variance)
    )
    return (
        histogram.withColumns(window_sums)
        .groupBy(*AREA_PAIR_KEYS)
        .agg(
            *[F.sum(period).alias(f"n_{period}") for period in periods],
            *map(median, periods),
            F.expr("sum(after * (before_up_to - before / 2)) AS u"),
            F.expr("sum(pow(before + after, 3) - (before + after)) AS ties"),
            F.count("*").alias("n_values"),
        )
        .filter("n_before > 0 AND n_after > 0")
        .withColumns({"slower_share": F.col("u") / n_pairs, "z_score": z_score})
        .drop("u", "ties", "n_values")
    )


def top_routes(sightings: DataFrame, n_routes: int = 100) -> DataFrame:
    """Return the most frequent sequences of three consecutive stops, as candidates for cases."""
    area_cols = ["first_area", "second_area", "third_area"]
    routes = (
        _explode_stops(sightings)
        .selectExpr("stop AS a", "get(stops, at + 1) AS b", "get(stops, at + 2) AS c")
        .filter("a.first < b.first AND b.first < c.first")
        .groupBy(
            *[
                F.col(f"{stop}.area_id").alias(name)
                for stop, name in zip("abc", area_cols)
            ]
        )
        .agg(
            F.count("*").alias("n_devices"),
            F.expr("avg(c.first - a.first) AS mean_seconds"),
        )
    )
    sort_cols = [F.desc("n_devices"), *area_cols]
    rank = F.row_number().over(Window.orderBy(*sort_cols))
    return (
        routes.orderBy(*sort_cols).limit(n_routes).select(rank.alias("route_rank"), "*")
    )


def area_moves(
    points: DataFrame, index: AreaIndex, max_gap: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Return the count, distinct devices and median duration of direct moves between areas.

    Each fix is assigned to the smallest area that contains it. A move lasts from the start of one
    stay to the start of the next, and only counts if the stays are at most ``max_gap`` seconds
    apart.
    """
    fix_areas = (
        index.join_with_size(deduplicate_to_fixes(points))
        .groupBy("climac", "time")
        .agg(F.min_by("area_id", F.struct("box_size", "area_id")).alias("place"))
    )
    stays = materialize(
        with_lag_within_gap(fix_areas, ["climac"], ["place"], max_gap)
        .filter("previous IS NULL OR previous.place != place")
        .selectExpr("climac", "time", "previous.place AS from_area", "place AS to_area")
    )
    moves = materialize(
        with_lag(stays, ["climac"], "time", [], BLOCK_SECONDS)
        .filter("from_area IS NOT NULL")
        .selectExpr("climac", *AREA_PAIR_KEYS, "time - previous.time AS seconds")
    )
    device_counts = moves.groupBy(*AREA_PAIR_KEYS).agg(
        F.count_distinct("climac").alias("n_devices")
    )
    duration_stats = compute_exact_quantiles(
        moves, AREA_PAIR_KEYS, "seconds", {"median_seconds": 0.5}
    )
    return duration_stats.join(device_counts, AREA_PAIR_KEYS).selectExpr(
        *AREA_PAIR_KEYS, "n AS n_moves", "n_devices", "median_seconds"
    )


def frequent_area_sets(
    sightings: DataFrame, min_devices: int = 10, min_percent: float = 1
) -> DataFrame:
    """Find frequent itemsets of two or more areas visited by the same devices, using FP-growth.

    ``lift`` is the ratio of an itemset's support to the support expected under independent visits.
    """
    device_areas = sightings.select("climac", "area_id").distinct()
    baskets = materialize(
        device_areas.groupBy("climac").agg(F.collect_list("area_id").alias("items"))
    )
    n_devices = max(baskets.count(), 1)
    min_count = max(min_devices, math.ceil(n_devices * min_percent / 100))
    # Subtract 0.5 so that rounding in minSupport cannot drop an itemset at the threshold.
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / n_devices, 1.0),
        numPartitions=baskets.sparkSession.sparkContext.defaultParallelism,
    )
    itemsets = materialize(
        fp_growth.fit(baskets).freqItemsets.filter(F.col("freq") >= min_count)
    )
    area_support = itemsets.filter(F.size("items") == 1).select(
        F.explode("items").alias("area_id"), (F.col("freq") / n_devices).alias("share")
    )
    exploded_itemsets = itemsets.filter(F.size("items") > 1).select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
            "area_ids"
        ),
        F.size("items").alias("n_areas"),
        F.col("freq").alias("n_devices"),
        F.explode("items").alias("area_id"),
    )
    return (
        join_lookup(exploded_itemsets, area_support, ["area_id"])
        .groupBy("area_ids", "n_areas", "n_devices")
        .agg((F.col("n_devices") / n_devices / F.product("share")).alias("lift"))
    )
