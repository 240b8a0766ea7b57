"""Approximate aggregates from mergeable sketches, whose size is independent of the device count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.analytics.flows import AREA_PAIR_KEYS, get_onward_transits
from zoneflow.functions.times import to_day
from zoneflow.operators.joins import join_lookup, estimate_size_bytes
from zoneflow.operators.ordering import number_rows
from zoneflow.workspace import materialize

# Sketches keep 2^14 registers or hashes, for a standard error of about 0.8%.
PRECISION_BITS = 14


def _device_hash() -> Column:
    """Hash the device id, because sketches skip the empty string, which is a valid id."""
    return F.xxhash64("climac")


def build_daily_visitor_sketches(sightings: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of at most about 8 KB per area and day."""
    return sightings.groupBy("area_id", to_day(F.col("time")).alias("day")).agg(
        F.hll_sketch_agg(_device_hash(), PRECISION_BITS).alias("sketch")
    )


def roll_up_visitors(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct device estimates per area-day, area, day and overall."""
    levels = F.array(*map(F.lit, ("area_day", "area", "day", "all")))
    return (
        sketches.cube("area_id", "day")
        .agg(
            F.grouping_id().cast("int").alias("level_no"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_devices"),
        )
        .select(
            levels[F.col("level_no")].alias("level"), "area_id", "day", "approx_devices"
        )
    )


def estimate_visitor_overlap(sightings: DataFrame) -> DataFrame:
    """Estimate the device intersection and union sizes for each pair of visited areas.

    Theta sketches avoid a self-join on devices, so the cost after the scan depends only on the
    number of areas.
    """
    sketches = materialize(
        sightings.groupBy("area_id")
        .agg(F.theta_sketch_agg(_device_hash(), PRECISION_BITS).alias("sketch"))
        .withColumn("n", F.theta_sketch_estimate("sketch"))
    )
    numbered_sketches = number_rows(sketches, ["area_id"], "no")
    n_areas = sketches.count()
    pairs = (
        sketches.sparkSession.range(1, max(n_areas, 1))
        .selectExpr("id AS no_a", f"explode(sequence(id + 1, {n_areas})) AS no_b")
        .repartition(
            sketches.sparkSession.sparkContext.defaultParallelism, "no_a", "no_b"
        )
    )
    n_bytes = estimate_size_bytes(sketches)
    for side in "ab":
        lookup = numbered_sketches.toDF(
            f"area_{side}", f"sketch_{side}", f"n_{side}", f"no_{side}"
        )
        pairs = join_lookup(pairs, lookup, [f"no_{side}"], lookup_bytes=n_bytes)
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    capped_overlap = F.least(overlap, "n_a", "n_b")
    return pairs.withColumn("approx_both", capped_overlap).selectExpr(
        "area_a", "area_b", "approx_both", "n_a + n_b - approx_both AS approx_either"
    )


def estimate_transit_quantiles(sightings: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate p50, p90 and p99 transit times per ordered area pair, with rank error 1/accuracy."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    estimates = F.percentile_approx("seconds", list(quantiles.values()), accuracy)
    return (
        get_onward_transits(sightings)
        .filter("seconds > 0")
        .groupBy(*AREA_PAIR_KEYS)
        .agg(F.count("*").alias("n_devices"), estimates.alias("estimates"))
        .select(
            *AREA_PAIR_KEYS,
            "n_devices",
            *[F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def find_heavy_hitters(sightings: DataFrame, share: float = 0.01) -> DataFrame:
    """Find addresses that send at least ``share`` of an area's pings, via a frequent-items sketch.

    The count error is under a quarter of ``share``, so every such address is reported and no
    address below half of ``share`` is.
    """
    k = round(2 / share)
    top_k = F.expr(f"approx_top_k(climac, {k}, {10 * k})")
    return (
        sightings.groupBy("area_id")
        .agg(F.count("*").alias("area_pings"), top_k.alias("heaviest"))
        .select(
            "area_id",
            F.inline("heaviest").alias("climac", "approx_pings"),
            "area_pings",
        )
        .filter(F.col("approx_pings") >= 0.75 * share * F.col("area_pings"))
    )
