"""Device reports: cohort retention and detection of stationary devices and shared addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.analytics.tracks import aggregate_by_device_time
from zoneflow.functions.times import to_day
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.quantiles import compute_lower_medians
from zoneflow.workspace import materialize

# A stationary device is seen on at least STATIONARY_DAYS days, with at least STATIONARY_PERCENT
# percent of its pings within STATIONARY_METRES of its median position.
STATIONARY_DAYS = 3
STATIONARY_PERCENT = 90
STATIONARY_METRES = 5

# A shared address has at least MIN_SPLIT_TIMESTAMPS timestamps with pings over SPLIT_METRES apart.
MIN_SPLIT_TIMESTAMPS = 3
SPLIT_METRES = 50


def returning_devices(pings: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of devices grouped by the day they were first seen."""
    device_days = pings.select("climac", to_day(F.col("time")).alias("day")).distinct()
    cohort_size = F.max("n_devices").over(Window.partitionBy("first_day"))
    return (
        device_days.withColumn(
            "first_day", F.min("day").over(Window.partitionBy("climac"))
        )
        .groupBy("first_day", F.datediff("day", "first_day").alias("days_later"))
        .agg(F.count("*").alias("n_devices"))
        .withColumn("share", F.col("n_devices") / cohort_size)
    )


def suspect_devices(points: DataFrame) -> DataFrame:
    """Return the addresses that belong to stationary devices or are shared by several phones.

    A first pass filters out nearly all devices using counts alone. The exact median position
    (``home_x``, ``home_y``) and the share of pings near it are computed only for the rest.
    """
    located_pings = points.filter("x IS NOT NULL")
    is_shared = F.col("n_split_times") >= MIN_SPLIT_TIMESTAMPS
    has_min_days = F.col("n_days") >= STATIONARY_DAYS
    candidates = materialize(
        _compute_device_stats(located_pings).filter(is_shared | has_min_days)
    )
    candidate_pings = join_lookup(
        located_pings, candidates.select("climac"), ["climac"], "semi"
    )
    position_counts = materialize(
        candidate_pings.groupBy("climac", "x", "y").agg(F.count("*").alias("n"))
    )

    axis_values = position_counts.unpivot(["climac", "n"], ["x", "y"], "axis", "value")
    median_positions = materialize(
        compute_lower_medians(
            axis_values, ["climac", "axis"], "value", "n", bucket_width=0.25
        )
        .groupBy("climac")
        .agg(
            *[
                F.expr(f"max(IF(axis = '{axis}', median, NULL)) AS home_{axis}")
                for axis in "xy"
            ]
        )
    )
    distance_to_median = F.expr("greatest(abs(x - home_x), abs(y - home_y))")
    near_median_counts = (
        join_lookup(position_counts, median_positions, ["climac"])
        .groupBy("climac", "home_x", "home_y")
        .agg(
            F.sum(
                F.when(distance_to_median <= STATIONARY_METRES, F.col("n")).otherwise(0)
            ).alias("n_home")
        )
    )
    is_mostly_near_median = 100 * F.col("n_home") >= STATIONARY_PERCENT * F.col(
        "n_pings"
    )
    return (
        candidates.join(near_median_counts, "climac")
        .select(
            "climac",
            "n_pings",
            "n_days",
            "home_x",
            "home_y",
            "n_split_times",
            (has_min_days & is_mostly_near_median).alias("stationary"),
            is_shared.alias("shared"),
        )
        .filter("stationary OR shared")
    )


def exclude_suspect_devices(points: DataFrame) -> DataFrame:
    """Filter out pings from stationary devices and shared addresses."""
    suspects = materialize(suspect_devices(points).select("climac"))
    return join_lookup(points, suspects, ["climac"], "anti")


def find_shared_addresses(points: DataFrame) -> DataFrame:
    """Return the ``climac`` of each address used by several phones at the same time."""
    device_stats = _compute_device_stats(points.filter("x IS NOT NULL"))
    return device_stats.filter(F.col("n_split_times") >= MIN_SPLIT_TIMESTAMPS).select(
        "climac"
    )


def _compute_device_stats(located_pings: DataFrame) -> DataFrame:
    spread = F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    return (
        aggregate_by_device_time(
            located_pings,
            F.count("*").alias("n"),
            (spread > SPLIT_METRES).alias("split"),
        )
        .groupBy("climac")
        .agg(
            F.sum("n").alias("n_pings"),
            F.count_distinct(to_day(F.col("time"))).alias("n_days"),
            F.count_if("split").alias("n_split_times"),
        )
    )
