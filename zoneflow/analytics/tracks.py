"""Device tracks: distance walked, and presence after smoothing or interpolation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.files import get_input_bytes
from zoneflow.functions.dwell import PING_SECONDS, stay_columns
from zoneflow.functions.geometry import squared_length
from zoneflow.functions.times import HOUR
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.ordering import (
    time_block_window,
    with_bounded_window_columns,
    with_lag_within_gap,
)
from zoneflow.operators.presence import overall_aggregates

# Maximum gap, in seconds, over which movement between two fixes is assumed to be a straight line.
MAX_LEG_SECONDS = 300

# About a million stored pings, which a task can aggregate without spilling.
INPUT_BYTES_PER_TASK = 12 * 1024 * 1024


def aggregate_by_device_time(points: DataFrame, *aggregates: Column) -> DataFrame:
    """Group pings by ``climac`` and ``time`` and apply ``aggregates``.

    Partitioning by device and hour lets a downstream per-device aggregation shuffle one partial
    result instead of every timestamp. A shared address (hot key) is still spread across partitions.
    """
    # An explicit count stops AQE from coalescing into a few partitions with large hash tables.
    shuffle_partitions = int(
        points.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        shuffle_partitions, get_input_bytes(points) // INPUT_BYTES_PER_TASK
    )
    with_hour = points.withColumn("_hour", F.floor(F.col("time") / HOUR))
    repartitioned = with_hour.repartition(n_partitions, "climac", "_hour")
    return (
        repartitioned.groupBy("climac", "_hour", "time").agg(*aggregates).drop("_hour")
    )


def deduplicate_to_fixes(points: DataFrame) -> DataFrame:
    """Deduplicate to one ``(climac, time, x, y)`` per device and time, keeping the max ``ping_id``.

    An address has at most one fix per second, regardless of how many pings it sends.
    """
    latest_coords = [F.max_by(axis, "ping_id").alias(axis) for axis in "xy"]
    return aggregate_by_device_time(points.filter("x IS NOT NULL"), *latest_coords)


def compute_legs(points: DataFrame, max_seconds: int = MAX_LEG_SECONDS) -> DataFrame:
    """Return each fix with its ``previous`` fix and the deltas ``dx``, ``dy`` and ``dt``.

    All four are null at the start of a track and after a gap of more than ``max_seconds``.
    """
    return with_lag_within_gap(
        deduplicate_to_fixes(points), ["climac"], ["x", "y"], max_seconds
    ).selectExpr(
        "*",
        "x - previous.x AS dx",
        "y - previous.y AS dy",
        "time - previous.time AS dt",
    )


def device_track_summary(points: DataFrame, max_speed: float = 3.0) -> DataFrame:
    """Compute metres walked and walking speed per device.

    Legs faster than ``max_speed`` are excluded and counted as jumps.
    """
    squared_distance = squared_length(F.col("dx"), F.col("dy"))
    dt = F.col("dt")
    is_jump = squared_distance > max_speed**2 * dt * dt
    return (
        compute_legs(points)
        .groupBy("climac")
        .agg(
            F.count("*").alias("n_fixes"),
            F.count_if(is_jump).alias("n_jumps"),
            F.sum(F.when(~is_jump, F.sqrt(squared_distance)).otherwise(0.0)).alias(
                "metres"
            ),
            F.sum(F.when(~is_jump, dt).otherwise(0)).alias("seconds"),
        )
        .withColumn("speed", F.try_divide("metres", "seconds"))
    )


def smoothed_presence(
    points: DataFrame, index: AreaIndex, half_window: int = 60
) -> DataFrame:
    """Compute presence after a rolling median over ``half_window`` seconds either side of each fix.

    This stops a single outlier from counting as a visit to an area. ``n_changed`` counts the
    fixes that smoothing moved into the area.
    """
    rolling_window = time_block_window(["climac"]).rangeBetween(
        -half_window, half_window
    )
    window_columns = {
        f"{axis}s": F.collect_list(axis).over(rolling_window) for axis in "xy"
    }
    smoothed = with_bounded_window_columns(
        deduplicate_to_fixes(points),
        window_columns,
        before=half_window,
        after=half_window,
    ).selectExpr(
        "climac",
        "time",
        "x AS raw_x",
        "y AS raw_y",
        *[f"sort_array({axis}s)[(size({axis}s) - 1) DIV 2] AS {axis}" for axis in "xy"],
    )
    with_raw_coords = index.join(smoothed).selectExpr(
        "climac", "time", "area_id", "raw_x AS x", "raw_y AS y"
    )
    return (
        index.with_inside(with_raw_coords)
        .groupBy("climac", "area_id")
        .agg(*overall_aggregates(), F.count_if(~F.col("inside")).alias("n_changed"))
        .select(
            "climac",
            "area_id",
            F.col("n_pings").alias("n_fixes"),
            *stay_columns(),
            "n_changed",
        )
    )


def compute_gap_filled_presence(points: DataFrame, index: AreaIndex) -> DataFrame:
    """Compute presence after linearly interpolating the missing pings on each leg."""
    # Explode each fix into itself (step 0) and the interpolated points that precede it.
    n_filled = F.coalesce(F.ceil(F.col("dt") / PING_SECONDS) - 1, F.lit(0))
    is_filled = F.col("step") > 0
    elapsed = F.col("step") * PING_SECONDS

    def interpolate(name: str, offset: Column) -> Column:
        return (
            F.when(is_filled, F.col(f"previous.{name}") + offset)
            .otherwise(F.col(name))
            .alias(name)
        )

    track = (
        compute_legs(points)
        .withColumn("step", F.explode(F.sequence(F.lit(0), n_filled)))
        .select(
            "climac",
            is_filled.alias("filled"),
            interpolate("time", elapsed),
            *[
                interpolate(axis, F.col(f"d{axis}") * elapsed / F.col("dt"))
                for axis in "xy"
            ],
        )
    )
    return (
        index.join(track)
        .groupBy("climac", "area_id")
        .agg(*overall_aggregates(), F.count_if("filled").alias("n_filled"))
        .select(
            "climac",
            "area_id",
            F.expr("n_pings - n_filled AS n_fixes"),
            "n_filled",
            *stay_columns(),
        )
    )
