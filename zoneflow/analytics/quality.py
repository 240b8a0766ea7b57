"""Daily data quality metrics for a ping collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.positions import with_point
from zoneflow.functions.times import HOUR, to_epoch
from zoneflow.operators.area_index import AreaIndex
from zoneflow.sources.pings import has_valid_time, is_valid_ping

PINGS_PER_TASK = 400_000


def ping_quality_report(
    pings: DataFrame,
    index: AreaIndex,
    max_delay: int = HOUR,
    pings_per_task: int = PINGS_PER_TASK,
) -> DataFrame:
    """Count the pings that fail each quality check per ingestion day. A ping may fail several.

    A duplicate has the same device, time and position as a ping with a lower id, stored on any day.
    Nearly all pings are unique, so deduplication runs only after the shuffle, in partitions of about
    ``pings_per_task`` rows. This bounds task memory and does not affect the result.
    """
    day = F.col("stored_at").cast("date")
    checks = {
        "n_pings": F.lit(True),
        "n_no_device": F.col("climac").isNull(),
        "n_bad_time": ~has_valid_time(),
        "n_no_point": F.col("x").isNull(),
        "n_late": is_valid_ping()
        & (to_epoch(F.col("stored_at")) - F.col("time") > max_delay),
    }
    check_counts = (
        index.repeat_outside(with_point(pings))
        .groupBy(day.alias("day"), "climac")
        .agg(
            *[
                F.count_if(~F.col("outside") & check).alias(name)
                for name, check in checks.items()
            ],
            F.count_if("outside").alias("n_outside"),
        )
        .groupBy("day")
        .agg(
            *[F.sum(name).alias(name) for name in (*checks, "n_outside")],
            F.count("climac").alias("n_devices"),
        )
    )
    dedup_keys = ["climac", "time", "position"]
    n_partitions = (
        pings.sparkSession.sparkContext.defaultParallelism
        + pings.count() // pings_per_task
    )
    unique_counts = (
        pings.repartition(n_partitions, *dedup_keys)
        .groupBy(*dedup_keys)
        .agg(F.min_by(day, "ping_id").alias("day"))
        .groupBy("day")
        .agg(F.count("*").alias("n_originals"))
    )
    return check_counts.join(unique_counts, "day", "left").selectExpr(
        "day",
        "n_pings",
        "n_no_device",
        "n_bad_time",
        "n_no_point",
        "n_outside",
        "n_late",
        "n_pings - nvl(n_originals, 0) AS n_repeats",
        "n_devices",
    )
