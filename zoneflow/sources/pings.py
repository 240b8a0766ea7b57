"""Normalize pings from any collection to the input schema shared by all jobs.

A ping DataFrame has ``climac`` (device ID, string or integer), ``time`` (epoch seconds, integer or
fractional) and ``position`` (string, struct or map). Other columns are passed through. Sources
partitioned by day also have ``day``, the UTC date of ``time``, which enables partition pruning.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.positions import with_point
from zoneflow.functions.times import to_day
from zoneflow.parameters import ALL_TIME, TimeRange
from zoneflow.sources import schemas

# 2100-01-01. Later timestamps are invalid, usually milliseconds stored as seconds.
MAX_EPOCH_SECONDS = 4_102_444_800


def normalize_ping_columns(
    df: DataFrame,
    device: str = "climac",
    time: str = "window_start",
    position: str = "position",
) -> DataFrame:
    """Rename a collection's device, time and position columns to the standard ping names."""
    return df.withColumnsRenamed({device: "climac", time: "time", position: "position"})


def read_collection(
    spark: SparkSession,
    path: str | None = None,
    source_format: str = "parquet",
    schema: str = schemas.COLLECTION_SCHEMA,
    **options: str,
) -> DataFrame:
    """Read the three ping fields from files, or from a connector given its format and options."""
    df = spark.read.format(source_format).schema(schema).options(**options).load(path)
    return normalize_ping_columns(df, "CLIMAC", "WINDOW_START", "POSITION").select(
        "climac", "time", "position"
    )


def has_valid_time() -> Column:
    """Return a predicate for pings whose timestamp is non-null and within the valid range."""
    return F.expr(f"time IS NOT NULL AND time > 0 AND time < {MAX_EPOCH_SECONDS}")


def is_valid_ping() -> Column:
    """Return a predicate for pings with a device ID and a valid timestamp. Position is optional."""
    return F.col("climac").isNotNull() & has_valid_time()


def prune_day_partitions(pings: DataFrame, time_range: TimeRange) -> DataFrame:
    """Skip partitions outside the time range if the pings are partitioned by day."""
    if ("day", "date") not in pings.dtypes or not time_range.is_bounded:
        return pings
    first_day, last_day = (
        to_day(F.lit(bound)) for bound in (time_range.start, time_range.end)
    )
    return pings.filter(
        F.col("day").between(first_day, last_day) | F.col("day").isNull()
    )


def filter_by_time_range(pings: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return pings with a valid timestamp in the time range, with or without a device ID."""
    is_in_range = has_valid_time() & time_range.contains(F.col("time"))
    return prune_day_partitions(pings, time_range).filter(is_in_range)


def filter_valid_pings(pings: DataFrame, time_range: TimeRange = ALL_TIME) -> DataFrame:
    """Return the valid pings in the time range without decoding their positions."""
    return filter_by_time_range(pings, time_range).filter(F.col("climac").isNotNull())


def decode_valid_points(
    pings: DataFrame, time_range: TimeRange = ALL_TIME, *, strict: bool = False
) -> DataFrame:
    """Return the valid pings in the time range with positions decoded into ``x`` and ``y``.

    A missing or invalid position yields null coordinates, or fails the job if ``strict`` is set.
    """
    return with_point(
        filter_valid_pings(pings, time_range), required=F.lit(True) if strict else None
    )
