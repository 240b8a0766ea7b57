"""Chart data from saved results: hourly arrivals and value counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, TimestampNTZType

from zoneflow.functions.slots import slot_column_names, get_slots_from_columns
from zoneflow.functions.times import timestamp_literal, truncate_to_hour
from zoneflow.operators.ordering import number_rows
from zoneflow.parameters import ALL_TIME, TimeRange


def filter_by_origin_interval(results: DataFrame, time_range: TimeRange) -> DataFrame:
    """Keep rows whose slot 1 stay lies entirely within the range. Later slots are not checked."""
    if not time_range.is_bounded:
        return results
    return results.filter(
        (F.col("area1_first_seen") >= timestamp_literal(time_range.start))
        & (F.col("area1_last_seen") <= timestamp_literal(time_range.end))
    )


def first_seen_columns(results: DataFrame) -> list[str]:
    """Return the names of the ``first_seen`` columns, for any number of slots."""
    return [name for name in results.columns if "first_seen" in name]


def arrival_hours(
    results: DataFrame, time_range: TimeRange = ALL_TIME, case_id: int | None = None
) -> DataFrame:
    """Return the first-seen timestamps of the saved results in a range, truncated to the hour.

    Without ``case_id``, rows from all cases are included regardless of their routes.
    """
    if case_id is not None:
        results = results.filter(F.col("case_id") == case_id)
    hours = [
        truncate_to_hour(F.col(name)).alias(name)
        for name in first_seen_columns(results)
    ]
    if not hours:
        raise ValueError(f"No first_seen column among {results.columns}")
    return filter_by_origin_interval(results, time_range).select(hours)


def hourly_arrivals(
    results: DataFrame, time_range: TimeRange = ALL_TIME, case_id: int | None = None
) -> DataFrame:
    """Return the arrival profile: first-seen counts by column and calendar hour, in chart order."""
    counts = value_counts_by_column(arrival_hours(results, time_range, case_id))
    return sort_for_chart(counts).withColumnRenamed("value", "hour")


def value_counts_by_column(df: DataFrame) -> DataFrame:
    """Count non-null values as ``(column_name, value, n)``. All columns must share a type."""
    values = df.unpivot([], df.columns, "column_name", "value").filter(
        "value IS NOT NULL"
    )
    return values.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def sort_for_chart(counts: DataFrame) -> DataFrame:
    """Sort counts in display order: by column and value, not by frequency."""
    return counts.orderBy("column_name", "value")


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count one column's non-null values as ``(value, n, bar_no)``, numbered in value order."""
    if column not in df.columns:
        raise ValueError(f"Unknown column {column!r}; the table has {df.columns}")
    values = df.select(F.col(column).alias("value")).filter("value IS NOT NULL")
    bins = number_rows(
        values.groupBy("value").agg(F.count("*").alias("n")), ["value"], "bar_no"
    )
    return bins.withColumn("bar_no", F.col("bar_no").cast("int"))


def build_chart_data(
    results: DataFrame, columns: Sequence[str] = (), time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Compute histogram bins for the given columns (default: all slot columns) in one scan.

    A bin's value is in ``hour`` for timestamps, ``total`` for integers and ``category`` otherwise.
    ``bar_no`` numbers each column's bins in value order, and ``n`` is the bin's row count.
    """
    defaults = slot_column_names(
        max(get_slots_from_columns(results.columns), default=0)
    )
    columns = list(dict.fromkeys(columns)) or [
        name for name in defaults if name in results.columns
    ]
    if not columns or not set(columns) <= set(results.columns):
        raise ValueError(
            f"Unknown column among {columns}; the table has {results.columns}"
        )
    values = F.inline(
        F.array(*[_build_bin_struct(results.schema[name]) for name in columns])
    )
    keys = ["column_name", "hour", "total", "category"]
    non_null = (
        filter_by_origin_interval(results, time_range)
        .select(values)
        .dropna("all", subset=keys[1:])
    )
    bins = number_rows(
        non_null.groupBy(*keys).agg(F.count("*").alias("n")), keys, "number"
    )
    # Safe to broadcast: one row per selected column.
    offsets = F.broadcast(
        bins.groupBy("column_name").agg(F.min("number").alias("first"))
    )
    return bins.join(offsets, "column_name").selectExpr(
        "column_name", "int(number - first + 1) AS bar_no", *keys[1:], "n"
    )


def _build_bin_struct(field: StructField) -> Column:
    value, null = F.col(field.name), F.lit(None)
    is_timestamp = isinstance(field.dataType, TimestampNTZType)
    is_integer = isinstance(field.dataType, IntegralType)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        (truncate_to_hour(value) if is_timestamp else null)
        .cast("timestamp_ntz")
        .alias("hour"),
        (value if is_integer else null).cast("long").alias("total"),
        (null if is_timestamp or is_integer else value)
        .cast("string")
        .alias("category"),
    )
