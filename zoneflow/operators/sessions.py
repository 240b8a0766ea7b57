"""Sessionize each key's pings into visits, trips or other sessions by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.slots import slot_numbers
from zoneflow.operators.presence import overall_aggregates, slot_aggregates

# Maximum inactivity gaps, in seconds, within a visit to an area and within a trip to the site.
VISIT_GAP_SECONDS = 300
TRIP_GAP_SECONDS = 14_400


def sessions(
    df: DataFrame, keys: Sequence[str], max_gap: int, n_slots: int = 0
) -> DataFrame:
    """Return one row per session with a 1-based ``session_no``, ``first``, ``last``, ``n_pings``.

    ``silence`` is the gap in seconds since the previous session, or null for a key's first session.

    A session ends when consecutive pings are more than ``max_gap`` seconds apart. This cannot
    happen within a time bucket of ``max_gap`` seconds, so pings are pre-aggregated to one row per
    bucket. The rows the window sorts per key are then bounded by time span rather than ping count.

    For pings flagged by a route, pass ``n_slots`` to add each session's slot aggregates.
    """
    buckets = df.groupBy(*keys, F.floor(F.col("time") / max_gap).alias("period")).agg(
        *overall_aggregates(), *slot_aggregates(n_slots)
    )
    agg_cols = [("first", "last", "n_pings")]
    agg_cols += [
        (f"first_{slot}", f"last_{slot}", f"n_{slot}") for slot in slot_numbers(n_slots)
    ]
    agg_funcs = (F.min, F.max, F.sum)
    agg_exprs = [
        func(name).alias(name)
        for cols in agg_cols
        for func, name in zip(agg_funcs, cols)
    ]
    numbered = with_session_number(buckets, keys, max_gap)
    return numbered.groupBy(*keys, "session_no").agg(
        *agg_exprs, F.max("silence").alias("silence")
    )


def with_session_number(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``session_no`` to ``(first, last)`` intervals.

    Intervals may overlap but must not contain a gap longer than ``max_gap``. An interval that
    follows such a gap gets the gap's length in ``silence``; for all others it is null.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("silence", F.col("first") - previous_max_end)
        .withColumn("silence", F.when(F.col("silence") > max_gap, F.col("silence")))
        .withColumn("session_no", (1 + F.count("silence").over(window)).cast("int"))
    )
