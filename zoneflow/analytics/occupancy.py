"""Area usage over time: visits, dwell category distribution, occupancy and flow."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.dwell import (
    DWELL_CATEGORIES,
    PING_SECONDS,
    dwell_category,
    dwell_minutes_sql,
)
from zoneflow.functions.geometry import cells_between
from zoneflow.functions.times import DAY, HOUR, MINUTE, floor_to, to_day, to_timestamp
from zoneflow.operators.sessions import VISIT_GAP_SECONDS, sessions
from zoneflow.parameters import TimeRange

_VISITOR_KEYS = ["climac", "area_id"]


def area_visits(sightings: DataFrame, max_gap: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Sessionize sightings into visits per device and area, with the gap before each visit."""
    return sessions(sightings, _VISITOR_KEYS, max_gap).select(
        *_VISITOR_KEYS,
        F.col("session_no").alias("visit_no"),
        to_timestamp("first").alias("first_seen"),
        to_timestamp("last").alias("last_seen"),
        "n_pings",
        (F.col("last") - F.col("first") + PING_SECONDS).alias("seconds"),
        F.col("silence").alias("away_seconds"),
    )


def dwell_category_mix(sightings: DataFrame) -> DataFrame:
    """Break down visitors by dwell category per area and day, including empty categories."""
    dwells = (
        sightings.groupBy(*_VISITOR_KEYS, to_day(F.col("time")).alias("day"))
        .agg(F.expr(dwell_minutes_sql("count(*)")).alias("total"))
        .withColumn("category", dwell_category("total"))
    )

    def aggregate_category(label: str) -> Column:
        in_category = F.col("category") == label
        return F.struct(
            F.lit(label).alias("category"),
            F.count_if(in_category).alias("n_devices"),
            F.sum(F.when(in_category, F.col("total")).otherwise(0)).alias("minutes"),
        )

    return (
        dwells.groupBy("area_id", "day")
        .agg(
            F.count("*").alias("n_all"),
            F.array(*map(aggregate_category, DWELL_CATEGORIES)).alias("mix"),
        )
        .select("area_id", "day", "n_all", F.inline("mix"))
        .withColumn("share", F.col("n_devices") / F.col("n_all"))
        .drop("n_all")
    )


def compute_hourly_occupancy(
    sightings: DataFrame, areas: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Compute distinct devices and mean and peak occupancy per area and hour of ``time_range``.

    Occupancy is the device count in one 30-second window. Hours without pings are zero-filled.
    """
    if not time_range.is_bounded or time_range.start > time_range.end:
        raise ValueError("An hourly series needs a start and an end, in that order")
    time, keys = F.col("time"), ["area_id", "hour"]
    # Encode a device's windows as a two-word bitmap (one per half hour) for map-side aggregation.
    bits_per_word = HOUR // PING_SECONDS // 2
    window_no = f"int(time % {HOUR} / {PING_SECONDS})"
    word_no = f"{window_no} DIV {bits_per_word}"
    bit_mask = f"shiftleft(1L, {window_no} % {bits_per_word})"
    words_sql = ", ".join(
        f"bit_or(IF({word_no} = {half}, {bit_mask}, 0))" for half in (0, 1)
    )
    # Window -1 is a sentinel for the whole hour.
    window_counts = (
        sightings.filter(time_range.contains(time))
        .groupBy("area_id", floor_to(time, HOUR).alias("hour"), "climac")
        .agg(F.expr(f"array({words_sql}) AS words"))
        .selectExpr("*", f"explode(sequence(-1, {2 * bits_per_word - 1})) AS window_no")
        .filter(
            f"window_no < 0 OR getbit(words[window_no DIV {bits_per_word}], window_no % {bits_per_word}) = 1"
        )
        .groupBy(*keys, "window_no")
        .agg(F.count("*").alias("n"))
    )
    hours = cells_between(F.lit(time_range.start), F.lit(time_range.end), HOUR)
    zero_counts = areas.select("id", F.explode(hours).alias("hour_no")).selectExpr(
        "id AS area_id", f"hour_no * {HOUR} AS hour", "-1 AS window_no", "0 AS n"
    )
    occupancy = F.expr("IF(window_no >= 0, n, 0)")
    return (
        window_counts.unionByName(zero_counts)
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n_devices"),
            (F.sum(occupancy) / (HOUR // PING_SECONDS)).alias("mean_present"),
            F.max(occupancy).alias("max_present"),
        )
        .withColumn("hour", to_timestamp("hour"))
    )


def daily_peak_occupancy(
    sightings: DataFrame, presence_timeout: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Compute each area's daily peak occupancy, when it was first reached and its total duration.

    A device counts as present for ``presence_timeout`` seconds after a ping. Stays are split at
    midnight, so each area and day is a separate window partition with at most one row per second.
    """
    start = F.col("first")
    end = F.col("last") + presence_timeout
    day_start = F.col("day_no") * DAY
    stays = sessions(sightings, _VISITOR_KEYS, presence_timeout).withColumn(
        "day_no", F.explode(F.sequence(F.floor(start / DAY), F.ceil(end / DAY) - 1))
    )
    events = _explode_entry_exit_events(
        F.greatest(start, day_start), F.least(end, day_start + DAY)
    )
    day_window = Window.partitionBy("area_id", "day_no").orderBy("time")
    occupancy_levels = (
        stays.select("area_id", "day_no", events)
        .groupBy("area_id", "day_no", "time")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "peak_devices": F.sum("change").over(day_window),
                "held": F.lead("time").over(day_window) - F.col("time"),
            }
        )
        .groupBy("area_id", "day_no", "peak_devices")
        .agg(F.min("time").alias("peak_at"), F.sum("held").alias("peak_seconds"))
    )
    return (
        occupancy_levels.groupBy("area_id", "day_no")
        .agg(F.max(F.struct("peak_devices", "peak_at", "peak_seconds")).alias("peak"))
        .select("area_id", to_day(day_start).alias("day"), "peak.*")
        .withColumn("peak_at", to_timestamp("peak_at"))
    )


def area_flow_balance(
    sightings: DataFrame, period: int = 15 * MINUTE, max_gap: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Compute entries, exits and running occupancy per area and period with an entry or exit."""
    cumulative_window = Window.partitionBy("area_id").orderBy("period_start")
    return (
        sessions(sightings, _VISITOR_KEYS, max_gap)
        .select(
            "area_id",
            _explode_entry_exit_events(F.col("first"), F.col("last") + PING_SECONDS),
        )
        .groupBy("area_id", floor_to(F.col("time"), period).alias("period_start"))
        .agg(
            F.expr("count_if(change > 0) AS n_entries"),
            F.expr("count_if(change < 0) AS n_exits"),
        )
        .withColumn(
            "n_inside",
            F.sum(F.col("n_entries") - F.col("n_exits")).over(cumulative_window),
        )
        .withColumn("period_start", to_timestamp("period_start"))
    )


def _explode_entry_exit_events(entry_time: Column, exit_time: Column) -> Column:
    """Explode a stay into two ``(time, change)`` rows: +1 at entry and -1 at exit."""
    events = ((entry_time, 1), (exit_time, -1))
    return F.inline(
        F.array(
            *[
                F.struct(time.alias("time"), F.lit(delta).alias("change"))
                for time, delta in events
            ]
        )
    )
