"""Occupancy and visit jobs, using event-time windows finalized by the watermark.

Aggregate aliases match the state store's field names (``min``, ``max``, ``count``), so the same
code converts both closed and open windows to result rows.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from zoneflow.functions.dwell import stay_columns
from zoneflow.functions.times import MINUTE, to_timestamp
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.sessions import VISIT_GAP_SECONDS
from zoneflow.sinks.batches import hash_partition_expr
from zoneflow.streaming import rules
from zoneflow.streaming.bucketed import STATE_BUCKETS, BucketedStateJob, merge_sightings
from zoneflow.streaming.timely import WatermarkedJob, early_late_count_exprs

_STEP, _STEPS_PER_PERIOD = 5 * MINUTE, 3
_BUCKETS_PER_AREA = 16


class AreaOccupancyJob(BucketedStateJob):
    """Counts exact distinct devices and pings per area in 15-minute windows, every 5 minutes.

    State holds one counter per area, device and 5-minute step. Each area is salted by device hash
    across several buckets, whose counts are summed, so a crowded area does not become a hot key.
    """

    _event = "area_id BIGINT, time DOUBLE, n_devices BIGINT, n_pings BIGINT"
    # All buckets must emit a window in the same micro-batch, so only the watermark finalizes it.
    _lag = math.inf

    def __init__(self, pings: DataFrame, index: AreaIndex, folder: str):
        super().__init__(pings, index, folder, STATE_BUCKETS)

    def _reduced(self) -> DataFrame:
        return merge_sightings(self._index.join(self._timely_points()), _STEP)

    def _rule(self) -> rules.Rule:
        return partial(rules.occupancy, _STEP, _STEPS_PER_PERIOD)

    def _key(self) -> Column:
        return F.expr(
            hash_partition_expr(
                f"area_id, {hash_partition_expr('climac', _BUCKETS_PER_AREA)}",
                STATE_BUCKETS,
            )
        )

    def _results(self, partial_counts: DataFrame) -> DataFrame:
        start = to_timestamp(f"(time - {_STEP * _STEPS_PER_PERIOD})").alias(
            "period_start"
        )
        sums = [F.sum(name).alias(name) for name in ("n_devices", "n_pings")]
        return partial_counts.groupBy("area_id", start).agg(*sums)


class AreaVisitsJob(WatermarkedJob):
    """Sessionizes pings into area visits. A delayed ping that bridges a gap merges two visits."""

    def _open_rows(self, state_df: DataFrame) -> DataFrame:
        return state_df.select("value.*")

    def _plan(self) -> DataFrame:
        visit_window = F.session_window("event_time", f"{VISIT_GAP_SECONDS} seconds")
        return (
            self._sightings()
            .groupBy(visit_window, "climac", "area_id")
            .agg(
                F.min("time").alias("min"),
                F.max("time").alias("max"),
                F.count("*").alias("count"),
            )
        )

    def _results(self, windows: DataFrame) -> DataFrame:
        stay_cols = stay_columns("min", "max", "count")
        return windows.select(
            "climac", "area_id", *stay_cols, F.col("count").alias("n_pings")
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # No need to cache: the write always evaluates the whole batch, and only once.
        self._write(batch_df, batch_id)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        # Collect the counts in the write tasks, which Spark counts only once even if retried.
        observation = Observation()
        windows = batch_df.observe(observation, *early_late_count_exprs()).filter(
            "delay IS NULL"
        )
        self._table.write(batch_id, self._results(windows))
        self._save_left_out(batch_id, **observation.get)
