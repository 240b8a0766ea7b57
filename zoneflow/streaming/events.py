"""Events that depend on the event-time order of a device's pings: crossings, alerts and transits.

Pings are buffered in Spark's state store until the watermark passes them. Rows are pre-aggregated
before the stateful operator, so a MAC address shared by many phones does not cause task skew.
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.analytics.transit import AreaPair
from zoneflow.functions.times import DAY, HOUR, MINUTE, floor_to, to_day, to_timestamp
from zoneflow.operators.area_index import AreaIndex
from zoneflow.streaming import rules
from zoneflow.streaming.bucketed import STATE_BUCKETS, BucketedStateJob, merge_sightings


class AreaCrossingsJob(BucketedStateJob):
    """Emits an event whenever the set of areas containing a device changes between timestamps.

    Points outside all areas are kept because they can indicate an exit. Dropped pings are counted
    by the tasks that merge the sightings, so each micro-batch scans its pings only once.
    """

    _event = "climac {device}, area_id BIGINT, time DOUBLE, direction STRING"

    def __init__(
        self,
        pings: DataFrame,
        index: AreaIndex,
        folder: str,
        n_buckets: int | None = STATE_BUCKETS,
    ):
        super().__init__(pings, index, folder, n_buckets)
        self._n_left_out = self.spark.sparkContext.accumulator(
            {}, rules.PartitionAccumulatorParam()
        )

    def _reduced(self) -> DataFrame:
        points = self._timely_points(with_left_out=True)
        joined_df = self._index.join(
            points.where("x IS NOT NULL OR delay IS NOT NULL"), "left"
        )
        merged_df = merge_sightings(joined_df, left_out=self._n_left_out)
        # Fill nulls, which would otherwise coerce the IDs to floats on conversion to pandas.
        area_exprs = ("nvl(area_id, 0) AS area_id", "area_id IS NOT NULL AS is_inside")
        return merged_df.selectExpr("climac", "time", *area_exprs)

    def _rule(self) -> rules.Rule:
        return rules.crossings

    def _results(self, df: DataFrame) -> DataFrame:
        crossed_at = to_timestamp("time").alias("crossed_at")
        return df.select("climac", "area_id", crossed_at, "direction")

    def _stream(self) -> DataFrame:
        return self._plan()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # No caching needed: the write always evaluates the full batch exactly once.
        self._write(batch_df, batch_id)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._n_left_out.value = {}
        self._table.write(batch_id, self._results(batch_df))
        task_counts = self._n_left_out.value.values()
        n_late = sum(late for late, _ in task_counts)
        n_early = sum(early for _, early in task_counts)
        self._save_left_out(batch_id, n_late, n_early)


class DwellAlertsJob(BucketedStateJob):
    """Emits one alert when a device's daily dwell in an area reaches the top category.

    Only the earliest ``rules.LONG_DWELL_PINGS`` pings per device, area and day can affect an alert,
    so task output and state are both capped at that number. By default state is keyed by device,
    so a device's current dwell can be looked up. Set ``n_buckets`` for backfills or busy sites.
    """

    _event = "climac {device}, area_id BIGINT, first DOUBLE, time DOUBLE"

    def __init__(
        self,
        pings: DataFrame,
        index: AreaIndex,
        folder: str,
        n_buckets: int | None = None,
    ):
        super().__init__(pings, index, folder, n_buckets)

    def _reduced(self) -> DataFrame:
        time = F.col("time").cast("double")
        sightings = self._index.join(self._timely_points()).select(
            "climac", (floor_to(time, DAY) + DAY).alias("day_end"), "area_id", time
        )
        keep_earliest = partial(rules.earliest_rows, rules.LONG_DWELL_PINGS)
        return sightings.mapInPandas(keep_earliest, sightings.schema)

    def _rule(self) -> rules.Rule:
        return rules.dwell_alerts

    def _results(self, df: DataFrame) -> DataFrame:
        return df.select(
            "climac",
            "area_id",
            to_day(F.col("time")).alias("day"),
            to_timestamp("first").alias("first_seen"),
            to_timestamp("time").alias("alert_at"),
        )


class TransitTimesJob(BucketedStateJob):
    """Emits the transit time for each arrival in the destination area of a pair.

    An arrival is a sighting with no earlier sighting in the same area within ``lookback`` seconds.
    The transit is timed from the earliest recent sighting in the origin area. State stores each
    sighting once and evicts it when no arrival's lookback window can include it.
    """

    _event = (
        "climac {device}, from_area BIGINT, to_area BIGINT, started DOUBLE, time DOUBLE"
    )

    def __init__(
        self,
        pings: DataFrame,
        index: AreaIndex,
        folder: str,
        pairs: Sequence[AreaPair],
        lookback: int = HOUR,
    ):
        if not pairs:
            raise ValueError("At least one pair of areas is needed")
        super().__init__(pings, index, folder)
        self._pairs = [tuple(pair) for pair in pairs]
        self._lookback = lookback

    def _reduced(self) -> DataFrame:
        index = self._index.only(*chain.from_iterable(self._pairs))
        return merge_sightings(index.join(self._timely_points()))

    def _rule(self) -> rules.Rule:
        return partial(rules.transits, self._pairs, self._lookback)

    def _results(self, df: DataFrame) -> DataFrame:
        return df.select(
            "climac",
            "from_area",
            "to_area",
            to_timestamp("started").alias("started_at"),
            to_timestamp("time").alias("arrived_at"),
            F.expr("time - started")
            .cast(self.source.schema["time"].dataType)
            .alias("seconds"),
        )
