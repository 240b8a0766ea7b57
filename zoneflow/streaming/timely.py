"""Base class for watermarked jobs that append finalized event-time results.

The source delivers pings in ``stored_at`` order, and only pings stored within an hour after their
event time are counted. Once a ping with event time T is seen, no accepted ping can be earlier than
T minus one hour, so results up to that point are final.
"""

import logging
from abc import abstractmethod
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zoneflow import files
from zoneflow.functions.positions import with_point
from zoneflow.functions.times import HOUR, to_epoch
from zoneflow.operators.area_index import AreaIndex
from zoneflow.sinks.batches import BatchTable
from zoneflow.sources.pings import filter_valid_pings
from zoneflow.streaming.job import StreamJob

log = logging.getLogger(__name__)

MAX_DELAY = HOUR
WATERMARK_LAG = MAX_DELAY + 1

_FINAL_BATCH_ID = 999_999_999


class WatermarkedJob(StreamJob):
    """Appends each result once, when it is final.

    Dropped pings are counted in the observed metrics ``too_late`` and ``too_early``, which are
    included in every query progress event. Each micro-batch also persists its counts exactly once
    before it is committed.
    """

    def __init__(self, pings: DataFrame, index: AreaIndex, folder: str):
        super().__init__(pings, folder)
        self._index = index
        self._table = BatchTable(self.spark, f"{self.folder}/result")
        self._left_out = BatchTable(self.spark, f"{self.folder}/left_out")

    @abstractmethod
    def _results(self, df: DataFrame) -> DataFrame:
        """Convert the output of :meth:`_plan` to result rows."""

    @abstractmethod
    def _open_rows(self, state_df: DataFrame) -> DataFrame:
        """Return the rows not yet emitted, given the state of the plan's last stateful operator."""

    def pending(self) -> DataFrame:
        """Return the results that are not yet final, assuming no further pings arrive."""
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        return self._results(self._open_rows(state_df))

    def read(self) -> DataFrame:
        return self._table.read().drop("batch")

    def close(self) -> None:
        """Mark the stream as closed and append the pending results. The job cannot be restarted."""
        files.create_if_absent(self.spark, f"{self.folder}/closed")
        self._table.write(_FINAL_BATCH_ID, self.pending())

    def start(self, **trigger: str | bool) -> StreamingQuery:
        if files.exists(self.spark, f"{self.folder}/closed"):
            raise RuntimeError(f"The stream in {self.folder} has been closed")
        return super().start(**trigger)

    def left_out(self) -> DataFrame:
        """Return the dropped ping counts per micro-batch as ``(too_late, too_early, batch)``."""
        return self._left_out.read()

    def catch_up(self) -> Counter[str]:
        dropped = super().catch_up()
        log.log(
            logging.WARNING if dropped else logging.INFO,
            "Pings left out: %s",
            dict(dropped),
        )
        return dropped

    def _stream(self) -> DataFrame:
        dropped_df = self._delayed_pings().filter(~F.col("delay").between(0, MAX_DELAY))
        return self._plan().unionByName(
            dropped_df.select("delay"), allowMissingColumns=True
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.write(batch_id, self._results(batch_df.filter("delay IS NULL")))
        self._left_out.write(batch_id, batch_df.agg(*early_late_count_exprs()))

    def _save_left_out(self, batch_id: int, too_late: int, too_early: int) -> None:
        one_row = self.spark.range(1, numPartitions=1)
        counts = one_row.selectExpr(
            f"{too_late}L AS too_late", f"{too_early}L AS too_early"
        )
        self._left_out.write(batch_id, counts)

    def _delayed_pings(self) -> DataFrame:
        delay = to_epoch(F.col("stored_at")) - F.col("time")
        return filter_valid_pings(self.source).withColumn("delay", delay)

    def _timely_points(self, *, with_left_out: bool = False) -> DataFrame:
        """Return on-time pings with their decoded points.

        If ``with_left_out`` is set, early and late pings are included with null points. Only those
        rows have a non-null ``delay``.
        """
        observed = self._delayed_pings().observe("left_out", *early_late_count_exprs())
        is_on_time = F.col("delay").between(0, MAX_DELAY)
        if not with_left_out:
            return with_point(
                observed.filter(is_on_time).select("climac", "time", "position")
            )
        position = F.when(is_on_time, F.col("position")).alias("position")
        delay = F.when(~is_on_time, F.col("delay")).alias("delay")
        return with_point(observed.select("climac", "time", position, delay))

    def _sightings(self) -> DataFrame:
        return with_watermark(self._index.join(self._timely_points()))


def with_watermark(df: DataFrame) -> DataFrame:
    """Add an ``event_time`` column and set a watermark on it.

    Spark drops rows exactly at the watermark, so the watermark delay includes one extra second.
    """
    timestamped_df = df.withColumn("event_time", F.timestamp_seconds("time"))
    return timestamped_df.withWatermark("event_time", f"{WATERMARK_LAG} seconds")


def early_late_count_exprs() -> list[Column]:
    """Return aggregate expressions that count ``too_late`` and ``too_early`` pings by ``delay``."""
    too_late = F.col("delay") > MAX_DELAY
    too_early = F.col("delay") < 0
    return [
        F.count_if(too_late).alias("too_late"),
        F.count_if(too_early).alias("too_early"),
    ]
