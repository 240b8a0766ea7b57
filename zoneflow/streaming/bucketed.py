"""Base class for stateful jobs that apply a rule to sightings grouped by device hash bucket."""

from abc import abstractmethod
from functools import partial

from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from zoneflow.operators.area_index import AreaIndex
from zoneflow.sinks.batches import hash_partition_expr
from zoneflow.streaming import rules
from zoneflow.streaming.timely import WATERMARK_LAG, WatermarkedJob, with_watermark

# The Python call for each state row costs about as much as processing a thousand sightings.
STATE_BUCKETS = 512

_STATE_SCHEMA = "settled_until DOUBLE, times ARRAY<DOUBLE>, details BINARY"


class BucketedStateJob(WatermarkedJob):
    """Buffers the sightings that are still needed in Spark's state store, one row per bucket.

    Event-time timeouts trigger a bucket when events are due. With ``n_buckets=None``, state is
    keyed by device, which is only suitable for micro-batches with few devices. The bucket count
    does not affect results, but must stay the same for the lifetime of a checkpoint.
    """

    # DDL template for the event schema; {device} is replaced with the type of ``climac``.
    _event: str
    _lag: float = WATERMARK_LAG

    def __init__(
        self,
        pings: DataFrame,
        index: AreaIndex,
        folder: str,
        n_buckets: int | None = STATE_BUCKETS,
    ):
        super().__init__(pings, index, folder)
        self._n_buckets = n_buckets

    @abstractmethod
    def _reduced(self) -> DataFrame:
        """Return the input sightings for the rule, with ``time`` as a double."""

    @abstractmethod
    def _rule(self) -> rules.Rule:
        """Return the rule that converts sightings into events."""

    def _key(self) -> Column:
        if self._n_buckets is None:
            return F.col("climac")
        return F.expr(hash_partition_expr("climac", self._n_buckets))

    def _plan(self) -> DataFrame:
        schema = self._event_schema()
        key_col = "climac" if self._n_buckets is None else "bucket"
        update_state = partial(rules.advance, self._rule(), schema.names, self._lag)
        keyed_df = with_watermark(self._reduced().withColumn(key_col, self._key()))
        input_cols = [
            name for name in keyed_df.columns if name not in ("bucket", "event_time")
        ]
        return keyed_df.groupBy(key_col).applyInPandasWithState(
            lambda _, batches, state: update_state(
                (batch[input_cols] for batch in batches), state
            ),
            schema,
            _STATE_SCHEMA,
            self.output_mode,
            GroupStateTimeout.EventTimeTimeout,
        )

    def _open_rows(self, state_df: DataFrame) -> DataFrame:
        schema = self._event_schema()
        flush = partial(rules.flush, self._rule(), schema.names)
        return state_df.select("value.groupState.*").mapInPandas(flush, schema)

    def _event_schema(self) -> StructType:
        device_type = self.source.schema["climac"].dataType.simpleString()
        return StructType.fromDDL(self._event.format(device=device_type))


def merge_sightings(
    sightings: DataFrame, step: int = 0, left_out: Accumulator | None = None
) -> DataFrame:
    """Pre-aggregate sightings within each partition using :func:`rules.merged_sightings`.

    If ``left_out`` is given, rows with a ``delay`` are first counted in it and dropped.
    """
    columns = ("climac", "area_id", "double(time) AS time")
    df = sightings.selectExpr(*columns)
    merge = partial(rules.merged_sightings, step)
    schema = StructType([*df.schema]).add("count", "long").toNullable()
    if left_out is None:
        return df.mapInArrow(merge, schema)
    df = sightings.selectExpr(*columns, "delay")
    filter_on_time = partial(rules.without_left_out, left_out)
    return df.mapInArrow(lambda batches: merge(filter_on_time(batches)), schema)
