"""Streaming jobs that maintain running results, which arbitrarily late pings can still update.

These jobs accept out-of-order input and merge each micro-batch's changes into a table. They set no
watermark because a first sighting is never final.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from zoneflow.functions.positions import with_point
from zoneflow.functions.times import HOUR, floor_to, to_timestamp
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.presence import device_tallies, main_columns, slot_columns
from zoneflow.operators.routes import Route
from zoneflow.operators.transitions import (
    follows,
    aggregate_route_slots,
    transit_seconds,
)
from zoneflow.sinks.batches import (
    DEVICE_BUCKETS,
    BatchTable,
    MergedTable,
    hash_partition_expr,
    id_range_partition_expr,
)
from zoneflow.sources.documents import decode_documents
from zoneflow.sources.pings import decode_valid_points
from zoneflow.streaming.bucketed import STATE_BUCKETS
from zoneflow.streaming.job import StreamJob
from zoneflow.streaming.rules import earliest_rows, move_arrivals


class _UpsertJob(StreamJob):
    """Base for jobs that merge each micro-batch's changes into a table, versioned by batch ID."""

    output_mode = "update"

    def __init__(self, source: DataFrame, folder: str, keys: list[str], layout: str):
        super().__init__(source, folder)
        self._table = MergedTable(self.spark, f"{self.folder}/result", keys, layout)

    def read(self) -> DataFrame:
        return self._table.read()


class _RouteJob(_UpsertJob):
    """Base for jobs with one aggregate state row per device and a table hash-partitioned by it."""

    def __init__(
        self,
        pings: DataFrame,
        route: Route,
        folder: str,
        n_buckets: int = DEVICE_BUCKETS,
    ):
        super().__init__(
            pings, folder, ["climac"], hash_partition_expr("climac", n_buckets)
        )
        self._route = route


class PresenceJob(_RouteJob):
    """Maintains the presence table for a route."""

    def _plan(self) -> DataFrame:
        device_stats = device_tallies(decode_valid_points(self.source), self._route)
        return device_stats.select(
            "climac", *main_columns(), *slot_columns(len(self._route))
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id)


class TransitionsJob(_RouteJob):
    """Maintains the devices that follow a route. A late ping can add a device or retract one."""

    def _plan(self) -> DataFrame:
        n_slots = len(self._route)
        slot_stats = aggregate_route_slots(
            decode_valid_points(self.source), self._route
        )
        if n_slots > 1:
            # A device with a missing slot was never written, so there is nothing to retract.
            slot_stats = slot_stats.dropna()
        withdrawn = (~follows(n_slots)).alias("withdrawn")
        return slot_stats.select(
            "climac", *slot_columns(n_slots), transit_seconds(n_slots), withdrawn
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id, removed="withdrawn")


class PingIngestionJob(_UpsertJob):
    """Upserts each document's latest valid version from a change feed and quarantines bad messages.

    State holds only message IDs, for deduplication, since a message can be redelivered at any time.
    The table is range-partitioned with ``ids_per_partition`` document IDs per partition, so new
    documents do not rewrite older partitions.
    """

    def __init__(
        self, feed: DataFrame, folder: str, ids_per_partition: int = 4_000_000
    ):
        super().__init__(
            feed,
            folder,
            ["ping_id"],
            id_range_partition_expr("ping_id", ids_per_partition),
        )
        self._quarantine = BatchTable(self.spark, f"{self.folder}/quarantine")

    def quarantined(self) -> DataFrame:
        """Return the deduplicated invalid messages, with their raw ``body`` and ``fault``."""
        return self._quarantine.read().drop("batch")

    def _plan(self) -> DataFrame:
        messages = with_point(
            decode_documents(self.source.dropDuplicates(["message_id"]))
        )
        return messages.withColumn("body", F.when(F.isnotnull("fault"), F.col("body")))

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_latest(existing: DataFrame, versions: DataFrame) -> DataFrame:
            updated = (
                versions.unionByName(existing.join(versions, "ping_id", "semi"))
                .groupBy("ping_id")
                .agg(
                    F.max(F.struct(*fields)).alias("newest"),
                    F.sum("n_versions").alias("n"),
                )
                .selectExpr("ping_id", "newest.*", "n AS n_versions")
            )
            return updated.unionByName(existing.join(versions, "ping_id", "anti"))

        invalid_df = batch_df.where("fault IS NOT NULL").select(
            "message_id", "ping_id", "body", "fault"
        )
        self._quarantine.write(batch_id, invalid_df)
        fields = ("message_id", "climac", "seen_at", "x", "y")
        valid_df = batch_df.where("fault IS NULL").withColumn(
            "seen_at", to_timestamp("time")
        )
        versions = valid_df.selectExpr("ping_id", *fields, "1L AS n_versions")
        # Pre-aggregate to one row per document so a frequently edited one is not a hot key.
        self._table.merge(
            merge_latest(versions.limit(0), versions), merge_latest, batch_id
        )


class HourlyArrivalsJob(_UpsertJob):
    """Counts first arrivals per area and hour.

    A late ping with an earlier event time moves its device to the earlier hour. State holds each
    device's earliest hour per area, so both the old and new hours are known and their deltas can be
    applied to the affected monthly partitions. State is grouped into buckets of devices to amortize
    the cost of each Python call.
    """

    def __init__(self, pings: DataFrame, index: AreaIndex, folder: str):
        super().__init__(
            pings, folder, ["area_id", "hour"], "100 * year(hour) + month(hour)"
        )
        self._index = index

    def _plan(self) -> DataFrame:
        hours = self._index.join(decode_valid_points(self.source)).select(
            "climac", "area_id", floor_to(F.col("time"), HOUR).alias("time")
        )
        earliest = hours.mapInPandas(partial(earliest_rows, 1), hours.schema)
        bucketed = earliest.withColumn(
            "bucket", F.expr(hash_partition_expr("climac", STATE_BUCKETS))
        )
        return bucketed.groupBy("bucket").applyInPandasWithState(
            move_arrivals,
            "area_id BIGINT, time BIGINT, n BIGINT",
            "arrivals BINARY",
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        def apply_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
            combined = deltas.unionByName(existing)
            return (
                combined.groupBy("area_id", "hour")
                .agg(F.sum("n").alias("n"))
                .where("n > 0")
            )

        deltas = batch_df.select("area_id", to_timestamp("time").alias("hour"), "n")
        self._table.merge(deltas, apply_deltas, batch_id)
