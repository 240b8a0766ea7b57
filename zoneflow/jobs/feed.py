"""Load the change feed of raw ping documents into typed tables.

A feed has columns ``(message_id, ping_id, body)``. Delivery is at least once. For a given
``ping_id``, the message with the highest ``message_id`` is the latest version.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow import files
from zoneflow.functions.positions import with_point
from zoneflow.functions.times import to_day, to_epoch, to_timestamp
from zoneflow.sinks.batches import MergedTable, id_range_partition_expr
from zoneflow.sinks.stores import ParquetStore, TableStore
from zoneflow.sources import schemas
from zoneflow.sources.documents import decode_documents, read_document_lines
from zoneflow.workspace import materialize

QUARANTINE_TABLE = "quarantine"

# Target number of id range partitions for the stored pings, and the minimum width of each.
_ID_RANGES, _MIN_IDS_PER_RANGE = 4096, 100_000

_ACCEPTED_SCHEMA = (
    "message_id BIGINT, ping_id BIGINT, status STRING, climac STRING, seen_at TIMESTAMP_NTZ, "
    "x DOUBLE, y DOUBLE, day DATE"
)


def quarantine_invalid(
    decoded: DataFrame, store: TableStore, key: str | None = None
) -> DataFrame:
    """Write invalid decoded documents to the quarantine table and return the valid ones.

    The quarantine table stores the raw ``body`` and the ``fault``. If ``key`` is given, rows are
    deduplicated on it, so a redelivered document is quarantined only once.
    """
    is_invalid = F.col("fault").isNotNull()
    decoded = materialize(decoded.withColumn("body", F.when(is_invalid, F.col("body"))))
    invalid = decoded.filter(is_invalid).drop("climac", "time", "position")
    if key is not None:
        invalid = invalid.dropDuplicates([key])
        if store.exists(QUARANTINE_TABLE):
            invalid = invalid.join(store.read(QUARANTINE_TABLE), key, "anti")
    store.append(QUARANTINE_TABLE, invalid)
    return decoded.filter(~is_invalid).drop("body", "fault")


def read_exported_pings(folder: str, store: TableStore) -> DataFrame:
    """Read a folder of JSON Lines files into a ping DataFrame, quarantining invalid lines."""
    return quarantine_invalid(read_document_lines(store.spark, folder), store)


def get_latest_pings(feed: DataFrame, store: TableStore) -> DataFrame:
    """Return the latest valid ping for each document, quarantining invalid messages."""
    return get_latest_versions(
        quarantine_invalid(decode_documents(feed), store, key="message_id")
    )


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest decoded message for each document."""
    # Spark keeps only the top row per key on the map side, so hot keys do not cause skew.
    row_num = F.row_number().over(
        Window.partitionBy("ping_id").orderBy(F.desc("message_id"))
    )
    return messages.withColumn("age", row_num).filter("age = 1").drop("age")


class DocumentArchive:
    """Full document version history: typed pings partitioned by day, plus a quarantine table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._store = ParquetStore(spark, folder)
        self._path = self._store.path("accepted")

    def load(self, feed: DataFrame) -> None:
        """Append messages that are not yet in the archive. Reloading a feed is idempotent."""
        # Ids increase over time, so Parquet statistics let this filter skip older data.
        min_id = feed.agg(F.min("message_id")).first()[0]
        existing = self.accepted().filter(F.col("message_id") >= min_id)
        new = feed.join(existing, "message_id", "anti").dropDuplicates(["message_id"])
        pings = with_point(
            quarantine_invalid(decode_documents(new), self._store, key="message_id")
        ).select(
            "message_id",
            "ping_id",
            F.expr("IF(x IS NULL, 'no_point', 'ok') AS status"),
            "climac",
            to_timestamp("time").alias("seen_at"),
            "x",
            "y",
            to_day(F.col("time")).alias("day"),
        )
        # Rebalance to avoid small files on low-volume days and to split skewed days across tasks.
        pings.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(
            self._path
        )

    def accepted(self) -> DataFrame:
        """Return the typed pings. Filtering on ``day`` prunes partitions."""
        if not files.has_data(self._spark, self._path):
            return schemas.no_rows(self._spark, _ACCEPTED_SCHEMA)
        return self._spark.read.schema(_ACCEPTED_SCHEMA).parquet(self._path)

    def pings(self) -> DataFrame:
        """Return a ping DataFrame with the latest version of each document.

        A time range filter reads full rows only from matching days. The two id columns are still
        scanned for all other days, since a newer version may have moved a ping to one of them.
        """
        latest_ids = (
            self.accepted()
            .groupBy("ping_id")
            .agg(F.max("message_id").alias("message_id"))
        )
        current = self.accepted().join(
            latest_ids.select("message_id"), "message_id", "semi"
        )
        time = to_epoch(F.col("seen_at"))
        position = F.struct("x", "y").alias("position")
        return current.select("ping_id", "climac", time.alias("time"), position, "day")

    def quarantined(self) -> DataFrame:
        """Return the invalid messages with their raw body and fault."""
        return self._store.read(QUARANTINE_TABLE)

    def messages(self) -> DataFrame:
        """Return all messages with their status. Ping fields are null for quarantined messages."""
        rejected = self.quarantined().selectExpr(
            "message_id", "ping_id", "fault AS status"
        )
        return (
            self.accepted().drop("day").unionByName(rejected, allowMissingColumns=True)
        )


class PingTable:
    """The stored pings merged with the feed, holding the latest version of each document.

    The table is partitioned by id range, and a merge reads and rewrites only the affected
    partitions. If a merge is interrupted, the table remains readable in its old or new state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = ParquetStore(spark, folder)
        partition_expr = id_range_partition_expr("ping_id", _MIN_IDS_PER_RANGE)
        self._table = MergedTable(spark, f"{folder}/pings", ["ping_id"], partition_expr)

    def start_from(self, pings: DataFrame) -> "PingTable":
        """Initialize the table with all stored pings, valid or not. No-op if already done."""
        if not self._table.applied():
            range_width = max(_MIN_IDS_PER_RANGE, pings.count() // _ID_RANGES)
            self._table.layout = id_range_partition_expr("ping_id", range_width)
            initial = with_point(pings).selectExpr(
                "*", "bigint(NULL) message_id", "'kept' change"
            )
            self._table.upsert(self._stored_form(initial))
        return self

    def merge(self, feed: DataFrame) -> None:
        """Upsert the feed: insert new documents and update those that have a newer version."""

        def merge_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            versions = existing.selectExpr(
                "ping_id", "struct(message_id, change) AS held"
            )
            changed = (
                incoming.join(versions, "ping_id", "left")
                .filter("held.message_id IS NULL OR message_id > held.message_id")
                .withColumn(
                    "change", F.expr("IF(held.change != 'inserted', 'updated', change)")
                )
                .drop("held")
            )
            return changed.unionByName(existing.join(changed, "ping_id", "anti"))

        latest = with_point(get_latest_pings(feed, self._store)).withColumn(
            "change", F.lit("inserted")
        )
        self._table.merge(self._stored_form(latest), merge_versions)

    def read(self) -> DataFrame:
        """Return the merged pings. ``change`` is ``kept``, ``updated`` or ``inserted``."""
        return self._table.read().drop("message_id")

    @staticmethod
    def _stored_form(points: DataFrame) -> DataFrame:
        return points.selectExpr(
            "ping_id",
            "climac",
            "floor(time) AS window_start",
            "x",
            "y",
            "change",
            "message_id",
        )
