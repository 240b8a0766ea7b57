"""Base class for streaming jobs: checkpointing, exactly-once output and run modes."""

from abc import ABC, abstractmethod
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zoneflow import files
from zoneflow.workspace import cached, session_settings

# State grows with the number of devices, so use RocksDB rather than the executor heap. Session
# windows are merged before the shuffle to limit the rows shuffled for a hot key.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Long-running queries upload only state changelogs. An availableNow query stops before background
# snapshots are taken, so it would have to replay the entire changelog on every start.
_LONG_RUNNING_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default checkpoint manager spawns several shell processes for every rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """A streaming query that keeps its checkpoint and output tables in one directory.

    A job recreated with the same source and directory resumes from the checkpoint. Spark retries
    interrupted micro-batches, and table writes are idempotent per batch ID.
    """

    output_mode = "append"

    def __init__(self, source: DataFrame, folder: str):
        self.source = source
        self.spark = source.sparkSession
        self.folder = str(folder).rstrip("/")
        self.checkpoint = f"{self.folder}/checkpoint"

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the results written so far."""

    @abstractmethod
    def _plan(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are written."""

    @abstractmethod
    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a cached micro-batch. Implementations must be idempotent."""

    def _stream(self) -> DataFrame:
        """Build the full query. Subclasses may add their own rows to the output of ``_plan``."""
        return self._plan()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Spark commits state and collects metrics when the batch is evaluated. Materialize it
            # so that happens exactly once, even if the batch has already been written.
            batch_df.count()
            self._write(batch_df, batch_id)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self._stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._process)
        )
        settings = dict(_STATE_DEFAULTS)
        if not trigger.get("availableNow"):
            settings |= _LONG_RUNNING_DEFAULTS
        if files.is_local(self.spark, self.checkpoint):
            settings |= _LOCAL_DISK_DEFAULTS
        if (sc := self.spark.sparkContext).master.startswith("local"):
            # Each shuffle partition has its own state store, and they are never coalesced.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        # The query copies the config at startup. Values set on the session override these defaults.
        settings = {
            name: self.spark.conf.get(name, value) for name, value in settings.items()
        }
        with session_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> Counter[str]:
        """Process all currently available data, then stop and return the observed metrics."""
        query = self.start(availableNow=True)
        batch_metrics, finished = {}, False
        try:
            while not finished:
                finished = query.awaitTermination(10)
                for progress in query.recentProgress:
                    for name, metrics in progress.observedMetrics.items():
                        batch_metrics[progress.batchId, name] = Counter(
                            metrics.asDict()
                        )
        finally:
            query.stop()
        return sum(batch_metrics.values(), Counter())
