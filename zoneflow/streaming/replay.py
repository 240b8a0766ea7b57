"""Replay a stored table through a streaming job to backfill historical data."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow import files
from zoneflow.functions.times import to_epoch
from zoneflow.streaming.job import StreamJob
from zoneflow.workspace import create_scratch_dir, session_settings

MIN_MICRO_BATCHES = 3
ROWS_PER_MICRO_BATCH = 50_000_000
ROWS_PER_TASK = 500_000

_MIN_ROWS_PER_FILE = 50_000

# Concurrent writers let each task skip sorting its rows by the partition column before writing.
_STAGING_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class StreamReplayer:
    """Replays a table into an input directory, split into equal intervals of a timestamp column.

    ``stream`` reads that directory. Each interval becomes one micro-batch, so batches arrive in
    time order regardless of the table's file order. Larger tables use more batches but are still
    copied only once. Each task reads at most about ``rows_per_task`` rows, which bounds the size
    of its sorts and aggregations regardless of the compression ratio.
    """

    def __init__(
        self, table: DataFrame, time_column: str, rows_per_task: int = ROWS_PER_TASK
    ):
        self._spark = table.sparkSession
        self._table = table
        self._time = F.col(time_column)
        self._rows_per_task = rows_per_task
        scratch_dir = create_scratch_dir(self._spark)
        self._staged = f"{scratch_dir}/staged"
        self._inbox = f"{scratch_dir}/inbox"
        self.stream = self._spark.readStream.schema(table.schema).parquet(
            f"{self._inbox}/*"
        )

    def through(self, job: StreamJob) -> Counter[str]:
        """Resume the job from its checkpoint for each batch, and return its observed metrics."""
        self._stage()
        if not files.has_data(self._spark, self._staged):
            # Stage one batch even for an empty table, so the job creates its output tables.
            self._table.write.parquet(f"{self._staged}/delivery=0")
        metrics = Counter()
        for name in files.list_names(self._spark, self._staged):
            if batch_id := name.partition("delivery=")[2]:
                batch_dir = f"{self._inbox}/{batch_id}"
                files.move(self._spark, f"{self._staged}/{name}", batch_dir)
                with session_settings(self._spark, self._one_task_per_file(batch_dir)):
                    metrics += job.catch_up()
        return metrics

    def _one_task_per_file(self, folder: str) -> dict[str, str]:
        n_files = sum(
            name.endswith(".parquet") for name in files.list_names(self._spark, folder)
        )
        n_tasks = max(n_files, self._spark.sparkContext.defaultParallelism)
        return {"spark.sql.files.minPartitionNum": str(n_tasks)}

    def _stage(self) -> None:
        time_bounds = [to_epoch(agg_fn(self._time)) for agg_fn in (F.min, F.max)]
        n_rows, start, end = (
            n or 0 for n in self._table.agg(F.count("*"), *time_bounds).first()
        )
        n_batches = max(MIN_MICRO_BATCHES, n_rows // ROWS_PER_MICRO_BATCH)
        batch_index = F.floor(
            (to_epoch(self._time) - start) * n_batches / (end - start + 1)
        )
        batch_id = F.lpad(F.coalesce(batch_index, F.lit(0)).cast("string"), 9, "0")
        # Write enough files to spread each micro-batch across all cores.
        rows_per_file = n_rows // (
            n_batches * self._spark.sparkContext.defaultParallelism
        )
        rows_per_file = min(max(rows_per_file, _MIN_ROWS_PER_FILE), self._rows_per_task)
        writer = self._table.withColumn("delivery", batch_id).write.partitionBy(
            "delivery"
        )
        with session_settings(self._spark, _STAGING_SETTINGS):
            writer.option("maxRecordsPerFile", rows_per_file).parquet(self._staged)
