"""Test how a stored table is split into micro-batches and tasks for stream replay."""

from pyspark.sql import functions as F

from tests.usage import measured
from zoneflow.streaming.job import StreamJob
from zoneflow.streaming.replay import StreamReplayer


class TaskSizeRecorder(StreamJob):
    """Streaming job that records the row count of each task in each micro-batch."""

    def read(self):
        return self.spark.read.parquet(f"{self.folder}/sizes")

    def _plan(self):
        return self.source.select(F.spark_partition_id().alias("task"))

    def _write(self, batch_df, batch_id):
        batch_df.groupBy("task").count().write.mode("append").parquet(
            f"{self.folder}/sizes"
        )


def create_timestamped_df(spark, n_rows):
    stored_at_expr = (
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-03-04 00:00:00') AS stored_at"
    )
    return spark.newSession().range(0, n_rows, 1, 1).selectExpr("id", stored_at_expr)


def test_replay_limits_rows_per_task(spark, tmp_path):
    replayer = StreamReplayer(
        create_timestamped_df(spark, 6000), "stored_at", rows_per_task=100
    )
    job = TaskSizeRecorder(replayer.stream, tmp_path)
    replayer.through(job)
    assert job.read().agg(F.max("count"), F.sum("count")).first() == (100, 6000)


def test_staging_batches_does_not_hold_table_in_memory(spark):
    with measured(spark) as usage:
        StreamReplayer(create_timestamped_df(spark, 300_000), "stored_at")._stage()
    assert usage.peak_bytes < 8 * 300_000
