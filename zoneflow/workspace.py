"""Working directories in the cluster's shared checkpoint location."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from zoneflow import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    If none is configured, a local session falls back to a temporary directory. Any other session
    raises ``RuntimeError``.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="zoneflow-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/zoneflow/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that lasts until the application exits."""
    scratch_dir = generate_unique_path(spark, "scratch")
    files.create_scratch_folder(spark, scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table in the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit. Intended for large tables."""
    spark = rows.sparkSession
    with files.staging_folder(spark, create_scratch_dir(spark)) as staging_dir:
        rows.write.parquet(f"{staging_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
