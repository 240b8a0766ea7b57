"""Partitioned Parquet tables with idempotent batch writes."""

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zoneflow import files
from zoneflow.sinks.partitions import empty_partition, overwrite_partitions
from zoneflow.workspace import cached

# A large bucket is written by many tasks, so this only limits the granularity of partition pruning.
DEVICE_BUCKETS = 16

_PARTITION_COLUMN = "part"
_MAX_ID_RANGES = 16_384


class BatchTable:
    """A table partitioned by batch id. Rewriting a batch overwrites its partition."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch, evaluating its rows exactly once."""
        rows.write.mode("overwrite").parquet(f"{self._folder}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        return self._spark.read.parquet(self._folder)


def hash_partition_expr(column: str, n_buckets: int) -> str:
    """Return a hash partitioning expression for unordered keys, such as device ids."""
    return f"pmod(xxhash64({column}), {n_buckets})"


def id_range_partition_expr(column: str, width: int) -> str:
    """Return an id range partitioning expression that wraps around to cap the partition count."""
    return f"pmod({column} DIV {width}, {_MAX_ID_RANGES})"


class MergedTable:
    """A copy-on-write table in ``<folder>/rows``. Each batch rewrites the partitions it affects.

    ``layout`` is an integer SQL expression over the keys that determines a row's partition; it is
    fixed when the table is created. Keys must be non-null, and concurrent writers are unsupported.

    New partitions are written to ``<folder>/staged`` and copied over the old ones, then the batch
    is marked as applied. If a job fails before staging completes, readers see the old table. If it
    fails later, they see the new table, and the next merge completes the commit.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], layout: str
    ):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self.keys, self.layout = list(keys), layout

    def has(self, batch: int | str) -> bool:
        """Return whether a batch has been applied."""
        return files.exists(self._spark, f"{self._folder}/applied/{batch}")

    def applied(self) -> list[str]:
        """List the ids of the applied batches."""
        return files.list_names(self._spark, f"{self._folder}/applied")

    def read(self) -> DataFrame:
        """Read the current table. As with plain Parquet, the next write invalidates the result."""
        rows = self._stored("rows")
        if pending_batch := self._unfinished():
            rows = rows.filter(~F.col(_PARTITION_COLUMN).isin(pending_batch["touched"]))
            rows = rows.union(self._stored("staged"))
        return rows.drop(_PARTITION_COLUMN)

    def upsert(
        self,
        rows: DataFrame,
        batch: int | str | None = None,
        removed: str | None = None,
    ) -> bool:
        """Upsert rows with unique keys, deleting those whose ``removed`` column is true."""

        def apply_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            upserts_df = (
                changes_df
                if removed is None
                else changes_df.filter(~F.col(removed)).drop(removed)
            )
            return upserts_df.union(
                existing_df.join(changes_df, self.keys, "anti").select(
                    upserts_df.columns
                )
            )

        return self.merge(rows, apply_changes, batch)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | str | None = None,
    ) -> bool:
        """Overwrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        ``changes_df`` must have the table's columns and is evaluated once. Returns False without
        evaluating it if the batch has already been applied.
        """
        self._finish()
        batch = uuid.uuid4().hex if batch is None else batch
        if self.has(batch):
            return False
        if files.has_data(self._spark, f"{self._folder}/applied"):
            self._stage(changes_df, merge_fn, batch)
            self._finish()
        else:
            self._create(merge_fn(changes_df.limit(0), changes_df), batch)
        return True

    def _create(self, rows: DataFrame, batch: int | str) -> None:
        rows = _rebalance_by_partition(rows, self.layout)
        writer = rows.write.option("partitionOverwriteMode", "static").mode("overwrite")
        writer.partitionBy(_PARTITION_COLUMN).parquet(f"{self._folder}/rows")
        self._write_note(
            "rows/_table.json", layout=self.layout, schema=rows.schema.jsonValue()
        )
        files.create_if_absent(self._spark, f"{self._folder}/applied/{batch}")

    def _stage(
        self, changes_df: DataFrame, merge_fn: Callable, batch: int | str
    ) -> None:
        layout = self._read_note("rows/_table.json")["layout"]
        observation = Observation()
        with cached(changes_df):
            # Collects at most one value per table partition.
            affected_partitions = [
                partition
                for (partition,) in changes_df.selectExpr(layout).distinct().collect()
            ]
            existing_df = (
                self._stored("rows")
                .filter(F.col(_PARTITION_COLUMN).isin(affected_partitions))
                .drop(_PARTITION_COLUMN)
            )
            merged_df = _rebalance_by_partition(
                merge_fn(existing_df, changes_df).to(existing_df.schema), layout
            )
            merged_df = merged_df.observe(
                observation, F.collect_set(_PARTITION_COLUMN).alias("filled")
            )
            merged_df.write.mode("overwrite").parquet(f"{self._folder}/staged")
        self._write_note(
            "staged/_batch.json",
            batch=batch,
            touched=affected_partitions,
            **observation.get,
        )

    def _finish(self) -> None:
        if pending_batch := self._unfinished():
            staged_df = self._stored("staged")
            target_path = f"{self._folder}/rows"
            overwrite_partitions(staged_df, target_path, _PARTITION_COLUMN)
            for partition in set(pending_batch["touched"]) - set(
                pending_batch["filled"]
            ):
                empty_partition(staged_df, target_path, _PARTITION_COLUMN, partition)
            files.create_if_absent(
                self._spark, f"{self._folder}/applied/{pending_batch['batch']}"
            )

    def _unfinished(self) -> dict | None:
        """Return the metadata of a batch that is fully staged but not yet applied, if any."""
        if files.exists(self._spark, f"{self._folder}/staged/_batch.json"):
            with suppress(json.JSONDecodeError):
                metadata = self._read_note("staged/_batch.json")
                return None if self.has(metadata["batch"]) else metadata
        return None

    def _stored(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self._read_note("rows/_table.json")["schema"])
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}")

    def _read_note(self, name: str) -> dict:
        return json.loads(files.read_file(self._spark, f"{self._folder}/{name}"))

    def _write_note(self, name: str, **metadata: object) -> None:
        files.create_if_absent(
            self._spark, f"{self._folder}/{name}", json.dumps(metadata).encode()
        )


def _rebalance_by_partition(rows: DataFrame, layout: str) -> DataFrame:
    """Add the partition column and rebalance to coalesce small partitions and split skewed ones."""
    return rows.withColumn(_PARTITION_COLUMN, F.expr(layout).cast("long")).hint(
        "rebalance", _PARTITION_COLUMN
    )
