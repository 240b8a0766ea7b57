"""Stores for named result tables, created on first write and extended as routes gain slots."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable
from contextlib import AbstractContextManager, nullcontext, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from zoneflow import files
from zoneflow.functions.slots import slot_column_names
from zoneflow.parameters import checked_table_name


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names to match the convention for stored tables."""
    return df.toDF(*[name.lower() for name in df.columns])


def infer_column_type(name: str) -> DataType:
    """Infer the type of a column being added to an existing table from its name."""
    if "first_seen" in name or "last_seen" in name:
        return TimestampNTZType()
    return LongType() if "total" in name else StringType()


def cast_lossless(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Cast columns to the types of the matching fields, raising ValueError if a cast is lossy.

    Without this check, device IDs ``'007'`` and ``'7'`` would collide in an integer column.
    """
    source_types = dict(df.dtypes)
    casts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in fields
        if field.name in source_types
        and source_types[field.name] != field.dataType.simpleString()
    }
    for name, cast in casts.items():
        if source_types[name] != "void":
            lossy_df = df.filter(
                ~cast.try_cast(source_types[name]).eqNullSafe(F.col(name))
            )
            if example := lossy_df.select(name).first():
                raise ValueError(
                    f"The stored type of {name} cannot hold {example[0]!r} exactly"
                )
    return df.withColumns(casts)


def _build_missing_fields(schema: StructType, columns: Iterable[str]) -> StructType:
    missing = [column for column in columns if column not in schema.names]
    return StructType(
        [StructField(column, infer_column_type(column)) for column in missing]
    )


class TableStore(ABC):
    """Base class for table stores. Schema evolution is additive, and failed writes always raise."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the full table. Columns added after a row was written are null for that row."""

    @abstractmethod
    def _create(self, name: str, df: DataFrame) -> None:
        """Create the table from ``df``, with all columns nullable."""

    @abstractmethod
    def _add_columns(
        self, name: str, schema: StructType, new_fields: StructType
    ) -> None:
        """Add ``new_fields`` to a table whose current schema is ``schema``."""

    @abstractmethod
    def _insert(self, name: str, df: DataFrame) -> None:
        """Append rows that already match the table schema."""

    def _changing(self, name: str) -> AbstractContextManager:
        """Return the table's write lock. This is a no-op unless the store must serialize writes."""
        return nullcontext()

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, creating the table or evolving its schema first. Missing columns are null.

        Raises ValueError and leaves the table unchanged if a cast to a stored type would be lossy.
        """
        with self._changing(name):
            if self.exists(name):
                self._insert(name, self.conform(name, df))
            else:
                self._create(name, lowercase_columns(df))

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table schema, adding any new columns to the table."""
        df = lowercase_columns(df)
        if not self.exists(name):
            return df
        schema = self.read(name).schema
        new_fields = _build_missing_fields(schema, df.columns)
        df = cast_lossless(df, [*schema, *new_fields])
        if new_fields:
            self._add_columns(name, schema, new_fields)
        missing = [field for field in schema if field.name not in df.columns]
        df = df.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in missing}
        )
        return df.select(*schema.names, *new_fields.names)

    def claim(self, name: str, number: int, owner: str = "") -> bool:
        """Reserve a sequence number for a table. Return False if another writer holds it.

        A writer that identifies itself with ``owner`` can reacquire its claims after a restart.
        Stores that cannot distinguish writers support only one at a time: they grant every
        anonymous claim and raise ValueError if ``owner`` is set.
        """
        if owner:
            raise ValueError(
                "Only a folder or a catalog database can be shared by named workers"
            )
        return True

    def section(self, name: str) -> "TableStore":
        """Return a separate namespace within the store, for tables with externally chosen names."""
        return _PrefixedStore(self, checked_table_name(name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table and read it back. Raise ValueError if it already exists."""
        if not self.save_if_absent(name, df):
            raise ValueError(f"The table {name} exists already")
        return self.read(name)

    def save_if_absent(self, name: str, df: DataFrame) -> bool:
        """Write a table if it does not exist, and return whether it was written."""
        with self._changing(name):
            if self.exists(name):
                return False
            self._create(name, lowercase_columns(df))
        return True

    def widen(self, name: str, columns: Iterable[str]) -> StructType:
        """Add any missing columns without rewriting data, and return the updated schema."""
        with self._changing(name):
            schema = self.read(name).schema
            if new_fields := _build_missing_fields(schema, columns):
                self._add_columns(name, schema, new_fields)
        return StructType([*schema, *new_fields])

    def widen_to_slots(self, name: str, n_slots: int) -> None:
        """Add the columns a result table needs for routes with ``n_slots`` slots."""
        self.widen(name, slot_column_names(n_slots))


class _PrefixedStore(TableStore):
    """A view of another store that namespaces its tables as ``<prefix>__<name>``."""

    def __init__(self, store: TableStore, prefix: str):
        super().__init__(store.spark)
        self._store, self._prefix = store, f"{prefix}__"

    def exists(self, name: str) -> bool:
        return self._store.exists(self._prefix + name)

    def read(self, name: str) -> DataFrame:
        return self._store.read(self._prefix + name)

    def _create(self, name: str, df: DataFrame) -> None:
        self._store._create(self._prefix + name, df)

    def _add_columns(
        self, name: str, schema: StructType, new_fields: StructType
    ) -> None:
        self._store._add_columns(self._prefix + name, schema, new_fields)

    def _insert(self, name: str, df: DataFrame) -> None:
        self._store._insert(self._prefix + name, df)

    def _changing(self, name: str) -> AbstractContextManager:
        return self._store._changing(self._prefix + name)

    def claim(self, name: str, number: int, owner: str = "") -> bool:
        return self._store.claim(self._prefix + name, number, owner)


class ParquetStore(TableStore):
    """Stores tables as Parquet directories, ``<folder>/<name>.parquet``, on any Hadoop file system.

    Each table's schema is recorded in a hidden ``_schemas`` directory so that reads and appends do
    not have to open every file. Columns must therefore be added through the store. Tables with no
    readable schema file, such as those written by other tools, fall back to schema merging.

    Concurrent appends from multiple applications are supported. Each writes to its own hidden
    staging directory and then moves its files in. The table schema is the union of all schema files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the table's directory."""
        return f"{self.folder}/{checked_table_name(name)}.parquet"

    def section(self, name: str) -> "ParquetStore":
        return ParquetStore(self.spark, f"{self.folder}/{checked_table_name(name)}")

    def exists(self, name: str) -> bool:
        return files.has_data(self.spark, self.path(name)) or bool(
            self._noted_schema(name)
        )

    def is_partitioned(self, name: str) -> bool:
        """Return whether the table uses Hive-style partition directories."""
        return "=" in (files.find_first_visible(self.spark, self.path(name)) or "")

    def claim(self, name: str, number: int, owner: str = "") -> bool:
        return files.claim(self.spark, f"{self.folder}/_claims/{name}/{number}", owner)

    def read(self, name: str) -> DataFrame:
        if schema := self._noted_schema(name):
            return self.spark.read.schema(schema).parquet(self.path(name)).to(schema)
        return self.spark.read.option("mergeSchema", True).parquet(self.path(name))

    def note_columns(self, name: str, schema: StructType) -> None:
        """Record columns for readers. Raise ValueError on a type conflict with another writer."""
        schema = schema.toNullable()
        schema_dir = self._notes_folder(name)
        while not set(schema.names) <= set(
            (recorded_schema := self._noted_schema(name)).names
        ):
            version = len(files.list_names(self.spark, schema_dir))
            files.create_if_absent(
                self.spark, f"{schema_dir}/{version:06d}.json", schema.json().encode()
            )
        for field in schema:
            if recorded_schema[field.name].dataType != field.dataType:
                raise ValueError(
                    f"The column {field.name} of {name} has another type by now"
                )

    def _create(self, name: str, df: DataFrame) -> None:
        self._insert(name, df)

    def _add_columns(
        self, name: str, schema: StructType, new_fields: StructType
    ) -> None:
        if self.is_partitioned(name) or not files.has_data(self.spark, self.path(name)):
            self.note_columns(name, StructType([*schema, *new_fields]))
            return
        # Write an empty file so that readers using mergeSchema also see the new columns.
        nulls = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in [*schema, *new_fields]
        ]
        self._insert(name, self.spark.range(0).select(nulls))

    def _insert(self, name: str, df: DataFrame) -> None:
        if self.is_partitioned(name):
            raise ValueError(
                f"The table {name} is partitioned, and takes no plain appends"
            )
        # Concurrent Spark appends to a path share a temp directory, which the first commit deletes.
        with files.staging_folder(self.spark, self.path(name)) as staging_dir:
            df.write.parquet(staging_dir)
            self.note_columns(name, df.schema)
            for file in files.list_names(self.spark, staging_dir):
                if not file.startswith(("_", ".")):
                    files.move(
                        self.spark, f"{staging_dir}/{file}", f"{self.path(name)}/{file}"
                    )

    def _noted_schema(self, name: str) -> StructType:
        """Merge the recorded schemas. Truncated files are skipped, as no data uses them yet."""
        schema_dir, fields = self._notes_folder(name), {}
        for schema_file in files.list_names(self.spark, schema_dir):
            with suppress(json.JSONDecodeError):
                content = json.loads(
                    files.read_file(self.spark, f"{schema_dir}/{schema_file}")
                )
                for field in StructType.fromJson(content).toNullable():
                    fields.setdefault(field.name, field)
        return StructType(list(fields.values()))

    def _notes_folder(self, name: str) -> str:
        return f"{self.path(name)}/_schemas"


class CatalogStore(TableStore):
    """Stores tables in a Spark catalog database, which is created if it does not exist.

    Multiple writers are supported. They claim sequence numbers with marker files in the database
    directory and lock a table while changing it, because concurrent Spark appends to one table
    would share a temp directory.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        super().__init__(spark)
        self.database = checked_table_name(database)
        create_sql = f"CREATE DATABASE IF NOT EXISTS `{self.database}`"
        if location is None:
            spark.sql(create_sql)
        else:
            spark.sql(f"{create_sql} LOCATION :location", {"location": str(location)})
        self._folder = spark.catalog.getDatabase(
            f"`{self.database}`"
        ).locationUri.rstrip("/")

    def qualified(self, name: str) -> str:
        """Return the qualified SQL name of a table or function in the database."""
        return f"`{self.database}`.`{checked_table_name(name)}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        # The session caches the schema and file listing, which another writer may have made stale.
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def claim(self, name: str, number: int, owner: str = "") -> bool:
        return files.claim(self.spark, f"{self._folder}/_claims/{name}/{number}", owner)

    def _changing(self, name: str) -> AbstractContextManager:
        return files.locked(
            self.spark, f"{self._folder}/_locks/{checked_table_name(name)}"
        )

    def _create(self, name: str, df: DataFrame) -> None:
        df.write.saveAsTable(self.qualified(name))

    def _add_columns(
        self, name: str, schema: StructType, new_fields: StructType
    ) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({new_fields.toDDL()})"
        )

    def _insert(self, name: str, df: DataFrame) -> None:
        df.write.insertInto(self.qualified(name))
