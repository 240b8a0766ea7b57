"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Makes an object store reject the write server-side if the file exists. Other stores ignore it.
_CONDITIONAL_WRITE = "fs.option.create.conditional.overwrite"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a local or mounted disk."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Serialize the listing to one "{path,path}" string in the JVM to avoid a Py4J call per entry.
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    if not len(paths):
        return []
    listing = "," + apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return sorted(listing.split(f",{paths[0].getParent().toString()}/")[1:])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_first_visible(spark: SparkSession, folder: str) -> str | None:
    """Return the first non-hidden entry name, or None, without listing the entire folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
            return name
    return None


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains any non-hidden entry that Spark would read."""
    return find_first_visible(spark, folder) is not None


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files, without reading them."""
    fs_paths = (
        _get_fs_and_path(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    return sum(fs.getFileStatus(path).getLen() for fs, path in fs_paths)


def create_if_absent(spark: SparkSession, path: str, content: bytes = b"") -> bool:
    """Write a small file unless it exists. Only one of several concurrent writers gets True."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if is_local(spark, path):
        # Hadoop's local file system uses a non-atomic check-then-create, so writers could race.
        local_path = Path(fs.makeQualified(hadoop_path).toUri().getPath())
        local_path.parent.mkdir(parents=True, exist_ok=True)
        try:
            with local_path.open("xb") as stream:
                stream.write(content)
        except FileExistsError:
            return False
        return True
    builder = fs.createFile(hadoop_path).recursive().overwrite(False)
    try:
        with closing(builder.opt(_CONDITIONAL_WRITE, "true").build()) as stream:
            stream.write(content)
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            return False
        raise
    return True


def claim(spark: SparkSession, path: str, owner: str = "") -> bool:
    """Try to claim a file. Return True if newly created or held by the same non-empty ``owner``."""
    owner_id = owner.encode()
    return create_if_absent(spark, path, owner_id) or (
        bool(owner_id) and read_file(spark, path) == owner_id
    )


@contextmanager
def locked(spark: SparkSession, path: str, patience: float = 3600) -> Iterator[None]:
    """Hold a lock file for the block, waiting up to ``patience`` seconds to acquire it."""
    deadline = time.monotonic() + patience
    while not create_if_absent(spark, path):
        if time.monotonic() > deadline:
            raise TimeoutError(
                f"{path} is still held; remove it if its writer was killed"
            )
        time.sleep(0.2)
    fs, lock_path = _get_fs_and_path(spark, path)
    try:
        yield
    finally:
        fs.delete(lock_path, False)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique, hidden staging path under ``parent`` and delete it when the block exits."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, staging_path = _get_fs_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(staging_path, True)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def create_scratch_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. The path must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
