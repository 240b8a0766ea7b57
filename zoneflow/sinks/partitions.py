"""Overwrite individual partitions of a Parquet table without affecting the others."""

from pyspark.sql import DataFrame


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions present in ``df`` using dynamic partition overwrite.

    Spark stages each write in its own directory and swaps partitions in only after all tasks
    finish, so concurrent writes to different partitions are safe.
    """
    writer = df.write.partitionBy(partition_col).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def empty_partition(
    template_df: DataFrame, path: str, partition_col: str, value: object
) -> None:
    """Truncate a partition, which :func:`overwrite_partitions` cannot do."""
    template_df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
        f"{path}/{partition_col}={value}"
    )
