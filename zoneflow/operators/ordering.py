"""Window operations that avoid putting a whole key, or the whole table, into one task.

A plain window sorts each key on one executor. These operators split the sort order into consecutive
*blocks*, evaluate the window per block, and then handle the block boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zoneflow.functions.geometry import cells_between
from zoneflow.functions.times import HOUR
from zoneflow.workspace import materialize

BLOCK_SECONDS = 6 * HOUR


def time_block_window(keys: Sequence[str]) -> WindowSpec:
    """Return the window spec for columns passed to :func:`with_bounded_window_columns`."""
    return Window.partitionBy(*keys, "_block").orderBy("time")


def with_bounded_window_columns(
    df: DataFrame, columns: dict[str, Column], before: int, after: int = 0
) -> DataFrame:
    """Add window columns that look at most ``before`` seconds back and ``after`` seconds ahead.

    Rows near a time block boundary are replicated into the adjacent block, and the copies are
    dropped afterwards. This requires one shuffle.
    """
    time = F.col("time")
    blocks = cells_between(time - after, time + before, BLOCK_SECONDS)
    return (
        df.withColumn("_block", F.explode(blocks))
        .withColumns(columns)
        .filter(F.col("_block") == F.floor(time / BLOCK_SECONDS))
        .drop("_block")
    )


def with_lag_within_gap(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], max_gap: int
) -> DataFrame:
    """Add a ``previous`` struct with the time and ``columns`` of the key's preceding row.

    It is null if that row is more than ``max_gap`` seconds older. Times must be unique per key.
    """
    previous = F.lag(F.struct("time", *columns)).over(time_block_window(keys))
    is_within_gap = F.col("time") - F.col("previous.time") <= max_gap
    lagged = with_bounded_window_columns(df, {"previous": previous}, before=max_gap)
    return lagged.withColumn("previous", F.when(is_within_gap, F.col("previous")))


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    block_width: int | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``order`` and ``columns`` of the key's preceding row.

    The lookback is unbounded, and ``order`` must be unique per key. Blocks are ``block_width`` wide
    if given, otherwise balanced by sampling. Only the first and last row of each block go through
    a window over the whole key. ``df`` is read twice, so it should be materialized.
    """
    if block_width is None:
        blocks = _assign_range_blocks(df, [*keys, order])
    else:
        blocks = df.withColumn("_block", F.floor(F.col(order) / block_width))
    row = F.struct(order, *columns)
    window = Window.partitionBy(*keys, "_block").orderBy(order)
    lagged = blocks.withColumns(
        {
            "previous": F.lag(row).over(window),
            "_closes": F.lead(order).over(window).isNull(),
        }
    )
    is_block_start = F.col("previous").isNull()
    block_starts = (
        lagged.filter(is_block_start | F.col("_closes"))
        .withColumn(
            "_across", F.lag(row).over(Window.partitionBy(*keys).orderBy(order))
        )
        .filter(is_block_start)
        .select(*df.columns, F.col("_across").alias("previous"))
    )
    return (
        lagged.filter(~is_block_start)
        .select(*df.columns, "previous")
        .unionByName(block_starts)
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number, starting at 1, in the given sort order."""
    blocks = _assign_range_blocks(df, order)
    # Safe to collect: one row per shuffle partition.
    sizes = dict(blocks.groupBy("_block").count().collect())
    offsets = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=0
    )
    offset = F.expr(f"array({', '.join(f'{n}L' for n in offsets)})[_block]")
    block_row_number = F.row_number().over(Window.partitionBy("_block").orderBy(*order))
    return blocks.select(*df.columns, (offset + block_row_number).alias(output_col))


def _assign_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition into balanced blocks, materialized since sampled bounds vary between runs."""
    return materialize(
        df.repartitionByRange(*order).withColumn("_block", F.spark_partition_id())
    )
