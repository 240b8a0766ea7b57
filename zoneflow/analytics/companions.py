"""Relationships between MAC addresses: companion pairs, travel groups and address rotation."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.analytics import meetings
from zoneflow.analytics.floor import CELL_KEYS, cell_columns
from zoneflow.analytics.tracks import deduplicate_to_fixes
from zoneflow.functions.geometry import cells_between, squared_length
from zoneflow.functions.times import to_timestamp
from zoneflow.operators.graphs import find_chain_heads, connected_components
from zoneflow.operators.joins import join_lookup, salted_join
from zoneflow.workspace import materialize

# Pickle the meetings module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(meetings)

# Two devices meet when they are within MEETING_METRES. Companions need MIN_MEETINGS meetings across
# MIN_CELLS grid cells of size CELL_METRES, which excludes devices that only sit next to each other.
MEETING_METRES = 2
MIN_MEETINGS = 5
MIN_CELLS = 3
CELL_METRES = 50

# Maximum time gap and distance for an address handover, and the minimum fixes per address.
HANDOVER_SECONDS = 180
HANDOVER_METRES = 5
MIN_TRACK_FIXES = 3

# Handovers are matched in rounds, each covering the time gaps between two consecutive limits.
_HANDOVER_GAP_LIMITS = (0, 30, 90, HANDOVER_SECONDS)

# A (time, tile) join key with more fixes than this is treated as a hot key.
HOTSPOT_SIZE = 64

# Approximate number of fixes a task can aggregate without spilling.
FIXES_PER_TASK = 2_000_000

# Each task scans one time partition, keeping one slice of fixes and a bounded number of partial
# aggregates in memory. These settings do not affect results.
FIXES_PER_TIME_PARTITION = 10_000_000
SLICES_PER_TIME_PARTITION = 32
MAX_HELD_TALLIES = 8_000_000

# Length of a device's presence bitmap, in 64-bit words.
_PRESENCE_BITMAP_WORDS = 8

_TILE_JOIN_KEYS = ["time", "tile_x", "tile_y"]
_DEVICE_PAIR_KEYS = ["climac", "other"]


def find_companion_pairs(
    points: DataFrame, hot_key_threshold: int = HOTSPOT_SIZE
) -> DataFrame:
    """Return all device pairs that move together. ``hot_key_threshold`` only affects speed."""
    return _find_companions(
        materialize(deduplicate_to_fixes(points)), hot_key_threshold
    )


def travel_groups(points: DataFrame) -> DataFrame:
    """Assign each device to a travel group: its connected component in the companion graph."""
    fixes = materialize(deduplicate_to_fixes(points))
    edges = _find_companions(fixes, HOTSPOT_SIZE).selectExpr(
        "climac_a AS a", "climac_b AS b"
    )
    groups = connected_components(edges).withColumnRenamed("node", "climac")
    return (
        fixes.select("climac")
        .distinct()
        .join(groups, "climac", "left")
        .selectExpr(
            "climac", "nvl(component, climac) AS group_id", "nvl(size, 1) AS group_size"
        )
    )


def _find_companions(fixes: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Find companions by comparing only nearby fixes, handling hot keys separately if skewed."""
    n_fixes = fixes.count()
    n_tasks = (
        fixes.sparkSession.sparkContext.defaultParallelism + n_fixes // FIXES_PER_TASK
    )
    if _is_skewed(fixes, hot_key_threshold, n_tasks):
        tiled_fixes = _with_tile(_filter_moving_devices(fixes), MEETING_METRES)
        tiled_fixes = tiled_fixes.select("*", *cell_columns(CELL_METRES))
        hot_keys = materialize(
            tiled_fixes.groupBy(*_TILE_JOIN_KEYS)
            .count()
            .filter(F.col("count") > hot_key_threshold)
        )
        meetings_df = _find_meetings_with_skew(
            tiled_fixes,
            _alias_as_other(tiled_fixes, _TILE_JOIN_KEYS),
            hot_keys,
            hot_key_threshold,
        )
        meeting_counts = meetings_df.selectExpr(
            "*", "1L AS time_count", "time AS time_min", "time AS time_max"
        )
    else:
        # Tasks have already pre-aggregated, so repartition by pair to avoid a second shuffle.
        meeting_counts = _count_meetings_by_time_partition(fixes, n_fixes).repartition(
            n_tasks, *_DEVICE_PAIR_KEYS
        )
    return (
        meeting_counts.groupBy(*_DEVICE_PAIR_KEYS)
        .agg(
            F.sum("time_count").alias("n_meetings"),
            F.count_distinct(*CELL_KEYS).alias("n_cells"),
            to_timestamp("min(time_min)").alias("first_met"),
            to_timestamp("max(time_max)").alias("last_met"),
        )
        .filter((F.col("n_meetings") >= MIN_MEETINGS) & (F.col("n_cells") >= MIN_CELLS))
        .withColumnsRenamed({"climac": "climac_a", "other": "climac_b"})
    )


def _is_skewed(fixes: DataFrame, hot_key_threshold: int, n_tasks: int) -> bool:
    """Check whether one key is too large to self-join, or hot keys yield too many pairs per fix."""
    tile_keys = (
        _with_tile(fixes, MEETING_METRES)
        .select(_TILE_JOIN_KEYS)
        .repartition(n_tasks, "time")
    )
    key_counts = tile_keys.groupBy(*_TILE_JOIN_KEYS).count()
    n = F.col("count")
    n_hot_pairs = F.sum(F.when(n > hot_key_threshold, n * n))
    has_skew = (F.max(n) > 16 * hot_key_threshold) | (
        n_hot_pairs > F.sum(n) * hot_key_threshold / 8
    )
    return bool(key_counts.agg(has_skew).first()[0])


def _count_meetings_by_time_partition(fixes: DataFrame, n_fixes: int) -> DataFrame:
    """Count all meetings of candidate companion pairs without replicating any fixes.

    Chance meetings grow quadratically with density, so they must not be shuffled. Most pairs
    co-occur in only one time partition, so that partition's task can prune them locally.
    """
    n_cores = fixes.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(2 * n_cores, math.ceil(n_fixes / FIXES_PER_TIME_PARTITION))
    splits, partition_ids = _compute_time_splits(fixes, n_partitions)
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="time", outputCol="slice"
    )
    sliced_fixes = bucketizer.transform(fixes).withColumn(
        "slice", F.col("slice").cast("int")
    )
    partition_id = F.expr(f"array({', '.join(map(str, partition_ids))})[slice]")

    bitmaps = _build_presence_bitmaps(
        sliced_fixes.withColumn("stretch", partition_id), len(partition_ids)
    )
    bitmaps = _pack_by_key(bitmaps, "stretch").withColumn("slice", F.lit(-1))
    packed_df = (
        _pack_by_key(sliced_fixes, "slice")
        .withColumn("stretch", partition_id)
        .unionByName(bitmaps)
    )
    sorted_df = packed_df.repartitionById(
        partition_ids[-1] + 1, "stretch"
    ).sortWithinPartitions("slice")
    meeting_params = (
        MEETING_METRES,
        CELL_METRES,
        MIN_MEETINGS,
        MIN_CELLS,
        MAX_HELD_TALLIES,
    )
    device_type, time_type = (
        fixes.schema[name].dataType.simpleString() for name in ("climac", "time")
    )
    return sorted_df.mapInArrow(
        lambda batches: meetings.aggregate_meetings(
            meetings.unpack_batches(batches), *meeting_params
        ),
        f"climac {device_type}, other {device_type}, cell_x BIGINT, cell_y BIGINT,"
        f" time_count BIGINT, time_min {time_type}, time_max {time_type}",
    )


def _compute_time_splits(
    fixes: DataFrame, n_partitions: int
) -> tuple[list[float], list[int]]:
    """Return split times for slices of roughly equal size, and the partition id of each slice.

    In each group of ``SLICES_PER_TIME_PARTITION`` splits, the one where fixes are sparsest becomes
    the partition boundary, so that as few pairs as possible span two partitions.
    """
    n_slices = n_partitions * SLICES_PER_TIME_PARTITION
    probabilities = [n / n_slices for n in range(1, n_slices)]
    splits = np.unique(
        fixes.approxQuantile("time", probabilities, 0.25 / n_slices) or [0.0]
    )
    gaps = np.diff(splits, prepend=splits[0], append=splits[-1])
    sparsity = gaps[:-1] + gaps[1:]
    group_starts = range(0, len(splits), SLICES_PER_TIME_PARTITION)
    boundaries = [
        start + sparsity[start : start + SLICES_PER_TIME_PARTITION].argmax()
        for start in group_starts
    ]
    return splits.tolist(), np.searchsorted(boundaries, range(len(splits) + 1)).tolist()


def _build_presence_bitmaps(sliced_fixes: DataFrame, n_slices: int) -> DataFrame:
    """Return the ``last_slice`` and the ``elsewhere`` bitmap per time partition and device.

    Each bit of ``elsewhere`` represents a time range, and is set if the device has a fix in that
    range that belongs to another partition.
    """
    bit_index = f"bigint(slice) * {64 * _PRESENCE_BITMAP_WORDS} DIV {n_slices}"
    words = {
        f"word_{n}": F.expr(
            f"bit_or(IF({bit_index} DIV 64 = {n}, shiftleft(1L, int({bit_index} % 64)), 0))"
        )
        for n in range(_PRESENCE_BITMAP_WORDS)
    }
    presence = sliced_fixes.groupBy("climac", "stretch").agg(
        F.max("slice").alias("last_slice"),
        *[bits.alias(name) for name, bits in words.items()],
    )
    # Spark only aggregates incrementally over window frames that start at the first row.
    preceding_window, following_window = (
        Window.partitionBy("climac")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (F.asc("stretch"), F.desc("stretch"))
    )
    earlier_words, later_words = (
        [F.zeroifnull(F.bit_or(name).over(window)) for name in words]
        for window in (preceding_window, following_window)
    )
    other_partitions_bitmap = F.array(
        [a.bitwiseOR(b) for a, b in zip(earlier_words, later_words)]
    )
    return presence.select(
        "stretch", "climac", "last_slice", other_partitions_bitmap.alias("elsewhere")
    )


def _pack_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Pack rows into compact binary batches by key, so a task can sort its partition in memory."""
    return rows.mapInArrow(
        lambda batches: meetings.pack_batches(batches, key), f"{key} INT, bundle BINARY"
    )


def _filter_moving_devices(fixes: DataFrame) -> DataFrame:
    """Keep devices that have enough fixes and come within meeting distance of enough cells."""
    nearby_cells = _explode_to_nearby_tiles(fixes, MEETING_METRES, CELL_METRES).select(
        "*", *cell_columns(CELL_METRES)
    )
    moving_devices = (
        nearby_cells.groupBy("climac", "tile_x", "tile_y")
        .agg(F.expr("count_if(tile_x = cell_x AND tile_y = cell_y) AS n_fixes"))
        .groupBy("climac")
        .agg(F.sum("n_fixes").alias("n_fixes"), F.count("*").alias("n_cells"))
        .filter((F.col("n_fixes") >= MIN_MEETINGS) & (F.col("n_cells") >= MIN_CELLS))
    )
    moving_devices = materialize(moving_devices.select("climac"))
    return materialize(join_lookup(fixes, moving_devices, ["climac"], "semi"))


def _find_meetings_with_skew(
    fixes: DataFrame,
    other_fixes: DataFrame,
    hot_keys: DataFrame,
    hot_key_threshold: int,
) -> DataFrame:
    """Find all meetings of candidate companion pairs without a full self-join on hot keys.

    Companions meet in at least ``MIN_CELLS`` cells, so a first pass still finds them if each device
    defers its fixes in the ``MIN_CELLS - 1`` cells with the highest hot-key load. A second pass
    joins the deferred fixes only for the pairs found in the first. The result is exact.
    """
    load_window = Window.partitionBy("climac").orderBy(F.desc("load"), *CELL_KEYS)
    deferred_cells = materialize(
        join_lookup(fixes, hot_keys, _TILE_JOIN_KEYS)
        .groupBy("climac", *CELL_KEYS)
        .agg(F.sum("count").alias("load"))
        .select("climac", *CELL_KEYS, F.row_number().over(load_window).alias("rank"))
        .filter(F.col("rank") < MIN_CELLS)
    )
    deferred_fixes = join_lookup(fixes, deferred_cells, ["climac", *CELL_KEYS], "semi")
    probe_fixes = _explode_to_nearby_tiles(
        join_lookup(fixes, deferred_cells, ["climac", *CELL_KEYS], "anti"),
        MEETING_METRES,
    )
    initial_meetings = salted_join(
        other_fixes,
        probe_fixes,
        _TILE_JOIN_KEYS,
        condition=_meeting_condition(),
        rows_per_salt=hot_key_threshold,
    )
    initial_meetings = materialize(
        initial_meetings.select(*_DEVICE_PAIR_KEYS, "time", *CELL_KEYS)
    )

    pairs = _find_incomplete_pairs(initial_meetings, deferred_cells, fixes)
    deferred_meetings = (
        salted_join(fixes.selectExpr("climac AS shorter", "time"), pairs, ["shorter"])
        .join(deferred_fixes, ["climac", "time"])
        .join(_alias_as_other(fixes, ["time"]), ["other", "time"])
        .filter(_meeting_condition())
    )
    return initial_meetings.unionByName(
        deferred_meetings.select(initial_meetings.columns)
    )


def _find_incomplete_pairs(
    initial_meetings: DataFrame, deferred_cells: DataFrame, fixes: DataFrame
) -> DataFrame:
    """Return the pairs with deferred cells that could reach ``MIN_CELLS`` once those are included.

    ``shorter`` is the device with fewer fixes. Joining on it avoids scanning the long track of a
    shared address.
    """
    deferred_counts = deferred_cells.groupBy("climac").agg(F.count("*").alias("n_held"))
    matched_counts = initial_meetings.groupBy(*_DEVICE_PAIR_KEYS).agg(
        F.count_distinct(*CELL_KEYS).alias("n_found")
    )
    pairs = join_lookup(matched_counts, deferred_counts, ["climac"]).filter(
        f"n_found + n_held >= {MIN_CELLS}"
    )
    track_lengths = materialize(fixes.groupBy("climac").count())
    for side in _DEVICE_PAIR_KEYS:
        pairs = join_lookup(
            materialize(pairs), track_lengths.toDF(side, f"{side}_length"), [side]
        )
    return pairs.selectExpr(
        *_DEVICE_PAIR_KEYS,
        "IF(climac_length <= other_length, climac, other) AS shorter",
    )


def link_rotated_addresses(points: DataFrame) -> DataFrame:
    """Chain a phone's rotated addresses, where one track ends and another starts nearby soon after.

    Two addresses are linked only if they are mutual best matches, ranked by shortest time gap, then
    shortest distance, then lowest address.
    """
    endpoint_cols = [
        F.expr(
            f"struct({agg_fn}(time) AS time, {agg_fn}_by(x, time) AS x, {agg_fn}_by(y, time) AS y) AS {name}"
        )
        for name, agg_fn in (("start", "min"), ("finish", "max"))
    ]
    tracks = (
        deduplicate_to_fixes(points)
        .groupBy("climac")
        .agg(F.count("*").alias("n_fixes"), *endpoint_cols)
    )
    tracks = materialize(tracks.filter(F.col("n_fixes") >= MIN_TRACK_FIXES))
    heads = find_chain_heads(_find_mutual_best_handovers(tracks)).withColumnRenamed(
        "node", "climac"
    )
    chains = tracks.join(heads, "climac", "left").selectExpr(
        "climac", "nvl(head, climac) AS chain_id", "nvl(depth, 0) + 1 AS link_no"
    )
    # Links are sequential in time, so the data's time range bounds the window partition size.
    return chains.withColumn(
        "chain_length", F.max("link_no").over(Window.partitionBy("chain_id"))
    )


def resolve_rotated_addresses(points: DataFrame) -> DataFrame:
    """Replace each rotated address in the pings with the first address of its chain."""
    address_mapping = (
        link_rotated_addresses(points)
        .filter("link_no > 1")
        .select("climac", "chain_id")
    )
    joined_df = join_lookup(points, materialize(address_mapping), ["climac"], "left")
    return joined_df.withColumn("climac", F.coalesce("chain_id", "climac")).drop(
        "chain_id"
    )


def _find_mutual_best_handovers(tracks: DataFrame) -> DataFrame:
    """Find mutual best matches. The shortest gap wins, so matched endpoints skip later rounds."""
    # Negate start times so that the same forward search also matches starts to earlier finishes.
    endpoints_expr = (
        "stack(2, true, finish.time, finish.x, finish.y, false, -start.time, start.x, start.y)"
        " AS (forward, time, x, y)"
    )
    # Among devices with the same time and position, only the lowest address can be a best match.
    grouped_endpoints = tracks.selectExpr("climac", endpoints_expr).groupBy(
        "forward", "time", "x", "y"
    )
    unmatched = materialize(grouped_endpoints.agg(F.min("climac").alias("climac")))
    targets = unmatched.withColumns(
        {"forward": ~F.col("forward"), "other_time": -F.col("time")}
    )
    matches = []
    for min_gap, max_gap in pairwise(_HANDOVER_GAP_LIMITS):
        matches.append(
            materialize(_find_best_matches(unmatched, targets, min_gap, max_gap))
        )
        unmatched = unmatched.join(matches[-1], ["forward", "climac"], "anti")
    return (
        reduce(DataFrame.union, matches)
        .groupBy(
            F.expr("IF(forward, choice, climac) AS node"),
            F.expr("IF(forward, climac, choice) AS parent"),
        )
        .count()
        .filter(F.col("count") == 2)
    )


def _find_best_matches(
    endpoints: DataFrame, targets: DataFrame, min_gap: int, max_gap: int
) -> DataFrame:
    """Return each endpoint's best match as ``choice``, for gaps in (min_gap, max_gap] seconds."""
    time = F.col("time")
    bucket_width = max_gap - min_gap
    time_buckets = F.explode(
        cells_between(time + min_gap, time + max_gap, bucket_width)
    )
    endpoints = _explode_to_nearby_tiles(endpoints, HANDOVER_METRES).withColumn(
        "period", time_buckets
    )
    targets = targets.withColumn("period", F.floor(F.col("other_time") / bucket_width))
    join_keys = ["forward", "period", "tile_x", "tile_y"]
    gap = F.col("other_time") - time
    tiled_targets = _alias_as_other(
        _with_tile(targets, HANDOVER_METRES), [*join_keys, "other_time"]
    )
    is_near = (
        (gap > min_gap)
        & gap.between(1, max_gap)
        & (_squared_distance() <= HANDOVER_METRES**2)
    )
    candidates = salted_join(
        tiled_targets,
        endpoints,
        join_keys,
        condition=is_near,
        rows_per_salt=HOTSPOT_SIZE,
    )
    best_match = F.min(F.struct(gap, _squared_distance(), "other"))["other"]
    return candidates.groupBy("forward", "climac").agg(best_match.alias("choice"))


def _tile_size(radius: float) -> float:
    return 2.0 * radius


def _with_tile(rows: DataFrame, radius: float) -> DataFrame:
    return rows.withColumns(
        {f"tile_{axis}": F.floor(F.col(axis) / _tile_size(radius)) for axis in "xy"}
    )


def _explode_to_nearby_tiles(
    rows: DataFrame, radius: float, tile_size: float | None = None
) -> DataFrame:
    """Replicate each row for every tile within ``radius`` of it along both axes."""
    margin = radius * 1.001
    tile_size = tile_size or _tile_size(radius)
    for axis in "xy":
        tiles = cells_between(F.col(axis) - margin, F.col(axis) + margin, tile_size)
        rows = rows.withColumn(f"tile_{axis}", F.explode(tiles))
    return rows


def _alias_as_other(rows: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    return rows.selectExpr(
        *passthrough_cols, "climac AS other", "x AS other_x", "y AS other_y"
    )


def _squared_distance() -> Column:
    return squared_length(F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y"))


def _meeting_condition() -> Column:
    return (_squared_distance() <= MEETING_METRES**2) & (
        F.col("climac") < F.col("other")
    )
