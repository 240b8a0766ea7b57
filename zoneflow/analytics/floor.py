"""Floor coverage reports: area overlaps, heatmaps, hotspots and nearest-area search."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.geometry import edge_distance, ring_edges, squared_length
from zoneflow.functions.times import hour_of_day
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.graphs import connected_components
from zoneflow.operators.joins import join_lookup
from zoneflow.sources.areas import parse_area_polygons
from zoneflow.workspace import materialize

CELL_KEYS = ["cell_x", "cell_y"]

# Absolute tolerance, in metres, for treating two distances as equal.
DISTANCE_TOLERANCE = 1e-6

# Each level of the nearest-edge search subdivides a cell into 2^4 by 2^4 child cells.
_SPLIT_BITS = 4


def cell_columns(cell_size: float) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` columns of the grid cell containing each point."""
    return [F.floor(F.col(axis) / cell_size).alias(f"cell_{axis}") for axis in "xy"]


def area_overlaps(points: DataFrame, index: AreaIndex) -> DataFrame:
    """Return area pairs that share pings, with the number of devices whose first sightings tie."""
    pair_keys = ["area_a", "area_b"]
    sightings = index.join(points.select("climac", "time", "x", "y"), name="area_a")
    # Self-pairs (area_a = area_b) provide each area's own ping count and first sightings.
    device_stats = materialize(
        index.join(sightings, name="area_b")
        .filter("area_a <= area_b")
        .groupBy("climac", *pair_keys)
        .agg(F.count("*").alias("n_pings"), F.min("time").alias("first"))
    )
    tie_counts = (
        device_stats.filter("area_a = area_b")
        .groupBy("climac", "first")
        .agg(F.sort_array(F.collect_list("area_a")).alias("tied"))
        .groupBy("tied")
        .count()
        .withColumn("area_a", F.explode("tied"))
        .withColumn("area_b", F.explode("tied"))
        .groupBy(*pair_keys)
        .agg(F.sum("count").alias("n_tied"))
    )
    overlaps = device_stats.groupBy(*pair_keys).agg(F.sum("n_pings").alias("n_shared"))
    for side in "ab":
        n_area_pings = F.max("n_shared").over(Window.partitionBy(f"area_{side}"))
        overlaps = overlaps.withColumn(
            f"share_of_{side}", F.col("n_shared") / n_area_pings
        )
    return (
        overlaps.filter("area_a < area_b")
        .join(tie_counts, pair_keys, "left")
        .fillna({"n_tied": 0})
    )


def position_heatmap(points: DataFrame, cell_size: float = 5) -> DataFrame:
    """Return ping count, device count and busiest hour of day (earliest on ties) per grid cell."""
    located_pings = points.filter("x IS NOT NULL").select(
        *cell_columns(cell_size), "climac", hour_of_day(F.col("time")).alias("hour")
    )
    grouped = located_pings.groupingSets(
        [[*CELL_KEYS, "climac"], [*CELL_KEYS, "hour"]], *CELL_KEYS, "climac", "hour"
    )
    return (
        grouped.agg(F.count("*").alias("n"))
        .groupBy(*CELL_KEYS)
        .agg(
            F.expr("sum(IF(hour IS NULL, n, 0)) AS n_pings"),
            F.count("climac").alias("n_devices"),
            F.expr("max_by(hour, 24 * n - hour) AS busiest_hour"),
        )
    )


def label_connected_cells(cells: DataFrame) -> DataFrame:
    """Add ``patch``, the lowest cell of each 8-connected component, to materialized ``cells``."""
    cell = F.struct(*CELL_KEYS)
    offsets = ((1, -1), (1, 0), (1, 1), (0, 1))
    neighbours = [
        F.expr(f"struct(cell_x + {dx} AS cell_x, cell_y + {dy} AS cell_y)")
        for dx, dy in offsets
    ]
    adjacent_pairs = cells.select(
        cell.alias("a"), F.explode(F.array(*neighbours)).alias("b")
    ).join(cells.select(cell.alias("b")), "b")
    labelled = cells.withColumn("node", cell).join(
        connected_components(adjacent_pairs), "node", "left"
    )
    return labelled.select(
        *cells.columns, F.coalesce("component", "node").alias("patch")
    )


def dwell_hotspots(
    points: DataFrame, index: AreaIndex, cell_size: float = 5, density_factor: int = 2
) -> DataFrame:
    """Find connected regions of cells with at least ``density_factor`` times the mean device count.

    ``n_uncovered`` counts a hotspot's pings that fall outside all areas.
    """
    located_pings = points.filter("x IS NOT NULL").select("climac", "x", "y")
    device_stats = materialize(
        index.repeat_outside(located_pings)
        .groupBy(*cell_columns(cell_size), "climac")
        .agg(
            F.expr("count_if(NOT outside) AS n_pings"),
            F.count_if("outside").alias("n_uncovered"),
        )
    )
    cells = materialize(
        device_stats.groupBy(*CELL_KEYS).agg(F.count("*").alias("n_devices"))
    )
    n_cells, n_devices = cells.agg(F.count("*"), F.sum("n_devices")).first()
    dense_cells = cells.filter(
        F.col("n_devices") * n_cells >= density_factor * (n_devices or 0)
    ).select(CELL_KEYS)
    return (
        join_lookup(
            device_stats, materialize(label_connected_cells(dense_cells)), CELL_KEYS
        )
        .groupBy("patch")
        .agg(
            F.count_distinct(*CELL_KEYS).alias("n_cells"),
            F.sum("n_pings").alias("n_pings"),
            F.count_distinct("climac").alias("n_devices"),
            F.sum("n_uncovered").alias("n_uncovered"),
        )
        .select("patch.*", "n_cells", "n_pings", "n_devices", "n_uncovered")
    )


def nearest_area(points: DataFrame, areas: DataFrame, index: AreaIndex) -> DataFrame:
    """Return the nearest area and its distance for each point outside all areas.

    The search radius is unbounded. Ties are broken by lowest area id.
    """
    cell_size = index.grid.cell_size
    unmatched_points = materialize(
        index.outside(points).select("ping_id", "x", "y", *cell_columns(cell_size))
    )
    edges = (
        parse_area_polygons(areas)
        .filter("vertices IS NOT NULL")
        .select("area_id", F.explode(ring_edges(F.col("vertices"))).alias("edge"))
    )
    candidate_edges = _find_candidate_edges(
        edges, materialize(unmatched_points.select(CELL_KEYS).distinct()), cell_size
    )

    x = F.col("x")
    y = F.col("y")
    min_distance = F.col("metres")
    centre_x, centre_y = _cell_centre(cell_size)
    offset = F.sqrt(squared_length(x - centre_x, y - centre_y))
    is_candidate = _is_candidate_edge(F.col("from_centre"), offset)
    return (
        join_lookup(
            unmatched_points, candidate_edges, CELL_KEYS, condition=is_candidate
        )
        .groupBy("ping_id", "area_id")
        .agg(F.min(edge_distance(x, y, F.col("edge"))).alias("distance"))
        .withColumn("metres", F.min("distance").over(Window.partitionBy("ping_id")))
        .filter(F.col("distance") <= min_distance + DISTANCE_TOLERANCE)
        .groupBy("ping_id")
        .agg(F.min("area_id").alias("area_id"), F.min(min_distance).alias("metres"))
        .withColumn(
            "metres",
            F.when(min_distance < DISTANCE_TOLERANCE, 0.0).otherwise(min_distance),
        )
    )


def _find_candidate_edges(
    edges: DataFrame, cells: DataFrame, cell_size: float
) -> DataFrame:
    """Return, for each cell, the edges that could be nearest to some point in it.

    The search starts with all edges as candidates in each of the four quadrants and refines only
    towards the given cells. Each cell inherits its parent's edges and prunes those too far from
    its centre.
    """
    max_cell_index = (
        cells.agg(F.max(F.greatest(*map(F.abs, CELL_KEYS)))).first()[0] or 1
    )
    parent_keys = ["parent_x", "parent_y"]
    quadrants = F.explode(F.array(F.lit(-1), F.lit(0)).cast("array<bigint>"))
    candidate_edges = edges.withColumn("cell_x", quadrants).withColumn(
        "cell_y", quadrants
    )
    for shift in reversed(range(0, max_cell_index.bit_length(), _SPLIT_BITS)):
        width = cell_size * 2**shift
        parent_edges = candidate_edges.select(*CELL_KEYS, "area_id", "edge").toDF(
            *parent_keys, "area_id", "edge"
        )
        child_cells = (
            cells.select(*[F.shiftright(name, shift).alias(name) for name in CELL_KEYS])
            .distinct()
            .select(
                "*",
                *[
                    F.shiftright(c, _SPLIT_BITS).alias(p)
                    for c, p in zip(CELL_KEYS, parent_keys)
                ],
            )
        )
        centre_distance = edge_distance(*_cell_centre(width), F.col("edge"))
        candidate_edges = materialize(
            child_cells.join(parent_edges, parent_keys)
            .groupBy(*parent_keys, *CELL_KEYS)
            .agg(F.min(centre_distance).alias("nearest"))
            .join(parent_edges, parent_keys)
            .select(
                *CELL_KEYS,
                "area_id",
                "edge",
                "nearest",
                centre_distance.alias("from_centre"),
            )
            .filter(
                _is_candidate_edge(F.col("from_centre"), F.lit(width / math.sqrt(2)))
            )
        )
    return candidate_edges


def _cell_centre(cell_size: float) -> list[Column]:
    return [(F.col(name) + 0.5) * cell_size for name in CELL_KEYS]


def _is_candidate_edge(centre_distance: Column, offset: Column) -> Column:
    """Check by the triangle inequality if an edge can be nearest at ``offset`` from the centre."""
    return (
        centre_distance
        <= (F.col("nearest") + 2 * offset) * (1 + 1e-12) + 2 * DISTANCE_TOLERANCE
    )
