"""Suggest polygons for locations where devices dwell but no area is defined."""

import json

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.analytics.floor import CELL_KEYS, cell_columns, label_connected_cells
from zoneflow.analytics.tracks import compute_legs
from zoneflow.functions.dwell import dwell_minutes_sql
from zoneflow.learning import boundary
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.ordering import number_rows
from zoneflow.workspace import materialize

# Pickle the boundary module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(boundary)

_MIN_DEVICES_PER_CELL = 2


def suggest_area_polygons(
    points: DataFrame,
    areas: DataFrame,
    index: AreaIndex,
    cell_size: float = 5,
    max_speed: float = 0.15,
    min_cells: int = 3,
    min_devices: int = 5,
) -> DataFrame:
    """Return candidate ``(id, cordinate)`` rows for the area table with usage stats, busiest first.

    A device is dwelling when its speed is at most ``max_speed``. Thresholds come from the number of
    dwelling devices per cell in existing areas. A candidate is a connected component of uncovered
    cells that all reach the lower quartile of that count, with at least one reaching the median.
    Devices are counted rather than pings, so a single stationary device cannot create a candidate.
    Each polygon encloses exactly the cells of its component.
    """
    dwell_legs = compute_legs(points).filter(
        F.hypot("dx", "dy") <= max_speed * F.col("dt")
    )
    device_cells = materialize(
        index.repeat_outside(dwell_legs.select("climac", "x", "y"))
        .groupBy(*cell_columns(cell_size), "climac")
        .agg(
            F.expr("count_if(NOT outside) AS n_fixes"),
            F.count_if("outside").alias("n_outside"),
        )
    )
    is_uncovered = F.expr("sum(n_outside) > 0.75 * sum(n_fixes) AS uncovered")
    cells = materialize(
        device_cells.groupBy(*CELL_KEYS).agg(
            F.count("*").alias("n_devices"), is_uncovered
        )
    )
    quantiles = cells.filter("NOT uncovered").agg(
        F.percentile_approx("n_devices", [0.25, 0.5])
    )
    cell_threshold, peak_threshold = (
        max(n, _MIN_DEVICES_PER_CELL) for n in quantiles.first()[0] or (0, 0)
    )
    labelled_cells = materialize(
        label_connected_cells(
            cells.filter(F.col("uncovered") & (F.col("n_devices") >= cell_threshold))
        )
    )

    components = (
        labelled_cells.groupBy("patch")
        .agg(
            F.collect_list(F.struct(*CELL_KEYS)).alias("cells"),
            F.count("*").alias("n_cells"),
            F.max("n_devices").alias("peak"),
        )
        .filter((F.col("n_cells") >= min_cells) & (F.col("peak") >= peak_threshold))
    )
    usage_stats = (
        join_lookup(device_cells, labelled_cells, CELL_KEYS)
        .groupBy("patch")
        .agg(
            F.count_distinct("climac").alias("n_devices"),
            F.expr(dwell_minutes_sql("sum(n_fixes)")).alias("minutes"),
        )
    )
    candidates = components.join(usage_stats, "patch").filter(
        F.col("n_devices") >= min_devices
    )
    max_area_id = areas.agg(F.max("id")).first()[0] or 0
    return number_rows(candidates, [F.desc("n_devices"), "patch"], "rank").select(
        (F.lit(max_area_id).cast("long") + F.col("rank")).alias("id"),
        _boundary_polygon(F.col("cells"), cell_size).alias("cordinate"),
        "n_devices",
        "minutes",
        (F.col("n_cells") * float(cell_size) ** 2).alias("square_metres"),
    )


def _boundary_polygon(cells: Column, cell_size: float) -> Column:
    """Return the cells' boundary in the area table's format. Floor size bounds the array length."""

    def to_polygon_json(component_cells: list[dict]) -> str:
        ring = boundary.trace_boundary(
            (cell["cell_x"], cell["cell_y"]) for cell in component_cells
        )
        return json.dumps(
            [{"lat": x * cell_size, "lng": y * cell_size} for x, y in ring]
        )

    @F.arrow_udf("string")
    def polygon_udf(cell_lists: pa.Array) -> pa.Array:
        return pa.array(map(to_polygon_json, cell_lists.to_pylist()), pa.string())

    return polygon_udf(cells)
