"""A spatial grid whose cell size adapts to a set of polygons, regardless of units or spread."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of cells across a polygon of typical extent. The typical extent is a root mean square, so
# polygons cover at most (_CELLS_PER_EXTENT + 3) ** 2 cells each on average.
_CELLS_PER_EXTENT = 6

# A polygon over this many times the 75th percentile extent, such as a catch-all area, is an outlier
# and is clamped so that it does not distort the grid.
_OUTLIER_EXTENT_FACTOR = 100

# Cell numbers must fit in a 32-bit integer.
_MAX_CELL_NUMBER = 2**30

_EXTENT_SQL = "greatest(x_max - x_min, y_max - y_min)"

AxisBounds = Mapping[str, tuple[float, float]]


@dataclass(frozen=True)
class Grid:
    """A grid of square cells. On an axis with ``limits``, the two outermost cells are unbounded."""

    cell_size: float
    limits: AxisBounds

    @classmethod
    def fitting(cls, boxes: DataFrame) -> "Grid":
        """Fit a grid to the bounding boxes ``(x_min, x_max, y_min, y_max)``."""
        cell_size, p75_extent, max_extent = boxes.selectExpr(
            _cell_size_sql({}),
            f"percentile_approx({_EXTENT_SQL}, 0.75)",
            f"max({_EXTENT_SQL})",
        ).first()
        if not p75_extent or max_extent <= _OUTLIER_EXTENT_FACTOR * p75_extent:
            return cls(cell_size, {})
        inliers = boxes.filter(
            F.expr(_EXTENT_SQL) <= _OUTLIER_EXTENT_FACTOR * p75_extent
        )
        bounds = inliers.selectExpr(
            *[f"struct(min({a}_min), max({a}_max))" for a in "xy"]
        ).first()
        limits = dict(zip("xy", map(tuple, bounds)))
        return cls(boxes.selectExpr(_cell_size_sql(limits)).first()[0], limits)

    def cell_sql(self, axis: str, value: str) -> str:
        """Return SQL for a coordinate's cell number, which is monotonically non-decreasing."""
        clamped = _clamp_sql(self.limits, axis, value)
        return f"try_cast(floor({clamped} / {self.cell_size!r}D) AS INT)"


def _clamp_sql(limits: AxisBounds, axis: str, value: str) -> str:
    if axis not in limits:
        return f"({value})"
    low, high = limits[axis]
    return f"least(greatest({value}, {low!r}D), {high!r}D)"


def _cell_size_sql(limits: AxisBounds) -> str:
    left, right, bottom, top = (
        _clamp_sql(limits, axis, f"{axis}_{bound}")
        for axis in "xy"
        for bound in ("min", "max")
    )
    rms_extent = (
        f"nullif(sqrt(avg(pow(greatest({right} - {left}, {top} - {bottom}), 2))), 0)"
    )
    max_abs = f"max(greatest(-{left}, {right}, -{bottom}, {top}))"
    return f"greatest(nvl({rms_extent}, 1) / {_CELLS_PER_EXTENT}, {max_abs} / {_MAX_CELL_NUMBER})"
