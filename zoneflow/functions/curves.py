"""Z-order space-filling curve for clustering rows by multiple dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Axis:
    """A Z-order dimension: a SQL expression binned into ``2 ** bits`` cells over [low, high]."""

    value: str
    low: float
    high: float
    bits: int

    def cell_sql(self) -> str:
        """Return SQL for the cell index, clamping out-of-range values and preserving nulls."""
        n_cells = 1 << self.bits
        cell = f"floor(({self.value} - {self.low!r}D) * {n_cells / (self.high - self.low or 1)!r}D)"
        return (
            f"IF({self.value} IS NULL, NULL, least(greatest({cell}, 0), {n_cells - 1}))"
        )


def with_z_order(df: DataFrame, output_col: str, axes: Sequence[Axis]) -> DataFrame:
    """Add a column with each row's Z-order value, which is null if any axis value is null.

    Bits are interleaved across the axes, most significant first, until each axis is exhausted. Any
    range of Z-order values then covers only a few boxes, keeping per-file min/max statistics tight.
    """
    axis_by_col = {f"_cell_{i}": axis for i, axis in enumerate(axes)}
    bits = [
        f"(shiftright({cell_col}, {axis.bits - 1 - level}) & 1)"
        for level in range(max(axis.bits for axis in axes))
        for cell_col, axis in axis_by_col.items()
        if level < axis.bits
    ]
    z_value = " | ".join(
        f"shiftleft({bit}, {shift})" for shift, bit in enumerate(reversed(bits))
    )
    binned_df = df.withColumns(
        {cell_col: F.expr(axis.cell_sql()) for cell_col, axis in axis_by_col.items()}
    )
    return binned_df.withColumn(output_col, F.expr(z_value)).drop(*axis_by_col)
