"""Builders for small test tables. All addresses, positions and malformed values are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zoneflow.sources.pings import normalize_ping_columns
from zoneflow.sources.schemas import TABLE_SCHEMAS

# 2024-03-04 00:00:00 UTC. Test times are offsets in seconds from this timestamp.
T0 = 1_709_510_400

RINGS = {
    10: [(0, 0), (10, 0), (10, 10), (0, 10)],
    20: [(20, 0), (30, 0), (30, 10), (20, 10)],
    30: [(40, 0), (50, 0), (40, 10)],
    40: [(4, 4), (14, 4), (14, 14), (4, 14)],
    50: [(60, 0), (70, 0), (70, 4), (64, 4), (64, 10), (60, 10)],
}

# A is in areas 10 and 40, B is in 20, C is in 30, and NOWHERE is outside all areas.
A = (5, 5)
B = (25, 5)
C = (42, 2)
NOWHERE = (99, 99)

WALKS = {
    "a": [(A, 0), (A, 30), (A, 60), (B, 3600), (B, 3630), (C, 7200)],
    "b": [(B, 0), (A, 150)],
    "c": [(A, 0)],
    "d": [(NOWHERE, 0), (NOWHERE, 90)],
    "e": [(A, 0), (B, 0)],
    "f": [(B, 0), (A, 30), (B, 60)],
    "g": [(A, 0), (A, 0), (B, 30), (A, 60), (A, 90), (A, 120)],
}


def at(seconds: float) -> datetime:
    return datetime(2024, 3, 4) + timedelta(seconds=seconds)


def create_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def ring_to_json(ring) -> str:
    return json.dumps([{"lat": x, "lng": y} for x, y in ring])


def position(point) -> str | None:
    return point and f"{{'X': '{float(point[0])!r}', 'Y': '{float(point[1])!r}'}}"


def create_areas_df(spark: SparkSession, rings=RINGS) -> DataFrame:
    return create_df(
        spark,
        [(area_id, ring_to_json(ring)) for area_id, ring in rings.items()],
        TABLE_SCHEMAS["area"],
    )


def build_ping_rows(walks) -> list[tuple]:
    """Build rows for the pings table from ``(point, time)`` or ``(point, time, delay)`` steps."""
    steps = [(device, *step) for device, walk in walks.items() for step in walk]
    return [
        (ping_id, device, T0 + time, position(point), at(time + sum(delay)))
        for ping_id, (device, point, time, *delay) in enumerate(steps)
    ]


def create_pings_df(spark: SparkSession, walks=WALKS) -> DataFrame:
    return normalize_ping_columns(
        create_df(spark, build_ping_rows(walks), TABLE_SCHEMAS["pings"]),
        position="position_text",
    )


def document(device, time, point=A) -> str:
    return json.dumps(
        {"CLIMAC": device, "WINDOW_START": T0 + time, "POSITION": position(point)}
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
