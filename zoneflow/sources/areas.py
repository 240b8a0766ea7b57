"""Parse and serialize the polygons in the area table, ``(id, cordinate)``."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from zoneflow.functions.decoding import number_sql, point_sql, with_fields, with_json
from zoneflow.functions.geometry import Ring


def serialize_polygon(ring: Ring) -> str:
    """Serialize ``(x, y)`` vertices to the JSON format used by the area table."""
    return json.dumps([{"lat": x, "lng": y} for x, y in ring], allow_nan=False)


def parse_area_polygons(areas: DataFrame) -> DataFrame:
    """Parse each area into ``area_id`` and ``vertices``, which is null for an invalid polygon.

    ``cordinate`` is a non-empty list of ``{lat, lng}``, either as a JSON string or already parsed.
    Coordinates refer to a floor plan: ``lat`` is x and ``lng`` is y. A single invalid vertex
    invalidates the whole polygon.
    """
    is_string = isinstance(areas.schema["cordinate"].dataType, StringType)
    json_sql = "cordinate" if is_string else "to_json(cordinate)"
    vertex_sql = point_sql(number_sql("corner.lat"), number_sql("corner.lng"))
    rings = with_json(
        areas, "corners", json_sql, "array<struct<lat: string, lng: string>>"
    ).selectExpr(
        "bigint(id) AS area_id", f"transform(corners, corner -> {vertex_sql}) AS ring"
    )
    is_valid_sql = "size(ring) > 0 AND forall(ring, vertex -> vertex IS NOT NULL)"
    fields = F.expr(f"struct(IF({is_valid_sql}, ring, NULL) AS vertices)")
    return with_fields(rings, fields).drop("ring")


def explode_polygon_vertices(areas: DataFrame) -> DataFrame:
    """Return one row per vertex, numbered from 1. An area with no polygon gets one row, numbered 0."""
    exploded_df = parse_area_polygons(areas).select(
        "area_id", F.posexplode_outer("vertices").alias("at", "vertex")
    )
    vertex_no = F.coalesce(F.col("at") + 1, F.lit(0))
    return exploded_df.select(
        "area_id", vertex_no.alias("vertex_no"), "vertex.x", "vertex.y"
    )
