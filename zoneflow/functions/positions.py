"""Parse ping positions stored as strings, structs or maps into coordinates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

from zoneflow.functions.decoding import (
    number_sql,
    point_sql,
    string_literal_sql,
    with_fields,
    with_json,
)

# Formats that cover nearly all positions, with # as a number placeholder. Substring extraction is
# about three times as fast as the JSON parser, which is the fallback for all other strings.
COMMON_LAYOUTS = (
    "{'X': '#', 'Y': '#'}",
    '{"X": #, "Y": #}',
    "{'X': #, 'Y': #}",
    '{"X":"#","Y":"#"}',
    '{"X":#,"Y":#}',
)

# Matches numbers that are valid JSON, quoted or not, with too few digits to reach COORDINATE_LIMIT.
_PLAIN_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]{0,7}+)\.[0-9]++"


def with_point(pings: DataFrame, *, required: Column | None = None) -> DataFrame:
    """Replace the ``position`` column with ``x`` and ``y``, both null if it is missing or invalid.

    A string is valid if it is a JSON object (single quotes allowed) whose top-level ``X`` and ``Y``
    are quoted or unquoted coordinates. The job fails if a row that matches the ``required``
    condition has no valid position.
    """
    position_type = pings.schema["position"].dataType
    if isinstance(position_type, StringType):
        fast_paths = ", ".join(_extract_point_sql(layout) for layout in COMMON_LAYOUTS)
        pings = pings.withColumn("_common", F.expr(f"coalesce({fast_paths})"))
        fallback = "IF(_common IS NULL, position, NULL)"
        pings = with_json(
            pings, "_json", fallback, "struct<X:string,Y:string>", single_quotes=True
        )
        pings = pings.selectExpr(
            "*", number_sql("_json.X") + " _x", number_sql("_json.Y") + " _y"
        )
        point = F.expr(f"coalesce(_common, {point_sql('_x', '_y')})")
    else:
        point = F.expr(point_sql(*_decoded_coordinates_sql(position_type)))
    if required is not None:
        error_expr = (
            "raise_error(format_string('Malformed position: %s', string(position)))"
        )
        point = F.coalesce(point, F.when(required, F.expr(error_expr)))
    return with_fields(pings, point).drop("position", "_common", "_json", "_x", "_y")


def _extract_point_sql(layout: str) -> str:
    """Return SQL that extracts the point from a position exactly matching ``layout``, else null."""
    prefix, separator, suffix = layout.split("#")
    pattern = (
        r"\A"
        + _PLAIN_NUMBER_PATTERN.join(
            rf"\Q{part}\E" for part in (prefix, separator, suffix)
        )
        + r"\z"
    )
    x = f"substr(substring_index(position, {string_literal_sql(separator)}, 1), {len(prefix) + 1})"
    y = f"substring_index(substring_index(position, {string_literal_sql(separator)}, -1), {string_literal_sql(suffix)}, 1)"
    point = f"struct(try_cast({x} AS DOUBLE) AS x, try_cast({y} AS DOUBLE) AS y)"
    return f"IF(position RLIKE {string_literal_sql(pattern)}, {point}, NULL)"


def _decoded_coordinates_sql(position_type: DataType) -> list[str]:
    if isinstance(position_type, MapType):
        coords = [
            (f"try_element_at(position, '{key}')", position_type.valueType)
            for key in "XY"
        ]
    elif isinstance(position_type, StructType):
        fields = {field.name.upper(): field for field in position_type}
        if not {"X", "Y"} <= fields.keys():
            raise TypeError(
                f"A position struct needs X and Y, got {position_type.simpleString()}"
            )
        coords = [
            (f"position.{fields[key].name}", fields[key].dataType) for key in "XY"
        ]
    else:
        raise TypeError(
            f"A position is text, a struct or a map, not {position_type.simpleString()}"
        )
    return [
        number_sql(expr) if isinstance(data_type, StringType) else f"double({expr})"
        for expr, data_type in coords
    ]
