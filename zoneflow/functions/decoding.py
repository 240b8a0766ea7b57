"""Strict parsing of numbers and JSON from strings. Stored strings are never evaluated as code."""

import json
import re
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COORDINATE_LIMIT = 1e9

_SENTINEL = secrets.token_hex(8)

# Spark's built-in cast is more lenient: it also accepts 'NaN', 'inf', '1d' and hexadecimal.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def string_literal_sql(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number_sql(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or yields null if it is invalid.

    A sign, an exponent and surrounding spaces are allowed.
    """
    return f"IF({expr} RLIKE {string_literal_sql(_DECIMAL_PATTERN)}, try_cast({expr} AS DOUBLE), NULL)"


def point_sql(x: str, y: str) -> str:
    """Return SQL for ``struct<x, y>``; null if either coordinate is null, NaN or out of bounds."""
    both_valid = (
        f"abs({x}) < {COORDINATE_LIMIT!r}D AND abs({y}) < {COORDINATE_LIMIT!r}D"
    )
    return f"IF({both_valid}, struct({x} AS x, {y} AS y), NULL)"


def with_json(
    df: DataFrame,
    output_col: str,
    json_expr: str,
    schema: str,
    *,
    single_quotes: bool = False,
) -> DataFrame:
    """Parse SQL expression ``json_expr`` into ``output_col`` if it is one ``schema`` JSON value.

    On its own, ``from_json`` ignores trailing content and coerces an object to a one-element array.
    To reject such input, the string is parsed as the first element of an array whose second element
    holds a random sentinel that stored data cannot predict. The sentinel ends up at that index only
    if the parser consumed exactly one value; otherwise the result is null.
    """
    field = re.search(r"struct<\s*(\w+)", schema)[1]
    sentinel_json = json.dumps({field: _SENTINEL})
    sentinel_expr = f"get({output_col}, 1)"
    if schema.startswith("array"):
        sentinel_json = f"[{sentinel_json}]"
        sentinel_expr = f"get({sentinel_expr}, 0)"
    options = f"map('allowSingleQuotes', '{single_quotes}', 'allowNonNumericNumbers', 'false')"
    parsed = f"from_json(concat('[', {json_expr}, ',{sentinel_json}]'), 'array<{schema}>', {options})"
    # from_json is interpreted rather than code-generated, so skip it for null input.
    parsed = f"IF({json_expr} IS NULL, NULL, {parsed})"
    validated = F.expr(
        f"IF({sentinel_expr}.{field} = '{_SENTINEL}', {output_col}[0], NULL)"
    )
    return df.withColumn(output_col, F.expr(parsed)).withColumn(output_col, validated)


def with_variant(df: DataFrame, output_col: str, json_expr: str) -> DataFrame:
    """Parse ``json_expr`` into a ``VARIANT`` column; null unless it is exactly one JSON value.

    This parser also ignores trailing content, so the sentinel check from :func:`with_json` is used.
    """
    parsed = F.expr(
        f"""struct(try_parse_json(concat('[', {json_expr}, ',"{_SENTINEL}"]')) AS {output_col})"""
    )
    has_sentinel = f"try_variant_get({output_col}, '$[1]', 'string') = '{_SENTINEL}'"
    validated = F.expr(f"IF({has_sentinel}, variant_get({output_col}, '$[0]'), NULL)")
    return with_fields(df, parsed).withColumn(output_col, validated)


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once per row.

    Predicate pushdown through a plain projection inlines the projected expressions into the filter,
    which would repeat an expensive parse for every reference. Generator output is never inlined.
    """
    return df.select("*", F.inline(F.array(struct)))
