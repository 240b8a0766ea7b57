"""Helpers for serializing routes and working with per-slot result columns.

A slot is a 1-based position in a route, so ``area2_total`` is the dwell time in the route's second
area, regardless of that area's ID.
"""

import re
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_FIELDS = ("first_seen", "last_seen", "total", "category")

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_INTEGER_PATTERN = rf"-?+(?:0|[1-9][0-9]*+){_WHITESPACE_PATTERN}"
_INTEGER_LIST_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_INTEGER_PATTERN}(?:,{_WHITESPACE_PATTERN}{_INTEGER_PATTERN})*+)?+\]{_WHITESPACE_PATTERN}\z"


def slot_numbers(n_slots: int) -> range:
    """Return the 1-based slot numbers for a route of length ``n_slots``."""
    return range(1, n_slots + 1)


def slot_column_names(n_slots: int) -> list[str]:
    """Return the four result column names for each slot, in order."""
    return [
        f"area{slot}_{field}" for slot in slot_numbers(n_slots) for field in SLOT_FIELDS
    ]


def get_slots_from_columns(columns: Iterable[str]) -> list[int]:
    """Return the sorted slot numbers found in a saved table's column names."""
    matches = (re.fullmatch(r"area([0-9]+)_first_seen", name) for name in columns)
    return sorted(int(match[1]) for match in matches if match)


def is_strictly_increasing(times: Sequence[Column]) -> Column:
    """Test whether each time precedes the next. Ties and nulls fail; fewer than two times pass."""
    is_increasing = F.lit(True)
    for earlier, later in pairwise(times):
        is_increasing &= earlier < later
    return F.coalesce(is_increasing, F.lit(False))


def encode_route(route: Column) -> list[Column]:
    """Encode a non-empty route as the registry's ``origin_id`` and ``destination_id`` columns.

    The destinations are serialized as a JSON array, such as ``[103, 105]``.
    """
    destinations = F.slice(route, 2, F.size(route)).cast("array<string>")
    destinations_json = F.concat(
        F.lit("["), F.array_join(destinations, ", "), F.lit("]")
    )
    return [
        F.get(route, 0).alias("origin_id"),
        destinations_json.alias("destination_id"),
    ]


def decode_route(origin_id: Column, destination_id: Column) -> Column:
    """Decode a registered case's area IDs; null unless its destinations are a JSON int array."""
    id_strings = F.regexp_extract_all(destination_id, F.lit("-?[0-9]+"), 0)
    destinations = F.transform(id_strings, lambda id_str: id_str.try_cast("long"))
    return F.when(
        destination_id.rlike(_INTEGER_LIST_PATTERN),
        F.concat(F.array(origin_id), destinations),
    )
