"""Validated job parameters: time range, route and target table."""

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from numbers import Integral
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

# Processing modes, the format of time range bounds, and the pattern for valid table names.
PRESENCE_MODE = 1
TRANSITION_MODE = 2
TIME_BOUND_FORMAT = "%Y-%m-%d %H:%M:%S"
TABLE_NAME_PATTERN = "[A-Za-z0-9_]+"


@dataclass(frozen=True)
class TimeRange:
    """An inclusive time range in whole epoch seconds.

    The range filters only if both bounds are set; with a single bound it is treated as unbounded.
    A start later than the end is allowed and matches nothing.
    """

    start: int | None = None
    end: int | None = None

    @classmethod
    def of(
        cls, start: str | datetime | None, end: str | datetime | None, zone: str = "UTC"
    ) -> "TimeRange":
        """Build a range from ``YYYY-MM-DD HH:MM:SS`` strings or datetimes, in ``zone`` if naive."""
        return cls(
            _to_optional_epoch_seconds(start, zone),
            _to_optional_epoch_seconds(end, zone),
        )

    @property
    def is_bounded(self) -> bool:
        """Whether both bounds are set."""
        return self.start is not None and self.end is not None

    def contains(self, epoch_seconds: Column) -> Column:
        """Return a predicate on raw epoch seconds that Spark can push down to the source."""
        return (
            epoch_seconds.between(self.start, self.end)
            if self.is_bounded
            else F.lit(True)
        )


ALL_TIME = TimeRange()


def to_epoch_seconds(value: str | datetime, zone: str = "UTC") -> int:
    """Convert a timestamp to whole epoch seconds, raising ``ValueError`` for a malformed string."""
    if isinstance(value, str):
        text = value
        value = datetime.strptime(value, TIME_BOUND_FORMAT)
        if value.isoformat(" ") != text:
            raise ValueError(f"Write times as YYYY-MM-DD HH:MM:SS, not {text!r}")
    if value.tzinfo is None:
        try:
            value = value.replace(tzinfo=UTC if zone == "UTC" else ZoneInfo(zone))
        except ZoneInfoNotFoundError:
            raise ValueError(f"Unknown time zone {zone!r}") from None
    return math.floor(value.timestamp())


def _to_optional_epoch_seconds(value: str | datetime | None, zone: str) -> int | None:
    return None if value is None else to_epoch_seconds(value, zone)


def checked_table_name(name: str) -> str:
    """The name in lower case; ``ValueError`` unless it is ASCII letters, digits and underscores."""
    if not isinstance(name, str) or not re.fullmatch(TABLE_NAME_PATTERN, name):
        raise ValueError(
            f"A table name has only letters, digits and underscores, got {name!r}"
        )
    return name.lower()


def checked_area_ids(area_ids: Iterable[int]) -> list[int]:
    """Return the area ids as a list, raising ``ValueError`` unless all are integers."""
    if area_ids is None:
        raise ValueError("A route needs a list of area ids")
    area_ids = list(area_ids)
    if any(
        isinstance(area_id, bool) or not isinstance(area_id, Integral)
        for area_id in area_ids
    ):
        raise ValueError(f"Area ids must be integers, got {area_ids!r}")
    return [int(area_id) for area_id in area_ids]
