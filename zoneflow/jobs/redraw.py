"""Update the saved results of transition requests when an area's polygon changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.geometry import Ring
from zoneflow.functions.slots import get_slots_from_columns
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.presence import slot_columns
from zoneflow.operators.requests import (
    check_requests,
    aggregate_by_request,
    get_slot_count,
    filter_valid_requests,
)
from zoneflow.parameters import TRANSITION_MODE
from zoneflow.sinks.batches import MergedTable
from zoneflow.sources.areas import serialize_polygon
from zoneflow.sources.pings import decode_valid_points
from zoneflow.workspace import materialize

_JOIN_KEYS = ["request_id", "climac"]
_FIRST_RUN = "first_run"


class RedrawableResults:
    """Stores a copy of the area table and the devices that follow each valid transition request.

    Results are partitioned by request. A redraw writes the polygon, then rewrites the partitions
    with changed rows. Rerunning it completes an interrupted redraw and is otherwise idempotent.
    """

    def __init__(self, requests: DataFrame, pings: DataFrame, folder: str):
        self._requests = requests
        self._points = decode_valid_points(pings)
        spark = pings.sparkSession
        self.areas = MergedTable(spark, f"{folder}/area", ["id"], layout="0")
        self.followers = MergedTable(
            spark, f"{folder}/followers", _JOIN_KEYS, layout="request_id"
        )

    def start_from(self, areas: DataFrame) -> "RedrawableResults":
        """Copy the areas and save the initial results. No-op if already initialized."""
        self.areas.upsert(areas, _FIRST_RUN)
        if not self.followers.has(_FIRST_RUN):
            self.followers.upsert(self._answer(materialize(self._valid())), _FIRST_RUN)
        return self

    def redraw(self, area_id: int, ring: Ring) -> DataFrame:
        """Replace an area's ``(x, y)`` vertices and recompute only the requests that include it.

        Returns each device in their old or new results, labelled ``gained``, ``lost``, ``changed``
        or ``same``, with its stay in that area before and after the change.
        """
        area = self.areas.read().filter(F.col("id") == area_id)
        if not ring or area.isEmpty():
            raise ValueError(
                f"A redraw needs a known area and vertices, got {area_id}: {ring}"
            )
        self.areas.upsert(area.withColumn("cordinate", F.lit(serialize_polygon(ring))))

        slot = F.array_position("route", area_id).cast("int")
        affected = materialize(
            self._valid().withColumn("slot", slot).filter("slot > 0")
        )
        diff = materialize(self._compare(affected))
        changes = diff.filter("change != 'same'")
        if not changes.isEmpty():
            updates = changes.select(
                *_JOIN_KEYS, "new.*", F.isnull("new").alias("is_lost")
            )
            self.followers.upsert(updates, removed="is_lost")

        def get_area_field(side: str, field: str) -> Column:
            slots = get_slots_from_columns(diff.schema[side].dataType.names)
            values = F.array([F.col(f"{side}.area{n}_{field}") for n in slots])
            return F.element_at(values, F.col("slot")).alias(f"{side}_{field}")

        fields = ("first_seen", "last_seen", "total")
        stay_cols = [
            get_area_field(side, field) for side in ("old", "new") for field in fields
        ]
        return diff.select(*_JOIN_KEYS, "change", *stay_cols)

    def _valid(self) -> DataFrame:
        return filter_valid_requests(
            check_requests(self._requests, self.areas.read()), TRANSITION_MODE
        )

    def _answer(self, requests: DataFrame) -> DataFrame:
        aggregates = aggregate_by_request(self._points, requests, self.areas.read())
        return aggregates.select(*_JOIN_KEYS, *slot_columns(get_slot_count(aggregates)))

    def _compare(self, affected: DataFrame) -> DataFrame:
        slots = affected.select("request_id", "slot")
        existing = self.followers.read()
        stays = F.struct(*existing.drop(*_JOIN_KEYS).columns)
        old = join_lookup(existing, slots, ["request_id"], "semi").select(
            *_JOIN_KEYS, stays.alias("old")
        )
        new = existing.limit(0).unionByName(
            self._answer(affected), allowMissingColumns=True
        )
        change_type = (
            F.when(F.isnull("old"), "gained")
            .when(F.isnull("new"), "lost")
            .when(F.col("old") == F.col("new"), "same")
            .otherwise("changed")
        )
        joined = old.join(
            new.select(*_JOIN_KEYS, stays.alias("new")), _JOIN_KEYS, "full"
        )
        return join_lookup(joined, slots, ["request_id"]).withColumn(
            "change", change_type
        )
