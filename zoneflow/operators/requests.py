"""Validate a table of run requests and process them all in a single pass over the pings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.dwell import stay_columns
from zoneflow.functions.geometry import cells_between
from zoneflow.functions.slots import slot_numbers, get_slots_from_columns
from zoneflow.functions.times import DAY, parse_bound, to_epoch, truncate_to_hour
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.presence import overall_aggregates
from zoneflow.operators.routes import resolve_routes, explode_route_slots
from zoneflow.operators.transitions import slot_counts_expr
from zoneflow.parameters import (
    PRESENCE_MODE,
    TABLE_NAME_PATTERN,
    TRANSITION_MODE,
    TimeRange,
)
from zoneflow.sources.pings import MAX_EPOCH_SECONDS, filter_by_time_range
from zoneflow.workspace import materialize

_TICKS_PER_DAY = 2 * DAY


def check_requests(requests: DataFrame, areas: DataFrame) -> DataFrame:
    """Add each request's validation ``status`` and the normalized parameters used by the jobs.

    The status is ``ok`` or the name of the first failed rule. ``start_epoch`` and ``end_epoch`` are
    both null unless both bounds are given, since a single bound applies no filter.
    """
    mode = F.col("processing_choice")

    def is_valid_bound(bound: str) -> Column:
        return F.col(f"{bound}_datetime").isNull() | F.col(f"{bound}_at").isNotNull()

    rules = {
        "bad_mode": mode.isin(PRESENCE_MODE, TRANSITION_MODE),
        "bad_range": is_valid_bound("start") & is_valid_bound("end"),
        "bad_areas": F.forall("area_ids", lambda area_id: area_id.isNotNull())
        & ((mode == PRESENCE_MODE) | (F.size("route") > 0)),
        "bad_table_name": (mode == TRANSITION_MODE)
        | F.col("table_name").rlike(rf"\A{TABLE_NAME_PATTERN}\z"),
        "bad_graph_choice": F.trim("graph_choice").isin("Y", "y", "N", "n"),
    }
    violations = [
        F.when(~rule.eqNullSafe(True), status) for status, rule in rules.items()
    ]
    is_bounded = F.col("start_at").isNotNull() & F.col("end_at").isNotNull()
    return (
        requests.join(resolve_routes(requests, "request_id", areas), "request_id")
        .withColumns(
            {f"{b}_at": parse_bound(F.col(f"{b}_datetime")) for b in ("start", "end")}
        )
        .withColumns(
            {
                "status": F.coalesce(*violations, F.lit("ok")),
                "start_epoch": F.when(
                    is_bounded, to_epoch(F.col("start_at")).cast("long")
                ),
                "end_epoch": F.when(is_bounded, to_epoch(F.col("end_at")).cast("long")),
                "n_slots": F.size("route"),
                "n_unknown": F.array_size("area_ids") - F.size("route"),
                "wants_profile": F.upper(F.trim("graph_choice")) == "Y",
            }
        )
    )


def build_validation_report(checked_requests: DataFrame) -> DataFrame:
    """Return each request's status and, if it is valid, its time range and resolved route."""
    detail_cols = ("start_epoch", "end_epoch", "route", "n_unknown")
    details = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name) for name in detail_cols
    ]
    return checked_requests.select("request_id", "status", *details)


def filter_valid_requests(
    checked_requests: DataFrame, mode: int | None = None
) -> DataFrame:
    """Return the valid requests, optionally filtered to one mode."""
    valid = checked_requests.filter("status = 'ok'")
    return valid if mode is None else valid.filter(F.col("processing_choice") == mode)


def aggregate_by_request(
    points: DataFrame, requests: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute the result aggregates for a batch of valid requests in one scan of the pings.

    Returns one row per request and matching device, with the request's ``n_slots`` and enough slot
    aggregates for the longest route. ``first`` and ``last`` are populated for presence requests.
    ``requests`` is read several times, so it should be materialized.
    """
    is_presence = F.col("processing_choice") == PRESENCE_MODE
    stats = _aggregate_by_request_device(
        points, requests, areas, is_presence | (F.col("n_slots") == 1)
    )
    follows_route = F.lit(True)
    for hop in range(1, get_slot_count(stats)):
        follows_route &= F.expr(f"n_slots <= {hop} OR first_{hop} < first_{hop + 1}")
    return stats.filter(is_presence | follows_route)


def get_slot_count(stats: DataFrame) -> int:
    """Return the number of slots that have aggregate columns in ``stats``."""
    return sum(name.startswith("first_") for name in stats.columns)


def compute_slot_counts_by_request(
    points: DataFrame, requests: DataFrame, areas: DataFrame
) -> DataFrame:
    """Count pings, devices and devices still following the route, per valid request and slot."""
    stats = _aggregate_by_request_device(
        points, requests, areas, needs_everyone=F.lit(True)
    )
    counts = stats.groupBy("request_id").agg(
        slot_counts_expr(get_slot_count(stats)).alias("counts")
    )
    counts = counts.select("request_id", F.inline("counts"))
    slots = explode_route_slots(requests, "request_id")
    return slots.join(counts, ["request_id", "slot"], "left").fillna(0)


def _aggregate_by_request_device(
    points: DataFrame, requests: DataFrame, areas: DataFrame, needs_everyone: Column
) -> DataFrame:
    """Aggregate pings per request and device seen in the request's areas.

    Where ``needs_everyone`` is true, every device in the request's time range is included. Pings
    are pre-aggregated by device, area and time segment before they are joined to the requests.
    """
    max_slots, start, end = requests.selectExpr(
        "greatest(max(n_slots), 1)",
        "IF(count(start_epoch) = count(*), min(start_epoch), NULL)",
        "max(end_epoch)",
    ).first()
    requested_ids = requests.select(F.explode("route").alias("id"))
    index = AreaIndex.build(areas.join(requested_ids, "id", "semi"))
    sightings = index.join(filter_by_time_range(points, TimeRange(start, end)), "left")
    stays = (
        _with_time_segment(
            sightings, F.col("time"), _build_time_segments(requests), "stretch"
        )
        .groupBy("climac", "area_id", "stretch")
        .agg(*overall_aggregates())
    )

    # The join key "place" is an array of one area id, or an empty array for any location (slot 0).
    place_keys = "IF(area_id IS NULL, array(array()), array(array(), array(area_id)))"
    stays = stays.withColumn("place", F.explode(F.expr(place_keys)))
    request_cols = ("request_id", "processing_choice", "n_slots")
    route_keys = "array_prepend(transform(route, area_id -> array(area_id)), array())"
    slots = requests.selectExpr(
        *request_cols,
        "start_epoch",
        "end_epoch",
        f"posexplode({route_keys}) AS (slot, place)",
    ).filter((F.col("slot") > 0) | needs_everyone)

    def merge_slot_aggregates(slot: int, *aliases: str) -> list[Column]:
        agg_specs = ((F.min, "first"), (F.max, "last"), (F.sum, "n_pings"))
        return [
            agg_func(F.when(F.col("slot") == slot, F.col(source_col))).alias(alias)
            for alias, (agg_func, source_col) in zip(aliases, agg_specs)
        ]

    agg_exprs = merge_slot_aggregates(0, "first", "last")
    for slot in slot_numbers(max_slots):
        agg_exprs += merge_slot_aggregates(
            slot, f"first_{slot}", f"last_{slot}", f"n_{slot}"
        )
    matched = join_lookup(
        stays, slots, ["place"], condition=_covers_segments("stretch", "stretch")
    )
    return matched.groupBy(*request_cols, "climac").agg(*agg_exprs)


def _build_time_segments(requests: DataFrame) -> DataFrame:
    """Return the boundary ticks of all request ranges, each with the next boundary of the same day.

    A range's boundaries are its first tick and the tick after its last. Second s maps to tick 2s,
    and any fractional time before the next second maps to tick 2s + 1.
    """
    bounds = requests.selectExpr(
        "explode(array(2 * start_epoch, 2 * end_epoch + 1)) AS _cut"
    )
    bounds = (
        bounds.dropna()
        .distinct()
        .withColumn("_day", F.floor(F.col("_cut") / _TICKS_PER_DAY))
    )
    next_bound = F.lead("_cut").over(Window.partitionBy("_day").orderBy("_cut"))
    return materialize(bounds.withColumn("_next_cut", next_bound))


def _with_time_segment(
    df: DataFrame, seconds: Column, segments: DataFrame, output_col: str
) -> DataFrame:
    """Add the start tick of the segment containing ``seconds``.

    Segments are split at every request range boundary and at midnight.
    """
    with_ticks = df.withColumn("_tick", F.floor(seconds) + F.ceil(seconds))
    with_ticks = with_ticks.withColumn("_day", F.floor(F.col("_tick") / _TICKS_PER_DAY))
    in_segment = F.expr("_tick >= _cut AND (_next_cut IS NULL OR _tick < _next_cut)")
    segment_start = F.coalesce("_cut", F.col("_day") * _TICKS_PER_DAY).alias(output_col)
    joined = join_lookup(with_ticks, segments, ["_day"], "left", condition=in_segment)
    return joined.select(*df.columns, segment_start)


def _covers_segments(first_col: str, last_col: str) -> Column:
    """Return whether a request's range covers the segments from ``first_col`` to ``last_col``."""
    in_range = f"{first_col} >= 2 * start_epoch AND {last_col} <= 2 * end_epoch"
    return F.expr(f"start_epoch IS NULL OR ({in_range})")


def compute_transitions_by_request(
    points: DataFrame, requests: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return one row per valid transition request, device that follows its route, and slot."""
    stats = aggregate_by_request(points, requests, areas)
    stay_structs = ", ".join(
        f"struct({slot} AS slot, first_{slot} AS first, last_{slot} AS last, n_{slot} AS n_pings)"
        for slot in slot_numbers(get_slot_count(stats))
    )
    stays = stats.selectExpr("request_id", "climac", f"inline(array({stay_structs}))")
    joined = join_lookup(
        stays, explode_route_slots(requests, "request_id"), ["request_id", "slot"]
    )
    return joined.select("request_id", "climac", "slot", "area_id", *stay_columns())


def count_pings_by_request(pings: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ``n_pings`` in each valid request's range by a range join on per-timestamp counts."""
    block_seconds = 32 * DAY
    time = F.col("time")
    low = F.col("low")
    high = F.col("high")
    counts = (
        pings.groupBy("time").count().withColumn("block", F.floor(time / block_seconds))
    )
    bounds = (
        "greatest(start_epoch, 0) AS low",
        f"least(end_epoch, {MAX_EPOCH_SECONDS}) AS high",
    )
    ranges = (
        requests.selectExpr("request_id", *bounds)
        .filter(low <= high)
        .withColumn("block", F.explode(cells_between(low, high, block_seconds)))
    )
    matched = join_lookup(counts, ranges, ["block"], condition=time.between(low, high))
    return matched.groupBy("request_id").agg(F.sum("count").alias("n_pings"))


def compute_profiles_by_request(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute arrival profiles for requests with a ``case_id`` in one scan of the saved results.

    A profile covers the route's slots in all rows up to and including its own case, as if the
    requests had run sequentially. Rows that every request treats identically are pre-aggregated
    before the join.
    """
    segments = _build_time_segments(requests)
    min_case_id = requests.agg(F.min("case_id")).first()[0]
    for segment_col, time_col in (
        ("came", "area1_first_seen"),
        ("left", "area1_last_seen"),
    ):
        results = _with_time_segment(
            results, to_epoch(F.col(time_col)), segments, segment_col
        )
    slot_structs = [
        f"struct({n} AS slot, area{n}_first_seen AS seen)"
        for n in get_slots_from_columns(results.columns)
    ]
    since_case = F.greatest("case_id", F.lit(min_case_id)).alias("since_case")
    arrivals = (
        results.selectExpr("*", f"inline(array({', '.join(slot_structs)}))")
        .filter("seen IS NOT NULL")
        .groupBy(
            "slot",
            truncate_to_hour(F.col("seen")).alias("hour"),
            "came",
            "left",
            since_case,
        )
        .count()
    )
    request_slots = requests.selectExpr(
        "request_id",
        "case_id",
        "start_epoch",
        "end_epoch",
        "explode(sequence(1, n_slots)) AS slot",
    )
    is_covered = F.expr("since_case <= case_id") & _covers_segments("came", "left")
    return (
        join_lookup(arrivals, request_slots, ["slot"], condition=is_covered)
        .groupBy("request_id", "slot", "hour")
        .agg(F.sum("count").alias("n"))
        .selectExpr(
            "request_id",
            "concat('area', slot, '_first_seen') AS column_name",
            "hour",
            "n",
        )
    )
