"""Rank trips by how anomalous their area sequence and dwell times are."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.times import to_timestamp
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.ordering import number_rows
from zoneflow.operators.presence import overall_aggregates
from zoneflow.operators.sessions import TRIP_GAP_SECONDS, with_session_number
from zoneflow.sinks.stores import TableStore
from zoneflow.workspace import materialize

# Pseudo-count, in devices, that smooths per-context estimates toward the global ones.
_PRIOR_DEVICE_COUNT = 5


def score_unusual_journeys(
    sightings: DataFrame,
    store: TableStore,
    trip_gap: int = TRIP_GAP_SECONDS,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Return one row per trip with its anomaly ``score``, ranked per device and overall.

    Two models are fitted and saved as tables: ``order_model`` for transitions between areas, and
    ``dwell_model`` for dwell times per area. Each stop is scored by its surprisal in bits, minus
    the mean for its context. A trip's ``order_score`` and ``dwell_score`` sum these and divide by
    the square root of its stop count, so typical trips score about 0 regardless of length.
    ``odd_from``, ``odd_to`` and ``odd_dwell_area`` identify the most anomalous transition and stay.

    Every device has equal weight in the models, regardless of its trip count. Addresses in
    ``shared`` do not represent a single device: they get zero weight, are flagged, and rank last.
    """
    stops = _trip_stops(sightings, trip_gap)
    shared = stops.limit(0) if shared is None else shared
    shared_flags = materialize(
        shared.select("climac", F.lit(True).alias("shared_address")).distinct()
    )
    n_trips = F.max("trip_no").over(Window.partitionBy("climac"))
    stops = materialize(
        join_lookup(stops, shared_flags, ["climac"], "left")
        .fillna(False, "shared_address")
        .withColumn("weight", F.when(F.col("shared_address"), 0).otherwise(1 / n_trips))
    )
    scored = stops
    for name, context, outcome in (
        ("order", "came_from", "area_id"),
        ("dwell", "area_id", "length"),
    ):
        model = store.save(
            f"{name}_model", _surprisal_scores(stops, context, outcome, f"{name}_bits")
        )
        scored = join_lookup(scored, model, [context, outcome])

    trips = materialize(
        scored.groupBy("climac", "trip_no", "shared_address")
        .agg(
            to_timestamp("min(first)").alias("trip_start"),
            to_timestamp("max(last)").alias("trip_end"),
            F.count("*").alias("n_areas"),
            F.expr("round(sum(order_bits) / sqrt(count(*)), 6) AS order_score"),
            F.expr("round(sum(dwell_bits) / sqrt(count(*)), 6) AS dwell_score"),
            F.expr(
                "max(struct(order_bits, area_id, came_from)).came_from.area_id AS odd_from"
            ),
            F.expr("max(struct(order_bits, area_id, came_from)).area_id AS odd_to"),
            F.expr("max(struct(dwell_bits, area_id)).area_id AS odd_dwell_area"),
        )
        .withColumn("score", F.col("order_score") + F.col("dwell_score"))
    )
    sort_keys = ["shared_address", F.desc("score"), "climac", "trip_no"]
    ranked = trips.withColumn(
        "device_rank",
        F.row_number().over(Window.partitionBy("climac").orderBy(*sort_keys)),
    )
    return number_rows(ranked, sort_keys, "overall_rank")


def _trip_stops(sightings: DataFrame, trip_gap: int) -> DataFrame:
    """Return one row per trip and area, with the previous area and the log2-binned dwell time."""
    time_bucket = F.floor(F.col("time") / trip_gap)
    spans = sightings.groupBy("climac", "area_id", time_bucket).agg(
        *overall_aggregates()
    )
    trip_window = Window.partitionBy("climac", "trip_no").orderBy("first", "area_id")
    return (
        with_session_number(spans, ["climac"], trip_gap)
        .groupBy("climac", F.col("session_no").alias("trip_no"), "area_id")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.floor(F.log2(F.sum("n_pings") + 0.5)).alias("length"),
        )
        # Wrap in a struct for a null-safe join key, as the previous area is null at a trip's start.
        .withColumn(
            "came_from", F.struct(F.lag("area_id").over(trip_window).alias("area_id"))
        )
    )


def _surprisal_scores(
    stops: DataFrame, context: str, outcome: str, score_column: str
) -> DataFrame:
    """Return the surprisal in bits of each context and outcome, minus the context's mean.

    Both terms are smoothed, so the only transition observed from an area is not assumed typical.
    """
    weight = F.col("weight")
    bits = F.col("bits")
    context_window = Window.partitionBy(context)
    pairs = materialize(
        stops.groupBy(context, outcome).agg(F.sum(weight).alias("weight"))
    )
    total_weight, n_outcomes = pairs.agg(
        F.zeroifnull(F.sum(weight)), F.count_distinct(outcome)
    ).first()
    marginal_prob = (F.sum(weight).over(Window.partitionBy(outcome)) + 1) / (
        total_weight + n_outcomes
    )
    smoothed_total = F.sum(weight).over(context_window) + _PRIOR_DEVICE_COUNT
    pairs = pairs.withColumn(
        "bits", -F.log2((weight + _PRIOR_DEVICE_COUNT * marginal_prob) / smoothed_total)
    )

    mean_bits = (
        pairs.agg(F.try_divide(F.sum(weight * bits), F.sum(weight))).first()[0] or 0.0
    )
    expected_bits = (
        F.sum(weight * bits).over(context_window) + _PRIOR_DEVICE_COUNT * mean_bits
    ) / smoothed_total
    return pairs.select(context, outcome, (bits - expected_bits).alias(score_column))
