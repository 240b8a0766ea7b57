"""Infer each device's true sequence of areas from noisy positions with a hidden Markov model.

The hidden state is the device's *place*: the smallest area that contains it, or none. Position
noise and transition probabilities are estimated with Spark aggregations. Viterbi decoding then
runs in NumPy on the executors, over bounded batches of tracks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.analytics.tracks import MAX_LEG_SECONDS, deduplicate_to_fixes
from zoneflow.functions.dwell import PING_SECONDS
from zoneflow.functions.times import to_timestamp
from zoneflow.learning import viterbi
from zoneflow.learning.reports import save_report
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.ordering import (
    time_block_window,
    number_rows,
    with_bounded_window_columns,
    with_lag_within_gap,
)
from zoneflow.operators.presence import overall_aggregates
from zoneflow.operators.sessions import with_session_number
from zoneflow.sinks.stores import TableStore
from zoneflow.workspace import materialize

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(viterbi)

# A fix whose neighbours are close together is an outlier if it is this far from their midpoint.
_OUTLIER_METRES = 15

# Candidate true positions around a fix, as (dx, dy, weight). Scaled, the offsets are in standard
# deviations, and the five sigma points match the mean and variance of the noise.
_SIGMA_POINTS = (
    (0, 0, 1 / 3),
    (1, 0, 1 / 6),
    (-1, 0, 1 / 6),
    (0, 1, 1 / 6),
    (0, -1, 1 / 6),
)
_SIGMA_POINT_SCALE = math.sqrt(3)

_FIXES_PER_BATCH = 50_000

# Probability assigned to a transition that was never observed.
_UNSEEN_TRANSITION_PROB = 1e-5


@dataclass(frozen=True)
class NoiseModel:
    """Position noise of ``sigma`` metres per axis, with a ``stray_share`` fraction of outliers."""

    sigma: float
    stray_share: float


def estimate_noise(fixes_df: DataFrame) -> NoiseModel:
    """Estimate position noise from each fix's distance to the midpoint of its two neighbours.

    Uses only stationary fixes (neighbours close together), so turns are not mistaken for noise.
    """
    fix = F.struct("time", "x", "y")
    window = time_block_window(["climac"])
    neighbours = {"a": F.lag(fix).over(window), "b": F.lead(fix).over(window)}
    max_gap = 2 * PING_SECONDS
    stationary_df = with_bounded_window_columns(
        fixes_df, neighbours, max_gap, max_gap
    ).where(
        f"time - a.time <= {max_gap} AND b.time - time <= {max_gap}"
        f" AND hypot(b.x - a.x, b.y - a.y) < {_OUTLIER_METRES} / 2"
    )
    offset = F.expr("hypot(x - (a.x + b.x) / 2, y - (a.y + b.y) / 2)")
    offset_cm = F.least(F.ceil(100 * offset), F.lit(100 * _OUTLIER_METRES)).cast("int")
    histogram = np.zeros(100 * _OUTLIER_METRES + 1)
    for bin_idx, count in stationary_df.groupBy(offset_cm).count().collect():
        histogram[bin_idx] = count
    inlier_cumsum = histogram[:-1].cumsum()
    n_outliers = histogram[-1]
    median = np.searchsorted(inlier_cumsum, inlier_cumsum[-1] / 2) / 100
    # The offset is Rayleigh-distributed, with 1.5 times the variance of one position.
    sigma = median / math.sqrt(1.5 * 2 * math.log(2))
    return NoiseModel(float(sigma), float((n_outliers + 1) / (histogram.sum() + 100)))


def infer_area_sequences(
    points_df: DataFrame, index: AreaIndex, store: TableStore
) -> DataFrame:
    """Return each device's most likely stays. Sort by ``first_seen`` to get their sequence.

    ``area_id`` is null for a stay outside all areas. ``n_corrected`` counts the stay's fixes that
    were observed in a different place. The model is saved to the ``position_noise`` and
    ``place_moves`` tables.
    """
    fixes_df = materialize(deduplicate_to_fixes(points_df))
    noise = estimate_noise(fixes_df)
    noise_cols = [F.lit(value).alias(name) for name, value in vars(noise).items()]
    save_report(
        store,
        "position_noise",
        fixes_df.agg(F.count("*").alias("n_fixes")).select("*", *noise_cols),
    )

    # Number places by ascending area size, so min(place) picks the smallest area; 0 means no area.
    places_df = materialize(
        number_rows(index.area_sizes(), ["box_size", "area_id"], "place").drop(
            "box_size"
        )
    )
    located_df = materialize(
        _locate_sigma_points(fixes_df, index, places_df, noise.sigma)
    )
    transitions_df = materialize(_estimate_transitions(located_df))
    area_transitions_df = transitions_df
    for side in ("from", "to"):
        area_transitions_df = join_lookup(
            area_transitions_df,
            places_df.toDF(f"{side}_area", f"{side}_place"),
            [f"{side}_place"],
            "left",
        )
    store.append(
        "place_moves",
        area_transitions_df.select("from_area", "to_area", "count", "chance"),
    )

    stays_df = _decode_tracks(located_df, transitions_df, noise).withColumns(
        {"first_seen": to_timestamp("first"), "last_seen": to_timestamp("last")}
    )
    return join_lookup(stays_df, places_df, ["place"], "left").select(
        "climac", "area_id", "first_seen", "last_seen", "n_fixes", "n_corrected"
    )


def _locate_sigma_points(
    fixes_df: DataFrame, index: AreaIndex, places_df: DataFrame, sigma: float
) -> DataFrame:
    """Return each fix's place at sigma point n as ``place_<n>``; ``place_0`` is the observed one."""
    radius = _SIGMA_POINT_SCALE * sigma
    sigma_points_sql = ", ".join(
        f"struct({n} AS probe, x + {dx * radius!r}D AS x, y + {dy * radius!r}D AS y)"
        for n, (dx, dy, _) in enumerate(_SIGMA_POINTS)
    )
    matches_df = index.join(
        fixes_df.selectExpr("climac", "time", f"inline(array({sigma_points_sql}))"),
        "left",
    )
    min_place_exprs = [
        f"nvl(min(IF(probe = {n}, place, NULL)), 0) AS place_{n}"
        for n in range(len(_SIGMA_POINTS))
    ]
    return (
        join_lookup(matches_df, places_df, ["area_id"], "left")
        .groupBy("climac", "time")
        .agg(*map(F.expr, min_place_exprs))
    )


def _estimate_transitions(located_df: DataFrame) -> DataFrame:
    """Estimate transition probabilities (``chance``) between fixes, including self-transitions.

    Devices are weighted equally, so an address shared by many phones cannot bias the estimates.
    """
    transitions_df = (
        with_lag_within_gap(
            located_df.select("climac", "time", "place_0"),
            ["climac"],
            ["place_0"],
            MAX_LEG_SECONDS,
        )
        .where("previous IS NOT NULL")
        .groupBy(
            "climac",
            F.col("previous.place_0").alias("from_place"),
            F.col("place_0").alias("to_place"),
        )
        .count()
        .withColumn(
            "weight", F.col("count") / F.sum("count").over(Window.partitionBy("climac"))
        )
        .groupBy("from_place", "to_place")
        .agg(F.sum("count").alias("count"), F.sum("weight").alias("weight"))
    )
    prob = F.col("weight") / F.sum("weight").over(Window.partitionBy("from_place"))
    return transitions_df.withColumn(
        "chance", F.greatest(F.round(prob, 9), F.lit(_UNSEEN_TRANSITION_PROB))
    )


def _batch_tracks(
    located_df: DataFrame, batch_size: int = _FIXES_PER_BATCH
) -> DataFrame:
    """Hash tracks into batches (``bundle``) sized for one NumPy call, splitting at session gaps.

    The model has no transitions across a session gap, so splitting does not change the most likely
    path. A device has at most one fix per second, which bounds the size of a track with no gaps.
    Only tracks longer than ``batch_size`` are split, so the others need no shuffle here.
    """
    n_tasks = located_df.sparkSession.sparkContext.defaultParallelism
    n_batches = F.lit(n_tasks + located_df.count() // batch_size)
    track_lengths_df = located_df.groupBy("climac").count()
    oversized_keys_df = materialize(
        track_lengths_df.where(F.col("count") > batch_size).select("climac")
    )
    unsplit_df = located_df.withColumn(
        "bundle", F.pmod(F.xxhash64("climac"), n_batches)
    )
    if oversized_keys_df.isEmpty():
        return unsplit_df
    oversized_df = join_lookup(located_df, oversized_keys_df, ["climac"], "semi")
    oversized_df = oversized_df.withColumn(
        "period", F.floor(F.col("time") / MAX_LEG_SECONDS)
    )
    periods_df = oversized_df.groupBy("climac", "period").agg(*overall_aggregates())
    batch_id = F.pmod(F.xxhash64("climac", "session_no"), n_batches).alias("bundle")
    assignments_df = with_session_number(
        periods_df, ["climac"], MAX_LEG_SECONDS
    ).select("climac", "period", batch_id)
    split_df = materialize(
        oversized_df.join(assignments_df, ["climac", "period"]).drop("period")
    )
    return join_lookup(unsplit_df, oversized_keys_df, ["climac"], "anti").unionByName(
        split_df
    )


def _decode_tracks(
    located_df: DataFrame, transitions_df: DataFrame, noise: NoiseModel
) -> DataFrame:
    """Viterbi-decode each batch of tracks, cogrouped with all transitions out of its places."""
    batched_df = _batch_tracks(located_df).withColumn(
        "time", F.col("time").cast("double")
    )
    places = F.explode(F.array(*[f"place_{n}" for n in range(len(_SIGMA_POINTS))]))
    batch_places_df = batched_df.select(
        F.col("bundle").alias("for_bundle"), places.alias("from_place")
    )
    # Pack each place's transitions into one row, as a batch may need nearly as many as it has fixes.
    transition_list = F.collect_list(F.struct("to_place", "chance")).alias("ways")
    outgoing_df = transitions_df.groupBy("from_place").agg(transition_list)
    outgoing_df = materialize(
        outgoing_df.select("from_place", "ways.to_place", "ways.chance")
    )
    batch_transitions_df = join_lookup(
        materialize(batch_places_df.distinct()), outgoing_df, ["from_place"]
    )
    sigma_weights = np.array([weight for _, _, weight in _SIGMA_POINTS])
    decoder = viterbi.TrackDecoder(
        sigma_weights, noise.stray_share, MAX_LEG_SECONDS, _UNSEEN_TRANSITION_PROB
    )
    stays_schema = (
        f"climac {located_df.schema['climac'].dataType.simpleString()}, place BIGINT, first DOUBLE,"
        " last DOUBLE, n_fixes BIGINT, n_corrected BIGINT"
    )

    def decode_batch(
        batch_pdf: pd.DataFrame, outgoing_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        transitions_pdf = outgoing_pdf.explode(["to_place", "chance"])
        return decoder.decode(
            batch_pdf,
            transitions_pdf.astype({"to_place": "int64", "chance": "float64"}),
        )

    cogrouped = batched_df.groupBy("bundle").cogroup(
        batch_transitions_df.groupBy("for_bundle")
    )
    return cogrouped.applyInPandas(decode_batch, stays_schema)
