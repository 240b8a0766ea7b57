"""Predict a device's transit time between two areas at the moment it reaches the first."""

import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.times import DAY, HOUR, MINUTE, floor_to, to_timestamp
from zoneflow.learning.reports import save_report
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.ordering import time_block_window, with_bounded_window_columns
from zoneflow.operators.quantiles import compute_exact_quantiles
from zoneflow.operators.routes import Route
from zoneflow.operators.transitions import (
    follows,
    aggregate_route_slots,
    transit_seconds,
)
from zoneflow.sinks.stores import ParquetStore
from zoneflow.workspace import materialize

log = logging.getLogger(__name__)

# Fallback prediction when there are no completed transits to train on.
PRIOR_SECONDS = 30.0 * MINUTE

_LOAD_WINDOWS = (20 * MINUTE, HOUR, 3 * HOUR)
_FOURIER_TERMS = {
    f"{func}_{n}": (func, n) for n in (1, 2, 3, 4) for func in ("sin", "cos")
}
_FEATURES = [*_FOURIER_TERMS, *[f"load_{window}" for window in _LOAD_WINDOWS]]


def predict_transit_time(
    points_df: DataFrame, route: Route, cutoff: int, store: ParquetStore
) -> DataFrame:
    """Return actual and predicted transit times for trips that start at or after ``cutoff``.

    Fits a ridge regression of log transit time on time of day and load, the number of devices that
    recently reached the route's first area. It is trained on transits that ended before the cutoff.
    The model is saved as ``transit_model``. Its median absolute error, and that of a baseline that
    always predicts the median, are saved to the ``transit_errors`` table.
    """
    route.require_slots(2)
    trips_df = materialize(
        _build_trip_features(
            materialize(aggregate_route_slots(points_df, route)), len(route)
        )
    )
    train_df = trips_df.filter(F.col("first_1") + F.col("transit_seconds") < cutoff)
    test_df = trips_df.filter(F.col("first_1") >= cutoff)

    quantiles = {"low": 0.03, "median": 0.5, "high": 0.95}
    train_stats = compute_exact_quantiles(
        train_df, [], "transit_seconds", quantiles
    ).first()
    if train_stats["n"]:
        model = _fit_regression(
            train_df, train_stats["low"], train_stats["high"], train_stats["n"]
        )
        model.save(f"{store.folder}/transit_model")
        clipped = F.least(
            F.greatest(F.exp("prediction"), F.lit(train_stats["low"])),
            F.lit(train_stats["high"]),
        )
        test_df = model.transform(test_df).withColumn(
            "predicted_seconds", F.round(clipped, 1)
        )
    else:
        log.warning(
            "No transit ended before the cut; predicting %.0f seconds", PRIOR_SECONDS
        )
        test_df = test_df.withColumn("predicted_seconds", F.lit(PRIOR_SECONDS))

    predictions = {
        "model": F.col("predicted_seconds"),
        "baseline": F.lit(train_stats["median"] or PRIOR_SECONDS),
    }
    errors_df = test_df.select(
        *[
            F.rint(F.abs(prediction - F.col("transit_seconds"))).alias(name)
            for name, prediction in predictions.items()
        ]
    ).unpivot([], list(predictions), "predictor", "error")
    summary_df = compute_exact_quantiles(
        errors_df, ["predictor"], "error", {"median_error": 0.5}
    )
    save_report(
        store, "transit_errors", summary_df.select("predictor", "n", "median_error")
    )
    return test_df.select(
        "climac",
        to_timestamp("first_1").alias("started_at"),
        F.col("transit_seconds").alias("actual_seconds"),
        "predicted_seconds",
    )


def _build_trip_features(slot_stats_df: DataFrame, n_slots: int) -> DataFrame:
    """Build features for completed trips. To avoid leakage, load uses only earlier full minutes."""
    started_df = slot_stats_df.filter("first_1 IS NOT NULL").withColumn(
        "time", floor_to(F.col("first_1"), MINUTE)
    )
    load_cols = {
        f"load_{window}": F.sqrt(
            F.sum("count").over(time_block_window([]).rangeBetween(-window, -1))
        )
        for window in _LOAD_WINDOWS
    }
    load_df = with_bounded_window_columns(
        started_df.groupBy("time").count(), load_cols, before=max(_LOAD_WINDOWS)
    )
    fourier_cols = [
        F.expr(f"{func}({2 * math.pi * n / DAY!r}D * (time % {DAY})) AS {name}")
        for name, (func, n) in _FOURIER_TERMS.items()
    ]
    completed_df = started_df.filter(follows(n_slots))
    return (
        join_lookup(completed_df, materialize(load_df), ["time"])
        .select(
            "climac", "first_1", transit_seconds(n_slots), *fourier_cols, *load_cols
        )
        .fillna(0.0, list(load_cols))
    )


def _fit_regression(
    train_df: DataFrame, low: float, high: float, n_rows: int
) -> PipelineModel:
    """Fit log transit time, clipped to ``[low, high]`` because some devices finish days later."""
    label = F.log(F.least(F.greatest("transit_seconds", F.lit(low)), F.lit(high)))
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="features"),
        LinearRegression(solver="normal", regParam=10 / n_rows),
    ]
    return Pipeline(stages=stages).fit(train_df.withColumn("label", label))
