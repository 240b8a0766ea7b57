"""Predict which unvisited area a device reaches next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.analytics.flows import build_itineraries
from zoneflow.functions.times import to_timestamp
from zoneflow.learning.reports import save_report
from zoneflow.operators.joins import join_lookup
from zoneflow.sinks.stores import TableStore
from zoneflow.workspace import materialize

# Model table name -> (context columns, minimum transition count), most specific context first.
_BACKOFF_CONTEXTS = {
    "targets_by_way": (["previous_area", "from_area"], 3),
    "targets_by_area": (["from_area"], 1),
}


def predict_next_area(
    sightings: DataFrame, areas: DataFrame, cutoff: int, store: TableStore
) -> DataFrame:
    """Return the actual and predicted target of each transition starting at or after ``cutoff``.

    The model is a Markov chain with back-off, trained on transitions that ended before the cutoff.
    It predicts the most frequent unvisited target from the most specific context that has one.
    The model is saved as two tables. Its accuracy, and that of a baseline predicting each area's
    most frequent target, are saved as the table ``next_area_accuracy``.
    """
    transitions = materialize(
        build_itineraries(sightings)
        .selectExpr("climac", "stops", "posexplode(stops) AS (at, stop)")
        .selectExpr(
            "climac",
            "stops[greatest(at - 1, 0)].area_id AS previous_area",
            "stop.area_id AS from_area",
            "stop.first AS reached",
            "get(stops, at + 1).area_id AS actual_area",
            "get(stops, at + 1).first AS ended",
            f"IF(stop.first >= {cutoff}, slice(stops.area_id, 1, at + 1), NULL) AS visited",
        )
        .filter("reached < ended")
    )
    train_df = transitions.filter(F.col("ended") < cutoff)
    test_df = transitions.filter(F.col("reached") >= cutoff)
    for name, (context, min_count) in _BACKOFF_CONTEXTS.items():
        targets = store.save(name, _ranked_targets(train_df, context, min_count, name))
        test_df = join_lookup(test_df, targets, context, "left")

    fallback_targets = F.lit(_targets_by_frequency(train_df, areas)).cast(
        "array<bigint>"
    )
    candidates = [
        F.array_except(targets, "visited")
        for targets in (*map(F.col, _BACKOFF_CONTEXTS), fallback_targets)
    ]
    predictions = test_df.withColumn(
        "predicted_area", F.coalesce(*[F.get(unvisited, 0) for unvisited in candidates])
    )
    accuracy = predictions.selectExpr(
        "count(*) AS n",
        "avg(int(actual_area <=> predicted_area)) AS model",
        "avg(int(actual_area <=> get(targets_by_area, 0))) AS baseline",
    )
    save_report(store, "next_area_accuracy", accuracy)
    reached_at = to_timestamp("reached").alias("reached_at")
    return predictions.select(
        "climac", "from_area", reached_at, "actual_area", "predicted_area"
    )


def _ranked_targets(
    train_df: DataFrame, context: list[str], min_count: int, output_column: str
) -> DataFrame:
    ranking_expr = (
        "sort_array(collect_list(struct(-count AS rarity, actual_area))).actual_area"
    )
    counts = (
        train_df.groupBy(*context, "actual_area")
        .count()
        .filter(F.col("count") >= min_count)
    )
    return counts.groupBy(*context).agg(F.expr(ranking_expr).alias(output_column))


def _targets_by_frequency(train_df: DataFrame, areas: DataFrame) -> list[int]:
    """Return all area ids, most frequent target first. Safe to collect: one row per area."""
    target_counts = (
        areas.select("id").union(train_df.select("actual_area")).groupBy("id").count()
    )
    return [row["id"] for row in target_counts.orderBy(F.desc("count"), "id").collect()]
