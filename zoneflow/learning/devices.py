"""Classify devices by kind using labels, or cluster them into segments without labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.dwell import span_minutes
from zoneflow.functions.times import hour_of_day, to_day
from zoneflow.learning.reports import save_report
from zoneflow.operators.presence import overall_aggregates
from zoneflow.sinks.stores import ParquetStore, TableStore
from zoneflow.workspace import materialize

PROFILE_FEATURES = ("n_pings", "main_total", "n_days", "n_areas")

_SEED = 7
_TRAINING_ROWS_PER_TASK = 20_000


def device_features(pings: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return one row of temporal and spatial features for each device in the valid ``pings``.

    No feature refers to a specific area, so they suit any floor plan. Spatial features are 0 for a
    device never seen in an area, and are rounded so that summation order cannot change a model.
    """
    hour_bit = F.pow(2, hour_of_day(F.col("time"))).cast("int")
    temporal_features = (
        pings.groupBy("climac", to_day(F.col("time")))
        .agg(*overall_aggregates(), F.bit_or(hour_bit).alias("hours"))
        .groupBy("climac")
        .agg(
            F.sum("n_pings").alias("n_pings"),
            span_minutes("min(first)", "max(last)").alias("main_total"),
            F.count("*").alias("n_days"),
            F.expr("bit_count(bit_or(hours)) AS n_hours_of_day"),
            F.expr("max(last - first) AS longest_day"),
        )
    )
    spatial_exprs = {"n_areas": "count(*)", "top_area_share": "max(n) / sum(n)"}
    for axis in "xy":
        mean = f"sum(n * {axis}) / sum(n)"
        variance = f"sum(n * {axis} * {axis}) / sum(n) - pow({mean}, 2)"
        spatial_exprs |= {
            f"mean_{axis}": mean,
            f"spread_{axis}": f"sqrt(greatest({variance}, 0))",
            f"least_{axis}": f"min(IF(n > 1, {axis}, NULL))",
            f"greatest_{axis}": f"max(IF(n > 1, {axis}, NULL))",
        }
    spatial_features = (
        sightings.groupBy("climac", "area_id")
        .agg(
            F.count("*").alias("n"), *[F.avg(F.rint(axis)).alias(axis) for axis in "xy"]
        )
        .groupBy("climac")
        .agg(
            *[
                F.expr(f"round({expr}, 3) AS {name}")
                for name, expr in spatial_exprs.items()
            ]
        )
    )
    return temporal_features.join(spatial_features, "climac", "left").fillna(
        0, list(spatial_exprs)
    )


def assign_label_splits(labels: DataFrame) -> DataFrame:
    """Return ``(climac, role, known_kind)`` per device, dropping those with conflicting labels."""
    return (
        labels.groupBy("climac")
        .agg(
            F.expr("IF(bool_or(holdout), 'test', 'train') AS role"),
            F.min("device_kind").alias("known_kind"),
            F.max("device_kind").alias("other_kind"),
        )
        .filter("known_kind = other_kind")
        .drop("other_kind")
    )


def classify_devices(
    features: DataFrame, labels: DataFrame, store: ParquetStore
) -> DataFrame:
    """Predict each device's kind with a random forest trained without the holdout labels.

    The model is saved as ``device_classifier``, and its per-class recall on the holdout set as the
    table ``classifier_recall``.
    """
    devices = materialize(
        features.join(assign_label_splits(labels), "climac", "left").fillna(
            {"role": "unlabelled"}
        )
    )
    model = _fit_classifier(
        devices.filter("role = 'train'"), features.drop("climac").columns
    )
    if model is None:
        predictions = devices.withColumn("predicted_kind", F.lit(None).cast("string"))
    else:
        model_path = f"{store.folder}/device_classifier"
        model.save(model_path)
        predictions = PipelineModel.load(model_path).transform(devices)
    is_correct = F.col("predicted_kind").eqNullSafe(F.col("known_kind")).cast("int")
    holdout_by_kind = predictions.filter("role = 'test'").groupBy("known_kind")
    save_report(
        store,
        "classifier_recall",
        holdout_by_kind.agg(F.count("*").alias("n"), F.avg(is_correct).alias("recall")),
    )
    return predictions.select("climac", "role", "known_kind", "predicted_kind")


def _fit_classifier(
    train_df: DataFrame, feature_names: list[str]
) -> PipelineModel | None:
    class_counts = dict(sorted(train_df.groupBy("known_kind").count().collect()))
    if not class_counts:
        return None
    class_labels = list(class_counts)
    # Upweight rare classes so that each counts as much as the majority class (passengers).
    class_weights = F.lit(
        [max(class_counts.values()) // count for count in class_counts.values()]
    )
    label_indexer = StringIndexerModel.from_labels(
        class_labels, inputCol="known_kind", outputCol="label"
    )
    # Deterministic partitioning and row order make the forest's sampling reproducible.
    weighted_df = (
        label_indexer.transform(train_df)
        .withColumn("weight", class_weights[F.col("label").cast("int")])
        .repartition(
            4 + sum(class_counts.values()) // _TRAINING_ROWS_PER_TASK, "climac"
        )
        .sortWithinPartitions("climac")
    )
    stages = [
        VectorAssembler(inputCols=feature_names, outputCol="features"),
        RandomForestClassifier(
            weightCol="weight",
            numTrees=24,
            maxDepth=7,
            minInstancesPerNode=2,
            seed=_SEED,
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_kind", labels=class_labels
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_df)


def segment_devices(
    features: DataFrame, store: TableStore, n_segments: int = 5, n_starts: int = 3
) -> DataFrame:
    """Cluster devices with k-means on their log-transformed, standardised ``PROFILE_FEATURES``.

    The lowest-cost model of ``n_starts`` runs is used. Each segment's size and feature means are
    saved as the table ``segments``.
    """
    devices = materialize(features.select("climac", *PROFILE_FEATURES))
    log_features = [F.log1p(name) for name in PROFILE_FEATURES]
    moments = devices.agg(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features]
    ).first()
    z_scores = {
        f"z_{name}": (value - mean) / stddev if stddev else F.lit(0.0)
        for name, value, (mean, stddev) in zip(PROFILE_FEATURES, log_features, moments)
    }
    assembler = VectorAssembler(inputCols=list(z_scores), outputCol="features")

    assembled = assembler.transform(devices.withColumns(z_scores))
    if devices.isEmpty():
        segmented = assembled.withColumn("segment", F.lit(0))
    else:
        # The default solver fails when there are fewer profiles than segments.
        k_means = KMeans(k=n_segments, tol=1e-2, solver="row")
        models = [
            k_means.setSeed(_SEED + seed_offset).fit(assembled)
            for seed_offset in range(n_starts)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        segmented = best_model.transform(assembled).withColumnRenamed(
            "prediction", "segment"
        )
    means = [
        F.avg(name).alias(f"mean_{name}") for name in (*PROFILE_FEATURES, *z_scores)
    ]
    save_report(
        store,
        "segments",
        segmented.groupBy("segment").agg(F.count("*").alias("n_devices"), *means),
    )
    return segmented.select("climac", *PROFILE_FEATURES, "segment")
