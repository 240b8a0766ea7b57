"""Machine learning plans. Each saves its model and evaluation to its own new directory."""

from pyspark.sql import DataFrame, SparkSession

from zoneflow.analytics.devices import find_shared_addresses
from zoneflow.learning import (
    arrivals,
    devices,
    journeys,
    next_area,
    outlines,
    sequences,
    transit,
)
from zoneflow.plans.outputs import create_parquet_store
from zoneflow.plans.settings import TRAINING_CUTOFF_EPOCH
from zoneflow.site import Site
from zoneflow.sources.pings import filter_valid_pings


def classify_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify devices as passenger, visitor, staff or equipment, for passenger-only metrics."""
    site = Site(spark, data_dir)
    store = create_parquet_store(spark, "model")
    return devices.classify_devices(_features(site), site.table("device_labels"), store)


def segment_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into five segments by presence behaviour, without labels."""
    return devices.segment_devices(
        _features(Site(spark, data_dir)), create_parquet_store(spark, "model")
    )


def predict_transit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's transit time to the lounge as of its arrival at check-in."""
    site = Site(spark, data_dir)
    store = create_parquet_store(spark, "model")
    return transit.predict_transit_time(
        site.points(), site.route([102, 105]), TRAINING_CUTOFF_EPOCH, store
    )


def forecast_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four days of hourly first arrivals per area from the previous ten, for staffing."""
    sightings = Site(spark, data_dir).sightings()
    return arrivals.forecast_hourly_arrivals(
        sightings, TRAINING_CUTOFF_EPOCH, create_parquet_store(spark, "model")
    )


def predict_next_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next new area a device will reach, given its path so far."""
    site = Site(spark, data_dir)
    store = create_parquet_store(spark, "model")
    return next_area.predict_next_area(
        site.sightings(), site.areas, TRAINING_CUTOFF_EPOCH, store
    )


def score_unusual_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trips by how anomalous their area sequences and dwell times are."""
    site = Site(spark, data_dir)
    store = create_parquet_store(spark, "model")
    shared_addresses = find_shared_addresses(site.points())
    return journeys.score_unusual_journeys(
        site.sightings(), store, shared=shared_addresses
    )


def infer_true_area_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each device's most likely sequence of areas from its noisy positions."""
    site = Site(spark, data_dir)
    return sequences.infer_area_sequences(
        site.points(), site.index, create_parquet_store(spark, "model")
    )


def suggest_area_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new area polygons where devices dwell outside the existing areas."""
    site = Site(spark, data_dir)
    return outlines.suggest_area_polygons(site.points(), site.areas, site.index)


def _features(site: Site) -> DataFrame:
    return devices.device_features(filter_valid_pings(site.pings()), site.sightings())
