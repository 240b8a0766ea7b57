"""Output stores for plans, created under the shared checkpoint directory, never in site data."""

import uuid

from pyspark.sql import SparkSession

from zoneflow.sinks.cases import REGISTRY_TABLE, RESULTS_TABLE
from zoneflow.sinks.shelves import ShelvedCaseBook
from zoneflow.sinks.stores import CatalogStore, ParquetStore
from zoneflow.site import Site
from zoneflow.workspace import generate_unique_path


def create_parquet_store(spark: SparkSession, prefix: str) -> ParquetStore:
    """Create an empty Parquet store under the shared checkpoint directory."""
    return ParquetStore(spark, generate_unique_path(spark, prefix))


def create_catalog_store(spark: SparkSession, prefix: str) -> CatalogStore:
    """Create an empty catalog database located under the shared checkpoint directory."""
    return CatalogStore(
        spark, f"zoneflow_{uuid.uuid4().hex}", generate_unique_path(spark, prefix)
    )


def copy_of_cases(site: Site) -> ShelvedCaseBook:
    """Create a working copy of the site's saved cases, leaving the originals unmodified."""
    case_store = ShelvedCaseBook(create_parquet_store(site.spark, "cases"))
    return case_store.start_from(site.table(REGISTRY_TABLE), site.table(RESULTS_TABLE))
