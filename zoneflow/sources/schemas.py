"""Explicit schemas for a site's tables. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

_SAVED_SLOT_COLUMNS_DDL = ", ".join(
    f"area{slot}_first_seen TIMESTAMP_NTZ, area{slot}_last_seen TIMESTAMP_NTZ, "
    f"area{slot}_total BIGINT, area{slot}_category STRING"
    for slot in (1, 2, 3)
)

TABLE_SCHEMAS = {
    "pings": (
        "ping_id BIGINT, climac STRING, window_start BIGINT, position_text STRING, "
        "stored_at TIMESTAMP_NTZ"
    ),
    "decoded_pings": "climac BIGINT, window_start DOUBLE, position_xy STRUCT<x: DOUBLE, y: DOUBLE>",
    "ping_feed": "message_id BIGINT, ping_id BIGINT, sent_at TIMESTAMP_NTZ, body STRING",
    "area": "id BIGINT, cordinate STRING",
    "odcase": (
        "id BIGINT, case_describe STRING, origin_id BIGINT, destination_id STRING, "
        "origin_entrance TIMESTAMP_NTZ, origin_exit TIMESTAMP_NTZ"
    ),
    "wifi_main": f"climac STRING, {_SAVED_SLOT_COLUMNS_DDL}, case_id BIGINT",
    "job_requests": (
        "request_id BIGINT, processing_choice INT, start_datetime STRING, end_datetime STRING, "
        "area_ids ARRAY<BIGINT>, table_name STRING, case_description STRING, graph_choice STRING"
    ),
    "device_labels": "climac STRING, device_kind STRING, holdout BOOLEAN",
}

# Schema of a raw ping document. Field types vary between documents, so all fields are initially
# read as strings.
DOCUMENT_SCHEMA = "struct<CLIMAC: string, WINDOW_START: string, POSITION: string>"

# The same fields for collections read through a typed connector or file format.
COLLECTION_SCHEMA = "CLIMAC STRING, WINDOW_START DOUBLE, POSITION STRING"


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )
