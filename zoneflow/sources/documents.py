"""Decode raw ping documents, whose fields may have any JSON type or be missing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.decoding import number_sql, with_fields, with_json
from zoneflow.sources import schemas
from zoneflow.sources.pings import has_valid_time

# Matches the text form of JSON values that are neither strings nor integers.
_NON_STRING_JSON_PATTERN = r'\A(?:[\[{"]|(?:true|false)\z|-?+[0-9]++[.eE][0-9eE+-]++\z)'


def decode_documents(documents: DataFrame) -> DataFrame:
    """Parse the JSON documents in the ``body`` column into a ping DataFrame.

    Adds ``climac``, ``time``, ``position`` and ``fault``. ``fault`` is null for a valid ping, and
    otherwise the first applicable rejection reason: ``unreadable``, ``no_device`` or ``bad_time``.
    """
    body, document = F.col("body"), F.col("_document")
    fields = F.struct(
        document.isNotNull().alias("_readable"),
        _extract_device_id(body, document["CLIMAC"]).alias("climac"),
        F.expr(number_sql("_document.WINDOW_START")).alias("time"),
        document["POSITION"].alias("position"),
    )
    pings = with_fields(
        with_json(documents, "_document", "body", schemas.DOCUMENT_SCHEMA), fields
    )
    return pings.withColumn("fault", rejection_reason_expr(F.col("_readable"))).drop(
        "_document", "_readable"
    )


def rejection_reason_expr(is_readable: Column) -> Column:
    """Return the rejection reason for a decoded document, or null if it is a valid ping."""
    return (
        F.when(~is_readable, "unreadable")
        .when(F.col("climac").isNull(), "no_device")
        .when(~has_valid_time(), "bad_time")
    )


def _extract_device_id(body: Column, raw_id: Column) -> Column:
    """Return the device ID if it is a JSON string or integer, otherwise null.

    ``true`` and ``"true"`` are indistinguishable once read as text. Only these rare ambiguous
    values are parsed a second time to determine their type.
    """
    is_string = (
        F.schema_of_variant(F.from_json(body, "CLIMAC VARIANT")["CLIMAC"]) == "STRING"
    )
    return F.when(~raw_id.rlike(_NON_STRING_JSON_PATTERN) | is_string, raw_id)


def read_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of JSON Lines files, keeping malformed lines with their text and ``fault``."""
    lines = spark.read.text(folder).toDF("body")
    return decode_documents(lines.filter(F.col("body") != ""))
