"""Apply tracking opt-outs by copying tables with device data, excluding opted-out devices."""

import logging
import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.joins import join_lookup, estimate_size_bytes
from zoneflow.sinks.stores import TableStore
from zoneflow.sources.documents import decode_documents
from zoneflow.workspace import materialize

log = logging.getLogger(__name__)

TABLES_WITH_DEVICES = ("pings", "ping_feed", "wifi_main", "device_labels")


@dataclass(frozen=True)
class ErasureReport:
    """Audit results of an erasure run.

    ``receipts`` has ``(table_name, address, rows_before, rows_after)`` for each table and opted-out
    address, matched or not, plus a null-address row covering the rest of each table.
    ``n_unaddressed`` counts, per table, the rows retained because they have no readable address.
    An unparseable raw document may still contain an opted-out address.
    """

    receipts: DataFrame
    n_unaddressed: dict[str, int]


def normalize_address(device: Column) -> Column:
    """Trim spaces from a device address and lowercase A-Z; return null if the result is empty."""
    lowercased = F.translate(
        device.cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.nullif(F.trim(lowercased), F.lit(""))


def erase_devices(
    tables: Mapping[str, DataFrame], opted_out: DataFrame, target: TableStore
) -> ErasureReport:
    """Write each table to ``target``, excluding rows whose address is in ``opted_out.climac``.

    Addresses come from ``climac`` if present, otherwise from the raw documents in ``body``. The
    opt-out list can be any size. Receipt counts are taken from the output actually written.
    """
    opt_outs = (
        opted_out.select(normalize_address(F.col("climac")).alias("_address"))
        .dropna()
        .distinct()
    )
    opt_outs = materialize(opt_outs.withColumn("listed", F.lit(True)))
    n_bytes = estimate_size_bytes(opt_outs)
    counts = []
    for name, source_df in tables.items():
        retained = join_lookup(
            _with_normalized_address(source_df),
            opt_outs,
            ["_address"],
            "anti",
            lookup_bytes=n_bytes,
        )
        output_df = target.save(name, retained.drop("_address"))
        for df, is_copy in ((source_df, False), (output_df, True)):
            per_address = _with_normalized_address(df).groupBy("_address").count()
            counts.append(
                per_address.withColumns(
                    {"name": F.lit(name), "is_copy": F.lit(is_copy)}
                )
            )
    counts = materialize(reduce(DataFrame.union, counts))

    unaddressed = counts.filter("is_copy AND _address IS NULL").select("name", "count")
    n_unaddressed = dict.fromkeys(tables, 0) | dict(unaddressed.collect())
    level = logging.WARNING if any(n_unaddressed.values()) else logging.INFO
    log.log(
        level, "Rows kept because no address could be read from them: %s", n_unaddressed
    )

    catch_all = target.spark.range(1).selectExpr(
        "string(NULL) AS _address", "false AS listed"
    )
    receipt_keys = opt_outs.union(catch_all).withColumn(
        "name", F.explode(F.lit(list(tables)))
    )
    receipts = (
        counts.join(opt_outs, "_address", "left")
        .unionByName(receipt_keys, allowMissingColumns=True)
        .groupBy(
            F.col("name").alias("table_name"),
            F.expr("IF(listed, _address, NULL) AS address"),
        )
        .agg(
            F.expr("sum(IF(NOT is_copy, count, 0)) AS rows_before"),
            F.expr("sum(IF(is_copy, count, 0)) AS rows_after"),
        )
    )
    return ErasureReport(receipts, n_unaddressed)


def _with_normalized_address(df: DataFrame) -> DataFrame:
    decoded = df if "climac" in df.columns else decode_documents(df)
    return decoded.select(
        *df.columns, normalize_address(F.col("climac")).alias("_address")
    )
