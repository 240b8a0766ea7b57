"""Store the feed's raw documents as parsed values, preserving all fields and their types."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from zoneflow.functions.decoding import number_sql, point_sql, with_fields, with_variant
from zoneflow.functions.positions import with_point
from zoneflow.functions.times import truncate_to_hour
from zoneflow.sinks.stores import TableStore
from zoneflow.sources.documents import rejection_reason_expr
from zoneflow.workspace import materialize, session_settings

TABLE = "parsed_documents"

# Maps VARIANT type name prefixes to JSON types. Unlisted types are numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "list",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


class ParsedDocuments:
    """A table with one row per message and a ``VARIANT`` column named ``document``.

    Bodies are parsed once, at load time. A body that is not exactly one standard JSON value gets a
    null document and is preserved in ``raw_body``. For duplicate keys, the last value is used.
    """

    def __init__(self, store: TableStore):
        self._store = store

    def load(self, feed: DataFrame) -> "ParsedDocuments":
        """Append messages that are not yet in the table. Reloading a feed is idempotent."""
        if self._store.exists(TABLE):
            # Ids increase over time, so Parquet statistics let this filter skip older data.
            min_id = feed.agg(F.min("message_id")).first()[0]
            existing = self.read().filter(F.col("message_id") >= min_id)
            feed = feed.join(existing, "message_id", "anti")
        with session_settings(
            feed.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
        ):
            parsed = with_variant(
                feed.dropDuplicates(["message_id"]), "document", "body"
            )
            # Parsing loses a number's source text, which distinguishes device id 7 from 7.0.
            is_number = _json_type(F.expr(_field_sql("CLIMAC", "variant"))) == "number"
            raw_climac = F.from_json("body", "CLIMAC STRING")["CLIMAC"]
            digits = F.when(
                is_number, F.regexp_substr(raw_climac, F.lit(r"\A-?[0-9]+\z"))
            )
            raw_cols = {
                "raw_body": F.expr("IF(document IS NULL, body, NULL)"),
                "climac_digits": digits,
            }
            self._store.append(TABLE, parsed.withColumns(raw_cols).drop("body"))
        return self

    def read(self) -> DataFrame:
        """Return the table as stored."""
        return self._store.read(TABLE)

    def pings(self) -> DataFrame:
        """Return a ping DataFrame with each message's ``fault``, same as decoding the raw body."""
        device, position = (
            F.expr(_field_sql(name, "variant")) for name in ("CLIMAC", "POSITION")
        )
        fields = F.struct(
            F.coalesce(_string_or_null(device), "climac_digits").alias("climac"),
            F.expr(number_sql(_field_sql("WINDOW_START"))).alias("time"),
            *[
                F.expr(number_sql(_field_sql(f"POSITION.{a}"))).alias(f"own_{a}")
                for a in "XY"
            ],
            # Only positions that were sent as strings still need parsing.
            _string_or_null(position).alias("position"),
        )
        return with_point(with_fields(self.read(), fields)).select(
            "message_id",
            "ping_id",
            "sent_at",
            "climac",
            "time",
            F.expr(point_sql("nvl(x, own_X)", "nvl(y, own_Y)")).alias("position"),
            rejection_reason_expr(_json_type(F.col("document")) == "object").alias(
                "fault"
            ),
        )

    def profile(self) -> DataFrame:
        """Count messages by hour sent, JSON pointer ``path`` and ``value_type``.

        Objects are flattened one level at a time, to any depth; lists and strings are not. Schema
        drift shows up as a path or type that appears or disappears.
        """
        values = self.read().select(
            truncate_to_hour(F.col("sent_at")).alias("hour"),
            "message_id",
            F.lit("").alias("path"),
            F.col("document").alias("value"),
        )
        levels = []
        is_object = F.col("value_type") == "object"
        while True:
            metrics = Observation()
            typed = values.withColumn("value_type", _json_type(F.col("value")))
            typed = typed.withColumn("value", F.when(is_object, F.col("value")))
            levels.append(
                materialize(
                    typed.observe(metrics, F.count_if(is_object).alias("objects"))
                )
            )
            if not metrics.get["objects"]:
                break
            values = _explode_members(levels[-1].filter(is_object))
        return (
            reduce(DataFrame.union, [level.drop("value") for level in levels])
            .groupBy("hour", "path", "value_type")
            .agg(
                F.count("*").alias("n_messages"),
                F.min("message_id").alias("first_message_id"),
            )
        )


def _explode_members(objects: DataFrame) -> DataFrame:
    members = objects.sparkSession.tvf.variant_explode(F.col("object").outer())
    escaped_key = "replace(replace(key, '~', '~0'), '/', '~1')"
    exploded = objects.withColumnRenamed("value", "object").lateralJoin(members)
    return exploded.selectExpr(
        "hour", "message_id", f"concat(path, '/', {escaped_key}) AS path", "value"
    )


def _field_sql(path: str, as_type: str = "string") -> str:
    return f"try_variant_get(document, '$.{path}', '{as_type}')"


def _string_or_null(value: Column) -> Column:
    return F.when(_json_type(value) == "string", value.cast("string"))


def _json_type(value: Column) -> Column:
    type_map = F.create_map(
        *[F.lit(name) for pair in _JSON_TYPES.items() for name in pair]
    )
    type_name = F.try_element_at(
        type_map, F.substring_index(F.schema_of_variant(value), "<", 1)
    )
    return F.when(value.isNull(), "unreadable").otherwise(
        F.coalesce(type_name, F.lit("number"))
    )
