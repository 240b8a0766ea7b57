"""Skew-resistant joins for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from zoneflow.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.zoneflow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

ROWS_PER_SALT_SETTING = "spark.zoneflow.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 250_000


def broadcast_limit(df: DataFrame) -> int:
    """Return this library's broadcast threshold in bytes for the DataFrame's session."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size. This runs a job, so ``df`` should be materialized or cheap."""
    row_bytes = sum(
        (_value_bytes(field) for field in df.schema), F.lit(16).cast("long")
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        variable_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        variable_bytes = F.lit(0)
    else:
        variable_bytes = 4 * F.octet_length(F.col(field.name).cast("string"))
    return 8 + F.coalesce(variable_bytes, F.lit(0))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the limit. For joins without skew."""
    return F.broadcast(df) if estimate_size_bytes(df) <= broadcast_limit(df) else df


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join facts to a lookup table, using a broadcast join if it fits and a salted join otherwise.

    Rows match if their ``keys`` are equal and ``condition`` holds. ``how`` is ``inner``, ``left``,
    ``semi`` or ``anti``. The size of the lookup is estimated unless ``lookup_bytes`` is given.
    """
    if lookup_bytes is None:
        lookup_bytes = estimate_size_bytes(lookup)
    if lookup_bytes <= broadcast_limit(facts):
        return _join(facts, F.broadcast(lookup), keys, how, condition)
    if facts.isStreaming:
        # Hot keys cannot be detected up front in a stream; the micro-batch size bounds the skew.
        return _join(facts, lookup.hint("merge"), keys, how, condition)
    return salted_join(facts, lookup, keys, how, condition=condition)


def anti_join(facts: DataFrame, exclusions: DataFrame, key: str) -> DataFrame:
    """Anti-join materialized facts of which few match. Only the keys of the rest are shuffled.

    If the matching keys are too large to broadcast, a bitmap of their hashes is broadcast as a
    prefilter, and only the possible matches go through the exact join.
    """
    matched_keys = materialize(
        facts.select(key).join(exclusions.select(key), key, "semi")
    )
    if estimate_size_bytes(matched_keys) <= broadcast_limit(facts):
        return facts.join(F.broadcast(matched_keys), key, "anti")
    key_hash = f"xxhash64({key})"
    n_words = max(broadcast_limit(facts) // 64, 1)
    word = f"pmod({key_hash} >> 6, {n_words}) AS _word"
    bit = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = matched_keys.groupBy(F.expr(word)).agg(F.expr(f"bit_or({bit}) AS _bits"))
    probed = facts.selectExpr("*", word).join(
        F.broadcast(materialize(bitmap)), "_word", "left"
    )
    may_match = F.expr(f"(nvl(_bits, 0) & {bit}) != 0")
    # Materialize so that Spark cannot push the exact join below the bitmap prefilter.
    candidates = materialize(probed.filter(may_match).select(facts.columns))
    false_positives = candidates.join(matched_keys.hint("merge"), key, "anti")
    return false_positives.unionByName(probed.filter(~may_match).select(facts.columns))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``facts`` in proportion to its row count.

    Only the lookup rows of hot keys are replicated. The salt hashes the row and its partition id,
    so even duplicate rows are distributed, and a retried task assigns each row the same salt.
    """
    if rows_per_salt is None:
        setting = facts.sparkSession.conf.get(
            ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)
        )
        rows_per_salt = int(setting)
    key_hash = F.xxhash64(*keys).alias("_key")
    hot_keys = (
        facts.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    # If too large to broadcast, tagging is a one-to-one join that Spark's skew handling can split.
    hot_keys = broadcast_if_small(materialize(hot_keys))
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged = df.select("*", key_hash).join(hot_keys, "_key", "left")
        return tagged.select(*df.columns, salt.alias("_salt"))

    # Hashes depend on the data type, so the join keys must have the same types on both sides.
    fact_schema = facts.schema.toNullable()
    lookup = lookup.withColumns(
        {k: F.col(k).try_cast(fact_schema[k].dataType) for k in keys}
    )
    atomic_cols = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    salted = add_salt(
        facts, F.pmod(F.xxhash64(F.spark_partition_id(), *atomic_cols), n_salts)
    )
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return _join(
        salted, replicated.hint("merge"), [*keys, "_salt"], how, condition
    ).drop("_salt")


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return facts.join(lookup.withColumnsRenamed(aliases), predicates, how).drop(
        *aliases.values()
    )
