"""Exact quantiles computed from histograms, without collecting a group's values in memory."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.operators.joins import join_lookup
from zoneflow.workspace import materialize

_REFINEMENT_FACTOR = 4096


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n``, ``min``, ``mean`` and the named quantiles of a non-null column per key.

    Quantile q is interpolated at position ``q * (n - 1)`` of the sorted values. Equal values are
    pre-aggregated on the map side. This suits durations in seconds, whose cardinality is bounded
    by the time span of the data regardless of how many rows a key has.
    """
    histogram = df.groupBy(*keys, value).agg(F.count("*").alias("_count"))

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_up_to") > position, F.col(value)))

    def interpolate_quantile(q: float) -> Column:
        position = q * (F.col("_total") - 1)
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return (
        _with_running_counts(histogram, keys, value)
        .groupBy(*keys)
        .agg(
            F.sum("_count").alias("n"),
            F.min(value).alias("min"),
            (
                F.sum(F.col(value).cast("double") * F.col("_count")) / F.sum("_count")
            ).alias("mean"),
            *[interpolate_quantile(q).alias(name) for name, q in quantiles.items()],
        )
    )


def compute_lower_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    bucket_width: float,
    max_sorted: int = 1_000_000,
) -> DataFrame:
    """Compute the weighted lower ``median`` per key for a column of any cardinality.

    A coarse histogram locates the bucket containing the median. That bucket is refined iteratively
    until it has at most ``max_sorted`` distinct values, and only those are sorted.
    """
    values = materialize(df.groupBy(*keys, value).agg(F.sum(weight).alias("_count")))
    # The median's rank among the remaining values; null until the first pass has counted them.
    values = values.withColumn("_rank", F.lit(None).cast("long"))
    rank_in_bucket = F.expr("nvl(_rank, (_total + 1) DIV 2) - (_up_to - _count)")
    n_remaining = math.inf
    while n_remaining > max_sorted:
        values = values.withColumn("_bucket", F.floor(F.col(value) / bucket_width))
        buckets = values.groupBy(*keys, "_rank", "_bucket").agg(
            F.sum("_count").alias("_count"), F.count("*").alias("_n_values")
        )
        median_buckets = materialize(
            _with_running_counts(buckets, keys, "_bucket")
            .filter(rank_in_bucket.between(1, F.col("_count")))
            .select(*keys, "_bucket", rank_in_bucket.alias("_rank"), "_n_values")
        )
        values = join_lookup(
            values.drop("_rank"), median_buckets.drop("_n_values"), [*keys, "_bucket"]
        )
        n_remaining = median_buckets.agg(F.max("_n_values")).first()[0] or 0
        bucket_width /= _REFINEMENT_FACTOR
    return (
        _with_running_counts(values, keys, value)
        .filter("_up_to >= _rank")
        .groupBy(*keys)
        .agg(F.min(value).alias("median"))
    )


def _with_running_counts(
    histogram: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_up_to": F.sum("_count").over(running_window),
            "_total": F.sum("_count").over(full_window),
        }
    )
