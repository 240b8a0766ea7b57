"""Deterministic, size-bounded training samples, and the optimiser shared by the small classifiers."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.texts import valid_utf8_text
from zoneflow.operators.joins import broadcast_if_small
from zoneflow.workspace import materialize

# Added to each text's size, so that a byte limit also bounds the number of texts.
_ROW_OVERHEAD_BYTES = 64

# Texts are sampled in log-scale hash buckets; each bucket grows the sample by 2^(1/16), about 4%.
_STEPS_PER_DOUBLING = 16


def sample_texts(
    docs: DataFrame, bytes_per_label: int, labels: DataFrame | None = None
) -> DataFrame:
    """Sample distinct ``(label, text)`` rows in hash order, up to ``bytes_per_label`` per label.

    ``label`` comes from ``docs``, or from ``labels`` joined on ``doc_id``; unlabelled rows are
    ignored. The last hash bucket may exceed the limit by about 4% plus one text. Sampling is done
    on digests, so only the selected texts are shuffled.
    """
    text = valid_utf8_text()
    digest = F.xxhash64(text).alias("digest")
    size = (F.octet_length(text) + _ROW_OVERHEAD_BYTES).alias("size")
    if labels is None:
        keys = docs.select("label", digest, size)
    else:
        keys = docs.select("doc_id", digest, size).distinct()
        keys = keys.join(labels.select("doc_id", "label").distinct(), "doc_id").drop(
            "doc_id"
        )
    bucket = F.floor(
        _STEPS_PER_DOUBLING * F.log2(F.shiftrightunsigned("digest", 2) + 1)
    )
    keys = materialize(
        keys.filter("label IS NOT NULL").distinct().withColumn("step", bucket)
    )

    cumulative_size = F.sum("size").over(Window.partitionBy("label").orderBy("step"))
    bucket_sizes = keys.groupBy("label", "step").agg(F.sum("size").alias("size"))
    bucket_sizes = bucket_sizes.withColumn("before", cumulative_size - F.col("size"))
    sampled_buckets = materialize(
        bucket_sizes.filter(F.col("before") < bytes_per_label)
    )
    sampled_keys = keys.join(
        broadcast_if_small(sampled_buckets), ["label", "step"], "semi"
    )
    texts = docs.select(digest, text).join(broadcast_if_small(sampled_keys), "digest")
    return texts.select("label", "text").distinct()


def sample_rows(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest hashes of ``key``, which must be unique.

    ``df`` is scanned twice. A pre-filter keeps the final sort close to the sample size.
    """
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash, key).limit(max_rows)


def minimize(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run gradient descent with Adam (Kingma and Ba, 2015), decaying the learning rate to zero."""
    params = initial_params.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = gradient(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params -= rate * min(1, 2 * (1 - step / steps)) * direction
    return params


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
