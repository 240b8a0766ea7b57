"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts are read once and only their fingerprints are shuffled. Fingerprints are deduplicated before
the search, so exact duplicates add nothing to its cost.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.gray_index import Banding, hamming_links
from zoneflow.llm.texts import (
    lengths_to_offsets,
    tokenize,
    valid_utf8_text,
    with_computed_columns,
)
from zoneflow.operators.graphs import connected_components
from zoneflow.operators.joins import join_lookup
from zoneflow.workspace import materialize

SEED = 42

_SHINGLES_PER_BATCH = 50_000


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add ``fingerprint``: the bitwise strict majority of the shingles' XXH64 hashes, as a long.

    Shingles are lower-cased word n-grams joined by spaces, including repeats. A text with fewer
    than ``shingle_words`` words is a single shingle, and a text that is null or has no words gets 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(docs, kernel, valid_utf8_text(), "fingerprint long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 1 << 17,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, leads)`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all its ids are. ``leads``
    flags the rows with that id, breaking ties by smallest fingerprint. Texts without words are
    matched like any others. ``page_size`` limits the search per task and does not affect results.

    Long texts are not truncated. Other columns are not read, and empty input returns no rows.
    """
    fingerprints = materialize(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "fingerprint")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("leader"), F.count("*").alias("n")
        )
    )

    banding = Banding.suiting(distinct_fingerprints.count(), max_distance)
    components = connected_components(
        hamming_links(distinct_fingerprints, banding, page_size)
    )
    components = components.select(F.col("node").alias("fingerprint"), "component")
    # Only fingerprints with exact or near duplicates need a lookup; other rows are their own leader.
    duplicates = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter("n > 1 OR component IS NOT NULL")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    leaders = materialize(
        duplicates.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    leader_lookup = join_lookup(
        duplicates.select("fingerprint", "component"), leaders, ["component"]
    )

    leader = F.coalesce("leader", sort_key)
    return join_lookup(
        fingerprints, leader_lookup.drop("component"), ["fingerprint"], "left"
    ).select(
        "doc_id",
        "fingerprint",
        leader["doc_id"].alias("component_id"),
        (leader == sort_key).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group of near duplicates.

    Exactly one row per group is kept, even if rows are duplicated or ids are null or not unique.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    # Wrap the id in a struct to make the join key null-safe.
    key = F.struct("doc_id").alias("key")
    key_stats = groups.groupBy(key).agg(
        F.bool_or("leads").alias("leads"), F.count("*").alias("n")
    )
    duplicate_keys = materialize(key_stats.filter("n > 1 OR NOT leads").drop("n"))
    keyed_docs = docs.select(key, F.struct("*").alias("row"))
    deduplicated = join_lookup(keyed_docs, duplicate_keys, ["key"], "anti").select(
        "row"
    )

    ambiguous_keys = duplicate_keys.filter("leads").select("key")
    if not ambiguous_keys.isEmpty():
        candidates = join_lookup(
            keyed_docs, ambiguous_keys, ["key"], "semi"
        ).withColumn("text", F.col("row.text"))
        leaders = (
            groups.filter("leads")
            .select(key, "fingerprint")
            .distinct()
            .join(ambiguous_keys, "key")
        )
        candidates = with_fingerprints(candidates, shingle_words)
        candidates = join_lookup(
            candidates, materialize(leaders), ["key", "fingerprint"], "semi"
        )
        tiebreak_window = Window.partitionBy("fingerprint").orderBy(
            F.xxhash64(F.to_json("row"))
        )
        candidates = candidates.withColumn(
            "place", F.row_number().over(tiebreak_window)
        )
        deduplicated = deduplicated.union(candidates.filter("place = 1").select("row"))
    return deduplicated.select("row.*")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list:
    tokens = tokenize(texts)
    words = tokens.flatten()
    token_offsets = tokens.offsets.to_pylist()
    # Join all tokens with spaces so that each shingle is a contiguous slice of one buffer.
    token_list = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary()))
    data = pc.binary_join(token_list, b" ")[0].as_py()
    byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for i, (start, end) in enumerate(zip(token_offsets, token_offsets[1:])):
        if shingle_size := min(shingle_words, end - start - 1):
            bounds = byte_offsets[start:end]
            bit_counts = _bit_counts(
                data, bounds[:-shingle_size], bounds[shingle_size:] - 1
            )
            fingerprint_bits[i] = 2 * bit_counts > len(bounds) - shingle_size
    return [np.packbits(fingerprint_bits, axis=1).view(np.int64).ravel()]


def _bit_counts(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the given slices of ``data`` and count how many hashes have each bit set."""
    counts = np.zeros(64, np.int64)
    for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        shingles = [
            data[a:b] for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return counts
