"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Token boundaries at the same byte offset split both sequences into *groups*, and every A token in a
group is *linked* to every B token in it. These links transfer labels or teacher probabilities from
one vocabulary to another.

Both tokenizers first encode the whole text. An *anchor* is a byte offset where both start a
space-prefixed token. No group crosses an anchor, so anchors split the ids into windows of about one
word. Words repeat, so each task caches the alignments of distinct pairs of id tuples.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.texts import (
    lengths_to_offsets,
    temp_column_name,
    valid_utf8_text,
    with_computed_columns,
)
from zoneflow.llm.vocabularies import Tokenizer, add_prefix_space
from zoneflow.operators.joins import broadcast_limit, join_lookup, estimate_size_bytes
from zoneflow.workspace import materialize

_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs array<long>, pair_links array<long>"
)
_SUPPORT_SCHEMA = "n_best long, count_sum long"

# Separates the two id tuples in a window's cache key. No valid id serializes to these bytes.
_TUPLE_SEPARATOR = b"\xff" * 4


class TokenAligner:
    """Aligns tokenizer ``a`` with ``b``. Each task caches up to ``memo_size`` windows."""

    def __init__(self, a: Tokenizer, b: Tokenizer, memo_size: int = 100_000):
        self.a, self.b, self._memo_size = a, b, memo_size
        self._known_keys = pa.array([], pa.binary())
        self._known_windows = []

    def align(self, docs_df: DataFrame) -> DataFrame:
        """Add the alignment of each row's ``text``, without a shuffle.

        ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b``, ``n_groups`` and
        ``n_links`` count tokens, groups and links. ``pairs`` holds each distinct linked id pair,
        encoded as ``a * len(self.b) + b``, and ``pair_links`` holds its link count.

        All rows are kept, including duplicates, and empty input gives empty output. A text has no
        tokens if it is null or empty, or if it does not round-trip through both tokenizers. Very
        long texts are aligned whole, in memory proportional to their length, because a group's
        links are counted rather than enumerated. Existing columns with the output names are
        replaced, and all others are unchanged.
        """
        return with_computed_columns(
            docs_df, self._align_batch, valid_utf8_text(), _ALIGNMENT_SCHEMA
        )

    def count_links(self, aligned_df: DataFrame) -> "LinkCounts":
        """Count links in :meth:`align` output. It is materialized, so drop unused columns first."""
        row_id_col = temp_column_name()
        rows_df = materialize(
            aligned_df.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        counts_df = materialize(
            rows_df.select(F.explode("pairs").alias("pair"))
            .groupBy("pair")
            .agg(F.count("*").alias("n_docs"))
            .selectExpr(
                "*", f"pair DIV {len(self.b)} AS a_id", f"pair % {len(self.b)} AS b_id"
            )
        )
        max_counts_df = counts_df.groupBy("a_id").agg(F.max("n_docs").alias("highest"))
        pairs_df = join_lookup(
            counts_df, max_counts_df, ["a_id"], lookup_bytes=32 * len(self.a)
        )
        pairs_df = pairs_df.selectExpr(
            "pair", "a_id", "b_id", "n_docs", "n_docs = highest AS is_best"
        )
        return LinkCounts(materialize(pairs_df), rows_df, row_id_col)

    def _align_batch(self, texts: pa.Array) -> list:
        ids_a, ids_b = self._encode(texts)
        windows_a, windows_b, window_offsets = self._cut_at_anchors(ids_a, ids_b)
        alignments = self._recall_or_align(windows_a, windows_b)
        groups = pc.binary_join(
            pa.ListArray.from_arrays(window_offsets, alignments["groups"]), ";"
        )

        pair_offsets = alignments["pairs"].offsets.to_numpy()[window_offsets]
        n_possible_pairs = len(self.a) * len(self.b)
        links = _flatten_values(alignments["links"])
        keys = _run_indices(np.diff(pair_offsets)) * n_possible_pairs + _flatten_values(
            alignments["pairs"]
        )
        keys, pair_links = _sum_by_key(keys, links)
        key_offsets = np.searchsorted(
            keys, np.arange(len(texts) + 1) * n_possible_pairs
        )
        return [
            ids_a.value_lengths(),
            ids_b.value_lengths(),
            np.diff(
                lengths_to_offsets(alignments["n_groups"].to_numpy())[window_offsets]
            ),
            np.diff(lengths_to_offsets(pair_links)[key_offsets]),
            groups,
            pa.ListArray.from_arrays(key_offsets, keys % n_possible_pairs),
            pa.ListArray.from_arrays(key_offsets, pair_links),
        ]

    def _encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Encode each text with both tokenizers, returning no ids unless both round-trip."""
        ids_a = self.a.encode(texts)
        ids_b = self.b.encode(texts)
        expected = add_prefix_space(texts).cast(pa.binary())
        round_trips = [
            pc.equal(self.a.decode(ids_a), expected),
            pc.equal(self.b.decode(ids_b), expected),
        ]
        is_valid = pc.and_(pc.and_(*round_trips), pc.not_equal(expected, b" "))
        return [
            pc.if_else(is_valid, ids, pa.scalar([], ids.type)) for ids in (ids_a, ids_b)
        ]

    def _cut_at_anchors(
        self, ids_a: pa.ListArray, ids_b: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray, np.ndarray]:
        """Split the ids at anchors. Return the A and B windows and each text's window offset.

        The texts are concatenated. Each starts with a space, and therefore at an anchor.
        """
        flat_a = _flatten_values(ids_a)
        flat_b = _flatten_values(ids_b)
        word_starts_a = np.flatnonzero(self.a.starts_with_space(flat_a))
        word_starts_b = np.flatnonzero(self.b.starts_with_space(flat_b))
        is_anchor_a, is_anchor_b = _shared_offset_masks(
            self.a.byte_offsets(flat_a)[word_starts_a],
            self.b.byte_offsets(flat_b)[word_starts_b],
        )
        bounds_a = np.append(word_starts_a[is_anchor_a], len(flat_a))
        bounds_b = np.append(word_starts_b[is_anchor_b], len(flat_b))
        return (
            pa.ListArray.from_arrays(bounds_a, flat_a),
            pa.ListArray.from_arrays(bounds_b, flat_b),
            np.searchsorted(
                bounds_a, lengths_to_offsets(ids_a.value_lengths().to_numpy())
            ),
        )

    def _recall_or_align(
        self, windows_a: pa.ListArray, windows_b: pa.ListArray
    ) -> pa.RecordBatch:
        """Return the alignment of each window, computing only the cache misses.

        The cache never evicts: it keeps the first windows seen, which are mostly the frequent ones.
        """
        keys = pc.binary_join_element_wise(
            _pack_windows(windows_a), _pack_windows(windows_b), _TUPLE_SEPARATOR
        )
        n_cached = len(self._known_keys)
        encoded_keys = pa.concat_arrays([self._known_keys, keys]).dictionary_encode()
        key_codes = encoded_keys.indices.to_numpy()[n_cached:]
        window_idx_by_code = np.zeros(len(encoded_keys.dictionary), np.int64)
        window_idx_by_code[key_codes] = np.arange(len(key_codes))
        miss_idx = window_idx_by_code[n_cached:]
        new_alignments = self._align_windows(
            windows_a.take(miss_idx), windows_b.take(miss_idx)
        )
        alignments = pa.concat_batches([*self._known_windows, new_alignments])
        self._known_keys = encoded_keys.dictionary[: self._memo_size]
        self._known_windows = [alignments[: self._memo_size]]
        return alignments.take(key_codes)

    def _align_windows(
        self, windows_a: pa.ListArray, windows_b: pa.ListArray
    ) -> pa.RecordBatch:
        flat_a = _flatten_values(windows_a)
        flat_b = _flatten_values(windows_b)
        is_shared_a, is_shared_b = _shared_offset_masks(
            self.a.byte_offsets(flat_a), self.b.byte_offsets(flat_b)
        )
        bounds_a = np.flatnonzero(is_shared_a)
        bounds_b = np.flatnonzero(is_shared_b)
        group_offsets = np.searchsorted(bounds_a, windows_a.offsets.to_numpy())
        groups = pc.binary_join_element_wise(
            _format_id_groups(flat_a, bounds_a),
            _format_id_groups(flat_b, bounds_b),
            "|",
        )

        group_a, id_a, count_a = _count_ids_per_group(flat_a, bounds_a)
        group_b, id_b, count_b = _count_ids_per_group(flat_b, bounds_b)
        offsets_b = lengths_to_offsets(np.bincount(group_b))
        n_matches = np.diff(offsets_b)[group_a]
        idx_a = _run_indices(n_matches)
        idx_b = (
            np.arange(len(idx_a))
            + (offsets_b[group_a] - lengths_to_offsets(n_matches)[:-1])[idx_a]
        )
        pair_offsets = np.searchsorted(group_a[idx_a], group_offsets)
        return pa.record_batch(
            {
                "groups": pc.binary_join(
                    pa.ListArray.from_arrays(group_offsets, groups), ";"
                ),
                "n_groups": np.diff(group_offsets),
                "pairs": pa.ListArray.from_arrays(
                    pair_offsets, id_a[idx_a] * len(self.b) + id_b[idx_b]
                ),
                "links": pa.ListArray.from_arrays(
                    pair_offsets, count_a[idx_a] * count_b[idx_b]
                ),
            }
        )


@dataclass(frozen=True)
class LinkCounts:
    """Corpus-wide counts of the links between the ids of two vocabularies.

    ``pairs`` holds the document frequency ``n_docs`` of each linked ``(a_id, b_id)``, counting
    duplicate rows separately. ``is_best`` marks each A id's most frequent pair, including ties.
    """

    pairs: DataFrame
    _rows: DataFrame
    _row: str

    def support(self) -> DataFrame:
        """Return the input rows with ``n_best`` and ``count_sum`` added.

        ``n_best`` counts a row's links whose pair is ``is_best``, and ``count_sum`` sums ``n_docs``
        over all its links. Both are 0 for rows without links. The counts are broadcast if their
        estimated size allows; otherwise a salted shuffle join is used.
        """
        counts_df = self.pairs.select("pair", "n_docs", "is_best")
        n_bytes = estimate_size_bytes(counts_df)
        if n_bytes <= broadcast_limit(counts_df):
            return self._looked_up(counts_df).drop(self._row)
        return self._joined(counts_df, n_bytes).drop(self._row)

    def _looked_up(self, counts_df: DataFrame) -> DataFrame:
        counts_pdf = counts_df.toArrow().to_pandas().set_index("pair")
        broadcast_counts = counts_df.sparkSession.sparkContext.broadcast(counts_pdf)

        def compute_support(rows: pa.StructArray) -> list:
            pairs, links = rows.flatten()
            lookup_pdf = broadcast_counts.value
            idx = lookup_pdf.index.get_indexer(_flatten_values(pairs))
            offsets = lengths_to_offsets(pairs.value_lengths().to_numpy())
            weights = (
                lookup_pdf[name].to_numpy()[idx] for name in ("is_best", "n_docs")
            )
            return [
                np.diff(lengths_to_offsets(_flatten_values(links) * weight)[offsets])
                for weight in weights
            ]

        return with_computed_columns(
            self._rows,
            compute_support,
            F.struct("pairs", "pair_links"),
            _SUPPORT_SCHEMA,
        )

    def _joined(self, counts_df: DataFrame, n_bytes: int) -> DataFrame:
        exploded_pairs = F.inline(F.arrays_zip("pairs", "pair_links")).alias(
            "pair", "links"
        )
        links_df = self._rows.select(self._row, exploded_pairs)
        support_df = (
            join_lookup(links_df, counts_df, ["pair"], lookup_bytes=n_bytes)
            .groupBy(self._row)
            .agg(
                F.expr("sum(IF(is_best, links, 0)) AS n_best"),
                F.expr("sum(links * n_docs) AS count_sum"),
            )
        )
        joined_df = self._rows.drop("n_best", "count_sum").join(
            support_df, self._row, "left"
        )
        return joined_df.withColumns(
            {name: F.zeroifnull(name) for name in ("n_best", "count_sum")}
        )


def _flatten_values(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy()


def _run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def _shared_offset_masks(
    offsets_a: np.ndarray, offsets_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask for each of two ascending byte offset arrays, marking the offsets in both."""
    counts = np.zeros(max([0, *offsets_a[-1:], *offsets_b[-1:]]) + 1, np.uint8)
    counts[offsets_a] = 1
    counts[offsets_b] += 1
    return counts[offsets_a] == 2, counts[offsets_b] == 2


def _pack_windows(windows: pa.ListArray) -> pa.BinaryArray:
    """Serialize each window's 32-bit ids to a single binary value."""
    offsets = pa.py_buffer(4 * windows.offsets.to_numpy())
    data = pa.py_buffer(windows.values.to_numpy())
    return pa.Array.from_buffers(pa.binary(), len(windows), [None, offsets, data])


def _format_id_groups(ids: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds, pa.array(ids).cast(pa.string())), ","
    )


def _count_ids_per_group(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``(group, id, count)`` arrays with one entry per distinct id in each group."""
    keys, counts = np.unique(
        _run_indices(np.diff(bounds)) << 32 | ids, return_counts=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _sum_by_key(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct keys and their total weights. Starts from counts, as most weights are 1."""
    unique_keys, totals = np.unique(keys, return_counts=True)
    exceeds_one = weights > 1
    np.add.at(
        totals,
        np.searchsorted(unique_keys, keys[exceeds_one]),
        weights[exceeds_one] - 1,
    )
    return unique_keys, totals
