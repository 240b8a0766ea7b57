"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one. Escapes use method C with exclusion (Moffat, 1990),
and counts are not updated while encoding. The prediction is the language with the shortest code.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.texts import (
    count_keys,
    lengths_to_offsets,
    temp_column_name,
    valid_utf8_text,
    with_computed_columns,
)
from zoneflow.llm.training import sample_texts

UNDETERMINED = "und"
MAX_ORDER = 6

# Code lengths are summed as fixed-point integers so that results do not depend on batching.
_UNITS_PER_BIT = 2**30
_WINDOW_BYTES = 2_000_000


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one depth. An n-gram is a context plus the next byte, packed big-endian."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """One language's contexts of up to ``order`` bytes, built from highest-order n-gram counts."""

    def __init__(
        self, max_order_ngrams: np.ndarray, max_order_counts: np.ndarray, order: int
    ):
        self._levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            ngrams, ngram_idx = np.unique(
                _last_bytes(max_order_ngrams, depth + 1), return_inverse=True
            )
            counts = np.bincount(ngram_idx, max_order_counts)
            contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
            escape_counts = np.bincount(context_idx)
            totals = np.bincount(context_idx, counts) + escape_counts
            # An escape excludes the bytes seen in this context, so the shorter context must be
            # renormalized without them. Including that in the escape cost keeps code lengths exact.
            excluded_mass = np.bincount(
                context_idx, np.exp2(-self.code_lengths(ngrams))
            )
            escape_bits = np.log2(totals / escape_counts * (1 - excluded_mass))
            ngram_bits = np.log2(totals[context_idx] / counts)
            self._levels.append(_TreeLevel(ngrams, ngram_bits, contexts, escape_bits))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending_idx = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            keys = _last_bytes(ngrams[pending_idx], depth + 1)
            positions, ngram_found = _search_sorted(level.grams, keys)
            bits[pending_idx[ngram_found]] += level.gram_bits[positions[ngram_found]]
            pending_idx = pending_idx[~ngram_found]
            positions, context_found = _search_sorted(
                level.contexts, keys[~ngram_found] >> 8
            )
            bits[pending_idx[context_found]] += level.escape_bits[
                positions[context_found]
            ]
        bits[pending_idx] += 8
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        bytes_per_language: int = 4_000_000,
        bytes_in_all: int = 64_000_000,
    ) -> "LanguageIdentifier":
        """Train on ``text`` and ``lang``, sampling up to about ``bytes_per_language`` per language.

        If the total would exceed ``bytes_in_all``, that budget is split equally across languages,
        with at least one text each. Sampling whole, distinct texts bounds the size of the trees,
        which are sent to every task. Rows with a null language or null or empty text are ignored.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 0 to {MAX_ORDER}")

        def extract_labelled_ngrams(batch: pa.RecordBatch) -> list:
            data, starts, ends = _pad_texts(batch["text"], order)
            ngrams = _extract_ngrams(data, order)
            text_ngrams = np.concatenate(
                [ngrams[start:end] for start, end in zip(starts, ends)]
            )
            return [
                batch["label"].take(np.repeat(np.arange(len(batch)), ends - starts)),
                text_ngrams,
            ]

        labelled = docs.select(F.col("lang").cast("string").alias("label"), "text")
        n_languages = labelled.agg(F.count_distinct("label")).first()[0] or 1
        byte_budget = min(bytes_per_language, math.ceil(bytes_in_all / n_languages))
        sample = sample_texts(labelled.where("text != ''"), byte_budget)
        counts = count_keys(
            sample, extract_labelled_ngrams, "label string, gram long"
        ).toArrow()
        trees = {}
        for language in sorted(counts["label"].unique().to_pylist()):
            lang_counts = counts.filter(pc.field("label") == language)
            trees[language] = ContextTree(
                lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
            )
        return cls(trees, order)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its posterior probability ``score``, and its ``bits_per_byte``.

        All rows are kept, and only ``text`` is read. Ties go to the language that sorts first.
        Null texts and texts without letters get ``und``, score 0 and null ``bits_per_byte``, as do
        all texts if the model has no languages. Long texts are not truncated. Existing columns
        with the output names are overwritten, so rename any existing ``score`` column first.
        """
        predict_batch = partial(_predict_languages, trees=self.trees, order=self.order)
        output_schema = "lang_pred string, score double, bits_per_byte double"
        return with_computed_columns(
            docs, predict_batch, valid_utf8_text(), output_schema
        )

    def keep_identified(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.8,
        max_bits_per_byte: float = 8.0,
    ) -> DataFrame:
        """Filter to rows confidently identified as one of ``languages`` (default: all trained).

        Drops texts that have no letters, are ambiguous, or cannot be compressed even by the best
        tree, which indicates an unknown language. If the model has no languages, all texts with
        letters are kept. Rows are returned unchanged.
        """
        trees, order = self.trees, self.order
        allowed_languages = list(trees if languages is None else languages)

        def compute_keep_mask(texts: pa.Array) -> list:
            if not trees:
                return [_has_letter(texts)]
            predictions, scores, bits_per_byte = _predict_languages(texts, trees, order)
            is_compressible = (
                bits_per_byte.to_numpy(zero_copy_only=False) <= max_bits_per_byte
            )
            return [
                np.isin(predictions, allowed_languages)
                & (scores >= min_score)
                & is_compressible
            ]

        keep_col = temp_column_name()
        return (
            with_computed_columns(
                docs, compute_keep_mask, valid_utf8_text(), f"{keep_col} boolean"
            )
            .where(keep_col)
            .drop(keep_col)
        )


def text_code_lengths(
    texts: pa.Array, trees: Sequence[ContextTree], order: int
) -> np.ndarray:
    """Return each text's code length in bits per tree, deduplicating n-grams before lookup."""
    data, starts, ends = _pad_texts(texts, order)
    total_costs = np.zeros((len(texts), len(trees)), np.int64)
    for offset in range(0, len(data) - order, _WINDOW_BYTES):
        window = _extract_ngrams(data[offset : offset + _WINDOW_BYTES + order], order)
        ngram_idx, unique_ngrams = pd.factorize(window, sort=True, size_hint=1 << 16)
        local_starts, local_ends = np.clip(
            [starts - offset, ends - offset], 0, len(window)
        )
        for tree_idx, tree in enumerate(trees):
            costs = np.rint(tree.code_lengths(unique_ngrams) * _UNITS_PER_BIT).astype(
                np.int64
            )
            prefix_sums = lengths_to_offsets(costs[ngram_idx])
            total_costs[:, tree_idx] += (
                prefix_sums[local_ends] - prefix_sums[local_starts]
            )
    return total_costs / _UNITS_PER_BIT


def _predict_languages(
    texts: pa.Array, trees: dict[str, ContextTree], order: int
) -> list:
    if not trees:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), pa.nulls(len(texts))]
    bits = text_code_lengths(texts, list(trees.values()), order)
    has_letter = _has_letter(texts)
    min_bits = bits.min(axis=1)
    posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    predictions = np.array(list(trees), object)[bits.argmin(axis=1)]
    return [
        np.where(has_letter, predictions, UNDETERMINED),
        np.where(has_letter, posterior, 0.0),
        pa.array(
            min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
            mask=~has_letter,
        ),
    ]


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _pad_texts(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate texts, each left-padded with newlines as its initial context.

    Returns the bytes and the start and end offsets of each text's n-grams.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    offsets = lengths_to_offsets([order + len(text) for text in encoded])
    data = np.frombuffer((b"\n" * order).join([b"", *encoded]), np.uint8)
    return data, offsets[:-1], offsets[1:] - order


def _extract_ngrams(data: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram of ``order + 1`` bytes that starts at each position."""
    ngrams = np.zeros(len(data) - order, np.int64)
    for offset in range(order + 1):
        ngrams <<= 8
        ngrams |= data[offset : offset + len(ngrams)]
    return ngrams


def _last_bytes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << 8 * length) - 1)


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return positions, sorted_values[positions] == keys
