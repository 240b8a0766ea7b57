"""Score toxicity with two word-bigram Kneser-Ney models, one toxic and one non-toxic.

A text's margin is its per-token log-likelihood ratio under the two models, and Platt scaling
converts the margin into a probability.

Independently trained models would disagree by chance on most rare n-grams, and that noise would
outweigh the few informative words. The classes therefore share their counts, and an n-gram's count
is split between them unevenly only as far as the evidence supports: a bigram backs off to the class
shares of its last word, and a word to the class prior. The evidence threshold is selected by
cross-validation on the training texts.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.texts import (
    END,
    count_keys_per_partition,
    lookup_word_indices,
    sum_per_text,
    tokenize,
    valid_utf8_text,
    with_computed_columns,
)
from zoneflow.llm.training import minimize, sample_texts, sigmoid
from zoneflow.workspace import materialize

DISCOUNT = 0.75
N_FOLDS = 5

# N-grams below this count are pruned; their counts go to the shared backoff.
_MIN_COUNT = 3
# Added to a text's length so that one word in a very short text cannot produce an extreme margin.
_LENGTH_PRIOR = 20

_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


class BackoffThreshold(NamedTuple):
    """Controls when an n-gram uses its observed class shares instead of the backoff shares.

    Topic and language also skew the odds of harmless words, so only an odds ratio beyond
    ``tolerated_tilt`` counts as evidence. At ``even_evidence`` nats, both have equal weight.
    """

    tolerated_tilt: float
    even_evidence: float


BACKOFF_THRESHOLDS = tuple(
    BackoffThreshold(ratio, evidence)
    for ratio in (1, 2, 4)
    for evidence in (2, 4, 8, 16)
)


@dataclass(frozen=True)
class _NgramCounts:
    """Training sample counts, each indexed by n-gram, fold and class (non-toxic, toxic).

    Index ``len(words)`` is the out-of-vocabulary word. Each distinct bigram adds 1 to its last
    word's continuation count, split across folds and classes in proportion to its occurrences.
    """

    words: pa.Array
    occurrences: np.ndarray
    continuations: np.ndarray
    firsts: np.ndarray
    seconds: np.ndarray
    bigrams: np.ndarray


class KneserNeyPair:
    """Interpolated Kneser-Ney models for both classes, built from the selected folds."""

    def __init__(
        self,
        counts: _NgramCounts,
        fold_mask: np.ndarray,
        backoff_threshold: BackoffThreshold,
    ):
        self.words = counts.words
        vocab_size = len(counts.words) + 1
        continuations = fold_mask @ counts.continuations
        bigrams = fold_mask @ counts.bigrams
        class_totals = continuations.sum(axis=0) + 1
        prior = class_totals / class_totals.sum()
        word_shares = _class_shares_with_backoff(
            continuations, prior, backoff_threshold
        )
        word_shares[-1] = prior
        lower_order = (
            continuations.sum(axis=1, keepdims=True) + DISCOUNT
        ) * word_shares
        self._lower = lower_order / lower_order.sum(axis=0)

        # Dividing by the prior scales each class's share of a count up to the full sample size.
        discounted = np.maximum(bigrams.sum(axis=1) - DISCOUNT, 0)
        higher_order = (
            discounted[:, None]
            * _class_shares_with_backoff(
                bigrams, word_shares[counts.seconds], backoff_threshold
            )
            / prior
        )
        context_counts = (fold_mask @ counts.occurrences).sum(axis=1)
        backoff_mass = np.maximum(
            context_counts - np.bincount(counts.firsts, discounted, vocab_size),
            DISCOUNT,
        )
        bigram_mass = np.column_stack(
            [
                np.bincount(counts.firsts, column, vocab_size)
                for column in higher_order.T
            ]
        )
        context_totals = bigram_mass + backoff_mass[:, None]
        self._backoff = backoff_mass[:, None] / context_totals
        self._upper = np.vstack([higher_order / context_totals[counts.firsts], [0, 0]])
        self._bigrams = pd.Index(counts.firsts * vocab_size + counts.seconds)

    def probabilities(
        self, previous_ids: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return P(word | previous word) under the non-toxic and the toxic model."""
        bigram_idx = self._bigrams.get_indexer(
            previous_ids * len(self._lower) + word_ids
        )
        backoff_probs = self._backoff.take(previous_ids, axis=0) * self._lower.take(
            word_ids, axis=0
        )
        return self._upper.take(bigram_idx, axis=0) + backoff_probs

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's log-likelihood ratio of toxic to non-toxic, in nats per token."""
        tokens = _normalized_tokens(texts)
        return self.margins_of_words(
            lookup_word_indices(tokens.flatten(), self.words), tokens
        )

    def margins_of_words(
        self, word_ids: np.ndarray, tokens: pa.ListArray
    ) -> np.ndarray:
        """Compute :meth:`margins` for tokens already mapped to vocabulary indices."""
        non_toxic_probs, toxic_probs = self.probabilities(
            np.roll(word_ids, 1), word_ids
        ).T
        lengths = tokens.value_lengths().to_numpy() + _LENGTH_PRIOR
        return sum_per_text(np.log(toxic_probs / non_toxic_probs), tokens) / lengths


@dataclass(frozen=True)
class ToxicityModel:
    """Both language models, their backoff threshold, and the calibration from margin to log odds."""

    models: KneserNeyPair
    gate: BackoffThreshold
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, bytes_per_class: int = 16_000_000
    ) -> "ToxicityModel":
        """Train on the texts whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Up to roughly ``bytes_per_class`` of whole, distinct texts are sampled per class, which
        bounds the size of the model sent to every task. Null and other labels are ignored. The
        calibration is fitted on cross-validated margins, with each class weighted by its number of
        distinct texts before sampling. The entry of :data:`BACKOFF_THRESHOLDS` with the lowest
        cross-validated log loss is used. With fewer than two classes, all texts get the same score.
        """
        label = F.col("toxic").cast("int")
        valid_labels = labels.where(label.isin(0, 1)).select(
            "doc_id", label.alias("label")
        )
        sample = sample_texts(docs, bytes_per_class, valid_labels)
        sample = materialize(
            sample.withColumn("fold", F.pmod(F.hash("text"), F.lit(N_FOLDS)))
        )
        counts = _count(sample)
        sample_labels, margins = _cross_validated_margins(sample, counts)
        class_sizes = _class_sizes(docs, valid_labels)
        calibrations = [
            _calibrate(sample_labels, column, class_sizes) for column in margins.T
        ]
        (_, slope, intercept), best_threshold = min(
            zip(calibrations, BACKOFF_THRESHOLDS)
        )
        return cls(
            KneserNeyPair(counts, np.ones(N_FOLDS), best_threshold),
            best_threshold,
            slope,
            intercept,
        )

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``margin``, the probability ``score``, and ``predicted`` (1 if ``score >= threshold``).

        All rows are kept, only ``text`` is read, and identical texts get the same score. Null is
        treated as an empty text, which is scored on its end token. Long texts are not truncated.
        Existing columns with the output names are replaced, so rename any earlier ``score`` first.
        """
        models = self.models
        slope = self.slope
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> list:
            margins = models.margins(texts)
            scores = sigmoid(slope * margins + intercept)
            return [margins, scores, (scores >= threshold).astype(np.int32)]

        output_ddl = "margin double, score double, predicted int"
        return with_computed_columns(docs, score_batch, valid_utf8_text(), output_ddl)


def _normalized_tokens(texts: pa.Array) -> pa.ListArray:
    """Tokenize into lower-case words, stripping punctuation as it is often used for obfuscation."""
    stripped = [
        text.translate(_PUNCTUATION_TO_SPACE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    lowercased = pc.utf8_lower(pa.array(stripped, pa.binary()).view(pa.string()))
    return tokenize(
        pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


def _bigram_counts(sample: DataFrame) -> DataFrame:
    """Return ``(previous, word, counts, total)``, with one count per fold and class.

    These are also continuation counts: the number of distinct words preceding each bigram. A
    passage that is repeated, or shared by near duplicates, therefore counts only once.
    """

    def extract_labelled_trigrams(batch: pa.RecordBatch) -> list:
        tokens = _normalized_tokens(batch["text"])
        words = tokens.flatten()
        lengths = tokens.value_lengths().to_numpy()
        lag1 = pa.concat_arrays([words[-1:], words[:-1]])
        lag2 = pa.concat_arrays([words[-1:], lag1[:-1]])
        fold_class_ids = np.repeat(
            2 * batch["fold"].to_numpy() + batch["label"].to_numpy(), lengths
        )
        return [
            pc.if_else(pc.equal(lag1, END), lag1, lag2),
            lag1,
            words,
            fold_class_ids,
        ]

    key_ddl = "earlier string, previous string, word string, cell int"
    trigrams = count_keys_per_partition(
        sample, extract_labelled_trigrams, key_ddl
    ).repartition("previous", "word")
    share = F.col("count") / F.sum("count").over(
        Window.partitionBy("previous", "word", "earlier")
    )
    cell_sums = [
        F.sum(F.expr(f"IF(cell = {cell}, share, 0)")) for cell in range(2 * N_FOLDS)
    ]
    bigrams = trigrams.withColumn("share", share).groupBy("previous", "word")
    return bigrams.agg(
        _float_array(cell_sums).alias("counts"), F.round(F.sum("share")).alias("total")
    )


def _count(sample: DataFrame) -> _NgramCounts:
    bigrams = materialize(_bigram_counts(sample))
    cell_counts = [F.col("counts")[cell] for cell in range(2 * N_FOLDS)]
    aggregations = [
        _float_array([F.sum(count) for count in cell_counts]).alias("counts"),
        _float_array([F.sum(count / F.col("total")) for count in cell_counts]).alias(
            "types"
        ),
        F.sum("total").alias("total"),
    ]
    is_frequent = F.col("total") >= _MIN_COUNT
    word_stats, totals = bigrams.groupBy("word").agg(*aggregations).where(
        is_frequent
    ), bigrams.agg(*aggregations)
    word_stats, totals = word_stats.toArrow(), totals.toArrow()
    frequent_bigrams = bigrams.where(is_frequent).toArrow()
    vocabulary = word_stats["word"].combine_chunks()

    def with_oov_counts(column: str) -> np.ndarray:
        vocab_counts = _reshape_by_fold(word_stats[column])
        oov_counts = _reshape_by_fold(totals[column]) - vocab_counts.sum(
            axis=0, dtype=float
        )
        return np.concatenate(
            [vocab_counts, np.maximum(oov_counts, 0)], dtype=vocab_counts.dtype
        )

    return _NgramCounts(
        vocabulary,
        with_oov_counts("counts"),
        with_oov_counts("types"),
        lookup_word_indices(frequent_bigrams["previous"], vocabulary),
        lookup_word_indices(frequent_bigrams["word"], vocabulary),
        _reshape_by_fold(frequent_bigrams["counts"]),
    )


def _float_array(values: list[Column]) -> Column:
    return F.array(values).cast("array<float>")


def _reshape_by_fold(cell_counts: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(cell_counts).fill_null(0).to_numpy().reshape(-1, N_FOLDS, 2)


def _class_shares_with_backoff(
    counts: np.ndarray, backoff: np.ndarray, backoff_threshold: BackoffThreshold
) -> np.ndarray:
    """Interpolate each n-gram's observed class shares with ``backoff``, weighted by the evidence."""
    observed = (counts + backoff) / (counts.sum(axis=1, keepdims=True) + 1)
    ratio = observed / backoff
    clipped = backoff * np.clip(
        ratio / ratio[:, :1],
        1 / backoff_threshold.tolerated_tilt,
        backoff_threshold.tolerated_tilt,
    )
    clipped /= clipped.sum(axis=1, keepdims=True)
    evidence = (counts * np.log(observed / clipped)).sum(axis=1, keepdims=True)
    weight = sigmoid(evidence - backoff_threshold.even_evidence)
    return weight * observed + (1 - weight) * backoff


def _cross_validated_margins(
    sample: DataFrame, counts: _NgramCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sampled text's label and its out-of-fold margin for each backoff threshold."""

    def score_by_fold(batch: pa.StructArray) -> list:
        folds = batch.field("fold").to_numpy()
        margins = np.zeros((len(batch), len(BACKOFF_THRESHOLDS)))
        for fold in np.unique(folds):
            tokens = _normalized_tokens(batch.field("text").filter(folds == fold))
            word_ids = lookup_word_indices(tokens.flatten(), counts.words)
            for i, backoff_threshold in enumerate(BACKOFF_THRESHOLDS):
                models = KneserNeyPair(
                    counts, 1.0 - np.eye(N_FOLDS)[fold], backoff_threshold
                )
                margins[folds == fold, i] = models.margins_of_words(word_ids, tokens)
        return [
            pa.FixedSizeListArray.from_arrays(margins.ravel(), len(BACKOFF_THRESHOLDS))
        ]

    # Sort by fold so that most batches only need to build the models for one fold.
    sorted_sample = sample.sortWithinPartitions("fold")
    input_col = F.struct("fold", "text")
    scored = with_computed_columns(
        sorted_sample, score_by_fold, input_col, "margins array<double>"
    )
    scored = scored.select("label", "margins").toArrow()
    labels = scored["label"].to_numpy()
    margins = (
        pc.list_flatten(scored["margins"])
        .to_numpy()
        .reshape(-1, len(BACKOFF_THRESHOLDS))
    )
    order = np.lexsort([*margins.T, labels])
    return labels[order], margins[order]


def _class_sizes(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Count the distinct texts labelled non-toxic and toxic."""
    digests = docs.select(
        "doc_id", F.xxhash64(valid_utf8_text()).alias("digest")
    ).distinct()
    labelled_digests = (
        digests.join(labels.distinct(), "doc_id").select("label", "digest").distinct()
    )
    sizes = dict(labelled_digests.groupBy("label").count().collect())
    return np.array([sizes.get(0, 0), sizes.get(1, 0)])


def _calibrate(
    labels: np.ndarray, margins: np.ndarray, class_sizes: np.ndarray
) -> tuple[float, float, float]:
    """Fit Platt scaling and return the log loss, slope and intercept.

    Label smoothing keeps the results finite. The classes are sampled at different rates, so each
    text is weighted by the inverse of its class's sampling rate.
    """
    n_non_toxic, n_toxic = class_sizes
    fallback = np.inf, 0.0, float(np.log((n_toxic + 1) / (n_non_toxic + 1)))
    if not (n_non_toxic and n_toxic and margins.std()):
        return fallback
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    features = np.column_stack([margins / margins.std(), np.ones(len(margins))])
    weighted_features = features.T * (class_sizes[labels] / np.bincount(labels)[labels])
    slope, intercept = minimize(
        lambda params: weighted_features @ (sigmoid(features @ params) - targets),
        np.zeros(2),
        steps=600,
        rate=0.3,
    )
    log_odds = features @ [slope, intercept]
    loss = weighted_features[1] @ (np.logaddexp(0, log_odds) - targets * log_odds)
    return (
        (float(loss), float(slope / margins.std()), float(intercept))
        if slope > 0
        else fallback
    )
