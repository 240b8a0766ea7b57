"""A class-based bigram language model (Brown et al., 1992).

A token's probability is P(its class | the previous class) x P(the token | its class). Counts are
computed over the full training corpus, and every word, however rare, has its own count and class.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.coded_corpus import EncodedCorpus
from zoneflow.llm.texts import (
    count_keys,
    lengths_to_offsets,
    lookup_word_indices,
    sum_per_text,
    tokenize,
    valid_utf8_text,
    with_computed_columns,
)
from zoneflow.llm.word_classes import ExchangeConfig, WordUnits, exchange_words
from zoneflow.workspace import materialize, session_settings

# Additive smoothing, applied to every count including that of the unknown word.
SMOOTHING = 0.5

# Each step is materialized, so its shuffle files can be deleted without waiting for GC. Joins on
# words can also use a shuffled hash join and skip the sort if every vocabulary partition is small.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Fixed-point resolution. Integer sums are order-independent, so identical texts tie exactly.
_GAIN_UNIT = 2.0**-34

_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, log_classes double, "
    "rare array<struct<word string, repeats long>>, guesses array<int>, open_steps array<int>"
)


@dataclass(frozen=True)
class _BroadcastTables:
    """Lookup tables sent to every task. Their size is bounded by the ``fit`` parameters."""

    units: WordUnits
    # log10 of P(class | previous class), minus log10 of the class's emission denominator.
    # Indexed by the classes, followed by one class mixture per suffix group.
    log_steps: np.ndarray
    common_words: pa.Array
    common_counts: np.ndarray
    common_classes: np.ndarray

    def partial_scores(self, texts: pa.Array) -> list:
        """Score common words and the transitions between them, and list the rare words.

        ``guesses`` holds the fallback class mixture of each ``rare`` word, used if it is unknown.
        ``open_steps`` holds both endpoints of each transition involving a rare word, encoded as
        either a class or -1 minus the word's index in ``rare``.
        """
        tokens = tokenize(texts)
        encoded = tokens.flatten().dictionary_encode()
        words = encoded.dictionary
        word_idx = encoded.indices.to_numpy()
        common_idx = lookup_word_indices(words, self.common_words)
        classes = np.append(self.common_classes, 0)[common_idx][word_idx]
        counts = np.append(self.common_counts, 0)[common_idx]
        is_rare = (counts == 0)[word_idx]

        n_tokens = tokens.value_lengths().to_numpy()
        text_idx = np.repeat(np.arange(len(texts)), n_tokens)
        pairs = text_idx[is_rare] * len(words) + word_idx[is_rare]
        pairs, pair_idx, repeats = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        rare_text_idx, rare_word_idx = np.divmod(pairs, len(words))
        rare = pa.StructArray.from_arrays(
            [words.take(rare_word_idx), repeats], ["word", "repeats"]
        )
        units = self.units.of(rare.field("word"))
        mixture_idx = units - len(self.units) + len(self.log_steps)
        fallbacks = np.where(units < self.units.n_singles, 0, mixture_idx)
        offsets = lengths_to_offsets(np.bincount(rare_text_idx, minlength=len(texts)))

        classes[is_rare] = -1 - (pair_idx - offsets[text_idx[is_rare]])
        prev_classes = np.roll(classes, 1)
        prev_classes[lengths_to_offsets(n_tokens)[:-1]] = 0
        is_deferred = is_rare | (prev_classes < 0)
        log_probs = np.where(
            is_deferred, 0, self.log_steps[prev_classes.clip(0), classes.clip(0)]
        )
        endpoints = np.column_stack(
            [prev_classes[is_deferred], classes[is_deferred]]
        ).ravel()
        return [
            n_tokens,
            sum_per_text(~is_rare, tokens),
            sum_per_text(np.log10(counts + SMOOTHING)[word_idx], tokens),
            sum_per_text(log_probs, tokens),
            pa.ListArray.from_arrays(offsets, rare),
            pa.ListArray.from_arrays(offsets, fallbacks),
            pa.ListArray.from_arrays(
                2 * lengths_to_offsets(sum_per_text(is_deferred, tokens)), endpoints
            ),
        ]

    def open_scores(self, texts: pa.StructArray) -> list:
        """Score the transitions in ``open_steps``, using ``learnt`` classes for known rare words."""
        fallbacks, transitions, learned = texts.flatten()
        classes = fallbacks.flatten().to_numpy().copy()
        offsets = lengths_to_offsets(fallbacks.value_lengths().to_numpy())[:-1]
        slots, known_classes = np.divmod(learned.flatten().to_numpy(), 1 << 32)
        classes[
            np.repeat(offsets, learned.value_lengths().fill_null(0).to_numpy()) + slots
        ] = known_classes

        endpoints = transitions.flatten().to_numpy().copy()
        lengths = transitions.value_lengths().to_numpy()
        text_idx = np.repeat(np.arange(len(texts)), lengths)
        is_rare = endpoints < 0
        endpoints[is_rare] = classes[
            offsets[text_idx[is_rare]] - 1 - endpoints[is_rare]
        ]
        # Unlike bincount, reduceat uses pairwise summation, limiting rounding error on long texts.
        scores = np.zeros(len(texts))
        starts = lengths_to_offsets(lengths[lengths > 0] // 2)[:-1]
        scores[lengths > 0] = np.add.reduceat(
            self.log_steps[endpoints[::2], endpoints[1::2]], starts
        )
        return [scores]


@dataclass(frozen=True)
class ClassLanguageModel:
    """A fitted model. The full ``vocabulary`` of ``(word, count, word_class)`` stays distributed."""

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    _tables: _BroadcastTables

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = 64,
        seed_words: int = 1536,
        endings: int = 512,
        common_words: int = 250_000,
        search: ExchangeConfig = ExchangeConfig(),
    ) -> "ClassLanguageModel":
        """Fit the model on the ``text`` column. Nulls are empty texts; duplicate rows all count.

        Each word is reassigned individually, based on its own bigrams. The exchange ``search`` is
        initialized by clustering the ``seed_words`` most frequent words and ``endings`` groups of
        the remaining words, bucketed by suffix hash. An unknown word is modeled as a mixture of
        the classes of the known words in its suffix group.
        At most ``common_words`` words are sent to every task; this does not affect the scores.
        """
        with session_settings(docs.sparkSession, _STEP_SETTINGS):
            corpus = EncodedCorpus(docs.select(valid_utf8_text()))
            seeds = corpus.words.filter(
                F.col("word_id").between(1, seed_words)
            ).toArrow()
            units = WordUnits(seeds.sort_by("word_id")["word"].to_pylist(), endings)
            labels, classes, bigrams = exchange_words(corpus, units, n_classes, search)
            word_class = f"array({', '.join(map(str, classes))})[label] AS word_class"
            labeled_df = corpus.words.join(corpus.per_word(labels), "word_id")
            vocabulary = materialize(labeled_df.selectExpr("word", "count", word_class))

        unit_counts = _unit_class_counts(vocabulary, units, n_classes + 1)
        class_tokens = bigrams.sum(axis=0)
        class_words = unit_counts.sum(axis=0)
        transitions = (bigrams + SMOOTHING) / (bigrams + SMOOTHING).sum(
            axis=1, keepdims=True
        )
        scaled_transitions = transitions / (
            class_tokens + SMOOTHING * (class_words + 1)
        )
        mixtures = np.vstack(
            [
                np.eye(n_classes + 1),
                _class_distributions(unit_counts[units.n_singles :]),
            ]
        )
        log_transitions = np.log10(mixtures @ scaled_transitions @ mixtures.T)
        tables = _BroadcastTables(
            units, log_transitions, *_most_frequent_words(vocabulary, common_words)
        )
        return cls(vocabulary, int(class_tokens.sum()), int(class_words.sum()), tables)

    def word_classes(self) -> DataFrame:
        """Return ``(word, count, word_class)`` for every word; class 0 is the end-of-text token."""
        return self.vocabulary

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row of scores per row of ``docs``, even if its ``doc_id`` is null or duplicated.

        ``n_tokens`` includes the end-of-text token, so it is 1 for a null or empty text.
        ``n_known`` counts the tokens seen in training. ``score`` is the text's log10 probability,
        ``perplexity`` its per-token perplexity, and ``base_score`` its unigram log10 probability.
        A model fitted on an empty corpus treats every token as unknown and still gives finite
        scores. Long texts are not truncated. Other columns are neither read nor returned, and
        empty input yields no rows.

        Common words are looked up map-side. Only rare words, deduplicated per text, are joined to
        the vocabulary, so frequent words never become skewed shuffle keys.
        """
        texts = docs.select(
            "doc_id", "text", F.monotonically_increasing_id().alias("row")
        )
        partial_df = with_computed_columns(
            texts,
            self._tables.partial_scores,
            valid_utf8_text(),
            _PARTIAL_SCORES_SCHEMA,
        )
        partial_df = materialize(partial_df.drop("text"))
        gain = F.col("repeats") * F.log10(1 + F.col("count") / SMOOTHING)
        rare_df = (
            partial_df.select("row", F.posexplode("rare").alias("slot", "entry"))
            .select("row", "slot", "entry.*")
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                F.sum("repeats").alias("found"),
                F.sum(F.rint(gain / _GAIN_UNIT).cast("long")).alias("gain"),
                F.expr(
                    "collect_list(shiftleft(bigint(slot), 32) + word_class) AS learnt"
                ),
            )
        )
        with session_settings(docs.sparkSession, _STEP_SETTINGS):
            rare_df = materialize(rare_df)
        deferred = F.struct("guesses", "open_steps", "learnt")
        joined_df = partial_df.drop("rare").join(rare_df, "row", "left")
        joined_df = with_computed_columns(
            joined_df, self._tables.open_scores, deferred, "log_open double"
        )
        log_counts = F.col("log_counts") + F.zeroifnull("gain") * _GAIN_UNIT
        log_total = float(np.log10(self.n_tokens + SMOOTHING * (self.n_words + 1)))
        score = log_counts + F.col("log_classes") + F.col("log_open")
        return joined_df.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("found")).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )


def _unit_class_counts(
    vocabulary: DataFrame, units: WordUnits, n_classes: int
) -> np.ndarray:
    """Return a matrix of word counts by unit and class."""

    def compute_cells(batch: pa.RecordBatch) -> list:
        return [units.of(batch["word"]) * n_classes + batch["word_class"].to_numpy()]

    counts = count_keys(
        vocabulary.select("word", "word_class"), compute_cells, "cell int"
    )
    return _to_dense(counts, len(units) * n_classes).reshape(len(units), n_classes)


def _class_distributions(counts: np.ndarray) -> np.ndarray:
    """Return each group's class distribution, with one pseudocount split over all classes but 0."""
    smoothed = counts + 1 / (counts.shape[1] - 1)
    smoothed[:, 0] = 0
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def _to_dense(counts: DataFrame, size: int) -> np.ndarray:
    dense = np.zeros(size)
    for batch in counts.toArrow().to_batches():
        dense[batch["cell"].to_numpy()] = batch["count"].to_numpy()
    return dense


def _most_frequent_words(
    vocabulary: DataFrame, max_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return words, counts and classes above the lowest count cutoff that fits ``max_words``."""
    histogram = vocabulary.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.orderBy(F.desc("count")).limit(max_words + 1).toArrow()
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > max_words
    ]
    common = vocabulary.filter(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    counts = common["count"].to_numpy()
    classes = common["word_class"].to_numpy()
    return common["word"].combine_chunks(), counts, classes
