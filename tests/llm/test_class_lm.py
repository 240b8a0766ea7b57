"""Test the class-based language model against counts computed directly in Python."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark import Broadcast, SparkContext

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df, split_words
from zoneflow.llm.class_lm import ClassLanguageModel
from zoneflow.llm.coded_corpus import EncodedCorpus
from zoneflow.llm.texts import valid_utf8_text
from zoneflow.llm.word_classes import (
    ExchangeConfig,
    exchange_clustering,
    gain_bounds,
    move_gains,
)

PARTS_OF_SPEECH = [
    ["the", "a", "some"],
    ["cat", "dog", "bird", "fox"],
    ["sees", "likes", "hears"],
]


def generate_sentences(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(map(rng.choice, PARTS_OF_SPEECH * 4)) for _ in range(n)]


def tokenize_text(text):
    return [*split_words(text), ""]


def get_suffix_class(word):
    return zlib.crc32(word[-3:].encode()) % 5


@pytest.mark.parametrize("common_words", [0, 4, 1000])
def test_scores_match_reference_implementation(session, common_words):
    train_texts = [*generate_sentences(0, 60), *EDGE_CASE_TEXTS, "the cat " * 50_000]
    texts = [*train_texts, "the unseen dog UNSEEN", "entirely new"]
    model = ClassLanguageModel.fit(
        documents(session, train_texts), 4, 8, 5, common_words
    )
    scored = {
        row.doc_id: row for row in model.score(documents(session, texts)).collect()
    }

    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    word_to_class = {row.word: row.word_class for row in model.word_classes().collect()}
    transitions = Counter(
        pair
        for text in train_texts
        for pair in pairwise([0, *map(word_to_class.get, tokenize_text(text))])
    )
    class_tokens = Counter(map(word_to_class.get, counts.elements()))
    class_words = Counter(word_to_class.values())
    total = counts.total()
    assert (model.n_tokens, model.n_words) == (total, len(counts))

    def get_class_distribution(token):
        """Return a known word's class, or a smoothed suffix-based distribution for an OOV word."""
        if token in word_to_class:
            return {word_to_class[token]: 1}
        peer_classes = [
            word_to_class[word]
            for word in rare_words
            if get_suffix_class(word) == get_suffix_class(token)
        ]
        return {
            class_id: (peer_classes.count(class_id) + 1 / 4) / (len(peer_classes) + 1)
            for class_id in (1, 2, 3, 4)
        }

    def bigram_probability(prev_token, token):
        return sum(
            (
                prev_weight
                * weight
                * (transitions[prev_class, curr_class] + 0.5)
                / (class_tokens[prev_class] + 0.5 * 5)
            )
            * (
                (counts[token] + 0.5)
                / (class_tokens[curr_class] + 0.5 * (class_words[curr_class] + 1))
            )
            for (prev_class, prev_weight), (curr_class, weight) in product(
                *(get_class_distribution(t).items() for t in (prev_token, token))
            )
        )

    rare_words = sorted(counts.keys() - {""}, key=lambda word: (-counts[word], word))[
        8:
    ]
    for doc_id, text in enumerate(texts):
        row, tokens = scored[doc_id], tokenize_text(text)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        unigram_score = sum(
            math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for t in tokens
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-row.score / len(tokens)))
        expected = sum(
            math.log10(bigram_probability(*pair)) for pair in pairwise(["", *tokens])
        )
        assert row.score == pytest.approx(expected, rel=1e-9)


def test_learns_parts_of_speech_and_word_order(session):
    model = ClassLanguageModel.fit(
        documents(session, generate_sentences(1, 200)), 3, endings=4
    )
    classes = (
        model.word_classes()
        .groupBy("word_class")
        .agg({"word": "collect_set"})
        .collect()
    )
    assert sorted(sorted(words) for _, words in classes) == sorted(
        map(sorted, [[""], *PARTS_OF_SPEECH])
    )

    (unseen_text,) = generate_sentences(2, 1)
    rows = [
        (1, unseen_text),
        (1, unseen_text),
        (None, " ".join(reversed(unseen_text.split()))),
    ]
    scored_df = model.score(
        create_df(session, rows, "doc_id long, text string")
    ).orderBy("doc_id")
    reversed_row, original_row, duplicate_row = scored_df.collect()
    assert original_row == duplicate_row
    assert (
        reversed_row.score
        < reversed_row.base_score
        == pytest.approx(original_row.base_score)
    )
    assert original_row.base_score < original_row.score


def test_clustering_converges_to_local_optimum():
    sequence = np.random.default_rng(0).zipf(1.5, 2000) % 12
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)

    def log_likelihood(classes):
        transitions = np.eye(4)[classes].T @ bigrams @ np.eye(4)[classes]
        pair_counts, class_counts = (
            n[n > 0] for n in (transitions, transitions.sum(axis=0))
        )
        return pair_counts @ np.log(pair_counts) - 2 * class_counts @ np.log(
            class_counts
        )

    classes = exchange_clustering(bigrams, 3, max_passes=100)
    for unit in range(1, 12):
        for target in (1, 2, 3):
            new_classes = np.where(np.arange(12) == unit, target, classes)
            assert log_likelihood(new_classes) <= log_likelihood(classes) + 1e-5


def test_rare_words_with_same_suffix_are_clustered_by_context(session):
    # Synthetic data: 2,000 words with the same suffix, each occurring once.
    nouns, verbs = ([f"{n}{stem}ing" for n in range(1000)] for stem in ("noun", "verb"))
    texts = [f"the {noun} fell" for noun in nouns] + [
        f"we are {verb} it" for verb in verbs
    ]
    model = ClassLanguageModel.fit(documents(session, texts), 7)
    word_to_class = {row.word: row.word_class for row in model.word_classes().collect()}
    assert not set(map(word_to_class.get, nouns)) & set(map(word_to_class.get, verbs))


def test_move_gains_match_recomputed_log_likelihood():
    sequence = np.random.default_rng(1).zipf(1.3, 600) % 40
    sequence = np.unique(sequence, return_inverse=True)[1]
    words = np.arange(sequence.max() + 1)
    bigrams = np.zeros((len(words), len(words)))
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)

    def log_likelihood(classes):
        transitions = np.eye(5)[classes].T @ bigrams @ np.eye(5)[classes]
        pair_counts, class_counts = (
            n[n > 0] for n in (transitions, transitions.sum(axis=0))
        )
        return pair_counts @ np.log(pair_counts) - 2 * class_counts @ np.log(
            class_counts
        )

    current_classes = words % 4
    self_loops = bigrams.diagonal()
    membership = np.eye(5)[current_classes]
    off_diagonal = bigrams - np.diag(self_loops)
    transitions = membership.T @ bigrams @ membership
    gains = move_gains(
        transitions,
        current_classes,
        off_diagonal @ membership,
        off_diagonal.T @ membership,
        self_loops,
    )
    for (word, target), gain in np.ndenumerate(gains):
        new_classes = np.where(words == word, target, current_classes)
        assert gain == pytest.approx(
            log_likelihood(new_classes) - log_likelihood(current_classes), abs=1e-8
        )
    contexts = np.column_stack(
        [off_diagonal @ membership, off_diagonal.T @ membership, self_loops]
    )
    assert (gains <= gain_bounds(transitions, current_classes, contexts)).all()


def test_label_counts_are_correct_above_broadcast_limit(spark):
    session = spark.newSession()
    rng = np.random.default_rng(2)
    session.conf.set("spark.zoneflow.broadcastLimitBytes", "2000")
    texts = [" ".join(map(str, rng.zipf(1.1, 300) % 5000)) for _ in range(40)]
    corpus = EncodedCorpus(documents(session, texts).select(valid_utf8_text()))
    labels = corpus.label_words(
        lambda words: np.array([len(word) for word in words.to_pylist()])
    )
    bigram_counts = Counter(
        pair for text in texts for pair in pairwise(["", *tokenize_text(text)])
    )
    expected, signatures = np.zeros((5, 5)), Counter()
    for (first, second), count in bigram_counts.items():
        expected[len(first), len(second)] += count
        signatures[first] += count * (1 if first == second else 10 + len(second))
        signatures[second] += count * (0 if first == second else 100 * len(first))
    assert np.array_equal(corpus.label_bigrams(labels, 5, 5), expected)

    def compute_signatures(current_classes, contexts):
        return contexts @ [*(10 + np.arange(5)), *(100 * np.arange(5)), 1]

    new_labels = corpus.relabel(
        labels, np.arange(5), 5, lambda word_ids: word_ids % 3 != 2, compute_signatures
    )
    rows = corpus.words.join(corpus.per_word(new_labels), "word_id").collect()
    assert len(rows) == len(signatures)
    assert all(
        r.label == (len(r.word) if r.word_id % 3 == 2 else signatures[r.word])
        for r in rows
    )
    assert (
        corpus.relabel(
            labels, np.arange(5), 5, lambda word_ids: word_ids < 0, compute_signatures
        ).n_moved
        == 0
    )


def test_search_stops_at_max_passes_or_tolerance(session, monkeypatch):
    original_relabel = EncodedCorpus.relabel
    calls = []
    monkeypatch.setattr(
        EncodedCorpus,
        "relabel",
        lambda *args: calls.append(1) or original_relabel(*args),
    )
    for config, n_passes in (
        (ExchangeConfig(max_passes=0), 0),
        (ExchangeConfig(tolerance=99.0, min_gain=1e9), 1),
    ):
        ClassLanguageModel.fit(
            documents(session, generate_sentences(3, 20)), 3, 2, 2, search=config
        )
        assert len(calls) == n_passes


def test_handles_empty_input(session):
    model = ClassLanguageModel.fit(documents(session, []))
    assert model.score(documents(session, [])).collect() == []
    (row,) = model.score(documents(session, ["two words"])).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and math.isfinite(row.score)


def test_per_word_labels_do_not_use_broadcast_join(session):
    corpus = EncodedCorpus(
        documents(session, generate_sentences(4, 5)).select(valid_utf8_text())
    )
    labels = corpus.label_words(lambda words: np.ones(len(words), np.int32))
    joined_df = corpus.words.join(corpus.per_word(labels), "word_id")
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_fit_destroys_intermediate_label_broadcasts(session, monkeypatch):
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy
    live_broadcasts = []
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: live_broadcasts.append(broadcast(*args)) or live_broadcasts[-1],
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda bc: live_broadcasts.remove(bc) or destroy(bc)
    )
    ClassLanguageModel.fit(
        documents(session, generate_sentences(3, 20)),
        3,
        2,
        2,
        search=ExchangeConfig(max_passes=1),
    )
    assert len(live_broadcasts) == 1
