"""Tests for the toxicity model on held-out texts. All toxic phrases are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df, generate_text
from zoneflow.llm.toxicity import ToxicityModel

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_labelled_texts(seed: int, n: int) -> list[tuple[str, int]]:
    """Label every fifth text toxic and give it a toxic word or a bigram that is benign if reversed."""
    rng, texts = random.Random(seed), []
    for i in range(n):
        toxic = int(i % 5 == 0)
        phrase = rng.choice(["BLORK!!", "“snarg”", "drop off"]) if toxic else "off drop"
        texts.append(
            (f" {phrase} ".join(generate_text(rng, 20) for _ in range(4)), toxic)
        )
    return texts


@pytest.fixture(scope="module")
def model(session):
    texts = generate_labelled_texts(0, 500)
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(texts)]
    labels += [(None, 1), (1, None), (2, 7), (0, 1), (500, 0), (501, 1), (9999, 1)]
    docs = documents(session, [text for text, _ in texts] + EDGE_CASE_TEXTS)
    return ToxicityModel.fit(docs, create_df(session, labels, LABEL_SCHEMA))


def test_classifies_held_out_texts(session, model):
    texts = generate_labelled_texts(1, 200)
    rows = (
        model.score(documents(session, [text for text, _ in texts]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in rows] == [toxic for _, toxic in texts]


def test_downsampling_preserves_class_prior(session):
    # Every tenth text is toxic. "blork" appears in all of those and in twice as many non-toxic texts.
    rng = random.Random(3)
    texts = [
        (" blork " if n % 10 < 3 else " fine ").join(
            generate_text(rng, 10) for _ in range(4)
        )
        for n in range(3000)
    ]
    labels = create_df(
        session, [(n, int(n % 10 == 0)) for n in range(3000)], LABEL_SCHEMA
    )
    docs = documents(session, texts)
    toxic_bytes = sum(len(text) + 64 for text in texts[::10])
    rows = ToxicityModel.fit(docs, labels, toxic_bytes).score(docs).collect()
    assert np.mean([row.score for row in rows]) == pytest.approx(0.1, abs=0.03)
    assert np.mean([row.predicted for row in rows if row.doc_id % 10]) < 0.02


def test_margins_match_reference_kneser_ney_model(session):
    def tokenize_text(text):
        return ["", "", *re.findall(r"[^\W_]+", text.lower()), ""]

    def estimate_class_shares(counts, backoff):
        smoothed = (counts + backoff) / (counts.sum() + 1)
        odds_ratio = min(
            max(
                smoothed[1] / smoothed[0] * backoff[0] / backoff[1], 1 / max_odds_ratio
            ),
            max_odds_ratio,
        )
        clipped = backoff * [1, odds_ratio] / (backoff @ [1, odds_ratio])
        weight = 1 / (
            1 + math.exp(evidence_threshold - counts @ np.log(smoothed / clipped))
        )
        return weight * smoothed + (1 - weight) * backoff

    texts = generate_labelled_texts(4, 150)
    labels = create_df(
        session, [(n, toxic) for n, (_, toxic) in enumerate(texts)], LABEL_SCHEMA
    )
    fitted = ToxicityModel.fit(documents(session, [text for text, _ in texts]), labels)
    max_odds_ratio, evidence_threshold = fitted.gate

    trigrams, bigrams, continuation_counts = (
        defaultdict(lambda: np.zeros(2)) for _ in range(3)
    )
    for text, toxic in texts:
        words = tokenize_text(text)
        for trigram in zip(words, words[1:], words[2:]):
            trigrams[trigram][toxic] += 1
    word_counts = Counter(word for *_, word in trigrams)
    bigram_counts = Counter(t[1:] for t in trigrams)

    def to_vocab_key(word):
        return word if word_counts[word] >= 3 else None

    context_counts = Counter(map(to_vocab_key, word_counts.elements()))
    for trigram, counts in trigrams.items():
        bigrams[trigram[1:]] += counts / counts.sum()
    for (_, word), counts in bigrams.items():
        continuation_counts[to_vocab_key(word)] += counts / counts.sum()
    prior = (sum(continuation_counts.values()) + 1) / (len(bigrams) + 2)
    class_shares = {
        word: estimate_class_shares(counts, prior)
        for word, counts in continuation_counts.items()
    } | {None: prior}
    unigram_mass = {
        word: (continuation_counts[word].sum() + 0.75) * class_shares[word]
        for word in class_shares
    }
    unigram_total = sum(unigram_mass.values())
    bigram_mass = defaultdict(dict)
    for (previous, word), n in bigram_counts.items():
        if n >= 3:
            bigram_mass[to_vocab_key(previous)][word] = (
                (n - 0.75)
                * estimate_class_shares(bigrams[previous, word], class_shares[word])
                / prior
            )

    def compute_probabilities(previous, word):
        backoff_mass = max(
            context_counts[previous]
            - sum(weights @ prior for weights in bigram_mass[previous].values()),
            0.75,
        )
        mass = (
            bigram_mass[previous].get(word, 0)
            + backoff_mass * unigram_mass[word] / unigram_total
        )
        return mass / (sum(bigram_mass[previous].values()) + backoff_mass)

    held_out = [text for text, _ in generate_labelled_texts(5, 10)] + [
        "",
        "never seen blork",
    ]
    for row in fitted.score(documents(session, held_out)).collect():
        token_probs = [
            compute_probabilities(*pair)
            for pair in pairwise(map(to_vocab_key, tokenize_text(row.text)[1:]))
        ]
        margin = sum(
            math.log(toxic / non_toxic) for non_toxic, toxic in token_probs
        ) / (len(token_probs) + 20)
        assert row.margin == pytest.approx(margin, abs=1e-5)


def test_class_models_are_normalized_in_every_context(model):
    word_ids = np.arange(len(model.models.words) + 1)
    for previous in word_ids[::-20]:
        probabilities = model.models.probabilities(
            np.full(len(word_ids), previous), word_ids
        )
        assert probabilities.min() > 0 and probabilities.sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_scores_edge_case_long_and_duplicate_texts(session, model):
    docs = documents(
        session, [*EDGE_CASE_TEXTS, generate_text(random.Random(2), 200_000)]
    )
    rows = (
        model.score(docs.union(docs))
        .select("doc_id", "score", "predicted")
        .orderBy("doc_id")
        .collect()
    )
    assert rows[::2] == rows[1::2] and len(rows) == 2 * len(EDGE_CASE_TEXTS) + 2
    assert all(0 <= row.score < 0.7 and row.predicted == 0 for row in rows)
    assert rows[0].score == rows[2].score


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_score_is_constant_when_a_class_is_missing(session, labels, score):
    docs = documents(session, ["a b", "c"])
    fitted = ToxicityModel.fit(docs, create_df(session, labels, LABEL_SCHEMA))
    assert [row.score for row in fitted.score(docs).collect()] == pytest.approx(
        [score] * 2
    )
    assert fitted.score(documents(session, [])).collect() == []
