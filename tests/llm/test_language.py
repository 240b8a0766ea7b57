"""Test language identification against a byte-level reference coder and on held-out texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from zoneflow.llm.language import LanguageIdentifier, text_code_lengths
from zoneflow.llm.training import sample_texts

LABELLED_SCHEMA = "text string, lang string"


def generate_labelled_texts(
    seed: int, n_per_language: int, n_words: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (generate_text(rng, n_words, language), language)
        for language in list(SYLLABLES) * n_per_language
    ]


def reference_code_length(train_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM escape method C with exclusion."""

    def iter_contexts(text):
        data = b"\n" * order + text.encode()
        for pos in range(order, len(data)):
            yield [data[pos - depth : pos] for depth in range(order, -1, -1)], data[pos]

    counts_by_context = defaultdict(Counter)
    for contexts, byte in (
        step for train_text in train_texts for step in iter_contexts(train_text)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def identifier(session):
    rows = generate_labelled_texts(0, 20, 60) + [
        (None, "aa"),
        ("", "empty"),
        ("words", None),
    ]
    return LanguageIdentifier.fit(
        with_conflicting_columns(create_df(session, rows * 2, LABELLED_SCHEMA))
    )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(session, order):
    train_texts = [text for text, _ in generate_labelled_texts(1, 2, 40)]
    model = LanguageIdentifier.fit(
        create_df(session, [(text, "x") for text in train_texts], LABELLED_SCHEMA),
        order,
    )
    texts = [
        *EDGE_CASE_TEXTS[1:],
        train_texts[0],
        *(text for text, _ in generate_labelled_texts(2, 1, 30)),
    ]
    bits = text_code_lengths(pa.array(texts), [model.trees["x"]], order)[:, 0]
    assert bits == pytest.approx(
        [reference_code_length(train_texts, text, order) for text in texts], rel=1e-8
    )
    all_continuations = int.from_bytes(b"lo ka") << 8 | np.arange(256)
    assert np.exp2(
        -model.trees["x"].code_lengths(all_continuations)
    ).sum() == pytest.approx(1)


def test_predicts_held_out_languages_from_full_text(session, identifier):
    rng = random.Random(3)
    mostly_bb_text = (
        generate_text(rng, 1000, "aa") * 450 + generate_text(rng, 1000, "bb") * 800
    )
    expected = [*generate_labelled_texts(4, 30, 6), (mostly_bb_text, "bb")]
    expected += [(text, "und") for text in (None, "", " \n", "12345 !!! 😀")]
    predictions = identifier.predict(documents(session, [text for text, _ in expected]))
    predictions = (
        predictions.select("doc_id", "lang_pred", "score").orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == [
        language for _, language in expected
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )


def test_filter_keeps_requested_languages_unchanged(session, identifier):
    texts = [text for text, _ in generate_labelled_texts(5, 1, 20)] + [
        None,
        "123",
        "完全不同的文字",
    ]
    docs = documents(session, texts)
    assert (
        sorted(identifier.keep_identified(docs).collect()) == sorted(docs.collect())[:3]
    )
    assert [
        row.doc_id
        for row in identifier.keep_identified(docs.union(docs), ["bb"]).collect()
    ] == [1, 1]


def test_breaks_ties_by_language_name(session):
    tied_model = LanguageIdentifier.fit(
        create_df(session, [("same text", "b"), ("same text", "a")], LABELLED_SCHEMA)
    )
    assert tied_model.predict(documents(session, ["same"])).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)
    assert tied_model.keep_identified(documents(session, ["same"])).collect() == []


def test_handles_empty_tables(session, identifier):
    assert identifier.predict(documents(session, [])).collect() == []
    untrained = LanguageIdentifier.fit(create_df(session, [], LABELLED_SCHEMA))
    docs = documents(session, ["a", "1"])
    assert [row.lang_pred for row in untrained.predict(docs).collect()] == [
        "und",
        "und",
    ]
    assert [row.text for row in untrained.keep_identified(docs).collect()] == ["a"]


def test_sample_byte_budget_is_split_across_languages(session):
    rows = [(letter * 500, f"l{i}") for i in range(20) for letter in "abcdefghij"]
    trees = LanguageIdentifier.fit(
        create_df(session, rows, LABELLED_SCHEMA), 0, bytes_in_all=20_000
    ).trees
    letters = np.frombuffer(b"abcdefghij", np.uint8).astype(np.int64)
    seen_letter_counts = [
        (tree.code_lengths(letters) < 8).sum() for tree in trees.values()
    ]
    assert len(trees) == 20 and all(2 <= n <= 3 for n in seen_letter_counts)


def test_training_sample_is_bounded_per_label_and_deduplicated(session):
    rows = [("big", f"{i:936}") for i in range(2000)] + [("small", "copy")] * 1000
    labelled_df = create_df(session, rows, "label string, text string")
    sample = sorted(sample_texts(labelled_df, bytes_per_label=100_000).collect())
    label_counts = Counter(row.label for row in sample)
    assert label_counts["small"] == 1 and 100 <= label_counts["big"] <= 115
    assert sorted(sample_texts(labelled_df.repartition(5), 100_000).collect()) == sample
