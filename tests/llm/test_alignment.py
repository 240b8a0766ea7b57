"""Test cross-tokenizer alignment against a reference built on library tokens and byte offsets."""

import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df, generate_text
from zoneflow.llm import plans
from zoneflow.llm.alignment import TokenAligner
from zoneflow.llm.vocabularies import Tokenizer

RESULT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")

# Synthetic texts: literal special tokens, whitespace, byte fallback and the U+2581 space marker.
TEXTS = [
    *EDGE_CASE_TEXTS,
    "Hello world, it's tokenization!",
    "Hello world, it's tokenization!",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "   three blanks    four\n\n  and a tail   ",
    "a mark ▁ that B spells as a space",
    "日本語のテキスト 🦜🦜 1234567890",
    "= " * 300 + "-" * 999,
    *(
        generate_text(random.Random(seed), 40, language)
        for seed in range(8)
        for language in ("aa", "bb", "cc")
    ),
    generate_text(random.Random(0), 30_000),
]


@cache
def libraries():
    path_a, path_b = (
        str(Path(os.environ["TOKENIZER_DIR"], name))
        for name in plans.ALIGNMENT_TOKENIZER_FILES
    )
    byte_level = tokenizers.Tokenizer.from_file(path_a)
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=path_b)


def get_alignment_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text or "▁" in text:
        return []
    byte_level, sp_model = libraries()
    encoding_a = byte_level.encode(" " + text, add_special_tokens=False)
    ids_b = sp_model.encode(text)
    pieces_b = [
        sp_model.id_to_piece(token).replace("▁", " ").encode() for token in ids_b
    ]
    sizes_b = [
        1 if sp_model.is_byte(token) else len(piece)
        for token, piece in zip(ids_b, pieces_b)
    ]
    ids_by_end = [
        dict(zip(accumulate(map(len, encoding_a.tokens)), encoding_a.ids)),
        dict(zip(accumulate(sizes_b), ids_b)),
    ]
    groups = [([], [])]
    for offset in sorted({*ids_by_end[0], *ids_by_end[1]}):
        for side, tokens in zip(groups[-1], ids_by_end):
            side += [tokens[offset]] if offset in tokens else []
        if all(offset in tokens for tokens in ids_by_end):
            groups.append(([], []))
    return groups[:-1]


def expected_rows(texts) -> list[tuple]:
    groups_per_doc = [get_alignment_groups(text) for text in texts]
    links_per_doc = [
        [pair for a, b in groups for pair in product(a, b)] for groups in groups_per_doc
    ]
    doc_counts = Counter(pair for links in links_per_doc for pair in set(links))
    max_counts = Counter()
    for (a, _), count in doc_counts.items():
        max_counts[a] = max(max_counts[a], count)
    return [
        (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(doc_counts[pair] == max_counts[pair[0]] for pair in links),
            sum(doc_counts[pair] for pair in links),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for groups, links in zip(groups_per_doc, links_per_doc)
    ]


def compute_link_support(aligner, docs):
    return aligner.count_links(aligner.align(docs)).support()


@pytest.fixture(scope="module")
def aligner():
    return plans.load_aligner()


@pytest.mark.parametrize("memo_size", [0, 7, 100_000])
def test_alignments_match_byte_offset_reference(session, aligner, memo_size):
    docs = documents(session, TEXTS)
    result_df = compute_link_support(
        TokenAligner(aligner.a, aligner.b, memo_size), docs
    ).orderBy("doc_id")
    assert [
        tuple(row) for row in result_df.select(*RESULT_COLUMNS).collect()
    ] == expected_rows(TEXTS)
    assert result_df.filter("pair = 'extra' AND `odd.name` = 'extra'").count() == len(
        TEXTS
    )


def test_falls_back_to_join_when_counts_exceed_broadcast_limit(
    spark, aligner, no_broadcast
):
    result_df = compute_link_support(aligner, documents(spark, TEXTS[:20])).orderBy(
        "doc_id"
    )
    assert [
        tuple(row) for row in result_df.select(*RESULT_COLUMNS).collect()
    ] == expected_rows(TEXTS[:20])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(" \n\t'sa1.é語🦜▁\xa0", max_size=30), min_size=1, max_size=4))
def test_groups_are_independent_of_cache_state(aligner, texts):
    small_cache_aligner = TokenAligner(aligner.a, aligner.b, memo_size=5)
    for _ in range(2):
        groups = small_cache_aligner._align_batch(pa.array(texts))[4].to_pylist()
        assert groups == [row[-1] for row in expected_rows(texts)]


def test_counts_large_group_without_materializing_links(session):
    def make_staggered_encoder(first_id: int, trailing_ids: list[int]):
        return lambda texts: pa.array(
            [
                [first_id, *[2] * (len(text) // 2 - len(trailing_ids)), *trailing_ids]
                for text in texts.to_pylist()
            ],
            pa.list_(pa.int32()),
        )

    # Two synthetic tokenizers: one ends its tokens at odd byte offsets, the other at even ones.
    tokens = pa.array([b" ", b" x", b"xx", b"x"])
    a = Tokenizer(make_staggered_encoder(0, []), tokens)
    b = Tokenizer(make_staggered_encoder(1, [3]), tokens)
    (row,) = TokenAligner(a, b).align(documents(session, ["x" * 200_000])).collect()
    assert (row.n_groups, row.n_links, len(row.pairs)) == (1, 100_001**2, 6)


def test_marks_tied_pairs_as_best_and_keeps_null_id_rows(session, aligner):
    docs = create_df(session, [(None, "12"), (None, "12")], "doc_id long, text string")
    counts = aligner.count_links(aligner.align(docs))
    assert [(row.n_docs, row.is_best) for row in counts.pairs.collect()] == [
        (2, True)
    ] * 3
    assert [(row.n_best, row.count_sum) for row in counts.support().collect()] == [
        (3, 6)
    ] * 2


def test_handles_empty_input_and_texts_without_tokens(session, aligner):
    assert compute_link_support(aligner, documents(session, [])).collect() == []
    rows = (
        compute_link_support(aligner, documents(session, [None, ""]))
        .select(*RESULT_COLUMNS)
        .collect()
    )
    assert [tuple(row) for row in rows] == [(0, 0, 0, 0, 0, 0, "")] * 2


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.from_byte_level_json(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
