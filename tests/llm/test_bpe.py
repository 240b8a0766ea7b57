"""Test pre-tokenization against the regex it replaces, and BPE encoding against tiktoken."""

import base64
import os
import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_df, generate_text
from zoneflow.llm.bpe import BytePairCodec
from zoneflow.llm.plans import RANK_FILE
from zoneflow.llm.pretokens import Pretokenizer, split_into_chunks

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXTS = st.lists(
    st.text("''  \n\t\x1c\x85\u00a0\u2028\0strevmldS1²!é中😀\u0301"), max_size=5
)


@pytest.fixture(scope="module")
def ranks():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks):
    return BytePairCodec(ranks, cache_size=50)


@pytest.fixture(scope="module")
def codec_of_short_runs(ranks):
    return BytePairCodec(ranks, run_length=2)


@pytest.fixture(scope="module")
def splitter():
    return Pretokenizer()


@settings(max_examples=500, deadline=None)
@given(texts=TRICKY_TEXTS)
def test_pretokenizer_matches_reference_regex(splitter, texts):
    expected = [
        [piece.encode() for piece in regex.findall(PATTERN, text)] for text in texts
    ]
    assert splitter.split(texts).to_pylist() == expected


@settings(max_examples=300, deadline=None)
@given(
    texts=TRICKY_TEXTS
    | st.lists(st.text() | st.text("aeinrst", min_size=60), max_size=3)
)
def test_token_ids_match_tiktoken(codec, library, texts):
    ids, _ = codec.encode_batch(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]


@settings(max_examples=300, deadline=None)
@given(texts=TRICKY_TEXTS)
def test_chunk_size_does_not_affect_ids_or_offsets(codec, codec_of_short_runs, texts):
    texts = pa.array(texts, pa.string())
    assert codec_of_short_runs.encode_batch(texts) == codec.encode_batch(texts)


def test_splits_chunks_only_where_whitespace_follows_non_whitespace():
    assert split_into_chunks("ab   cd it's\nef", 3) == ["ab   cd", " it's", "\nef"]
    assert (
        split_into_chunks("unbroken", 3) == ["unbroken"]
        and split_into_chunks("", 3) == []
    )


def test_code_point_classification_matches_tiktoken(codec, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    ids, _ = codec.encode_batch(pa.array([text]))
    assert ids.equals(pa.array([library.encode_ordinary(text)], ids.type))


def test_round_trips_edge_case_long_and_duplicate_texts(session, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's",
        generate_text(random.Random(0), 100_000, "bb"),
        "ab" * 4000,
    ]
    docs = documents(session, texts)
    rows = codec.decode(codec.encode(docs.union(docs))).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert row.decoded == text.encode() and row.score == "extra"
        lengths = map(len, library.decode_tokens_bytes(row.token_ids))
        assert row.token_offsets == list(accumulate(lengths, initial=0))[:-1]


def test_encode_checked_detects_round_trip_mismatch(session, codec, library):
    rows = (
        codec.encode_checked(documents(session, EDGE_CASE_TEXTS))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.token_ids for row in rows] == [
        library.encode_ordinary(t or "") for t in EDGE_CASE_TEXTS
    ]
    assert all(row.round_trip for row in rows)

    # A deliberately corrupt vocabulary that maps "a" to the id of "b".
    corrupt_codec = BytePairCodec(
        {bytes([byte]): byte for byte in range(256)} | {b"a": ord("b")}
    )
    rows = (
        corrupt_codec.encode_checked(documents(session, ["cab", "cob"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.round_trip for row in rows] == [False, True]


def test_handles_invalid_ids_empty_input_and_incomplete_vocabulary(session, codec):
    invalid_df = create_df(
        session, [(None,), ([1, None],), ([-1],), ([10**6],)], "token_ids array<int>"
    )
    assert [row.decoded for row in codec.decode(invalid_df).collect()] == [None] * 4
    assert codec.decode(codec.encode(documents(session, []))).collect() == []
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})
