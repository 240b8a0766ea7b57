"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from zoneflow.llm.gray_index import (
    Banding,
    find_component_roots,
    gray_rank,
    hamming_links,
)
from zoneflow.llm.simhash import drop_near_duplicates, near_duplicate_groups


def simhash(text):
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int):
    for a, b in combinations(fingerprints, 2):
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance:
            yield a, b


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_groups_match_brute_force_reference(session):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a b c d e", generate_text(rng, 60_000)]
    for _ in range(12):
        words = generate_text(rng, 400).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(400)] = "edited"
    texts += [texts[-1].upper().replace(" ", " \n")] * 40
    fingerprints = dict(enumerate(map(simhash, texts)))
    expected = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )

    rows = near_duplicate_groups(documents(session, texts), page_size=16).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert 20 < len(set(expected.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    ("n_bands", "max_distance", "page_size"),
    [
        (1, 0, 50),
        (2, 1, 50),
        (5, 4, 25),
        (5, 4, 10_000),
        (8, 7, 90),
        (6, 4, 25),
        (7, 4, 200),
    ],
)
def test_hamming_links_preserve_components_with_skewed_bands(
    session, n_bands, max_distance, page_size
):
    rng = random.Random(1)
    codes = [0, 2**64 - 1, *(rng.getrandbits(bits) for bits in [64, 24] * 100)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 8))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = {to_signed_int64(code): code for code in codes}
    df = create_df(session, [(code,) for code in fingerprints], "fingerprint long")
    edges = hamming_links(df, Banding(n_bands, max_distance), page_size).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_band_key_width_scales_with_corpus_size():
    bandings = [Banding.suiting(n, max_distance=4) for n in (0, 10**7, 10**9, 10**11)]
    assert [banding.key_bits for banding in bandings] == [12, 12, 20, 27]
    assert [len(banding.layouts()) for banding in bandings] == [5, 5, 15, 35]
    assert Banding.suiting(10**11, max_distance=63).n_bands == 64
    with pytest.raises(ValueError, match="distance"):
        Banding.suiting(1, max_distance=64)


def test_dense_cluster_is_connected_without_comparing_all_pairs():
    ranks = np.arange(1 << 17, dtype=np.uint64)
    assert not find_component_roots(
        [ranks ^ ranks >> 1], key_bits=12, max_distance=4
    ).any()


def test_neighbours_in_gray_order_differ_in_one_bit(session):
    df = create_df(
        session, [(to_signed_int64(n << 58),) for n in range(64)], "code long"
    )
    ordered = [row.code for row in df.orderBy(gray_rank(F.col("code"))).collect()]
    assert ordered == [to_signed_int64((n ^ n >> 1) << 58) for n in range(64)]


@pytest.mark.parametrize("broadcast_limit", ["-1", "1000000"])
def test_keeps_one_row_per_group_with_null_and_duplicate_ids(session, broadcast_limit):
    session = session.newSession()
    session.conf.set("spark.zoneflow.broadcastLimitBytes", broadcast_limit)
    a, b, c, d = (generate_text(random.Random(seed), 50) for seed in range(4))
    expected = [(1, a), (1, b), (None, c), (5, None), (7, d)]
    rows = [*expected, (1, a), (2, a), (None, a), (None, c), (6, ""), (7, b)]
    docs = with_conflicting_columns(
        create_df(session, rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_drop_near_duplicates_handles_empty_input(session):
    assert drop_near_duplicates(documents(session, [])).collect() == []
