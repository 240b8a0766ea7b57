"""Test source mixing: per-source targets against a reference allocation, and schedule invariants."""

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from zoneflow.llm.mixing import Mix
from zoneflow.operators.joins import BROADCAST_LIMIT_SETTING
from zoneflow.workspace import materialize, session_settings

SOURCE_DOC_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["B", "a", "a", "a", "é", None]
    regular_rows = [
        (i, generate_text(rng, rng.randint(1, 60)), rng.choice(sources))
        for i in range(300)
    ]
    edge_case_rows = [
        (300, None, "a"),
        (301, " \n", "void"),
        (302, "w " * 5000, "a"),
        (None, "no id", "a"),
    ]
    return regular_rows + edge_case_rows + [regular_rows[0]] * 2


@pytest.fixture(scope="module")
def mix(session, rows):
    return Mix.plan(
        with_conflicting_columns(create_df(session, rows, SOURCE_DOC_SCHEMA)),
        (5, 2, 1),
        1.5,
        2,
        block_words=16,
    )


def reference_allocation(sizes: dict, weights: dict, total: float) -> dict:
    """Allocate the total by weight, cap each source at twice its size, and redistribute the excess."""
    words_per_weight = total / sum(map(weights.get, sizes))
    targets = {source: words_per_weight * weights[source] for source in sizes}
    capped = {
        source: 2 * size for source, size in sizes.items() if targets[source] > 2 * size
    }
    uncapped = {source: size for source, size in sizes.items() if source not in capped}
    return (
        capped | reference_allocation(uncapped, weights, total - sum(capped.values()))
        if capped
        else targets
    )


def test_each_source_meets_its_target(rows, mix):
    sizes = Counter()
    sampled_words = Counter()
    usage = mix.usage().collect()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_allocation(
        sizes, {"B": 5, "a": 2, "void": 1, "é": 5, None: 2}, 1.5 * sizes.total()
    )
    assert Counter(row[:3] for row in usage) == Counter(
        (i, s, len(split_words(t))) for i, t, s in rows
    )
    for row in usage:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row.size
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert sizes["a"] < targets["a"] < 2 * sizes["a"]


def test_targets_with_high_source_cardinality(session):
    sources = [f"{i:05d}" for i in range(30_000)]
    docs = session.range(len(sources)).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 11)) AS text",
        "lpad(id, 5, '0') AS source",
    )
    sizes = {source: int(source) % 11 for source in sources}
    weights = {source: (5, 2, 1)[int(source) % 3] for source in sources}
    large_mix = Mix.plan(docs, (5, 2, 1), 1.5, 2)
    targets_df = large_mix.targets.select("origin.source", "target")
    expected = reference_allocation(sizes, weights, 1.5 * sum(sizes.values()))
    assert dict(targets_df.collect()) == pytest.approx(expected)
    assert dict(large_mix.usage().select("source", "taken").collect()) == pytest.approx(
        expected, abs=0.5
    )


def test_sources_are_capped_at_max_epochs(session):
    docs = create_df(
        session,
        [(1, "a b c", "x"), (2, "d", "y"), (3, "e f", "unweighted")],
        SOURCE_DOC_SCHEMA,
    )
    usage_df = Mix.plan(docs, {"x": 1, "y": 1e-9}, volume=10, max_epochs=2).usage()
    assert dict(usage_df.select("source", "taken").collect()) == {
        "x": 6,
        "y": 2,
        "unweighted": 0,
    }


def test_schedule_matches_word_level_reference(mix):
    shuffle_keys = F.array(
        *(F.xxhash64(F.lit(0), F.lit(epoch), "item") for epoch in (0, 1))
    )
    items = mix.items.withColumn("draws", shuffle_keys).collect()
    queues = []
    for source in mix.targets.orderBy("source_no").collect():
        source_items = [row for row in items if row.origin == source.origin]
        words = [
            (row.item, epoch, word)
            for epoch in (0, 1)
            for row in sorted(source_items, key=lambda row: row.draws[epoch])
            for word in range(row.words)
        ][: source.quota]
        queues.append([words[start : start + 16] for start in range(0, len(words), 16)])

    n_blocks = sum(map(len, queues))
    n_bits, expected = n_blocks.bit_length(), []
    bounds = [
        (running_total << n_bits) // n_blocks
        for running_total in accumulate(map(len, queues))
    ]
    for slot in range(1 << n_bits):
        queue = queues[bisect_right(bounds, int(f"{slot:0{n_bits}b}"[::-1], 2))]
        block = queue.pop(0) if queue else []
        for (item, epoch), group in groupby(
            enumerate(block), key=lambda indexed_word: indexed_word[1][:2]
        ):
            (position, (*_, first_word)), *rest = group
            expected.append((slot, position, item, epoch, first_word, 1 + len(rest)))
    assert not any(queues)
    assert mix.pieces.orderBy("slot", "position").collect() == expected


def test_blocks_have_fixed_size_and_prefixes_preserve_source_proportions(mix):
    blocks = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "position").collect():
        assert piece.position == sum(
            previous.n_words for previous in blocks[piece.slot]
        )
        blocks[piece.slot].append(piece)
    block_sources = [pieces[0].item.source for pieces in blocks.values()]
    totals = Counter(block_sources)
    running_counts = Counter()
    for source, pieces in zip(block_sources, blocks.values()):
        running_counts[source] += 1
        assert {piece.item.source for piece in pieces} == {source}
        assert (
            sum(piece.n_words for piece in pieces) == 16
            or running_counts[source] == totals[source]
        )
        assert all(
            abs(running_counts[s] - running_counts.total() * n / len(block_sources)) < 5
            for s, n in totals.items()
        )


def test_mix_is_deterministic_and_avoids_python_udfs_and_cross_joins(
    session, rows, mix
):
    rerun_mix = Mix.plan(
        create_df(session, rows[::-1], SOURCE_DOC_SCHEMA).repartition(5),
        (5, 2, 1),
        1.5,
        2,
        16,
    )
    assert Counter(rerun_mix.pieces.collect()) == Counter(mix.pieces.collect())
    plan = rerun_mix.usage()._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian")
    )


def test_documents_are_resampled_and_interleaved(session):
    rows = [
        (i, "w " * 10, source)
        for i, source in enumerate(["x"] * 10 + ["y"] * 80 + ["z"] * 10)
    ]
    docs = with_conflicting_columns(create_df(session, rows, SOURCE_DOC_SCHEMA))
    mixed_rows = (
        Mix.plan(docs, {"x": 1, "y": 1}, 0.4, 2, block_words=10)
        .documents(docs)
        .collect()
    )
    assert set(mixed_rows) <= set(docs.collect())
    assert Counter((row.source, n) for row, n in Counter(mixed_rows).items()) == {
        ("x", 2): 10,
        ("y", 1): 20,
    }
    assert [row.source for row in mixed_rows] == ["x", "y"] * 20


def test_broadcast_join_shuffles_texts_once_and_matches_non_broadcast_result(
    session, rows, mix
):
    docs = materialize(create_df(session, rows[:-2], SOURCE_DOC_SCHEMA))
    broadcast_result_df = mix.documents(docs)
    plan = broadcast_result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Exchange ") == plan.count("- BroadcastExchange ") == 1
    with session_settings(session, {BROADCAST_LIMIT_SETTING: "-1"}):
        assert mix.documents(docs).collect() == broadcast_result_df.collect() != []


def test_documents_with_null_ids_are_sampled_individually(session):
    docs = create_df(
        session, [(None, f"text number {i}", "x") for i in range(40)], SOURCE_DOC_SCHEMA
    )
    mixed_rows = (
        Mix.plan(docs, {"x": 1}, volume=0.25, block_words=3).documents(docs).collect()
    )
    assert len(mixed_rows) == len(set(mixed_rows)) == 10


def test_skewed_duplicates_are_spread_across_partitions(session):
    range_df = session.range(3000, numPartitions=30)
    ids_df = range_df.selectExpr("IF(id % 10 = 0, id, -1) AS doc_id")
    docs = ids_df.selectExpr("doc_id", "'a b c' AS text", "'x' AS source")
    mixed_df = Mix.plan(docs, {"x": 1}, block_words=30).documents(docs)
    rows = mixed_df.select("doc_id", F.spark_partition_id().alias("part")).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert max(Counter(row.part for row in rows).values()) < 1800


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_corpus_yields_empty_mix(session, texts):
    docs = create_df(
        session, [(i, text, None) for i, text in enumerate(texts)], SOURCE_DOC_SCHEMA
    )
    empty_mix = Mix.plan(docs, (5, 2, 1), 1.5, 2)
    assert [(row.target, row.taken) for row in empty_mix.usage().collect()] == [
        (0, 0)
    ] * len(texts)
    assert empty_mix.documents(docs).collect() == []
