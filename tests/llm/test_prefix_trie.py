"""Test the conversation prefix trie against an in-memory reference. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import create_df, with_conflicting_columns
from zoneflow.llm.prefix_trie import PrefixTrie, ordered_turns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_conversations(rows) -> dict[int, tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    turns_by_conv.pop(None, None)
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }


def build_reference_trie(
    conversations: dict[int, tuple],
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected rows of ``nodes`` and ``ends``, sorted."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[turns[:depth]].append(conv_id)
    nodes, subtree_totals = [], {}
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        child_totals = [subtree_totals[child] for child in children[prefix]]
        saved_chars = (
            (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1]) if prefix else 0
        )
        subtree_totals[prefix] = sum(
            n for n, _ in child_totals
        ) or 1, saved_chars + sum(n for _, n in child_totals)
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        counts = len(ids_by_prefix[prefix]), len(child_totals), *subtree_totals[prefix]
        nodes.append((ids_by_prefix[prefix][0], len(prefix), parent_id, *counts))
        children[prefix[:-1]].append(prefix)
    ends = [
        (conv_id, ids_by_prefix[turns][0], len(turns))
        for conv_id, turns in conversations.items()
    ]
    return sorted(nodes), sorted(ends)


def rows_of(trie: PrefixTrie) -> tuple[list[tuple], list[tuple]]:
    return sorted(map(tuple, trie.nodes.collect())), sorted(
        map(tuple, trie.ends.collect())
    )


def generate_branching_rows(n_conversations: int) -> list[tuple]:
    """Generate turn rows where each conversation extends a random prefix of an earlier one."""
    rng = random.Random(0)
    conversations = [[("user", "again")] * 37]
    for _ in range(n_conversations):
        base_turns = rng.choice(conversations)
        new_turns = [
            (rng.choice(["user", "bot"]), rng.choice(["é😀", "ok", ""]))
            for _ in range(6)
        ]
        conversations.append(
            base_turns[: rng.randint(0, len(base_turns))]
            + new_turns[: rng.randint(0, 6)]
        )
    rng.shuffle(conversations)
    indexed_convs = enumerate(conversations, start=-3)
    return [
        (conv_id, 3 * i - 9, *turn)
        for conv_id, turns in indexed_convs
        for i, turn in enumerate(turns)
    ]


def test_trie_matches_hand_computed_example(session):
    rows = [(7, 0, "user", "Hi"), (7, 1, "bot", "Hello"), (3, 0, "user", "Hi")]
    rows += [(5, 0, "user", "Hi"), (5, 1, "bot", "Hey"), (9, 0, "bot", "Hi")]
    trie = PrefixTrie.build(
        create_df(session, rows, TURN_SCHEMA), create_df(session, [(1,)], "conv_id int")
    )
    assert sorted(map(tuple, trie.nodes_with_turns().collect())) == [
        (1, 0, None, 5, 2, 3, 4, None, None),
        (3, 1, 1, 3, 2, 2, 4, "user", "Hi"),
        (5, 2, 3, 1, 0, 1, 0, "bot", "Hey"),
        (7, 2, 3, 1, 0, 1, 0, "bot", "Hello"),
        (9, 1, 1, 1, 0, 1, 0, "bot", "Hi"),
    ]
    assert rows_of(trie)[1] == [(1, 1, 0), (3, 3, 1), (5, 5, 2), (7, 7, 2), (9, 9, 1)]


@pytest.mark.parametrize("band_height, turns_per_block", [(3, 4), (37, 1000), (64, 1)])
def test_trie_matches_reference_for_any_band_and_block_size(
    session, band_height, turns_per_block
):
    rows = generate_branching_rows(80)
    trie = PrefixTrie.build(
        create_df(session, rows, TURN_SCHEMA), None, band_height, turns_per_block
    )
    assert rows_of(trie) == build_reference_trie(group_conversations(rows))


def test_handles_edge_case_rows_and_skewed_prefix_without_broadcast_joins(
    spark, no_broadcast
):
    rows = [(i, 0, "system", "Be brief.") for i in range(10, 70)]
    rows += [(i, 1, "user", f"Question {i % 25}") for i in range(10, 60)]
    rows += [
        (1, None, None, None),
        (1, 0, "user", "x" * 300_000),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, -5, "", ""),
        (2, 8, "user", "x" * 300_000),
        (2, 8, "user", "x" * 300_000),
    ]
    rows += [(3, 1, "b", "a"), (3, 1, "a", "z"), (3, 1, "a", "b"), (4, None, "a", "z")]
    rows += [(4, None, "a", "b"), (5, 0, "", "ab"), (6, 0, "a", "z"), (6, 1, "a", "b")]
    trie = PrefixTrie.build(
        with_conflicting_columns(create_df(spark, rows, TURN_SCHEMA))
    )
    assert rows_of(trie) == build_reference_trie(group_conversations(rows))


def test_empty_input_yields_empty_trie(session):
    empty_df = create_df(session, [], TURN_SCHEMA)
    assert rows_of(PrefixTrie.build(empty_df)) == ([], [])
    assert ordered_turns(empty_df).collect() == []
