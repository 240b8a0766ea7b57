"""Build a trie of conversation prefixes to measure how much text prefix sharing would save.

Each node is a distinct sequence of leading turns. Its key is the XOR of 128-bit hashes of its
turns and their positions, so all keys come from one running aggregate and no text is shuffled.

Subtree sums are rolled up in bands of fixed height. A node's values are propagated only to its
ancestors in the same band. The band roots form a shallower tree, whose totals are computed
recursively and then propagated to the band above each root. Each node therefore emits at most
``band_height`` rows, and the number of rounds is logarithmic in the maximum depth.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.operators.joins import join_lookup
from zoneflow.workspace import materialize

_ROOT_KEY_SQL = "struct(0L AS high, 0L AS low)"
_TOTAL_COLUMNS = ("n_leaves", "saved_chars")

# Maximum turns of one conversation per window partition. Duplicate turn numbers can exceed it.
TURNS_PER_BLOCK = 65_536


def ordered_turns(
    turns: DataFrame, turns_per_block: int = TURNS_PER_BLOCK
) -> DataFrame:
    """Return ``(conv_id, depth, role, text, digest, n_chars)``, numbering turns from 1.

    Each conversation is ordered by ``turn`` (nulls first), then role and text. Null roles and
    texts become empty strings, duplicate rows count as separate turns, and rows with a null
    ``conv_id`` are dropped. Unless ``role`` or ``text`` is selected, those values are shuffled
    only for rows with tied turn numbers.
    """
    df = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.struct("conv_id", "turn").alias("place"),
        *[
            F.nvl(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    ties = materialize(df.groupBy("place").count().filter("count > 1"))
    df = join_lookup(df, ties, ["place"], "left").selectExpr(
        "conv_id",
        "role",
        "text",
        "unhex(sha2(concat(octet_length(role), ':', role, text), 256)) AS digest",
        "bigint(length(text)) AS n_chars",
        "place.turn",
        "IF(count > 1, struct(role, text), NULL) AS tie_breaker",
        f"nvl(floor(place.turn / {turns_per_block}), {-(2**63)}) AS block",
        "1L AS depth",
    )
    numbered = _with_running_totals(
        df, ["turn", "tie_breaker"], ["depth"], F.sum, lambda a, b: a + b
    )
    return numbered.select("conv_id", "depth", "role", "text", "digest", "n_chars")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes whose nodes are identified by ``(conv_id, depth)``.

    ``conv_id`` is the smallest id among the conversations sharing the prefix, and ``depth`` is its
    number of turns. ``nodes`` holds each node's ``parent_conv_id``, conversation count ``n_convs``,
    ``n_children``, and two sums over its subtree, including the node itself: ``n_leaves`` and
    ``saved_chars``, the code points saved by storing each shared turn only once.
    ``ends`` maps each conversation (``member``) to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame
    _turns: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conv_ids: DataFrame | None = None,
        band_height: int = 16,
        turns_per_block: int = TURNS_PER_BLOCK,
    ) -> "PrefixTrie":
        """Build the trie from ``(conv_id, turn, role, text)``, ordered by :func:`ordered_turns`.

        ``conv_ids`` may list additional conversations, which have no turns and end at the root.
        Texts are compared in full regardless of length, and other columns are ignored. If there
        are no conversations, the trie has no nodes, not even a root. ``band_height`` and
        ``turns_per_block`` do not affect the result.
        """
        if band_height < 2:
            raise ValueError(f"A band is at least 2 nodes high, got {band_height}")
        ordered = ordered_turns(turns, turns_per_block)
        edges = materialize(_build_trie_edges(ordered, turns_per_block))
        visited = edges.select("conv_id", "depth", "key")
        if conv_ids is not None:
            root_visits = conv_ids.selectExpr("bigint(conv_id)", "0L", _ROOT_KEY_SQL)
            visited = visited.union(root_visits).filter("conv_id IS NOT NULL")
        last_node = F.max(F.struct("depth", "key")).alias("last")
        ends = materialize(
            visited.groupBy("conv_id").agg(last_node).select("conv_id", "last.*")
        )

        roots = ends.selectExpr(
            "conv_id", "0L AS depth", f"{_ROOT_KEY_SQL} AS key", "0L AS n_chars"
        )
        nodes = _build_trie_nodes(edges.unionByName(roots, allowMissingColumns=True))
        node_values = nodes.selectExpr(
            "key",
            "bigint(n_children = 0) AS n_leaves",
            "(n_convs - 1) * n_chars AS saved_chars",
        )
        max_depth = ends.agg(F.max("depth")).first()[0] or 0
        totals = _subtree_totals(edges, node_values, max_depth, band_height)

        # An unshared node takes the id of its only conversation, so only shared nodes need a lookup.
        shared_nodes = nodes.filter("n_convs > 1").selectExpr(
            "key", "conv_id AS first_member"
        )
        node_conv_id = F.nvl(F.col("first_member"), F.col("conv_id"))
        children = join_lookup(
            nodes, shared_nodes.withColumnRenamed("key", "parent"), ["parent"], "left"
        )
        node_stats = children.join(totals, "key").select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, node_conv_id).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            *_TOTAL_COLUMNS,
        )
        ends = join_lookup(ends, shared_nodes, ["key"], "left")
        ends = ends.select(
            F.col("conv_id").alias("member"), node_conv_id.alias("conv_id"), "depth"
        )
        return cls(node_stats, ends, ordered)

    def nodes_with_turns(self) -> DataFrame:
        """Join each node to its last turn's ``role`` and ``text``; shared turns appear once."""
        turns = self._turns.select("conv_id", "depth", "role", "text")
        return self.nodes.join(turns, ["conv_id", "depth"], "left")


def _build_trie_edges(ordered: DataFrame, turns_per_block: int) -> DataFrame:
    """Return one parent-to-child edge per turn as ``(conv_id, depth, n_chars, key, parent)``."""
    hashed = materialize(
        ordered.selectExpr(
            "conv_id",
            "depth",
            "n_chars",
            "struct(xxhash64(0, depth, digest) AS high, xxhash64(1, depth, digest) AS low) AS own",
        )
    ).selectExpr("*", "own.*", f"depth DIV {turns_per_block} AS block")
    keyed = _with_running_totals(
        hashed, ["depth"], ["high", "low"], F.bit_xor, lambda a, b: a.bitwiseXOR(b)
    )
    return keyed.selectExpr(
        "conv_id",
        "depth",
        "n_chars",
        "struct(high, low) AS key",
        "struct(high ^ own.high AS high, low ^ own.low AS low) AS parent",
    )


def _with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace ``columns`` with running totals per conversation, windowing by ``block``."""
    preceding_window = Window.partitionBy("conv_id").orderBy("block")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_totals = F.struct(
        *[agg_fn(name).over(preceding_window).alias(name) for name in columns]
    )
    block_offsets = materialize(
        df.groupBy("conv_id", "block")
        .agg(*[agg_fn(name).alias(name) for name in columns])
        .select("conv_id", "block", preceding_totals.alias("carried"))
        .filter(F.col("carried")[columns[0]].isNotNull())
    )
    running_window = Window.partitionBy("conv_id", "block").orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_totals = df.withColumns(
        {name: agg_fn(name).over(running_window) for name in columns}
    )
    joined = join_lookup(partial_totals, block_offsets, ["conv_id", "block"], "left")
    running_totals = {
        name: combine_fn(F.col(name), F.zeroifnull(f"carried.{name}"))
        for name in columns
    }
    return joined.withColumns(running_totals).drop("carried")


def _build_trie_nodes(edges: DataFrame) -> DataFrame:
    """Aggregate edges to one row per key. Edges with equal keys share depth, length and parent."""
    nodes = materialize(
        edges.groupBy("key", "depth", "n_chars", "parent").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
        )
    )
    child_counts = nodes.groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("n_children")
    )
    return materialize(
        nodes.join(child_counts, "key", "left").fillna(0, ["n_children"])
    )


def _subtree_totals(
    edges: DataFrame, node_values: DataFrame, max_depth: int, band_height: int
) -> DataFrame:
    """Sum ``node_values`` over the subtree of each ``key`` in the tree defined by ``edges``."""
    # Collect each node's ancestors up to its band root. A band root collects the whole band above.
    band_window = Window.partitionBy(
        "conv_id", F.expr(f"(depth - 1) DIV {band_height}")
    ).orderBy("depth")
    edges = edges.withColumn("above", F.collect_list("parent").over(band_window))
    is_band_root = F.col("depth") % band_height == 0

    def propagate_to_ancestors(values: DataFrame, source_edges: DataFrame) -> DataFrame:
        paths = source_edges.select("key", "above").distinct()
        return values.join(paths, "key").select(
            F.explode("above").alias("key"), *_TOTAL_COLUMNS
        )

    def sum_by_key(values: DataFrame) -> DataFrame:
        return values.groupBy("key").agg(
            *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
        )

    band_totals = sum_by_key(
        node_values.unionByName(
            propagate_to_ancestors(node_values, edges.filter(~is_band_root))
        )
    )
    if max_depth < band_height:
        return band_totals

    band_totals = materialize(band_totals)
    band_roots = materialize(edges.filter(is_band_root))
    coarse_edges = band_roots.selectExpr(
        "conv_id", f"depth DIV {band_height} AS depth", "key", "above[0] AS parent"
    )
    coarse_values = band_totals.join(band_roots.select("key").distinct(), "key")
    coarse_totals = _subtree_totals(
        coarse_edges, coarse_values, max_depth // band_height, band_height
    )
    return sum_by_key(
        band_totals.unionByName(propagate_to_ancestors(coarse_totals, band_roots))
    )
