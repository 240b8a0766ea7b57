"""Find connected components and the heads of chains in a logarithmic number of iterations.

Each iteration is written to the shared checkpoint directory, which truncates the lineage and lets
the job survive executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.joins import join_lookup, estimate_size_bytes
from zoneflow.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, size)`` per node of the undirected edges ``(a, b)``, ``a != b``.

    A component's id is its smallest node. This uses randomised contraction (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020): each node merges into whichever of
    itself and its neighbours has the lowest hash, which shrinks any graph by a constant factor.
    """
    edges = materialize(edges.select("a", "b"))
    contractions = []
    for seed in count():
        edge_bytes = estimate_size_bytes(edges)
        if contractions and not edge_bytes:
            break
        # Each edge has two endpoints, so the mapping is at most twice the size of the edges.
        mapping = materialize(_select_representatives(edges, seed))
        mapping_bytes = 2 * edge_bytes
        contractions.append((mapping, mapping_bytes))
        for endpoint in "ab":
            edges = _relabel(edges, endpoint, mapping, mapping_bytes)
        edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(edges.distinct())

    labels = contractions[0][0].withColumnRenamed("leader", "label")
    for mapping, mapping_bytes in contractions[1:]:
        labels = _relabel(labels, "label", mapping, mapping_bytes)
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_lookup(
        labels, components, ["label"], lookup_bytes=contractions[0][1]
    ).drop("label")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_node = F.least(
        *[F.struct(F.xxhash64(F.lit(seed), c), F.col(c).alias("id")) for c in "ab"]
    )
    nodes = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_node.alias("first_end")
    )
    return nodes.groupBy("node").agg(F.min("first_end")["id"].alias("leader"))


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, mapping_bytes: int
) -> DataFrame:
    lookup = mapping.select(F.col("node").alias(column), "leader")
    joined_df = join_lookup(df, lookup, [column], "left", lookup_bytes=mapping_bytes)
    return joined_df.withColumn(column, F.coalesce("leader", column)).drop("leader")


def find_chain_heads(links: DataFrame) -> DataFrame:
    """Return ``(node, head, depth)`` per ``(node, parent)`` link of unbranched, acyclic chains.

    Uses pointer doubling: each iteration doubles the distance from an unresolved node to the
    ancestor it points at. Unresolved nodes point at distinct ancestors, so the join has no hot key.
    """
    state = materialize(
        links.selectExpr("node", "parent AS head", "1 AS depth", "false AS done")
    )
    while not (unresolved := state.filter("NOT done")).isEmpty():
        ancestors = state.selectExpr(
            "node AS head", "struct(head, depth, done) AS further"
        )
        updated = unresolved.join(ancestors, "head", "left").selectExpr(
            "node",
            "coalesce(further.head, head) AS head",
            "depth + coalesce(further.depth, 0) AS depth",
            "coalesce(further.done, true) AS done",
        )
        state = materialize(state.filter("done").unionByName(updated))
    return state.drop("done")
