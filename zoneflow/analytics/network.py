"""Graph analytics over the site's areas: shortest paths and reach probabilities.

Both reports double the covered path length in each iteration, so the number of joins is
logarithmic in the path length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.analytics.flows import AREA_PAIR_KEYS, get_itinerary_steps
from zoneflow.operators.joins import join_lookup
from zoneflow.operators.quantiles import compute_exact_quantiles
from zoneflow.workspace import materialize

# Estimated size of a row with two area ids and up to three numeric columns.
_ROW_BYTES = 56

# Convergence threshold on the total probability of walks that have not yet terminated.
_TOLERANCE = 1e-13


def fastest_area_paths(sightings: DataFrame, min_devices: int = 3) -> DataFrame:
    """Compute all-pairs shortest paths by travel time between areas connected by observed hops.

    A hop made by at least ``min_devices`` devices is an edge weighted by its median duration. Ties
    are broken by fewest edges, then by lowest next area id.
    """
    hops = get_itinerary_steps(sightings).filter("seconds > 0")
    edges = compute_exact_quantiles(
        hops, AREA_PAIR_KEYS, "seconds", {"cost": 0.5}
    ).filter(F.col("n") >= min_devices)
    paths = edges.selectExpr(
        *AREA_PAIR_KEYS, "cost AS seconds", "1 AS n_links", "to_area AS next_area"
    )
    depth = 1
    while True:
        paths = materialize(paths)
        n_paths, max_links = paths.agg(F.count("*"), F.max("n_links")).first()
        # Any shortest path with more edges starts with a shortest path of exactly ``depth`` edges.
        if max_links != depth:
            return paths
        extended_paths = _join_paths(
            paths.filter(F.col("n_links") == depth), paths, n_paths
        ).selectExpr(
            "from_area",
            "rest.to_area",
            "seconds + rest.seconds AS seconds",
            "n_links + rest.n_links AS n_links",
            "next_area",
        )
        paths = (
            paths.unionByName(extended_paths.filter("from_area != to_area"))
            .groupBy(*AREA_PAIR_KEYS)
            .agg(F.min(F.struct("seconds", "n_links", "next_area")).alias("best"))
            .select(*AREA_PAIR_KEYS, "best.*")
        )
        depth *= 2


def compute_reach_probabilities(
    sightings: DataFrame, targets: Sequence[int]
) -> DataFrame:
    """Compute the probability that a random walk from each area ever reaches each target area.

    The walk is a Markov chain fitted to the itineraries. With G(a, b) the expected number of
    visits to b on a walk from a, the probability of reaching t from a is G(a, t) / G(t, t).
    """
    visits = _compute_expected_visits(get_itinerary_steps(sightings))
    target_pairs = visits.filter("from_area = to_area").select(
        "from_area",
        F.explode(F.lit(list(targets)).cast("array<bigint>")).alias("to_area"),
    )
    self_visits = F.when(F.col("from_area") == F.col("to_area"), F.col("visits"))
    probability = F.col("visits") / F.max(self_visits).over(
        Window.partitionBy("to_area")
    )
    return target_pairs.join(visits, AREA_PAIR_KEYS, "left").select(
        F.col("from_area").alias("area_id"),
        "to_area",
        F.least(F.coalesce(probability, F.lit(0.0)), F.lit(1.0)).alias("probability"),
    )


def _compute_expected_visits(steps: DataFrame) -> DataFrame:
    """Sum the powers of the transition matrix by repeated squaring.

    After k iterations ``chance`` is the matrix to the power 2^k, and ``visits`` is the sum of all
    lower powers. The powers converge to zero because every itinerary terminates.
    """
    transition_prob = F.col("count") / F.sum("count").over(
        Window.partitionBy("from_area")
    )
    identity_sql = "struct(from_area AS to_area, 0D AS chance, 1D AS visits)"
    transition_sql = "struct(to_area, share AS chance, 0D AS visits)"
    walks = (
        steps.groupBy(*AREA_PAIR_KEYS)
        .count()
        .withColumn("share", transition_prob)
        .selectExpr("from_area", f"inline(array({identity_sql}, {transition_sql}))")
        .filter("to_area IS NOT NULL")
        .distinct()
    )
    n_partitions = steps.sparkSession.sparkContext.defaultParallelism
    while True:
        walks = materialize(walks)
        n_walks, residual_prob = walks.agg(F.count("*"), F.sum("chance")).first()
        if not n_walks or residual_prob < _TOLERANCE:
            return walks.drop("chance")
        active_walks = walks.filter("chance > 0").repartition(n_partitions, "from_area")
        extended_walks = _join_paths(active_walks, walks, n_walks).selectExpr(
            "from_area",
            "rest.to_area",
            "chance * rest.chance AS chance",
            "chance * rest.visits AS visits",
        )
        walks = (
            extended_walks.unionByName(walks.withColumn("chance", F.lit(0.0)))
            .groupBy(*AREA_PAIR_KEYS)
            .agg(F.sum("chance").alias("chance"), F.sum("visits").alias("visits"))
        )


def _join_paths(prefixes: DataFrame, suffixes: DataFrame, n_suffixes: int) -> DataFrame:
    """Join each prefix path to every suffix that starts at its last area, as struct ``rest``."""
    lookup = suffixes.select(
        F.col("from_area").alias("to_area"), F.struct(*suffixes.columns).alias("rest")
    )
    return join_lookup(
        prefixes, lookup, ["to_area"], lookup_bytes=n_suffixes * _ROW_BYTES
    )
