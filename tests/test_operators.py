"""Test the shared operators against reference results, including skewed keys and long chains."""

import random
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.build import create_df, rows_of
from zoneflow import workspace
from zoneflow.operators.graphs import find_chain_heads, connected_components
from zoneflow.operators.joins import join_lookup, salted_join
from zoneflow.operators.ordering import (
    BLOCK_SECONDS,
    number_rows,
    with_lag,
    with_lag_within_gap,
)
from zoneflow.operators.quantiles import compute_exact_quantiles, compute_lower_medians
from zoneflow.operators.sessions import sessions


@pytest.fixture
def many_partitions(spark):
    """Stop AQE from coalescing the shuffle partitions of these small tables into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    keys = [1] * 400 + [None] * 100 + list(range(40))
    return create_df(spark, zip(keys, range(len(keys))), "key BIGINT, n INT")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, skewed, no_broadcast, how):
    lookup_df = create_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key INT, value STRING"
    )
    expected_df = skewed.join(lookup_df, "key", how)
    assert rows_of(join_lookup(skewed, lookup_df, ["key"], how)) == rows_of(expected_df)


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, no_broadcast, many_partitions
):
    joined_df = join_lookup(skewed, create_df(spark, [(1,)], "key BIGINT"), ["key"])
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 200
    )


def test_salted_join_spreads_all_keys_when_many_are_hot(spark, many_partitions):
    n_keys = 12_000
    facts_df = spark.range(16 * n_keys).selectExpr(f"id % {n_keys} AS key", "id AS n")
    joined_df = salted_join(
        facts_df, spark.range(n_keys).toDF("key"), ["key"], rows_per_salt=1
    )
    tasks_pdf = (
        joined_df.select("key", F.spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
    )
    assert (tasks_pdf.groupby("key").task.nunique() > 1).sum() == n_keys


def test_salted_join_supports_struct_keys_with_non_nullable_fields(spark):
    facts_df = spark.range(5).select(F.struct("id").alias("key"))
    lookup_df = workspace.materialize(facts_df.where("key.id < 2"))
    assert rows_of(salted_join(facts_df, lookup_df, ["key"]), "key.id") == [(0,), (1,)]


@pytest.mark.parametrize("block_width", [None, 50])
def test_lag_finds_previous_row_across_blocks(spark, many_partitions, block_width):
    times = sorted(random.Random(1).sample(range(-3000, 3000), 200))
    df = create_df(
        spark,
        [(key, time) for key in ("a", None) for time in times],
        "key STRING, time INT",
    )
    actual = rows_of(
        with_lag(df, ["key"], "time", [], block_width), "key", "time", "previous.time"
    )
    assert actual == [
        (key, curr, prev)
        for key in (None, "a")
        for prev, curr in pairwise([None, *times])
    ]


def test_lag_within_gap_crosses_block_boundary(spark):
    times = [
        BLOCK_SECONDS - 300,
        BLOCK_SECONDS,
        2 * BLOCK_SECONDS - 1,
        2 * BLOCK_SECONDS + 300,
    ]
    lagged_df = with_lag_within_gap(
        create_df(spark, zip(times), "time BIGINT"), [], [], 300
    )
    previous_times = [None, times[0], None, None]
    assert rows_of(lagged_df, "time", "previous.time") == list(
        zip(times, previous_times)
    )


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    numbered_df = number_rows(spark.range(300), [F.desc("id")], "no")
    assert rows_of(numbered_df) == [(n, 300 - n) for n in range(300)]


def test_gap_equal_to_threshold_does_not_split_session(spark):
    pings_df = create_df(
        spark,
        [("a", time) for time in (0, 0, 300, 601, 899, 1200)],
        "key STRING, time INT",
    )
    assert rows_of(sessions(pings_df, ["key"], 300)) == [
        ("a", 1, 0, 300, 3, None),
        ("a", 2, 601, 899, 2, 301),
        ("a", 3, 1200, 1200, 1, 301),
    ]


def test_quantiles_and_medians_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(-40, 40) / 8 for _ in range(size)] for size in (1, 2, 7, 500)
    }
    df = create_df(
        spark,
        [(k, v, 1) for k in groups for v in groups[k]],
        "key INT, v DOUBLE, n INT",
    )
    actual = rows_of(
        compute_exact_quantiles(df, ["key"], "v", {"p50": 0.5, "p90": 0.9})
    )
    expected = [
        (k, k, min(v), np.mean(v), *np.quantile(v, [0.5, 0.9]))
        for k, v in groups.items()
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert rows_of(
        compute_lower_medians(df, ["key"], "v", "n", bucket_width=1, max_sorted=3)
    ) == [(size, sorted(values)[(size - 1) // 2]) for size, values in groups.items()]


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [
        *pairwise(range(300)),
        *[(1050, leaf) for leaf in range(1000, 1050)],
        (1000, 1050),
    ]
    actual = rows_of(connected_components(create_df(spark, edges, "a INT, b INT")))
    assert actual == [(n, 0, 300) for n in range(300)] + [
        (n, 1000, 51) for n in range(1000, 1051)
    ]


def test_finds_heads_of_long_chains(spark):
    edges_df = create_df(
        spark, [(n, n - 1) for n in (*range(1, 38), 101)], "node INT, parent INT"
    )
    assert rows_of(find_chain_heads(edges_df)) == [(n, 0, n) for n in range(1, 38)] + [
        (101, 100, 1)
    ]


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(workspace.CHECKPOINT_DIR_KEY, str(tmp_path))
    materialized_df = workspace.materialize(session.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_shared_dir_does_not_fall_back_to_local_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_dir(cluster_session)
