"""Test that transformations over all pings keep shuffle volume and task size bounded."""

import pytest

from tests.build import T0, create_areas_df, rows_of
from tests.usage import measured
from zoneflow import AreaIndex
from zoneflow.analytics.devices import find_shared_addresses
from zoneflow.analytics.quality import ping_quality_report
from zoneflow.analytics.tracks import deduplicate_to_fixes
from zoneflow.operators.joins import BROADCAST_LIMIT_SETTING, anti_join


@pytest.mark.parametrize("broadcast_limit", [4000, 1_000_000])
def test_anti_join_on_few_keys_does_not_shuffle_unmatched_rows(spark, broadcast_limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_LIMIT_SETTING, str(broadcast_limit))
    payload_expr = "sha2(string(id), 512) AS text"
    facts_df = session.range(20_000).selectExpr(
        "nullif(id DIV 2, 7) AS key", payload_expr
    )
    excluded_keys_df = session.range(0, 50_000, 100).selectExpr("nullif(id, 0) AS key")
    with measured(session) as usage:
        actual = rows_of(anti_join(facts_df, excluded_keys_df, "key"))
    assert actual == rows_of(facts_df.join(excluded_keys_df, "key", "anti"))
    assert usage.shuffled_bytes < 32 * 20_000


def test_duplicate_detection_runs_after_shuffle_with_bounded_task_size(spark):
    pings_df = spark.range(3000).selectExpr(
        "id AS ping_id",
        "'a' AS climac",
        f"{T0} + id % 2900 AS time",
        "string(id % 2900) AS position",
        "TIMESTAMP_NTZ '2024-03-04 01:00:00' AS stored_at",
    )
    report_df = ping_quality_report(
        pings_df, AreaIndex.build(create_areas_df(spark)), pings_per_task=100
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    shuffle_marker = (
        f", {spark.sparkContext.defaultParallelism + 30}), REPARTITION_BY_NUM"
    )
    assert plan.index("partial_min_by") < plan.index(shuffle_marker)
    assert rows_of(report_df, "n_pings", "n_repeats") == [(3000, 100)]


def test_per_device_aggregations_shuffle_rows_only_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    points_df = session.range(10_000).selectExpr(
        "id AS ping_id",
        "id DIV 20 AS climac",
        f"{T0} + id % 20 AS time",
        "1D AS x",
        "2D AS y",
    )
    with measured(session) as usage:
        assert rows_of(find_shared_addresses(points_df)) == []
        assert rows_of(deduplicate_to_fixes(points_df).groupBy("climac").count()) == [
            (n, 20) for n in range(500)
        ]
    assert usage.shuffled_rows < 2 * 12_000


def test_deduplicate_to_fixes_uses_more_partitions_for_large_input(spark, tmp_path):
    session = spark.newSession()
    folder = str(tmp_path / "100% of pings")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    points_df = session.range(1_000_000).selectExpr(
        "id AS ping_id",
        "id AS climac",
        f"{T0} + id AS time",
        "rand(1) AS x",
        "rand(2) AS y",
    )
    points_df.write.parquet(folder, compression="none")
    assert (
        deduplicate_to_fixes(session.read.parquet(folder)).rdd.getNumPartitions() >= 3
    )
