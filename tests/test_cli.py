"""End-to-end tests for the CLI, from sample input tables to an output directory."""

import json

import pytest

from tests.build import (
    WALKS,
    B,
    create_areas_df,
    at,
    document,
    create_df,
    build_ping_rows,
    rows_of,
)
from zoneflow import ParquetStore, Site, hourly_arrivals
from zoneflow.cli import main
from zoneflow.sources.schemas import TABLE_SCHEMAS


@pytest.fixture
def run(spark, data_root, tmp_path):
    def run_command(*args):
        path_args = ["--input", str(data_root / "sf0.001"), "--output", str(tmp_path)]
        assert main([*args, *path_args]) == 0
        return ParquetStore(spark, tmp_path)

    return run_command


def test_presence_then_profile_saves_full_arrival_profile(run, tmp_path):
    store = run(
        "presence",
        "--areas",
        "102",
        "103",
        "--table",
        "March",
        "--pings",
        "decoded_pings",
    )
    assert store.read("march").dtypes[0] == ("climac", "bigint")
    main(["profile", "--output", str(tmp_path), "--table", "march"])
    saved_rows = rows_of(store.read("arrival_profile"), "column_name", "hour", "n")
    assert saved_rows == rows_of(hourly_arrivals(store.read("march")))
    assert {row[0] for row in saved_rows} == {
        "main_first_seen",
        "area1_first_seen",
        "area2_first_seen",
    }


def test_profile_and_chart_save_all_histogram_bins(spark, data_root, tmp_path, capsys):
    store = ParquetStore(spark, tmp_path)
    saved_df = store.save(
        "wifi_main", Site(spark, data_root / "sf0.01").table("wifi_main")
    )
    main(["profile", "--output", store.folder])
    assert (
        store.read("arrival_profile").count()
        == hourly_arrivals(saved_df).count()
        > 2000
    )

    main(["chart", "--output", store.folder, "--columns", "climac", "--into", "bars"])
    device_counts = rows_of(saved_df.dropna(subset="climac").groupBy("climac").count())
    expected = [(bar_no, *row) for bar_no, row in enumerate(device_counts, start=1)]
    assert rows_of(store.read("bars"), "bar_no", "category", "n") == expected
    with pytest.raises(SystemExit, match="2"):
        main(
            ["chart", "--output", store.folder, "--columns", "colour", "--into", "more"]
        )
    assert "Unknown column" in capsys.readouterr().err


def test_transitions_appends_case_to_copy_of_registry(run, tmp_path):
    run("transitions", "--areas", "102", "103", "--preview")
    assert not list(tmp_path.iterdir())
    registry = run(
        "transitions", "--areas", "102", "103", "--description", "Trial"
    ).read("odcase")
    assert registry.count() > 1
    assert registry.orderBy("id").tail(1)[0].case_describe == "Trial"


def test_run_saves_output_under_plan_name(run):
    assert run("run", "hourly_arrivals").read("hourly_arrivals").count() > 0


def test_stream_processes_input_backlog_exactly_once(spark, tmp_path):
    site = ParquetStore(spark, tmp_path)
    site.append("area", create_areas_df(spark))
    for offset in (0, 1):
        site.append(
            "pings",
            create_df(
                spark, build_ping_rows(WALKS)[offset::2], TABLE_SCHEMAS["pings"]
            ).coalesce(1),
        )
    path_args = [
        "--input",
        site.folder,
        "--inbox",
        site.path("pings"),
        "--output",
        site.folder,
    ]
    for _ in range(2):
        main(
            [
                "stream",
                "transitions",
                "--areas",
                "10",
                "20",
                "--batch-bytes",
                "1",
                *path_args,
            ]
        )
    followers = spark.read.parquet(str(tmp_path / "result" / "rows"))
    assert rows_of(followers, "climac", "area1_total") == [("a", 2), ("g", 2)]
    assert sorted(path.name for path in tmp_path.glob("result/applied/*")) == ["0", "1"]


def test_invalid_arguments_exit_with_usage_error(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("presence", "--areas", "102", "--table", "no such; name")
    assert "letters, digits and underscores" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_lists_plans_without_spark_session(capsys):
    main(["list"])
    assert "area_transitions: The devices" in capsys.readouterr().out


def test_archive_fetch_parse_and_erase_commands_end_to_end(spark, tmp_path):
    site = ParquetStore(spark, tmp_path / "site")
    out = ParquetStore(spark, tmp_path / "out")
    site.save("area", create_areas_df(spark).coalesce(1))
    feed = [(1, 90, at(0), document("old", 0)), (2, 90, at(0), document("z", 0))]
    tables = {
        "pings": build_ping_rows(WALKS),
        "ping_feed": feed,
        "wifi_main": [],
        "device_labels": [],
    }
    for name, rows in tables.items():
        site.save(name, create_df(spark, rows, TABLE_SCHEMAS[name]).coalesce(1))
    (addresses_path := tmp_path / "addresses.txt").write_text("A\nZ\n")
    output_args = ["--output", out.folder]
    path_args = ["--input", site.folder, *output_args]

    main(["archive", *path_args])
    main(
        [
            "search",
            *path_args,
            "--archive",
            out.folder,
            "--area",
            "30",
            "--into",
            "found",
        ]
    )
    assert rows_of(out.read("found"), "climac", "seen_at") == [("a", at(7200))]

    main(["transitions", *path_args, "--areas", "10", "20"])
    main(
        [
            "fetch",
            *output_args,
            "--cases",
            out.folder,
            "--origins",
            "10",
            "--into",
            "fetched",
        ]
    )
    assert rows_of(out.read("fetched"), "climac", "origin_id") == [("a", 10), ("g", 10)]

    main(["parse", *path_args])
    main(
        [
            "presence",
            *path_args,
            "--pings",
            f"parsed:{out.folder}",
            "--areas",
            "10",
            "--table",
            "seen",
        ]
    )
    assert rows_of(out.read("seen"), "climac") == [("z",)]

    main(
        [
            "erase",
            f"--input={site.folder}",
            f"--output={tmp_path}",
            f"--addresses={addresses_path}",
        ]
    )
    receipts = ParquetStore(spark, tmp_path).read("erasure_receipts")
    erased = rows_of(receipts.filter("rows_before > rows_after"))
    assert erased == [("ping_feed", "z", 1, 0), ("pings", "a", 6, 0)]


def test_work_and_tally_commands_read_merged_archive(spark, tmp_path, capsys):
    site = ParquetStore(spark, tmp_path / "site")
    out = ParquetStore(spark, tmp_path / "out")
    site.save("area", create_areas_df(spark).coalesce(1))
    requests = [(7, 2, None, None, [10, 20], None, "", "N")]
    for name, rows in {
        "pings": build_ping_rows(WALKS),
        "ping_feed": [],
        "job_requests": requests,
    }.items():
        site.save(name, create_df(spark, rows, TABLE_SCHEMAS[name]).coalesce(1))
    main(["archive", "--input", site.folder, "--output", out.folder])
    site.append(
        "ping_feed",
        create_df(
            spark, [(1, 90, at(0), document("c", 30, B))], TABLE_SCHEMAS["ping_feed"]
        ),
    )
    main(["merge", "--input", site.folder, "--archive", out.folder])
    assert json.loads(capsys.readouterr().out)["n_written"] == 1

    source_args = ["--input", site.folder, "--pings", f"archive:{out.folder}"]
    main(["work", *source_args, "--output", out.folder, "--name", "night"])
    assert json.loads(capsys.readouterr().out) == {"finished": [7], "open": []}

    main(["tally", *source_args, "--database", "tallied_by_command"])
    query_args = [
        "--areas",
        "10",
        "20",
        "--followers",
        "--output",
        out.folder,
        "--into",
        "followers",
    ]
    main(["answer", *source_args, "--database", "tallied_by_command", *query_args])
    for table in ("wifi_main", "followers"):
        assert rows_of(out.read(table), "climac") == [("a",), ("c",), ("g",)]
