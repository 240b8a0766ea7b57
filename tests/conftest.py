"""Shared fixtures for the Spark session and the site data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_site import write_site_tables
from zoneflow.plans import get_all_plans

pytest.register_assert_rewrite("tests.compare")


def pytest_addoption(parser):
    parser.addoption(
        "--site",
        default="awkward",
        help="tables on which all plans are compared with their SQL: awkward or empty, which the "
        "tests build, or a folder in TEST_DATA_DIR such as sf0.01",
    )


def pytest_collection_modifyitems(items):
    """Run the plan tests last, since their results are computed in the background."""
    items.sort(key=lambda item: "plan" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # DST starts on 2024-03-10, within the two weeks of test data. It must not affect results.
        .config("spark.sql.session.timeZone", "America/New_York")
        # On small data, JIT optimisation and call-site tracking are not worth their overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def site_dir(request, spark, tmp_path_factory) -> Path:
    name = request.config.getoption("--site")
    if name in ("awkward", "empty"):
        return write_site_tables(tmp_path_factory.mktemp(name), empty=name == "empty")
    return request.getfixturevalue("data_root") / name


@pytest.fixture(scope="session", autouse=True)
def plan_results(request, spark, site_dir):
    """Start the selected plans in background threads, since small tests leave most cores idle."""
    items = request.session.items
    plans = get_all_plans()
    selected_plans = [
        item.callspec.params["plan"] for item in items if "plan" in item.fixturenames
    ]

    def run_plan(name):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "2")
        return plans[name](session, str(site_dir)).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_plan, name) for name in selected_plans}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcasting of lookup tables and treat keys with over 20 rows as skewed."""
    settings = {
        "spark.zoneflow.broadcastLimitBytes": "-1",
        "spark.zoneflow.rowsPerSalt": "20",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
