"""A dedicated Spark session for the corpus operator tests."""

import pytest


@pytest.fixture(scope="module")
def session(spark):
    """Use few shuffle partitions and small Arrow batches, so each task handles several batches."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", "3")
    isolated_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "20000")
    return isolated_session
