"""Column expressions for dwell time in minutes and dwell categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneflow.functions.times import MINUTE, micros_sql, to_timestamp

# Dwell time attributed to a single ping.
PING_SECONDS = 30

# Inclusive lower bound of each dwell category, in minutes.
DWELL_CATEGORIES = {
    "Just Seen": 0,
    "1-9": 1,
    "10-19": 10,
    "20-29": 20,
    "30-39": 30,
    "40-49": 40,
    "50+": 50,
}


def dwell_minutes_sql(n_pings: str) -> str:
    """Return SQL that converts a ping count to dwell minutes, rounding half to even."""
    return f"bigint(rint(({n_pings}) * {PING_SECONDS} / {MINUTE}))"


def span_minutes(first: str = "first", last: str = "last") -> Column:
    """Return the minutes between two epoch-second columns, rounding half to even."""
    return F.expr(
        f"bigint(rint(({micros_sql(last)} - {micros_sql(first)}) / {MINUTE}e6D))"
    )


def dwell_category(minutes: str) -> Column:
    """Map a column or SQL expression of minutes to its dwell category; null if null or negative."""
    descending = reversed(DWELL_CATEGORIES.items())
    when_clauses = " ".join(
        f"WHEN {minutes} >= {threshold} THEN '{label}'"
        for label, threshold in descending
    )
    return F.expr(f"CASE {when_clauses} END")


def stay_columns(
    first: str = "first", last: str = "last", n_pings: str = "n_pings", prefix: str = ""
) -> list[Column]:
    """Derive ``first_seen``, ``last_seen``, ``total`` and ``category`` from a stay's aggregates."""
    total_minutes = dwell_minutes_sql(n_pings)
    return [
        to_timestamp(first).alias(f"{prefix}first_seen"),
        to_timestamp(last).alias(f"{prefix}last_seen"),
        F.expr(total_minutes).alias(f"{prefix}total"),
        dwell_category(total_minutes).alias(f"{prefix}category"),
    ]
