"""Forecast first arrivals per area and hour."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.times import HOUR, to_timestamp
from zoneflow.learning.reports import save_report
from zoneflow.operators.presence import first_arrivals
from zoneflow.sinks.stores import TableStore
from zoneflow.workspace import materialize

# Prior strength: at this many arrivals, an area's hourly profile and the site's have equal weight.
_HOURLY_PRIOR = 300

# Prior strength: at this many arrivals, a weekday's factor and a neutral 1 have equal weight.
_WEEKDAY_PRIOR = 500


def forecast_hourly_arrivals(
    sightings: DataFrame,
    cutoff: int,
    store: TableStore,
    history_days: int = 10,
    forecast_days: int = 4,
) -> DataFrame:
    """Return actual and forecast hourly arrivals from ``cutoff`` on, fitted on the preceding days.

    The forecast is the area's daily mean, times the site-wide weekday factor, times the hour's
    share of daily arrivals. For low-traffic areas that share shrinks toward the site-wide one. The
    RMSEs of the forecast and of a flat hourly mean baseline are saved as table ``forecast_errors``.
    """
    history_hours = 24 * history_days
    forecast_hours = 24 * forecast_days
    hour_no = F.col("hour_no")
    counts = materialize(
        first_arrivals(sightings)
        .groupBy(
            "area_id",
            F.floor((F.col("first") - cutoff) / HOUR).cast("int").alias("hour_no"),
        )
        .count()
        .filter(hour_no.between(-history_hours, forecast_hours - 1))
    )
    history = counts.filter(hour_no < 0)

    # Safe to collect: at most one row per hour of history.
    site_arrivals = np.zeros(history_hours)
    for past_hour, n in history.groupBy(hour_no).agg(F.sum("count")).collect():
        site_arrivals[history_hours + past_hour] = n
    site_shares, day_factors = _estimate_site_seasonality(
        site_arrivals.reshape(history_days, 24), forecast_days
    )

    hourly_totals = [
        F.expr(f"sum(IF(pmod(hour_no, 24) = {hour}, count, 0))") for hour in range(24)
    ]
    area_totals = history.groupBy("area_id").agg(
        F.sum("count").alias("n"), F.array(*hourly_totals).alias("by_hour")
    )
    n = F.col("n")
    hour_index = hour_no % 24
    day_index = F.expr("int(hour_no DIV 24)")
    share = (
        F.col("by_hour")[hour_index] + _HOURLY_PRIOR * F.lit(site_shares)[hour_index]
    ) / (n + _HOURLY_PRIOR)
    forecasts = (
        area_totals.withColumn(
            "hour_no", F.explode(F.sequence(F.lit(0), F.lit(forecast_hours - 1)))
        )
        .withColumns(
            {
                "forecast": n * F.lit(day_factors)[day_index] * share,
                "baseline": n / history_hours,
            }
        )
        .drop("by_hour")
        .join(
            counts.withColumnRenamed("count", "actual"), ["area_id", "hour_no"], "left"
        )
        .fillna({"actual": 0})
    )
    rmse_exprs = [
        f"sqrt(avg(pow({name} - actual, 2))) AS {name}_rmse"
        for name in ("forecast", "baseline")
    ]
    save_report(store, "forecast_errors", forecasts.selectExpr(*rmse_exprs))
    hour = to_timestamp(f"{cutoff}L + hour_no * {HOUR}L").alias("hour")
    return forecasts.select("area_id", hour, "actual", "forecast")


def _estimate_site_seasonality(
    arrivals: np.ndarray, forecast_days: int
) -> tuple[list[float], list[float]]:
    """Return each hour's share of a day and each forecast day's ratio to the historical total."""
    n_days = len(arrivals)
    daily_totals = arrivals.sum(axis=1)
    hourly_shares = (arrivals.sum(axis=0) + 1) / (arrivals.sum() + 24)
    weekday = np.arange(n_days + forecast_days) % 7
    observed = np.bincount(weekday[:n_days], daily_totals, minlength=7)
    expected = np.bincount(weekday[:n_days], minlength=7) * daily_totals.mean()
    day_factors = ((observed + _WEEKDAY_PRIOR) / (expected + _WEEKDAY_PRIOR))[weekday]
    return (
        hourly_shares.tolist(),
        (day_factors[n_days:] / day_factors[:n_days].sum()).tolist(),
    )
