"""Model evaluation reports."""

import logging

from pyspark.sql import DataFrame

from zoneflow.sinks.stores import TableStore

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 20


def save_report(store: TableStore, name: str, metrics_df: DataFrame) -> None:
    """Append metrics to the named table and log the table's first rows."""
    store.append(name, metrics_df)
    if log.isEnabledFor(logging.INFO):
        for row in store.read(name).take(_MAX_LOGGED_ROWS):
            log.info("%s: %s", name, row.asDict())
