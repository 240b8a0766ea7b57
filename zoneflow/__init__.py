"""Wi-Fi location analytics on Spark: area presence, dwell times and transitions between areas."""

from zoneflow.jobs.archive import PingArchive
from zoneflow.jobs.publish import SqlTables
from zoneflow.jobs.tallies import DailyTallies
from zoneflow.jobs.workers import SharedRequests
from zoneflow.operators.area_index import AreaIndex
from zoneflow.operators.presence import area_presence
from zoneflow.operators.profiles import hourly_arrivals
from zoneflow.operators.routes import Route
from zoneflow.operators.transitions import area_transitions
from zoneflow.parameters import TimeRange
from zoneflow.sinks.cases import Case, CaseBook
from zoneflow.sinks.shelves import ShelvedCaseBook, asked_about
from zoneflow.sinks.stores import CatalogStore, ParquetStore
from zoneflow.site import Site

__all__ = [
    "AreaIndex",
    "Case",
    "CaseBook",
    "CatalogStore",
    "DailyTallies",
    "ParquetStore",
    "PingArchive",
    "Route",
    "SharedRequests",
    "ShelvedCaseBook",
    "Site",
    "SqlTables",
    "TimeRange",
    "area_presence",
    "area_transitions",
    "asked_about",
    "hourly_arrivals",
]
