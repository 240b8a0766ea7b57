"""Preconfigured jobs and reports that use the routes and time ranges in ``settings``.

A plan is a function ``(spark, data_dir) -> DataFrame``. Plans that persist output write it to a
new directory under ``spark.checkpoint.dir`` and return it as read back from there; ``data_dir`` is
never modified.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    "runs",
    "routes",
    "areas",
    "devices",
    "cases",
    "loading",
    "streams",
    "models",
    "steps",
)


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module_name in PLAN_MODULES
        for name, function in vars(import_module(f"{__name__}.{module_name}")).items()
        if inspect.isfunction(function)
        and "data_dir" in inspect.signature(function).parameters
    }
