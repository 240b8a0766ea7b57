"""Structured Streaming jobs that update results incrementally as pings arrive."""

from pyspark import cloudpickle

from zoneflow.streaming import rules

# Pickle the state functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(rules)
