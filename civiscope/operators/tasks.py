"""Serialization support for the few numerical helpers that run in Python inside Spark tasks."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
