"""Support for running Python code on executors that do not have this package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value. They must not call other modules in this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
