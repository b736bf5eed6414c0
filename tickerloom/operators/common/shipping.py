"""Serialisation support for running Python functions on executors without this package."""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def pickle_by_value(*functions: Callable) -> None:
    """Register each function's module for pickling by value, so executors need not import it."""
    for function in functions:
        cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
