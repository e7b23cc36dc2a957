"""Shipping task-side Python code with the tasks themselves.

Functions handed to ``mapInPandas`` and pandas UDFs run in Python workers on
the executors.  Modules registered here are pickled by value into each task,
so executors need no installed copy of this package (deploying it with
``--py-files`` works as well).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
