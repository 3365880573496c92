"""Make task-side Python functions independent of where the package is installed.

Functions handed to ``mapInPandas`` or ``applyInPandas`` are pickled by
reference to their module, so executors must be able to import this package.
Registering a module for pickling by value sends its functions' code along
with each task instead, which works whether or not the package was shipped
to the cluster (``--py-files``) beforehand.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
