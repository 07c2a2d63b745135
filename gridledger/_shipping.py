"""Ship executor-side code with the task instead of requiring an installed package."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialize functions of ``module_name`` by value, so Python workers that cannot
    import this package still run them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
