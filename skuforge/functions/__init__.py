"""Column expressions and small DataFrame helpers used across the operators."""

from __future__ import annotations

import types


def ship_by_value(module: types.ModuleType) -> None:
    """Send a module's functions to Python workers by value, so executors need not have this
    package installed. Used only for the self-contained modules that run inside tasks."""
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
