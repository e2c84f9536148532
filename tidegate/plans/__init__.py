"""Entry points that run each job and report on a snapshot. A plan takes ``(spark, folder)`` and returns a DataFrame.

Snapshots are read-only. Plans that write use a sandbox database and read their results back from its tables.
Each module's ``<module>_sql`` counterpart holds the DuckDB reference queries that the tests compare the plans against.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Discover all plans in this package and return them keyed by name, in module order."""

    def is_plan(member: object) -> bool:
        return inspect.isfunction(member) and list(
            inspect.signature(member).parameters
        ) == ["spark", "folder"]

    modules = [
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if is_plan(member)
    }
