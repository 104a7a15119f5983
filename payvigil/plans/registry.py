"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from payvigil import plans

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in each subpackage's ``jobs`` module, keyed by name."""
    subpackages = (info.name for info in iter_modules(plans.__path__) if info.ispkg)
    modules = [
        import_module(f"{plans.__name__}.{subpackage}.jobs")
        for subpackage in subpackages
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
