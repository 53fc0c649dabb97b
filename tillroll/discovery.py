"""Discovery of the queries that run on a snapshot directory."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

PACKAGES = ("operators", "plans", "audits", "analytics", "models", "streaming")

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, in definition order."""
    return {
        name: value
        for name, value in vars(module).items()
        if isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_snapshot_queries() -> dict[str, Query]:
    modules = (import_module(f"tillroll.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
