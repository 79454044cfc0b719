"""Catalog of named queries. Each takes a session and a data directory and returns a DataFrame."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "feeds",
    "streaming",
    "cleaning",
    "quality",
    "kpis",
    "reports",
    "analytics",
    "models",
    "measures",
    "dashboards",
)


def discover_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = import_module(f"tellermart.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def discover_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for pkg in PACKAGES
        for name, query in discover_package_queries(pkg).items()
    }
