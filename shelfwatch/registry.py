"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans watching pages store alerts analytics matching models streaming".split()
)


def package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's `queries` module, keyed by name."""
    module = import_module(f"shelfwatch.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in package_queries(package).items()
    }
