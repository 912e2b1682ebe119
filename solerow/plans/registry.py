"""Registry of the built-in jobs and their reference SQL queries."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from solerow.plans import (
    audits,
    estimates,
    history,
    identities,
    loads,
    maintenance,
    reports,
    streams,
    survivors,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    survivors,
    audits,
    estimates,
    identities,
    loads,
    maintenance,
    history,
    reports,
    streams,
)


def get_jobs() -> dict[str, Job]:
    """Return all registered jobs, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql() -> dict[str, str]:
    """Return each job's equivalent DuckDB query over the catalog tables, keyed by job name."""
    files = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(files, key=lambda file: file.name)
    }
