"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendmart.queries import (
    audience,
    cleaning,
    insights,
    learning,
    quality,
    reports,
    star,
    streams,
    upkeep,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    warehouse,
    cleaning,
    star,
    reports,
    quality,
    upkeep,
    insights,
    audience,
    streams,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
