"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weatherstream.queries import (
    cities,
    collection,
    dashboards,
    predictions,
    readings,
    streams,
    topic,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    dashboards,
    cities,
    collection,
    topic,
    readings,
    weather,
    streams,
    predictions,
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
