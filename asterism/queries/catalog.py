"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from asterism.queries import (
    clusters,
    files,
    jobs,
    kmeans,
    maintenance,
    ratings,
    silhouettes,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, ordered by topic."""
    return {
        name: member
        for module in (
            ratings,
            clusters,
            silhouettes,
            kmeans,
            files,
            maintenance,
            jobs,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
