"""Discovery of predefined reports by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewrec.queries import (
    activity,
    lists,
    neighbours,
    preparation,
    quality,
    storage,
    training,
)

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports() -> dict[str, Report]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            preparation,
            storage,
            activity,
            training,
            lists,
            neighbours,
            quality,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
