"""Built-in queries. Each takes a SparkSession and an archive path and returns a DataFrame.

Queries that need to persist data write to a new folder under `spark.checkpoint.dir`. Most queries
have a `.sql` file of the same name alongside them with the equivalent DuckDB query.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return the public query functions defined in this package's subpackages, keyed by name."""
    packages = (
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if info.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(
            import_module(package), inspect.isfunction
        )
        if function.__module__ == package and not name.startswith("_")
    }
