"""Built-in queries over a data directory, each a function ``(spark, folder) -> DataFrame``.

Where a query can be expressed in SQL, an accompanying ``<NAME>_SQL`` constant holds a naive
reference implementation in DuckDB's dialect. The tests use it as the specification for the query.
It is far too slow for real data.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "folder",
            ]
            if has_query_signature and not name.startswith("_"):
                queries[name] = function
    return queries
