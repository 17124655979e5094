"""Predefined queries that run the library on a directory of table dumps.

Every query is a function of `(spark, sf_dir)`, where `sf_dir` is the directory of source files
described in `rowtide.sources.datasets`. Queries that persist data write to a new scratch lake and
return the data read back from it.

Each `..._SQL` constant is the DuckDB SQL equivalent of the query above it, written against views
of the same tables. The tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name, in module order."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            has_query_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "sf_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                queries[name] = function
    return queries
