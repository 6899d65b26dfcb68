"""Catalog of built-in queries, keyed by name.

A query is any public function in ``plans``, ``streaming`` or ``models`` with the exact signature
``(spark, data_dir)``, excluding ``read_*`` helpers. It reads the tables in ``data_dir`` and returns a DataFrame.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from statustide import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by name, in module order."""
    queries = {}
    for package in (streaming, plans, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                has_query_signature = list(inspect.signature(function).parameters) == [
                    "spark",
                    "data_dir",
                ]
                if has_query_signature and not name.startswith(("_", "read_")):
                    queries[name] = function
    return queries
