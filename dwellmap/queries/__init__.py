"""Predefined queries over a folder of application tables (see ``sources.tables.Tables``).

Each query takes a SparkSession and the folder path and returns a DataFrame. Queries that wrap a job
run it end to end on a scratch copy of the stored state; the input folder is never modified.

Each ``<area>_sql`` module provides DuckDB reference SQL for the queries in ``<area>``, over the
same tables. The tests compare the results of both implementations.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dwellmap.discovery import get_public_functions

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    module_names = [module.name for module in pkgutil.iter_modules(__path__)]
    areas = [
        name for name in module_names if name != "common" and not name.endswith("_sql")
    ]
    return get_public_functions(
        *(importlib.import_module(f"{__name__}.{area}") for area in areas)
    )
