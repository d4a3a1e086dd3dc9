"""Predefined queries. Each takes a SparkSession and a folder of raw tables, and returns a DataFrame.

Queries write their outputs to, and read previous outputs from, the workspace configured by
``spark.hazardline.workspace``. If it is unset, each call gets a new workspace in the scratch folder.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# Reference timestamps for the queries, used instead of the system clock so that results are reproducible.
AS_OF = datetime(2025, 6, 1)
REPORT_TIME = datetime(2025, 6, 1, 6)
LAST_WEEK_START = datetime(2025, 5, 25)
LISTING_TIME = datetime(2025, 6, 8, 12)
PAST_MOMENT = datetime(2025, 5, 15, 14)

# Number of batches used to merge a backlog of incoming rows.
BACKLOG_BATCHES = 3


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover all queries (the public functions of this package's modules) and return them keyed by name."""
    modules = [
        f"{__name__}.{info.name}"
        for info in pkgutil.iter_modules(__path__)
        if not info.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            importlib.import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
