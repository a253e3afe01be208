"""Ready-made queries. Each takes a session and the folder of the input tables.

Those that run a job write its tables to a new warehouse in the shared checkpoint folder and return
what was stored. To keep tables between runs, call the job with a warehouse of your own.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import (
    alerts,
    contents,
    dead_letters,
    deliveries,
    duplicates,
    events,
    metrics,
    predictions,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    events,
    duplicates,
    deliveries,
    dead_letters,
    metrics,
    alerts,
    contents,
    predictions,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
