"""Registry of jobs and reports. Each query is a function of a Spark session and the input data directory.

Queries that write tables put them in a new directory under `spark.checkpoint.dir` and return the data read
back from there. The input directory is never modified.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shiftledger.queries import (
    attendance,
    feed,
    monitoring,
    predictions,
    procedures,
    staging,
    syncs,
    timecards,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            syncs,
            feed,
            staging,
            timecards,
            monitoring,
            attendance,
            procedures,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
