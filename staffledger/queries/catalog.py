"""Registry of the standard queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staffledger.queries import (
    audit,
    estimates,
    loading,
    payroll,
    planning,
    salaries,
    streams,
    workforce,
)

STANDARD_QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        workforce,
        planning,
        salaries,
        payroll,
        loading,
        audit,
        streams,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
