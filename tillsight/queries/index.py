"""Registry of built-in queries: the public functions of the query modules, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillsight.queries import (
    clustering,
    customers,
    exports,
    products,
    quality,
    sales,
    segments,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        exports,
        quality,
        sales,
        customers,
        segments,
        clustering,
        products,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
