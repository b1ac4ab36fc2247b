"""Helpers to avoid evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so downstream filters reuse its result.

    Predicate pushdown inlines a projected expression into every reference in a filter, repeating
    the computation. Spark does not inline generator output.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(expr)`, evaluating `expr` once even if it is used inside an array lambda."""
    return F.transform(F.array(expr), lambda value: body(value))[0]
