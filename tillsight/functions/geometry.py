"""Distances in feature space, unrolled per axis so that they stay in generated code.

A point is a sequence of column names or numbers. The formulas are written as SQL text, because
building them operator by operator would take a thousand calls into the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Point = Sequence[str | float]

# Up to this many centres, every two are compared in generated code. More are compared in a loop.
MAX_UNROLLED = 12


def as_sql(value: str | float) -> str:
    """A column name as it is, or a number as a double that keeps every bit."""
    return value if isinstance(value, str) else f"double('{float(value)!r}')"


def squared_distance(point: Point, other: Point) -> str:
    """The squared Euclidean distance between two points."""
    return " + ".join(
        f"pow({as_sql(a)} - {as_sql(b)}, 2)" for a, b in zip(point, other, strict=True)
    )


def is_no_farther(point: Point, centre: Point, other: Point) -> str:
    """Whether a point is at least as near to `centre` as to `other`.

    The squared distances are subtracted axis by axis. Summing them first would let one huge value
    drown the other axes, even if both centres agree on it.
    """
    axes = zip(*(map(as_sql, place) for place in (point, centre, other)), strict=True)
    return (
        " + ".join(f"({b} - {a}) * ({x} - ({a} + {b}) / 2)" for x, a, b in axes)
        + " <= 0"
    )


def nearest_centre(axes: Sequence[str], centres: Mapping[int, Point]) -> Column:
    """A struct of the nearest centre's `cluster_id` and `squared_distance`; ties to the lowest."""
    choose = (
        _unrolled_nearest_sql
        if len(centres) <= MAX_UNROLLED
        else _aggregate_nearest_sql
    )
    return F.expr(choose(axes, sorted(centres.items())))


def _unrolled_nearest_sql(axes: Sequence[str], centres: list[tuple[int, Point]]) -> str:
    cases = []
    for place, (cluster_id, centre) in enumerate(centres):
        wins = " AND ".join(
            is_no_farther(axes, centre, later) for _, later in centres[place + 1 :]
        )
        cases.append(
            f"WHEN {wins or 'true'} THEN {_assignment_struct_sql(axes, cluster_id, centre)}"
        )
    return f"CASE {' '.join(cases)} END"


def _aggregate_nearest_sql(
    axes: Sequence[str], centres: list[tuple[int, Point]]
) -> str:
    rows = [
        f"struct(bigint({cluster_id}) AS id, array({', '.join(map(as_sql, centre))}) AS at)"
        for cluster_id, centre in centres
    ]
    best, other = (
        [f"{row}.at[{axis}]" for axis in range(len(axes))] for row in ("best", "other")
    )
    return (
        f"aggregate(array({', '.join(rows)}), {rows[0]},"
        f" (best, other) -> if({is_no_farther(axes, best, other)}, best, other),"
        f" best -> {_assignment_struct_sql(axes, 'best.id', best)})"
    )


def _assignment_struct_sql(
    axes: Sequence[str], cluster_id: int | str, centre: Point
) -> str:
    distance = squared_distance(axes, centre)
    return f"struct(bigint({cluster_id}) AS cluster_id, {distance} AS squared_distance)"
