"""Monetary amounts are summed and compared as decimals, and cast to double only on output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,4)"
UNITS_PER_POUND = 10_000


def line_amount() -> Column:
    """Return quantity times unit price as an exact, signed decimal."""
    return F.expr(f"cast(quantity * unit_price AS {AMOUNT_TYPE})")


def exact_mean(col_name: str) -> Column:
    """Compute the mean as a single ratio of integers so that equal means give identical doubles."""
    scaled_sum = f"sum(cast({col_name} AS {AMOUNT_TYPE})) * {UNITS_PER_POUND}"
    return F.expr(
        f"try_divide(double({scaled_sum}), count({col_name}) * {UNITS_PER_POUND})"
    )


def cast_to_double(df: DataFrame, *col_names: str) -> DataFrame:
    """Cast decimal amount columns to double for presentation."""
    return df.withColumns({name: F.expr(f"double({name})") for name in col_names})
