"""Fill gaps in monthly time series without a calendar join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import calendar_months_between


def fill_missing_months(
    monthly: DataFrame,
    keys: Sequence[str] = (),
    zeroed: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Add a row for each missing month in every series.

    `monthly` has one row per `keys` and `month_end`, so series length is bounded by the calendar.
    Added rows zero-fill the `zeroed` columns and forward-fill the others. A series ends at its
    last row, or in the month of `until` if given.
    """
    month = F.col("month_end")
    next_month = F.lead(month).over(Window.partitionBy(*keys).orderBy(month))
    trailing_gap = F.lit(0) if until is None else calendar_months_between(month, until)
    gaps = monthly.withColumn(
        "_gap", F.coalesce(calendar_months_between(month, next_month) - 1, trailing_gap)
    )
    exploded = gaps.withColumn("_step", F.explode(F.sequence(F.lit(0), "_gap")))
    fill_exprs = {
        name: F.when(F.col("_step") == 0, F.col(name)).otherwise(0) for name in zeroed
    }
    fill_exprs["month_end"] = F.last_day(F.add_months(month, F.col("_step")))
    return exploded.withColumns(fill_exprs).drop("_gap", "_step")
