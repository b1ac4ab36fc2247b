"""Streaming sales aggregates over raw invoice lines. Late lines update their original sale date."""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.dates import month_end
from tillsight.operators import sales
from tillsight.operators.cleaning import clean_lines
from tillsight.plans.scratch import materialize
from tillsight.sources.published import PublishedTables, collect_partition_values
from tillsight.streaming.runner import publish_batches
from tillsight.streaming.upserts import merge_month_updates, overwrite_month_partitions


def track_daily_sales(
    raw: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `daily_sales`: lines, units and revenue per day and country."""
    return publish_batches(
        sales.daily_country_sales(clean_lines(raw)), _upsert_daily_sales, output, every
    )


def track_top_products(
    raw: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `rankings`, the top products per 7-day sliding window, and its source `daily_units`.

    Ranking a window requires all of its products, not just those that changed. Daily totals are
    therefore stored in a table, with one row per day where windowed state would hold seven.
    """
    lines = clean_lines(raw).select("invoice_ts", "description", "quantity")
    return publish_batches(lines, _update_rankings, output, every)


def _upsert_daily_sales(totals: DataFrame, tables: PublishedTables) -> None:
    updates = materialize(_with_month_end(totals, "sale_date"))
    merged = merge_month_updates(
        tables, "daily_sales", updates, ["sale_date", "country"]
    )
    overwrite_month_partitions(tables, "daily_sales", merged)


def _update_rankings(lines: DataFrame, tables: PublishedTables) -> None:
    new_units = materialize(
        _with_month_end(sales.daily_product_units(lines), "sale_date")
    )
    affected_days = set(collect_partition_values(new_units, "sale_date"))
    existing = tables.read_or_empty(
        "daily_units", new_units, _get_month_ends(affected_days)
    )
    grouped_units = new_units.unionByName(existing).groupBy(
        "sale_date", "description", "month_end"
    )
    overwrite_month_partitions(
        tables, "daily_units", grouped_units.agg(F.sum("quantity").alias("quantity"))
    )
    _rerank_windows(tables, last_days=_expand_days_by_window(affected_days, 1))


def _rerank_windows(tables: PublishedTables, last_days: set[date]) -> None:
    """Recompute rankings for windows ending on `last_days`, reading only the months they cover."""
    is_affected = _is_in_dates("last_day", last_days)
    units = tables.read(
        "daily_units", _get_month_ends(_expand_days_by_window(last_days, -1))
    )
    windows = sales.explode_sliding_windows(units).filter(is_affected)
    reranked = _with_month_end(sales.window_rankings(windows), "last_day")
    unchanged = tables.read_or_empty(
        "rankings", reranked, _get_month_ends(last_days)
    ).filter(~is_affected)
    overwrite_month_partitions(tables, "rankings", reranked.unionByName(unchanged))


def _with_month_end(df: DataFrame, date_column: str) -> DataFrame:
    return df.withColumn("month_end", month_end(date_column))


def _expand_days_by_window(days: set[date], direction: int) -> set[date]:
    """Expand each date to `WINDOW_DAYS` consecutive dates, going forward (1) or backward (-1)."""
    return {
        day + timedelta(direction * offset)
        for day in days
        for offset in range(sales.WINDOW_DAYS)
    }


def _get_month_ends(days: set[date]) -> set[date]:
    return {
        day.replace(day=calendar.monthrange(day.year, day.month)[1]) for day in days
    }


def _is_in_dates(column: str, days: set[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(f"{column} IN ({date_literals})" if days else "false")
