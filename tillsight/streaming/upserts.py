"""Upsert streaming updates into tables partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillsight.plans.joins import upsert
from tillsight.sources.published import PublishedTables, collect_partition_values


def merge_month_updates(
    tables: PublishedTables, table_name: str, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read only the affected `month_end` partitions and return them with `updates` upserted."""
    if table_name not in tables:
        return updates
    existing = tables.read(
        table_name, collect_partition_values(updates, "month_end")
    ).select(updates.columns)
    return upsert(existing, updates, keys)


def overwrite_month_partitions(
    tables: PublishedTables, table_name: str, df: DataFrame
) -> None:
    """Stage an overwrite of the `month_end` partitions in `df`, rebalanced for even file sizes."""
    tables.replace_partitions(
        table_name, df.hint("rebalance", "month_end"), "month_end"
    )
