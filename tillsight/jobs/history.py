"""Month-end customer history: feature snapshots and segment validity periods (SCD Type 2).

The segment history is split into two tables. `closed_periods` is append-only and `open_periods`
has one row per customer, so the cost of merging a month is independent of the history's length.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.rfm import monthly_snapshots
from tillsight.operators.segment_reports import validity_periods
from tillsight.plans.concurrency import run_concurrently
from tillsight.plans.scratch import materialize
from tillsight.sources.published import PublishedTables, collect_partition_values

MEMBERSHIP_COLUMNS = ["month_end", "customer_id", "cluster_id", "segment"]


def write_snapshots(
    lines: DataFrame, output: str, months: Sequence[date] | None = None
) -> PublishedTables:
    """Publish `snapshots` for all months, or overwrite only the given month-end partitions."""
    tables = PublishedTables(lines.sparkSession, output)
    snapshots = monthly_snapshots(lines)
    if months is None:
        tables.write("snapshots", snapshots, "month_end")
    else:
        tables.clear_partitions("snapshots", months)
        tables.append(
            "snapshots", snapshots.filter(F.col("month_end").isin(*months)), "month_end"
        )
    return tables.commit()


def update_segment_history(scored_snapshots: DataFrame, output: str) -> PublishedTables:
    """Merge new months into the history: backfill earlier ones in one batch, then the latest."""
    tables = PublishedTables(scored_snapshots.sparkSession, output)
    memberships = materialize(scored_snapshots.select(MEMBERSHIP_COLUMNS))
    for through in collect_partition_values(memberships, "month_end")[-2:] or [
        date.min
    ]:
        merge_months(memberships, tables, through)
    return tables


def merge_months(
    scored_snapshots: DataFrame, tables: PublishedTables, through: date
) -> None:
    """Close and open validity periods up to month end `through`, skipping merged months."""
    merged_through = tables.notes.get("merged_through")
    if merged_through and through <= date.fromisoformat(merged_through):
        return
    memberships = scored_snapshots.select(MEMBERSHIP_COLUMNS).filter(
        f"month_end <= DATE '{through}'"
    )
    if merged_through:
        open_periods = tables.read("open_periods").withColumnRenamed(
            "valid_from", "month_end"
        )
        memberships = memberships.filter(f"month_end > DATE '{merged_through}'").union(
            open_periods[MEMBERSHIP_COLUMNS]
        )
    periods = materialize(validity_periods(memberships))
    writes = [
        lambda: tables.append("closed_periods", periods.filter("NOT is_current")),
        lambda: tables.write("open_periods", periods.filter("is_current")),
    ]
    run_concurrently(tables.spark, writes)
    tables.notes["merged_through"] = str(through)
    tables.commit()


def read_history(tables: PublishedTables) -> DataFrame:
    """Return all validity periods, both closed and open."""
    return tables.read("closed_periods").unionByName(tables.read("open_periods"))
