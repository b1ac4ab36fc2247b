"""Restate monthly revenue for late-arriving lines, with an audit trail of corrections.

`corrections` holds the revenue each load added to each sales month, and `monthly_totals` the
current totals. Both are partitioned by sales month, and a load overwrites only affected partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_end
from tillsight.jobs.increments import select_line_keys, record_applied, unapplied_lines
from tillsight.operators.cleaning import filter_not_null
from tillsight.plans.concurrency import run_concurrently
from tillsight.plans.scratch import materialize
from tillsight.sources.published import PublishedTables, collect_partition_values


def restate_revenue(lines: DataFrame, output: str) -> PublishedTables:
    """Add unapplied clean lines to monthly revenue. A load may arrive in parts, in any order."""
    tables = PublishedTables(lines.sparkSession, output)
    new_lines = unapplied_lines(filter_not_null(lines, "invoice_ts"), tables)
    new_deltas = materialize(
        new_lines.groupBy(
            month_end("invoice_ts").alias("month_end"),
            month_end("loaded_at").alias("load_month_end"),
        ).agg(F.sum("line_total").alias("revenue_added"))
    )
    affected_months = collect_partition_values(new_deltas, "month_end")
    if tables.version and not affected_months:
        return tables

    all_deltas = new_deltas.union(
        tables.read_or_empty("corrections", new_deltas, affected_months)
    )
    by_load = all_deltas.groupBy("month_end", "load_month_end")
    corrections = by_load.agg(F.sum("revenue_added").alias("revenue_added"))
    restated = {
        "corrections": _with_running_total(corrections),
        "monthly_totals": corrections.groupBy("month_end").agg(
            F.sum("revenue_added").alias("revenue")
        ),
    }
    writes = [
        partial(tables.replace_partitions, *table, "month_end")
        for table in restated.items()
    ]
    run_concurrently(
        tables.spark,
        [*writes, partial(record_applied, select_line_keys(new_lines), tables)],
    )
    return tables.commit()


def _with_running_total(corrections: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("month_end").orderBy("load_month_end")
    return corrections.withColumns(
        {
            "revenue_to_date": F.sum("revenue_added").over(cumulative_window),
            "is_late": F.col("load_month_end") > F.col("month_end"),
        }
    )
