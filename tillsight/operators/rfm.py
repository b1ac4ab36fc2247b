"""Recency, frequency and monetary value (RFM) features for customers.

`monetary` stays an exact decimal throughout. Lines are pre-aggregated by invoice to mitigate skew,
so a customer with a large share of all lines is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import (
    days_before,
    timestamp_literal,
    month_end,
    full_days_between,
)
from tillsight.operators.cleaning import filter_not_null
from tillsight.plans.joins import lookup_join
from tillsight.plans.scratch import materialize
from tillsight.plans.series import fill_missing_months

FEATURES = ("recency", "frequency", "monetary")
INVOICE_KEYS = ["customer_id", "invoice_no"]


def collapse_invoices(lines: DataFrame, *extra_keys: Column) -> DataFrame:
    """Pre-aggregate lines by customer, invoice and `extra_keys`, preserving the RFM features."""
    return lines.groupBy(*INVOICE_KEYS, *extra_keys).agg(
        F.max("invoice_ts").alias("invoice_ts"), F.sum("line_total").alias("line_total")
    )


def customer_aggregates() -> list[Column]:
    """Return the per-customer aggregate expressions used to derive the RFM features."""
    return [
        F.max("invoice_ts").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("line_total").alias("monetary"),
    ]


def recency(latest_sale: Column) -> Column:
    """Return the full days from `last_purchase` to the snapshot, one day after the latest sale."""
    return full_days_between(F.col("last_purchase"), latest_sale) + 1


def with_recency(totals: DataFrame, within: str | None = None) -> DataFrame:
    """Add `recency` to materialized totals, using a global snapshot or one per `within` group."""
    if within is None:
        return totals.withColumn(
            "recency", recency(_max_timestamp_literal(totals, "last_purchase"))
        )
    latest_sales = totals.groupBy(within).agg(
        F.max("last_purchase").alias("latest_sale")
    )
    joined = lookup_join(totals, materialize(latest_sales), within)
    return joined.withColumn("recency", recency(F.col("latest_sale"))).drop(
        "latest_sale"
    )


def customer_features(lines: DataFrame, within: str | None = None) -> DataFrame:
    """Compute RFM features per customer, optionally grouped by the non-null column `within`.

    `recency` is null for a customer with no timestamped lines. The input is scanned once, eagerly,
    and the totals are materialized so the result is cheap to reuse.
    """
    keys = [within, "customer_id"] if within else ["customer_id"]
    totals = materialize(lines.groupBy(*keys).agg(*customer_aggregates()))
    return with_recency(totals, within).select(*keys, *FEATURES)


def filter_complete_customers(features: DataFrame) -> DataFrame:
    """Keep customers with all three RFM features, as required for scaling and clustering."""
    return filter_not_null(features, "recency")


def unpivot_features(features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot the RFM features into `(feature, value)` rows with exact decimal values."""
    return features.unpivot(list(keep), list(FEATURES), "feature", "value")


def monthly_snapshots(lines: DataFrame) -> DataFrame:
    """Compute each customer's RFM features as of every month end, from their first active month.

    Uses running totals over active months to avoid a separate aggregation for each month.
    """
    activity = materialize(_monthly_activity(lines))
    latest_per_month = fill_missing_months(
        activity.groupBy("month_end").agg(F.max("last_purchase").alias("latest_sale"))
    )
    window = Window.partitionBy("customer_id").orderBy("month_end")
    cumulative = activity.withColumns(
        {c: F.sum(c).over(window) for c in ("frequency", "monetary")}
    )
    last_month = activity.agg(F.max("month_end")).scalar()
    return (
        fill_missing_months(cumulative, ["customer_id"], until=last_month)
        .join(F.broadcast(latest_per_month), "month_end")
        .withColumn("recency", recency(F.col("latest_sale")))
        .select("month_end", "customer_id", *FEATURES)
    )


def _monthly_activity(lines: DataFrame) -> DataFrame:
    """Aggregate last purchase time, new invoice count and spend per customer and active month."""
    month = month_end("invoice_ts").alias("month_end")
    invoice_months = collapse_invoices(filter_not_null(lines, "invoice_ts"), month)
    first_month = F.min("month_end").over(Window.partitionBy(INVOICE_KEYS))
    is_new = F.isnotnull("invoice_no") & (F.col("month_end") == first_month)
    return (
        invoice_months.withColumn("is_new", is_new)
        .groupBy("customer_id", "month_end")
        .agg(
            F.max("invoice_ts").alias("last_purchase"),
            F.count_if("is_new").alias("frequency"),
            F.sum("line_total").alias("monetary"),
        )
    )


def holdout_cutoff(lines: DataFrame, days: int) -> Column:
    """Return the cutoff timestamp, `days` days before the latest sale."""
    return days_before(_max_timestamp_literal(lines, "invoice_ts"), days)


def history_days(lines: DataFrame, cutoff: Column) -> int:
    """Return the full days from the first sale to the cutoff, or 0 if no sale precedes it."""
    return max(
        lines.agg(full_days_between(F.min("invoice_ts"), cutoff)).first()[0] or 0, 0
    )


def _max_timestamp_literal(df: DataFrame, column: str) -> Column:
    """Collect a column's maximum timestamp as a literal so later jobs do not recompute it."""
    return timestamp_literal(df.selectExpr(f"string(max({column}))").first()[0])
