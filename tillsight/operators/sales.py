"""Sales aggregations over clean lines by country, product, month, invoice and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_end
from tillsight.operators.cleaning import filter_not_null
from tillsight.operators.histogram import BINS, histograms
from tillsight.plans.ranking import top_per_group, top_ranked
from tillsight.plans.scratch import materialize
from tillsight.plans.series import fill_missing_months
from tillsight.plans.tasks import repartition_by_keys

TOP_N = 10
WINDOW_DAYS = 7


def _revenue() -> Column:
    return F.sum("line_total").cast("double").alias("revenue")


def line_counts(lines: DataFrame, column: str) -> DataFrame:
    """Count the lines for each non-null value of a column."""
    return (
        filter_not_null(lines, column)
        .groupBy(column)
        .agg(F.count("*").alias("n_lines"))
    )


def top_countries(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top `n` countries by line count, breaking ties by name."""
    return top_ranked(line_counts(lines, "country"), [F.desc("n_lines"), "country"], n)


def country_sales(lines: DataFrame) -> DataFrame:
    """Aggregate line count, distinct invoices and customers, revenue and line share by country."""
    # Two distinct counts expand the input rows, so pre-aggregate by invoice first.
    invoices = (
        filter_not_null(lines, "country")
        .groupBy("country", "invoice_no", "customer_id")
        .agg(F.count("*").alias("n_lines"), F.sum("line_total").alias("line_total"))
    )
    country_totals = materialize(
        invoices.groupBy("country").agg(
            F.sum("n_lines").alias("n_lines"),
            F.count_distinct("invoice_no").alias("n_invoices"),
            F.count_distinct("customer_id").alias("n_customers"),
            _revenue(),
        )
    )
    total_lines = country_totals.agg(F.sum("n_lines")).scalar()
    return country_totals.withColumn("line_share", F.col("n_lines") / total_lines)


def product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate units, line count and revenue by product description, ignoring stock code."""
    return (
        filter_not_null(lines, "description")
        .groupBy("description")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.count("*").alias("n_lines"),
            _revenue(),
        )
    )


def top_products(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top `n` products by units sold, breaking ties by name."""
    units = product_sales(lines).select("description", "quantity")
    return top_ranked(units, [F.desc("quantity"), "description"], n)


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue from the first sale to the last, filling missing months with 0."""
    by_month = filter_not_null(lines, "invoice_ts").groupBy(
        month_end("invoice_ts").alias("month_end")
    )
    return fill_missing_months(by_month.agg(_revenue()), zeroed=["revenue"])


def monthly_spend(lines: DataFrame) -> DataFrame:
    """Compute exact `revenue` per customer and active month."""
    return (
        filter_not_null(lines, "invoice_ts")
        .groupBy("customer_id", month_end("invoice_ts").alias("month_end"))
        .agg(F.sum("line_total").alias("revenue"))
    )


def product_monthly_demand(lines: DataFrame) -> DataFrame:
    """Compute each product's gap-filled monthly units, 3-month moving average and monthly change."""
    monthly_units = (
        filter_not_null(lines, "description", "invoice_ts")
        .groupBy("description", month_end("invoice_ts").alias("month_end"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    window = Window.partitionBy("description").orderBy("month_end")
    return fill_missing_months(
        monthly_units, ["description"], zeroed=["quantity"]
    ).withColumns(
        {
            "avg_quantity_3m": F.avg("quantity").over(window.rowsBetween(-2, 0)),
            "quantity_change": F.col("quantity") - F.lag("quantity").over(window),
        }
    )


def invoice_values(lines: DataFrame) -> DataFrame:
    """Compute the exact `invoice_value` for each invoice number."""
    by_invoice = filter_not_null(lines, "invoice_no").groupBy("invoice_no")
    return by_invoice.agg(F.sum("line_total").alias("invoice_value"))


def invoice_value_histogram(lines: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute a histogram of invoice values."""
    values = materialize(invoice_values(lines).select("invoice_value"))
    binned = histograms(values, {"invoice_value": F.col("invoice_value")}, bins)
    return binned.drop("feature").withColumnRenamed("count", "n_invoices")


def daily_country_sales(lines: DataFrame) -> DataFrame:
    """Aggregate line count, units and exact revenue by day and country."""
    return (
        filter_not_null(lines, "invoice_ts", "country")
        .groupBy(F.col("invoice_ts").cast("date").alias("sale_date"), "country")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("line_total").alias("revenue"),
        )
    )


def daily_product_units(lines: DataFrame) -> DataFrame:
    """Sum units sold by day and product."""
    return (
        filter_not_null(lines, "invoice_ts", "description")
        .groupBy(F.col("invoice_ts").cast("date").alias("sale_date"), "description")
        .agg(F.sum("quantity").alias("quantity"))
    )


def explode_sliding_windows(daily: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Explode each daily product row into the sliding windows containing it, keyed by `last_day`.

    Repartitions before exploding to reduce the shuffle. Skew is bounded at one row per product-day.
    """
    window_ends = F.array(*(F.date_add("sale_date", offset) for offset in range(days)))
    return repartition_by_keys(daily, "description").withColumn(
        "last_day", F.explode(window_ends)
    )


def window_rankings(windowed_units: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top `n` products by units sold in each sliding window, breaking ties by name."""
    by_window_product = windowed_units.groupBy("last_day", "description")
    units = by_window_product.agg(F.sum("quantity").alias("quantity"))
    ranked = top_per_group(units, ["last_day"], [F.desc("quantity"), "description"], n)
    return ranked.select("last_day", "rank", "description", "quantity")
