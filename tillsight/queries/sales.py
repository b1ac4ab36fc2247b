"""Queries that aggregate sales by country, product, month and invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.money import cast_to_double
from tillsight.jobs.restatement import restate_revenue
from tillsight.operators import estimates, pricing, sales, stock
from tillsight.plans.scratch import scratch_folder
from tillsight.queries.inputs import is_new_load, read_lines


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by line count."""
    return sales.top_countries(read_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold."""
    return sales.top_products(read_lines(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar month, filling months without sales with zero."""
    return sales.monthly_revenue(read_lines(spark, data_dir))


def country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line, invoice and customer counts, revenue and share of lines per country."""
    return sales.country_sales(read_lines(spark, data_dir))


def quantity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, line count and revenue per product."""
    return sales.product_sales(read_lines(spark, data_dir))


def invoice_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of invoice totals with 30 equal-width bins."""
    return sales.invoice_value_histogram(read_lines(spark, data_dir))


def product_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly units per product with 3-month moving average and month-over-month change."""
    return sales.product_monthly_demand(read_lines(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from its weekly price and share of units sold."""
    return pricing.price_elasticity(read_lines(spark, data_dir))


def stock_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's forecast, planned stock and actual sales for the last four weeks."""
    return stock.stock_plan(read_lines(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and invoices per country by month, by year and overall."""
    return estimates.active_customers(read_lines(spark, data_dir))


def restate_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new loads into stored revenue and return each load's contribution to each month."""
    lines = read_lines(spark, data_dir)
    output_dir = scratch_folder(spark, "restated-revenue")
    restate_revenue(lines.filter(~is_new_load()), output_dir)
    corrections = restate_revenue(lines.filter(is_new_load()), output_dir).read(
        "corrections"
    )
    return cast_to_double(corrections, "revenue_added", "revenue_to_date")
