"""Cleaning and data quality queries for `invoice_lines`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs.ingest import clean_with_quarantine
from tillsight.operators import quality
from tillsight.plans.scratch import scratch_folder
from tillsight.queries.inputs import read_lines
from tillsight.schemas import SOURCE_COLUMNS
from tillsight.sources.tables import read_table


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid purchases with line totals, quarantining lines with a malformed customer ID."""
    raw_lines = read_table(spark, data_dir, "invoice_lines")
    return clean_with_quarantine(raw_lines, scratch_folder(spark, "cleaning"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and null count of each source column."""
    raw_lines = read_table(spark, data_dir, "invoice_lines")
    return quality.column_profile(raw_lines, list(SOURCE_COLUMNS))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines that are incomplete, malformed, cancelled, non-positive or duplicated."""
    return quality.quality_report(read_table(spark, data_dir, "invoice_lines"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and amount kept, or dropped by each cleaning rule, per load month."""
    return quality.cleaning_funnel(read_table(spark, data_dir, "invoice_lines"))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated raw lines with their first and last load timestamps."""
    return quality.duplicate_lines(read_table(spark, data_dir, "invoice_lines"))


def unusual_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier lines above 50x their product's median quantity or 10x its median price."""
    return quality.unusual_lines(read_lines(spark, data_dir))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shapes of the raw and clean tables and the purchase and similarity matrices."""
    return quality.table_shapes(read_table(spark, data_dir, "invoice_lines"))


def product_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group descriptions connected by shared stock codes to find products with multiple names."""
    return quality.product_name_groups(read_lines(spark, data_dir))
