"""Queries on customer recency, frequency and monetary value (RFM) features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.money import cast_to_double
from tillsight.jobs import rfm_increments
from tillsight.jobs.history import write_snapshots
from tillsight.jobs.returns import analyze_returns
from tillsight.operators import customers, estimates, scaling
from tillsight.operators.lapse import lapse_risk
from tillsight.operators.rfm import FEATURES
from tillsight.plans.scratch import scratch_folder
from tillsight.queries.inputs import (
    FIRST_NEW_LOAD,
    read_customers,
    read_features,
    read_lines,
)
from tillsight.sources.tables import read_table


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's days since last purchase, invoice count and total spend."""
    return cast_to_double(read_features(spark, data_dir), "monetary")


def rfm_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of the first five customers in lexicographic ID order."""
    return customers.preview_customers(rfm(spark, data_dir))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of each feature, excluding frequency and monetary outliers."""
    return customers.feature_histograms(read_features(spark, data_dir))


def spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue share of each customer spend decile, highest spenders first."""
    return customers.spend_deciles(read_features(spark, data_dir))


def net_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's gross spend and spend net of cancellations."""
    return customers.net_spend(read_table(spark, data_dir, "invoice_lines"))


def matched_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cancellations to their original purchases, and save return rates and net features."""
    raw_lines = read_table(spark, data_dir, "invoice_lines")
    return analyze_returns(raw_lines, scratch_folder(spark, "returns")).read(
        "matched_cancellations"
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention rates for customer cohorts defined by month of first purchase."""
    return customers.cohort_retention(read_lines(spark, data_dir))


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and population standard deviation of each feature."""
    return scaling.scaler_table(read_customers(spark, data_dir))


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's features as z-scores."""
    standardized = scaling.standardize(read_customers(spark, data_dir))
    return standardized.select("customer_id", *scaling.Z_COLUMNS)


def log_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's z-scores after log-transforming frequency and monetary."""
    standardized = scaling.standardize_log_features(read_customers(spark, data_dir))
    return standardized.select(
        "customer_id", "log_frequency", "log_monetary", *scaling.Z_COLUMNS
    )


def cap_rfm_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's features, capped at their exact 99th percentiles."""
    capped = customers.cap_outliers(read_customers(spark, data_dir))
    return capped.withColumnsRenamed(
        {feature: f"capped_{feature}" for feature in FEATURES}
    )


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's quintile score (1 to 5) per feature and the combined RFM code."""
    return customers.quintile_scores(read_customers(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of line totals, invoice values and the RFM features."""
    return estimates.value_quantiles(read_lines(spark, data_dir))


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write month-end feature snapshots, partitioned by month, and return them."""
    tables = write_snapshots(
        read_lines(spark, data_dir), scratch_folder(spark, "snapshots")
    )
    return cast_to_double(tables.read("snapshots"), "monetary")


def merge_rfm_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incremental loads into stored state; return features with each row's change type."""
    output_dir = scratch_folder(spark, "customer-state")
    tables = rfm_increments.merge_new_loads(
        read_lines(spark, data_dir), output_dir, FIRST_NEW_LOAD
    )
    return cast_to_double(
        rfm_increments.stored_features(tables, FIRST_NEW_LOAD), "monetary"
    )


def lapse_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted risk of no purchase in the last 90 days, and the outcome."""
    return cast_to_double(lapse_risk(read_lines(spark, data_dir)), "monetary")
