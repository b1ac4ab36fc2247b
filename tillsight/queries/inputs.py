"""Input readers shared by the query modules."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import timestamp_literal
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.rfm import customer_features, filter_complete_customers
from tillsight.operators.scoring import SegmentModel
from tillsight.plans.concurrency import run_concurrently
from tillsight.sources.models import (
    ADVICE_TABLE,
    MODEL_PARTS,
    deployed_model,
    with_advice,
)
from tillsight.sources.tables import read_table, table_path

# Incremental queries treat rows loaded before this date as already stored, and the rest as new.
FIRST_NEW_LOAD = date(2023, 12, 1)
UNLABELLED_MODEL = ("scaler", "centres")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the invoice lines, keeping only valid purchases."""
    return clean_lines(read_table(spark, data_dir, "invoice_lines"))


def is_new_load() -> Column:
    """Return a predicate for lines loaded on or after `FIRST_NEW_LOAD`."""
    return F.col("loaded_at") >= timestamp_literal(FIRST_NEW_LOAD)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency, frequency and monetary features of every customer."""
    return customer_features(read_lines(spark, data_dir))


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of customers with no missing RFM values."""
    return filter_complete_customers(read_features(spark, data_dir))


def read_scored_customers(
    spark: SparkSession, data_dir: str, labelled: bool = True
) -> DataFrame:
    """Score the output of `read_customers` with the deployed model."""
    model_parts = tuple(MODEL_PARTS) if labelled else UNLABELLED_MODEL
    model, customers = run_concurrently(
        spark,
        [
            partial(deployed_model, spark, data_dir, model_parts),
            partial(read_customers, spark, data_dir),
        ],
    )
    return model.score(customers)


def read_model_with_advice(spark: SparkSession, data_dir: str) -> SegmentModel:
    """Load the deployed model with its marketing advice."""
    return with_advice(
        spark, deployed_model(spark, data_dir), table_path(data_dir, ADVICE_TABLE)
    )
