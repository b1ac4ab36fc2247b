"""Update customer features, segments and cluster centres from a stream of raw invoice lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.operators.cleaning import clean_lines, filter_not_null
from tillsight.operators.kmeans import KMeansSettings
from tillsight.operators.rfm import (
    FEATURES,
    INVOICE_KEYS,
    filter_complete_customers,
    with_recency,
)
from tillsight.operators.scoring import SegmentModel, lookup_text
from tillsight.operators.segmentation import refine_centres
from tillsight.plans.scratch import materialize
from tillsight.sources.models import build_model_tables, published_model
from tillsight.sources.published import PublishedTables
from tillsight.streaming.firsts import deduplicate_by_keys
from tillsight.streaming.runner import publish_batches

TOTAL_COLUMNS = ("last_purchase", "frequency", "monetary")
SINGLE_ITERATION_SETTINGS = KMeansSettings(max_iterations=1)


def track_segments(
    raw: DataFrame, model: SegmentModel, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the `customers` totals alongside the model. Each batch upserts only its buyers."""
    process_batch = partial(_upsert_customers, model=model)
    return publish_batches(compute_running_totals(raw), process_batch, output, every)


def read_customer_segments(tables: PublishedTables) -> DataFrame:
    """Return each customer's current features and segment. Recency grows for inactive customers."""
    features = _read_current_features(tables).select("customer_id", *FEATURES)
    return published_model(tables).segments(features)


def track_centres(
    raw: DataFrame, model: SegmentModel, output: str, every: str | None = None
) -> StreamingQuery:
    """Publish a new version of `model` with updated cluster centres after each batch.

    Each version applies one Lloyd iteration to the previous one and keeps the scaler, cluster ids
    and labels. All customers are used, since those in a batch have just purchased and would bias
    every centre towards low recency. `centre_history` records each version's centres and shifts.
    """
    return publish_batches(
        compute_running_totals(raw),
        partial(_update_centres, model=model),
        output,
        every,
    )


def compute_running_totals(raw: DataFrame) -> DataFrame:
    """Stream each customer's running `last_purchase`, `frequency` and `monetary` aggregates.

    State is keyed per invoice rather than held as a set per customer, so a very large account is
    spread across all partitions instead of causing skew.
    """
    lines = clean_lines(raw)
    invoices = deduplicate_by_keys(
        filter_not_null(lines, "invoice_no").select(INVOICE_KEYS), INVOICE_KEYS
    )
    spend = lines.select("customer_id", "invoice_ts", "line_total")
    return (
        spend.unionByName(invoices, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_ts").alias("last_purchase"),
            F.count("invoice_no").alias("frequency"),
            F.sum("line_total").alias("monetary"),
        )
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return each customer's latest totals. They never decrease, so the maximum is the latest."""
    return totals.groupBy("customer_id").agg(
        *(F.max(name).alias(name) for name in TOTAL_COLUMNS)
    )


def _read_current_features(tables: PublishedTables) -> DataFrame:
    return with_recency(materialize(_get_latest_totals(tables.read("customers"))))


def _upsert_customers(
    updated: DataFrame, tables: PublishedTables, model: SegmentModel
) -> None:
    tables.append("customers", updated, fold=_get_latest_totals)
    if tables.notes.get("model") != repr(model):
        tables.write_all(build_model_tables(tables.spark, model))
        tables.notes["model"] = repr(model)


def _update_centres(
    updated: DataFrame, tables: PublishedTables, model: SegmentModel
) -> None:
    tables.append("customers", updated, fold=_get_latest_totals)
    latest_model = published_model(tables) if "centres" in tables else model
    refined = refine_centres(
        filter_complete_customers(_read_current_features(tables)),
        latest_model,
        SINGLE_ITERATION_SETTINGS,
    )
    history = refined.report.select(
        F.lit(tables.version + 1).cast("long").alias("version"),
        "cluster_id",
        lookup_text("cluster_id", latest_model.labels).alias("segment"),
        *refined.report.drop("cluster_id").columns,
    )
    tables.write_all(build_model_tables(tables.spark, refined.model))
    tables.append("centre_history", history.coalesce(1))
