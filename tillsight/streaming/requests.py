"""Streaming segment predictions, product recommendations and scoring metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.dates import hour_start, month_end
from tillsight.operators.recommending import serve_recommendations
from tillsight.operators.scoring import RESPONSE_COLUMNS, UNLABELLED, SegmentModel
from tillsight.operators.similarity import Recommender
from tillsight.plans.scratch import materialize
from tillsight.sources.published import PublishedTables
from tillsight.streaming.firsts import deduplicate_by_keys
from tillsight.streaming.runner import append_to_table, publish_batches
from tillsight.streaming.upserts import merge_month_updates, overwrite_month_partitions


def predict_segments(
    requests: DataFrame, model: SegmentModel, output: str, every: str | None = None
) -> StreamingQuery:
    """Append one response per segment request to a Parquet table, without state or a shuffle."""
    responses = model.answer(requests).selectExpr(
        "request_id", "requested_at", *RESPONSE_COLUMNS
    )
    return append_to_table(responses, output, every)


def recommend_products(
    requests: DataFrame, recommender: Recommender, output: str, every: str | None = None
) -> StreamingQuery:
    """Append the response to each product request to a Parquet table, once per `request_id`.

    A request can be redelivered at any time, so the state store retains every processed ID.
    """
    unique_requests = deduplicate_by_keys(requests, ["request_id"])
    responses = serve_recommendations(
        unique_requests, recommender.lists.drop("similarity")
    )
    return append_to_table(responses, output, every)


def monitor_scoring(
    requests: DataFrame, model: SegmentModel, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_outcomes`: hourly request counts by segment or rejection reason."""
    outcome = F.coalesce("reject_reason", "segment", F.lit(UNLABELLED))
    counts = (
        model.answer(requests)
        .groupBy(
            hour_start("requested_at").alias("hour_start"), outcome.alias("outcome")
        )
        .agg(F.count("*").alias("n_requests"))
    )
    return publish_batches(counts, _upsert_hourly_outcomes, output, every)


def _upsert_hourly_outcomes(counts: DataFrame, tables: PublishedTables) -> None:
    updates = materialize(counts.withColumn("month_end", month_end("hour_start")))
    merged = merge_month_updates(
        tables, "hourly_outcomes", updates, ["hour_start", "outcome"]
    )
    hourly_total = F.sum("n_requests").over(Window.partitionBy("hour_start"))
    shares = merged.withColumn("share", F.col("n_requests") / hourly_total)
    overwrite_month_partitions(tables, "hourly_outcomes", shares)
