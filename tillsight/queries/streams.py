"""Streaming queries that process all available input and return the stored output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.money import cast_to_double
from tillsight.jobs.training import build_recommendations
from tillsight.operators.catalog import Catalog
from tillsight.plans.scratch import scratch_folder
from tillsight.queries.inputs import read_model_with_advice, read_lines
from tillsight.sources.models import deployed_model, published_recommender
from tillsight.sources.published import PublishedTables
from tillsight.sources.tables import stream_table
from tillsight.streaming import cooccurrence, customers, exports, requests, sales


def stream_predict_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming segment requests with the deployed model."""
    model = read_model_with_advice(spark, data_dir)
    stream_df = stream_table(spark, data_dir, "segment_requests")
    return spark.read.parquet(
        _run_stream_to_completion(requests.predict_segments, stream_df, model)
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streaming product requests and serve them from saved recommendations."""
    tables = build_recommendations(
        read_lines(spark, data_dir), scratch_folder(spark, "lists")
    )
    stream_df = stream_table(spark, data_dir, "product_requests")
    output_dir = _run_stream_to_completion(
        requests.recommend_products, stream_df, published_recommender(tables)
    )
    return spark.read.parquet(output_dir)


def stream_scoring_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming requests per hour by predicted segment or rejection reason."""
    stream_df = stream_table(spark, data_dir, "segment_requests")
    output_dir = _run_stream_to_completion(
        requests.monitor_scoring, stream_df, deployed_model(spark, data_dir)
    )
    return PublishedTables(spark, output_dir).read("hourly_outcomes").drop("month_end")


def stream_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all incoming CSV exports and return the resulting raw table."""
    output_dir = _run_stream_to_completion(
        exports.land_exports, stream_table(spark, data_dir, "export_files")
    )
    return PublishedTables(spark, output_dir).read("raw_lines")


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming invoice lines into line count, units and revenue per day and country."""
    output_dir = _run_stream_to_completion(
        sales.track_daily_sales, stream_table(spark, data_dir, "invoice_lines")
    )
    daily_sales = (
        PublishedTables(spark, output_dir).read("daily_sales").drop("month_end")
    )
    return cast_to_double(daily_sales, "revenue")


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top ten products by units sold over a seven-day window that slides daily."""
    output_dir = _run_stream_to_completion(
        sales.track_top_products, stream_table(spark, data_dir, "invoice_lines")
    )
    return PublishedTables(spark, output_dir).read("rankings").drop("month_end")


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's features and deployed segment from streaming invoice lines."""
    stream_df = stream_table(spark, data_dir, "invoice_lines")
    output_dir = _run_stream_to_completion(
        customers.track_segments, stream_df, deployed_model(spark, data_dir)
    )
    return cast_to_double(
        customers.read_customer_segments(PublishedTables(spark, output_dir)), "monetary"
    )


def stream_centre_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the model from streaming invoice lines and return centroids and shifts per version."""
    stream_df = stream_table(spark, data_dir, "invoice_lines")
    output_dir = _run_stream_to_completion(
        customers.track_centres, stream_df, deployed_model(spark, data_dir)
    )
    return PublishedTables(spark, output_dir).read("centre_history")


def stream_item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared buyers and cosine of catalog products, kept up from arriving invoice lines."""
    catalog = Catalog.most_popular(read_lines(spark, data_dir))
    stream_df = stream_table(spark, data_dir, "invoice_lines")
    output_dir = _run_stream_to_completion(
        cooccurrence.track_shared_buyers, stream_df, catalog
    )
    return cooccurrence.read_item_similarity(PublishedTables(spark, output_dir))


def _run_stream_to_completion(
    start: Callable[..., StreamingQuery], stream_df: DataFrame, *static_inputs: object
) -> str:
    """Stream all available input into a new scratch directory and return its path."""
    output_dir = scratch_folder(stream_df.sparkSession, start.__name__)
    start(stream_df, *static_inputs, output_dir).awaitTermination()
    return output_dir
