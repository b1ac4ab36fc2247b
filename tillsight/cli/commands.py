"""CLI commands. Each reads its input paths and runs a batch job or a streaming query."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillsight.errors import TillsightError
from tillsight.jobs import (
    analysis,
    export_upsert,
    history,
    ingest,
    list_refresh,
    restatement,
    returns,
    rfm_increments,
    serving,
    training,
)
from tillsight.operators.catalog import CATALOG_SIZE, MAX_CATALOG_SIZE, Catalog
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.rfm import monthly_snapshots
from tillsight.operators.similarity import LIST_LENGTH, similar_items
from tillsight.queries.index import QUERIES
from tillsight.sources.exports import read_export_folder
from tillsight.sources.models import load_model, published_recommender, with_advice
from tillsight.sources.published import PublishedTables, publish
from tillsight.sources.tables import read_input, stream_input
from tillsight.streaming import cooccurrence, customers, sales
from tillsight.streaming import exports as export_streams
from tillsight.streaming import requests as request_streams

MAX_DISPLAY_ROWS = 60


def analyze(
    spark: SparkSession,
    exports: str,
    output: str,
    strict: bool = False,
    time_format: str | None = None,
) -> PublishedTables:
    """Run the whole analysis, from CSV exports to summaries, segments and recommendations."""
    return analysis.run_analysis(
        _read_deliveries(spark, exports), output, strict, time_format
    )


def land_exports(spark: SparkSession, exports: str, output: str) -> PublishedTables:
    """Ingest CSV exports into the raw and quarantine tables."""
    return ingest.land_exports(_read_deliveries(spark, exports), output)


def clean_exports(
    spark: SparkSession,
    exports: str,
    output: str,
    strict: bool = False,
    time_format: str | None = None,
) -> PublishedTables:
    """Overwrite the clean lines table from the current CSV exports."""
    return ingest.clean_exports(
        _read_deliveries(spark, exports), output, strict, time_format
    )


def upsert_exports(
    spark: SparkSession, exports: str, output: str, time_format: str | None = None
) -> PublishedTables:
    """Upsert new and redelivered CSV exports into the clean lines table."""
    return export_upsert.upsert_exports(
        _read_deliveries(spark, exports), output, time_format
    )


def train(
    spark: SparkSession,
    purchases: str,
    output: str,
    list_length: int = LIST_LENGTH,
    catalog_size: int | None = CATALOG_SIZE,
) -> PublishedTables:
    """Train the segment model and build the recommendation lists for serving."""
    return training.train(
        _read_purchases(spark, purchases), output, list_length, catalog_size
    )


def segment_customers(
    spark: SparkSession, purchases: str, output: str
) -> PublishedTables:
    """Train the segment model and assign every customer to a segment."""
    return training.segment_customers(_read_purchases(spark, purchases), output)


def choose_k(spark: SparkSession, purchases: str, output: str) -> None:
    """Evaluate k from 2 to 10 and save the labelled model with the best silhouette score."""
    _show(training.choose_k(_read_purchases(spark, purchases), output))


def refine_centres(
    spark: SparkSession, purchases: str, model: str, output: str
) -> None:
    """Save a copy of a model with its cluster centres refitted to the current customers."""
    _show(
        training.refine_centres(
            _read_purchases(spark, purchases), load_model(spark, model), output
        )
    )


def build_lists(
    spark: SparkSession,
    purchases: str,
    output: str,
    list_length: int = LIST_LENGTH,
    catalog_size: int | None = CATALOG_SIZE,
) -> PublishedTables:
    """Compute and save the recommendation lists and their catalog."""
    lines_df = _read_purchases(spark, purchases)
    return training.build_recommendations(lines_df, output, list_length, catalog_size)


def refresh_lists(
    spark: SparkSession,
    lines: str,
    lists: str,
    list_length: int = LIST_LENGTH,
    catalog_size: int | None = CATALOG_SIZE,
    by_file: bool = False,
) -> None:
    """Refresh saved recommendations from newly loaded lines and count the changed entries."""
    if catalog_size is None or catalog_size > MAX_CATALOG_SIZE:
        raise TillsightError(
            f"use build-lists for more than {MAX_CATALOG_SIZE} products"
        )
    lines_df = _read_and_clean_lines(spark, lines, by_file)
    changes_df = list_refresh.refresh_recommendations(
        lines_df, lists, list_length, catalog_size
    )
    _show(changes_df.groupBy("change").count())


def similar_to(spark: SparkSession, purchases: str, product: str) -> None:
    """Show the products most similar to a given product, without using precomputed lists."""
    lines_df = _read_purchases(spark, purchases)
    _show(similar_items(lines_df, Catalog.most_popular(lines_df), product))


def audiences(
    spark: SparkSession,
    purchases: str,
    model: str,
    output: str,
    advice: str | None = None,
) -> None:
    """Write a campaign audience for each segment of a saved model."""
    segment_model = with_advice(spark, load_model(spark, model), advice)
    audiences_df = serving.write_audiences(
        _read_purchases(spark, purchases), segment_model, output
    )
    _show(audiences_df.groupBy("audience").count())


def analyze_returns(spark: SparkSession, lines: str, output: str) -> PublishedTables:
    """Match cancellations to purchases, and derive return rates and features net of returns."""
    return returns.analyze_returns(read_input(spark, lines, "invoice_lines"), output)


def merge_features(
    spark: SparkSession,
    lines: str,
    output: str,
    base_before: date,
    by_file: bool = False,
) -> PublishedTables:
    """Merge newly loaded lines into the stored customer features."""
    return rfm_increments.merge_new_loads(
        _read_and_clean_lines(spark, lines, by_file), output, base_before
    )


def restate_revenue(
    spark: SparkSession, lines: str, output: str, by_file: bool = False
) -> PublishedTables:
    """Merge monthly loads into the stored revenue, and record each correction."""
    return restatement.restate_revenue(
        _read_and_clean_lines(spark, lines, by_file), output
    )


def snapshots(
    spark: SparkSession,
    purchases: str,
    output: str,
    months: Sequence[date] | None = None,
) -> PublishedTables:
    """Write month-end snapshots of the customer features."""
    return history.write_snapshots(_read_purchases(spark, purchases), output, months)


def segment_history(
    spark: SparkSession, purchases: str, model: str, output: str
) -> PublishedTables:
    """Merge new months into each customer's segment history."""
    scored_df = load_model(spark, model).segments(
        monthly_snapshots(_read_purchases(spark, purchases))
    )
    return history.update_segment_history(scored_df, output)


def stream_exports(
    spark: SparkSession, exports: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Stream incoming CSV exports into the raw table."""
    if not _is_parquet_path(exports):
        return export_streams.ingest_folder(spark, exports, output, every)
    return export_streams.land_exports(
        stream_input(spark, exports, "export_files"), output, every
    )


def stream_predictions(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    advice: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Score a stream of segment requests."""
    segment_model = with_advice(spark, load_model(spark, model), advice)
    requests_df = stream_input(spark, requests, "segment_requests")
    return request_streams.predict_segments(requests_df, segment_model, output, every)


def stream_monitor(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Count scoring outcomes per hour for a stream of segment requests."""
    requests_df = stream_input(spark, requests, "segment_requests")
    return request_streams.monitor_scoring(
        requests_df, load_model(spark, model), output, every
    )


def stream_lookups(
    spark: SparkSession,
    requests: str,
    lists: str,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Look up saved recommendations for a stream of product requests."""
    recommender = published_recommender(PublishedTables(spark, lists))
    requests_df = stream_input(spark, requests, "product_requests")
    return request_streams.recommend_products(requests_df, recommender, output, every)


def stream_daily_sales(
    spark: SparkSession, lines: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate sales by day and country."""
    return sales.track_daily_sales(_stream_invoice_lines(spark, lines), output, every)


def stream_top_products(
    spark: SparkSession, lines: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally rank the top-selling products in each seven-day sliding window."""
    return sales.track_top_products(_stream_invoice_lines(spark, lines), output, every)


def stream_segments(
    spark: SparkSession, lines: str, model: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each customer's features and segment."""
    segment_model = load_model(spark, model)
    return customers.track_segments(
        _stream_invoice_lines(spark, lines), segment_model, output, every
    )


def current_segments(spark: SparkSession, tracked: str, output: str) -> PublishedTables:
    """Write each customer's latest features and segment from the stream-segments output."""
    segments_df = customers.read_customer_segments(PublishedTables(spark, tracked))
    return publish(output, {"customer_segments": segments_df})


def stream_centres(
    spark: SparkSession, lines: str, model: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update a model's cluster centres and publish each new version."""
    segment_model = load_model(spark, model)
    return customers.track_centres(
        _stream_invoice_lines(spark, lines), segment_model, output, every
    )


def stream_shared_buyers(
    spark: SparkSession, lines: str, lists: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Keep the shared buyers of a saved catalog's products current."""
    catalog = Catalog.of(published_recommender(PublishedTables(spark, lists)).catalog)
    return cooccurrence.track_shared_buyers(
        _stream_invoice_lines(spark, lines), catalog, output, every
    )


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> PublishedTables | None:
    """Run a predefined query, and publish its result or show its first rows."""
    result_df = QUERIES[name](spark, data)
    return publish(output, {name: result_df}) if output else _show(result_df)


def compact(spark: SparkSession, output: str, table: str) -> PublishedTables:
    """Compact a table fragmented by many small appends. Stop its stream first."""
    tables = PublishedTables(spark, output)
    tables.compact(table)
    return tables.commit()


def unused_folders(spark: SparkSession, output: str, versions_kept: int = 2) -> None:
    """List the folders referenced only by old versions. Nothing is deleted."""
    for folder in PublishedTables(spark, output).unused_folders(versions_kept):
        print(folder)


COMMANDS: dict[str, Callable] = {
    command.__name__.replace("_", "-"): command
    for command in (
        analyze,
        land_exports,
        clean_exports,
        upsert_exports,
        train,
        segment_customers,
        choose_k,
        refine_centres,
        build_lists,
        refresh_lists,
        similar_to,
        serving.serve,
        serving.predict_segments,
        serving.look_up_products,
        audiences,
        analyze_returns,
        merge_features,
        restate_revenue,
        snapshots,
        segment_history,
        stream_exports,
        stream_predictions,
        stream_monitor,
        stream_lookups,
        stream_daily_sales,
        stream_top_products,
        stream_segments,
        current_segments,
        stream_centres,
        stream_shared_buyers,
        query,
        compact,
        unused_folders,
    )
}


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    if _is_parquet_path(path):
        return read_input(spark, path, "export_files")
    return read_export_folder(spark, path)


def _read_and_clean_lines(
    spark: SparkSession, path: str, by_file: bool = False
) -> DataFrame:
    raw_df = read_input(spark, path, "invoice_lines")
    return clean_lines(raw_df.select("*", "_metadata.file_path") if by_file else raw_df)


def _read_purchases(spark: SparkSession, path: str) -> DataFrame:
    tables = PublishedTables(spark, path)
    if export_upsert.LINES_TABLE in tables:
        return export_upsert.read_current_lines(tables)
    return (
        tables.read("clean_lines")
        if tables.version
        else _read_and_clean_lines(spark, path)
    )


def _stream_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    return stream_input(spark, path, "invoice_lines")


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
