"""Queries that apply the deployed segment model. Inference only; no model is trained here."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.money import cast_to_double
from tillsight.jobs import history, serving
from tillsight.operators import profiles, segment_reports
from tillsight.operators.rfm import FEATURES, monthly_snapshots
from tillsight.operators.scaling import feature_drift
from tillsight.operators.silhouette import silhouette_scores
from tillsight.plans.concurrency import run_concurrently
from tillsight.plans.scratch import scratch_folder
from tillsight.queries.inputs import (
    read_model_with_advice,
    read_lines,
    read_scored_customers,
)
from tillsight.sources.models import ADVICE_TABLE, deployed_model, deployed_scaler
from tillsight.sources.tables import table_path


def predict_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted segment and advice for each request, or its rejection reason."""
    tables = serving.predict_segments(
        spark,
        model=data_dir,
        requests=table_path(data_dir, "segment_requests"),
        output=scratch_folder(spark, "segment-answers"),
        advice=table_path(data_dir, ADVICE_TABLE),
    )
    return tables.read("segment_answers")


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write campaign audiences and return segment and advice per customer with a dated purchase."""
    model = read_model_with_advice(spark, data_dir)
    output_dir = scratch_folder(spark, "audiences")
    return serving.write_audiences(read_lines(spark, data_dir), model, output_dir).drop(
        "audience"
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size, feature means and the label derived from its spend rank."""
    scored = read_scored_customers(spark, data_dir, labelled=False)
    return profiles.with_spend_ranks(profiles.cluster_means(scored))


def rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's rule-based RFM label and the thresholds used to assign it."""
    scored = read_scored_customers(spark, data_dir, labelled=False)
    labelled = profiles.with_rule_labels(profiles.cluster_means(scored))
    return labelled.select("cluster_id", *profiles.RULE_QUANTILES, "rule_label")


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silhouette score per cluster and for the model overall."""
    return silhouette_scores(read_scored_customers(spark, data_dir, labelled=False))


def segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 500 customers per cluster for a scatter plot."""
    scored = read_scored_customers(spark, data_dir)
    points = scored.select("customer_id", *FEATURES, "cluster_id", "segment")
    return cast_to_double(segment_reports.sample_clusters(points), "monetary")


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and buyer counts by current customer segment."""
    members = segment_reports.members(read_scored_customers(spark, data_dir))
    return segment_reports.monthly_revenue(read_lines(spark, data_dir), members)


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top ten products by units sold, with lift relative to all segments."""
    members = segment_reports.members(read_scored_customers(spark, data_dir))
    return segment_reports.top_products(read_lines(spark, data_dir), members)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per month-over-month segment transition, including unchanged segments."""
    return segment_reports.migration(_score_snapshots(spark, data_dir))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest month and return each customer's cluster history (SCD Type 2)."""
    output_dir = scratch_folder(spark, "segment-history")
    tables = history.update_segment_history(
        _score_snapshots(spark, data_dir), output_dir
    )
    return history.read_history(tables)


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in feature means and standard deviations from the training data."""
    scaler = deployed_scaler(spark, data_dir)
    return feature_drift(monthly_snapshots(read_lines(spark, data_dir)), scaler)


def _score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_lines(spark, data_dir)
    model, snapshots = run_concurrently(
        spark,
        [partial(deployed_model, spark, data_dir), partial(monthly_snapshots, lines)],
    )
    return model.segments(snapshots)
