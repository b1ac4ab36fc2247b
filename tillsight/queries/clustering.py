"""Queries that fit new customer clustering models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.money import cast_to_double
from tillsight.jobs import serving, training
from tillsight.operators import hierarchy, segmentation, selection
from tillsight.operators.cleaning import filter_not_null
from tillsight.operators.density import density_clusters
from tillsight.operators.rfm import (
    FEATURES,
    customer_features,
    filter_complete_customers,
)
from tillsight.operators.scaling import standardize
from tillsight.operators.segment_reports import agreement
from tillsight.plans.scratch import scratch_folder
from tillsight.queries.inputs import UNLABELLED_MODEL, read_customers, read_lines
from tillsight.sources.models import ADVICE_TABLE, deployed_model
from tillsight.sources.tables import table_path


def train_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a four-segment model; return its saved centres, labels and cluster profiles."""
    output_dir = scratch_folder(spark, "segment-model")
    tables = training.train_segment_model(read_lines(spark, data_dir), output_dir)
    mean_cols = (f"avg_{feature}" for feature in FEATURES)
    profile = tables.read("cluster_report").select(
        "cluster_id", "n_customers", *mean_cols, "inertia"
    )
    centres = training.join_centre_labels(tables.read("centres"), tables.read("labels"))
    return centres.join(profile, "cluster_id")


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new model, then save and return each customer's features and segment."""
    output_dir = scratch_folder(spark, "customer-segments")
    tables = training.segment_customers(read_lines(spark, data_dir), output_dir)
    return cast_to_double(tables.read("customer_segments"), "monetary")


def train_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all models, then score the segment requests using the saved artifacts."""
    model_dir = scratch_folder(spark, "trained")
    training.train(read_lines(spark, data_dir), model_dir)
    predictions = serving.serve(
        spark,
        model_dir,
        segment_requests=table_path(data_dir, "segment_requests"),
        output=scratch_folder(spark, "segment-answers"),
        advice=table_path(data_dir, ADVICE_TABLE),
    )
    return predictions.read("segment_answers")


def segment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customers and spend that would move between segments after retraining."""
    deployed = deployed_model(spark, data_dir)
    customers = read_customers(spark, data_dir)
    return agreement(customers, deployed, candidate=segmentation.train_model(customers))


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia for k = 1 to 10. Once the curve flattens, more clusters add little."""
    return selection.elbow_curve(read_customers(spark, data_dir))


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres, inertia and silhouette score for k = 2 to 10, and save the best model."""
    return training.choose_k(
        read_lines(spark, data_dir), scratch_folder(spark, "best-k")
    )


def serve_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled clusters of the best-separated model with their request counts."""
    model_tables = training.train_best_model(
        read_lines(spark, data_dir), scratch_folder(spark, "best")
    )
    requests_path, advice_path = (
        table_path(data_dir, name) for name in ("segment_requests", ADVICE_TABLE)
    )
    output_dir = scratch_folder(spark, "segment-answers")
    predictions = serving.predict_segments(
        spark, model_tables.location, requests_path, output_dir, advice_path
    )
    return serving.summarize_deployed_clusters(model_tables, predictions, advice_path)


def segment_customers_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four segments on log-transformed features for more balanced cluster sizes."""
    return cast_to_double(
        segmentation.segment_on_log_features(read_customers(spark, data_dir)),
        "monetary",
    )


def segment_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four segments per country, using that country's own features, scaler and model."""
    features = customer_features(
        filter_not_null(read_lines(spark, data_dir), "country"), within="country"
    )
    return cast_to_double(
        segmentation.segment_per_group(filter_complete_customers(features), "country"),
        "monetary",
    )


def hierarchical_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a cluster at nested levels of two, four and eight clusters."""
    return hierarchy.nested_segments(read_customers(spark, data_dir))


def density_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN on the standardized features to find customer clusters and noise points."""
    return density_clusters(standardize(read_customers(spark, data_dir)))


def refine_deployed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on current customers, warm-starting from the deployed centres, and save a new model."""
    model = deployed_model(spark, data_dir, UNLABELLED_MODEL)
    output_dir = scratch_folder(spark, "refined-model")
    return training.refine_centres(read_lines(spark, data_dir), model, output_dir)
