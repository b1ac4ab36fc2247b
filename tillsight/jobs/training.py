"""Training jobs. Each publishes its tables atomically, so serving never reads a partial model."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.errors import TooFewPointsError
from tillsight.functions.money import cast_to_double
from tillsight.operators import segmentation, selection
from tillsight.operators.assortment import sized_recommender
from tillsight.operators.catalog import CATALOG_SIZE
from tillsight.operators.profiles import (
    cluster_means,
    with_rule_labels,
    with_spend_ranks,
)
from tillsight.operators.rfm import customer_features, filter_complete_customers
from tillsight.operators.scaling import Z_COLUMNS
from tillsight.operators.scoring import SegmentModel
from tillsight.operators.similarity import LIST_LENGTH
from tillsight.plans.concurrency import run_concurrently
from tillsight.sources.models import build_model_tables, build_recommender_tables
from tillsight.sources.published import PublishedTables, publish

log = logging.getLogger(__name__)


def train_segment_model(lines: DataFrame, output: str) -> PublishedTables:
    """Fit the segment model and publish `scaler`, `centres`, `labels` and `cluster_report`."""
    features = customer_features(lines)
    model = segmentation.train_model(filter_complete_customers(features))
    return publish(output, build_fitted_tables(features, model))


def segment_customers(lines: DataFrame, output: str) -> PublishedTables:
    """Publish the `train_segment_model` tables plus each customer's segment from the same fit."""
    features = customer_features(lines)
    model = segmentation.train_model(filter_complete_customers(features))
    segments = {
        "customer_segments": cast_to_double(model.segments(features), "monetary")
    }
    tables = publish(output, build_fitted_tables(features, model) | segments)
    log_clusters(tables)
    return tables


def build_recommendations(
    lines: DataFrame,
    output: str,
    list_length: int = LIST_LENGTH,
    catalog_size: int | None = CATALOG_SIZE,
) -> PublishedTables:
    """Publish `recommendations` and their `catalog`. `catalog_size=None` includes all products."""
    return publish(
        output,
        build_recommender_tables(sized_recommender(lines, catalog_size, list_length)),
    )


def train(
    lines: DataFrame,
    output: str,
    list_length: int = LIST_LENGTH,
    catalog_size: int | None = CATALOG_SIZE,
) -> PublishedTables:
    """Publish all serving artifacts (segment model and recommendation lists) as one version."""

    def build_segment_tables() -> dict[str, DataFrame]:
        model = segmentation.train_model(
            filter_complete_customers(customer_features(lines))
        )
        return build_model_tables(lines.sparkSession, model)

    build_recommender = partial(sized_recommender, lines, catalog_size, list_length)
    segment_tables, recommender = run_concurrently(
        lines.sparkSession, [build_segment_tables, build_recommender]
    )
    return publish(output, segment_tables | build_recommender_tables(recommender))


def choose_k(lines: DataFrame, output: str) -> DataFrame:
    """Compare cluster counts, publish the best model if any, and return the comparison report."""
    result = selection.choose_k(filter_complete_customers(customer_features(lines)))
    if result.model:
        publish(output, build_model_tables(lines.sparkSession, result.model))
    return result.report


def train_best_model(lines: DataFrame, output: str) -> PublishedTables:
    """Publish the model selected by `choose_k` and a `cluster_report` with its `silhouette`."""
    features = customer_features(lines)
    result = selection.choose_k(filter_complete_customers(features))
    if result.model is None:
        raise TooFewPointsError(
            "choosing a model needs three customers with different features"
        )
    tables = build_fitted_tables(features, result.model)
    scores = result.report.filter("is_best").select("cluster_id", "silhouette")
    tables["cluster_report"] = tables["cluster_report"].join(scores, "cluster_id")
    return publish(output, tables)


def refine_centres(lines: DataFrame, model: SegmentModel, output: str) -> DataFrame:
    """Publish a copy of `model` with centres refitted to current customers; return their shifts."""
    result = segmentation.refine_centres(
        filter_complete_customers(customer_features(lines)), model
    )
    publish(output, build_model_tables(lines.sparkSession, result.model))
    return result.report


def build_fitted_tables(
    features: DataFrame, model: SegmentModel
) -> dict[str, DataFrame]:
    """Build the model tables and `cluster_report` (sizes, means, inertia and both label sets)."""
    inertia = F.expr("sum(distance * distance) AS inertia")
    means = cluster_means(
        model.score(filter_complete_customers(features)), extra=[inertia]
    )
    model_tables = build_model_tables(features.sparkSession, model)
    centres = join_centre_labels(model_tables["centres"], model_tables["labels"])
    report = centres.join(with_rule_labels(with_spend_ranks(means)), "cluster_id")
    return {"cluster_report": report} | model_tables


def join_centre_labels(centres: DataFrame, labels: DataFrame) -> DataFrame:
    """Join cluster centres to their labels, with one column per scaled feature."""
    coordinates = (
        F.col("centre")[axis].alias(name) for axis, name in enumerate(Z_COLUMNS)
    )
    return centres.join(labels, "cluster_id", "left").select(
        "cluster_id", "segment", *coordinates
    )


def log_clusters(tables: PublishedTables) -> None:
    """Log the published `cluster_report`, one line per cluster."""
    if log.isEnabledFor(logging.INFO):
        for cluster in tables.read("cluster_report").orderBy("cluster_id").collect():
            log.info("%s", cluster.asDict())
