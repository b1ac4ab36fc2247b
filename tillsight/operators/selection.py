"""Select the number of clusters for segmenting dated customers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import kmeans
from tillsight.operators.kmeans import (
    DEFAULT_SETTINGS,
    Clustering,
    KMeansSettings,
    as_points,
)
from tillsight.operators.profiles import (
    SEGMENT_NAMES,
    cluster_means,
    with_rule_labels,
    with_spend_ranks,
)
from tillsight.operators.scaling import SPEND_AXIS, Z_COLUMNS, Scaler, standardize
from tillsight.operators.scoring import SegmentModel
from tillsight.operators.segmentation import ModelSearchResult, build_spend_ranked_model
from tillsight.operators.silhouette import silhouette_scores
from tillsight.schemas import create_small_dataframe

MAX_K = 10
ELBOW_COLUMNS = {"k": "bigint", "inertia": "double", "n_customers": "bigint"}
K_SELECTION_COLUMNS = {
    "k": "bigint",
    "cluster_id": "bigint",
    **dict.fromkeys(Z_COLUMNS, "double"),
    "n_customers": "bigint",
    "inertia": "double",
    "silhouette": "double",
    "is_best": "boolean",
}


def elbow_curve(
    customers: DataFrame,
    max_k: int = MAX_K,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the inertia of the best fit for each k from 1 to `max_k`."""
    fits = kmeans.fit_many(
        as_points(standardize(customers)), range(1, max_k + 1), settings
    )
    return _build_elbow_curve(customers.sparkSession, fits)


def train_with_elbow_curve(
    customers: DataFrame,
    labels: Sequence[str] = SEGMENT_NAMES,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> ModelSearchResult:
    """Train the segment model and compute the elbow curve in the same passes over the data."""
    scaler = Scaler.fit(customers)
    k_values = range(1, max(MAX_K, len(labels)) + 1)
    fits = kmeans.fit_many(as_points(scaler.standardize(customers)), k_values, settings)
    model = build_spend_ranked_model(
        scaler, kmeans.get_clustering_for_k(fits, len(labels)), labels
    )
    return ModelSearchResult(model, _build_elbow_curve(customers.sparkSession, fits))


def choose_k(
    customers: DataFrame,
    max_k: int = MAX_K,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> ModelSearchResult:
    """Fit 2 to `max_k` clusters and label the fit with the best silhouette (smallest k on ties).

    The silhouette needs more distinct points than clusters, so fewer than three yields no model.
    """
    scaler = Scaler.fit(customers)
    standardized = scaler.standardize(customers).select(*Z_COLUMNS)
    n_distinct = standardized.distinct().limit(max_k + 1).count()
    fits = [
        fit.descending_by(fit.centres[:, SPEND_AXIS])
        for fit in kmeans.fit_many(
            as_points(standardized), range(2, n_distinct), settings
        )
    ]
    scores = _silhouette_by_k(standardized, fits)
    best = max(fits, key=lambda fit: (scores[fit.k], -fit.k), default=None)
    rows = [
        (
            fit.k,
            cluster_id,
            *centroid,
            fit.sizes[cluster_id],
            fit.inertia,
            scores[fit.k],
            fit is best,
        )
        for fit in fits
        for cluster_id, centroid in fit.centres_by_id().items()
    ]
    model = (
        _label_clusters(SegmentModel(scaler, best.centres_by_id()), customers)
        if best
        else None
    )
    return ModelSearchResult(
        model, create_small_dataframe(customers.sparkSession, rows, K_SELECTION_COLUMNS)
    )


def _label_clusters(model: SegmentModel, customers: DataFrame) -> SegmentModel:
    """Label clusters by spend rank if there is one per segment name, otherwise by rules."""
    label_col = (
        "rank_label" if len(model.centres) == len(SEGMENT_NAMES) else "rule_label"
    )
    clusters = with_rule_labels(with_spend_ranks(cluster_means(model.score(customers))))
    return replace(
        model, labels=dict(sorted(clusters.select("cluster_id", label_col).collect()))
    )


def _build_elbow_curve(spark: SparkSession, fits: Iterable[Clustering]) -> DataFrame:
    rows = [(fit.k, fit.inertia, fit.sizes.sum()) for fit in fits]
    return create_small_dataframe(spark, rows, ELBOW_COLUMNS)


def _silhouette_by_k(
    standardized: DataFrame, fits: Sequence[Clustering]
) -> dict[int, float]:
    scores = silhouette_scores(kmeans.assign_all(standardized, fits), ["k"])
    return dict(scores.select("k", "overall_silhouette").collect())
