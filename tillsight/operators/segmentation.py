"""Fit named customer segments with k-means.

All functions expect dated customers with the three RFM features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.geometry import nearest_centre
from tillsight.operators import kmeans
from tillsight.operators.cleaning import filter_not_null
from tillsight.operators.kmeans import (
    DEFAULT_SETTINGS,
    Clustering,
    KMeansSettings,
    as_points,
)
from tillsight.operators.profiles import SEGMENT_NAMES, cluster_means, with_spend_ranks
from tillsight.operators.scaling import (
    SPEND_AXIS,
    Z_COLUMNS,
    Scaler,
    standardize_log_features,
    standardize_per_group,
)
from tillsight.operators.scoring import SegmentModel, lookup_text
from tillsight.plans.joins import lookup_join
from tillsight.plans.scratch import materialize
from tillsight.schemas import create_small_dataframe

REFINEMENT_COLUMNS = {
    "cluster_id": "bigint",
    **dict.fromkeys(Z_COLUMNS, "double"),
    "n_customers": "bigint",
    "inertia": "double",
    "moved": "double",
    "n_rounds": "bigint",
}


@dataclass(frozen=True)
class ModelSearchResult:
    """The selected `model`, if any, and a diagnostic `report` from a model search."""

    model: SegmentModel | None
    report: DataFrame


def train_model(
    customers: DataFrame,
    labels: Sequence[str] = SEGMENT_NAMES,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> SegmentModel:
    """Fit a scaler and a k-means model with one cluster per label."""
    scaler = Scaler.fit(customers)
    clustering = kmeans.fit(
        as_points(scaler.standardize(customers)), len(labels), settings
    )
    return build_spend_ranked_model(scaler, clustering, labels)


def build_spend_ranked_model(
    scaler: Scaler, clustering: Clustering, labels: Sequence[str]
) -> SegmentModel:
    """Build a model with cluster IDs and labels assigned by descending mean spend."""
    by_spend = clustering.descending_by(clustering.means[:, SPEND_AXIS])
    return SegmentModel(scaler, by_spend.centres_by_id(), dict(enumerate(labels)))


def segment_on_log_features(
    customers: DataFrame,
    labels: Sequence[str] = SEGMENT_NAMES,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add `cluster_id` and `segment`, log-scaling features to avoid single-outlier clusters."""
    standardized = standardize_log_features(customers)
    clustering = kmeans.fit(as_points(standardized), len(labels), settings)
    means = cluster_means(
        standardized.withColumn("cluster_id", clustering.cluster_id())
    )
    by_spend = clustering.descending_by(
        [row.avg_monetary for row in sorted(means.collect())]
    )
    clustered = standardized.select(
        *customers.columns, by_spend.cluster_id().alias("cluster_id")
    )
    return _with_segment(clustered, labels)


def segment_per_group(
    customers: DataFrame,
    key: str,
    labels: Sequence[str] = SEGMENT_NAMES,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add `cluster_id` and `segment` from a separate model for each value of `key`.

    Both are null in a group with too few distinct customers.
    """
    standardized = materialize(
        standardize_per_group(customers, key).sortWithinPartitions(key)
    )
    models = kmeans.fit_per_group(
        as_points(standardized, [key]), key, len(labels), settings
    )
    has_model = F.isnotnull(models.columns[-1])
    nearest_id = nearest_centre(Z_COLUMNS, kmeans.centroid_columns(len(labels)))[
        "cluster_id"
    ]
    clustered = lookup_join(standardized, models, key, "left").select(
        *customers.columns, F.when(has_model, nearest_id).alias("cluster_id")
    )
    return _with_segment(_renumber_by_spend(clustered, key, len(labels)), labels)


def refine_centres(
    customers: DataFrame,
    model: SegmentModel,
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> ModelSearchResult:
    """Refit a model's centroids on current customers, preserving its scaler, IDs and labels."""
    points = materialize(as_points(model.scaler.standardize(customers)))
    cluster_ids = sorted(model.centres)
    initial_centroids = np.array(
        [model.centres[cluster_id] for cluster_id in cluster_ids], float
    )
    refit = kmeans.refine_centroids(points, initial_centroids, settings)

    centroids = dict(zip(cluster_ids, refit.centres.tolist(), strict=True))
    shifts = np.linalg.norm(refit.centres - initial_centroids, axis=1)
    rows = [
        (
            cluster_id,
            *centroid,
            refit.sizes[i],
            refit.inertias[i],
            shifts[i],
            refit.iterations,
        )
        for i, (cluster_id, centroid) in enumerate(centroids.items())
    ]
    report = create_small_dataframe(customers.sparkSession, rows, REFINEMENT_COLUMNS)
    return ModelSearchResult(replace(model, centres=centroids), report)


def _with_segment(clustered: DataFrame, labels: Sequence[str]) -> DataFrame:
    return clustered.withColumn(
        "segment", lookup_text("cluster_id", dict(enumerate(labels)))
    )


def _renumber_by_spend(clustered: DataFrame, key: str, k: int) -> DataFrame:
    """Renumber each group's clusters by descending mean spend."""
    ranked = with_spend_ranks(
        cluster_means(filter_not_null(clustered, "cluster_id"), [key]), [key]
    )
    new_id_cols = [f"new_id_{cluster}" for cluster in range(k)]
    pivoted = ranked.groupBy(key).pivot("cluster_id", list(range(k)))
    id_mapping = materialize(
        pivoted.agg(F.max("spend_order") - 1).toDF(key, *new_id_cols)
    )
    joined = lookup_join(clustered, id_mapping, key, "left")
    new_id = F.get(F.array(*new_id_cols), F.col("cluster_id").cast("int"))
    return joined.withColumn("cluster_id", new_id).drop(*new_id_cols)
