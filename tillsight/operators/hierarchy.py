"""Hierarchical customer segments, for campaigns that need different levels of granularity.

Agglomerative clustering of all customers would require every pairwise comparison. Instead, k-means
produces the finest level, and Ward's method merges those clusters from their exact sizes and means.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators import kmeans
from tillsight.operators.kmeans import (
    DEFAULT_SETTINGS,
    Clustering,
    KMeansSettings,
    as_points,
)
from tillsight.operators.scaling import SPEND_AXIS, standardize_log_features


def nested_segments(
    customers: DataFrame,
    levels: Sequence[int] = (2, 4, 8),
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster on log-scaled features and return `customer_id` and a `group_<n>` per level."""
    standardized = standardize_log_features(customers)
    clustering = kmeans.fit(as_points(standardized), max(levels), settings)
    leaves = standardized.select(
        "customer_id", clustering.cluster_id().cast("int").alias("leaf")
    )
    group_columns = (
        F.get(F.lit(ward_groups(clustering, n)), "leaf")
        .cast("long")
        .alias(f"group_{n}")
        for n in levels
    )
    return leaves.select("customer_id", *group_columns)


def ward_groups(clustering: Clustering, n_groups: int) -> list[int]:
    """Merge clusters into at most `n_groups` by Ward linkage and return each cluster's group ID.

    Groups are numbered by descending mean on the spend axis.
    """

    def size(group: list[int]) -> float:
        return float(clustering.sizes[group].sum())

    def mean(group: list[int]) -> np.ndarray:
        return clustering.sizes[group] @ clustering.means[group] / size(group)

    def added_inertia(pair: tuple[list[int], list[int]]) -> float:
        a, b = pair
        return size(a) * size(b) / size(a + b) * ((mean(a) - mean(b)) ** 2).sum()

    groups = [[cluster] for cluster in range(clustering.k)]
    while len(groups) > n_groups:
        closest = min(combinations(groups, 2), key=added_inertia)
        groups = [group for group in groups if group not in closest] + [
            closest[0] + closest[1]
        ]
    groups.sort(key=lambda group: -mean(group)[SPEND_AXIS])
    group_ids = {
        cluster: group_id for group_id, group in enumerate(groups) for cluster in group
    }
    return [group_ids[cluster] for cluster in range(clustering.k)]
