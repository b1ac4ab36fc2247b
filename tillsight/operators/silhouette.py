"""Approximate Euclidean silhouette scores (Rousseeuw, 1987) with a guaranteed error bound.

MLlib's evaluator uses squared distance, which gives a different result. The exact score requires
all pairwise distances. Instead, each customer is compared with a grid summary of each cluster,
giving lower and upper bounds on their score. The grids are refined until every cluster's mean
score is within the error tolerance.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.kernels.grid import Grid, merge_rows
from tillsight.kernels.separation import SCORES, sum_silhouettes
from tillsight.operators.kmeans import as_points, partial_grids
from tillsight.plans.tasks import group_within_partitions, keyed_schema
from tillsight.schemas import to_ddl, create_small_dataframe

MAX_ERROR = 0.02
INITIAL_CELLS = 512
REFINEMENT_FACTOR = 8
RESULT_COLUMNS = {"n_customers": "bigint", "silhouette": "double"}


def silhouette_scores(
    clustered: DataFrame,
    group_cols: Sequence[str] = (),
    max_error: float = MAX_ERROR,
    first_cells: int = INITIAL_CELLS,
) -> DataFrame:
    """Return `n_customers`, mean `silhouette` and `overall_silhouette` for each cluster.

    `clustered` must have z-scores and a bigint `cluster_id`. The bigint or string `group_cols`
    identify separate clusterings. Scores are null for a clustering with one cluster or only
    singleton clusters.
    """
    keys = [*group_cols, "cluster_id"]
    points = as_points(clustered, keys)
    n_cells = first_cells
    rows, error_bound = _cluster_means(points, keys, n_cells)
    while error_bound > max_error:
        n_cells *= REFINEMENT_FACTOR
        rows, error_bound = _cluster_means(points, keys, n_cells)
    column_types = dict(points.select(keys).dtypes) | RESULT_COLUMNS
    clusters = create_small_dataframe(points.sparkSession, rows, column_types).coalesce(
        1
    )

    window = Window.partitionBy(*group_cols)
    n_clusters = F.count("*").over(window)
    n_customers = F.sum("n_customers").over(window)
    is_defined = (n_clusters > 1) & (n_clusters < n_customers)
    overall_score = F.expr("sum(silhouette * n_customers)").over(window) / n_customers
    return clusters.select(
        *keys,
        "n_customers",
        F.when(is_defined, F.col("silhouette")).alias("silhouette"),
        F.when(is_defined, overall_score).alias("overall_silhouette"),
    )


def _cluster_means(
    points: DataFrame, keys: list[str], n_cells: int
) -> tuple[list[tuple], float]:
    """Return each cluster's key, size and mean score, plus the largest error bound of any mean."""
    partials = partial_grids(points, keys, n_cells)
    summaries = partials.groupBy(*keys).applyInArrow(
        lambda table: merge_rows(table, keys, n_cells), partials.schema
    )
    grids = {row[: len(keys)]: Grid.from_row(row) for row in summaries.collect()}
    schema = keyed_schema(points, keys, to_ddl(dict.fromkeys(SCORES, "double")))
    score_fn = partial(sum_silhouettes, keys=keys, grids=grids)
    sums = (
        group_within_partitions(points, keys)
        .mapInArrow(score_fn, schema)
        .groupBy(*keys)
        .sum(*SCORES)
    )

    rows, error_bound = [], 0.0
    for *key, lower, estimate, upper in sums.collect():
        size = round(grids[tuple(key)].weights.sum())
        rows.append((*key, size, estimate / size))
        error_bound = max(
            error_bound, (estimate - lower) / size, (upper - estimate) / size
        )
    return rows, error_bound
