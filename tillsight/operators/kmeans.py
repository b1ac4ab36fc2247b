"""Euclidean k-means with restarts, using a small number of passes over the customers.

MLlib fits one initialization of one `k` at a time, and its result depends on the partitioning.
Here all runs for all values of `k` share the same passes:

1. Each run samples initial centroids from a weighted summary of all points, similar to k-means||.
2. Lloyd iterations over all points update the centroids of every run until convergence.
3. For each `k`, the run with the lowest final inertia is selected.

Only centroids and per-cluster totals are collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.errors import TooFewPointsError
from tillsight.functions.geometry import nearest_centre
from tillsight.kernels.batches import with_keys
from tillsight.kernels.centres import assign_to_each, init_centres, total_by_model
from tillsight.kernels.grid import (
    GRID_COLUMNS,
    merge_partial_grids,
    merge_rows,
    summarize_points,
)
from tillsight.operators.scaling import Z_COLUMNS
from tillsight.plans.scratch import materialize
from tillsight.plans.tasks import (
    group_within_partitions,
    keyed_schema,
    tree_aggregate,
    repartition_and_group,
)
from tillsight.schemas import create_small_dataframe

GROUPS_PER_WAVE = 2000

# A group key and a set of centroids for that group.
KeyedCentroids = tuple[tuple, np.ndarray]


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters.

    `tolerance` is the convergence threshold on the sum of squared centroid shifts per iteration.
    `grid_cells` is the size of the summary from which initial centroids are sampled.
    """

    starts: int = 10
    seed: int = 42
    max_iterations: int = 300
    tolerance: float = 1e-4
    grid_cells: int = 4096


DEFAULT_SETTINGS = KMeansSettings()


@dataclass(frozen=True, eq=False)
class Clustering:
    """Centroids with the exact size, inertia and mean of each cluster.

    The mean of an empty cluster is its centroid. `key` identifies the group that was clustered.
    """

    key: tuple
    centres: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    means: np.ndarray
    iterations: int = 1

    @classmethod
    def from_totals(
        cls, key: tuple, centres: np.ndarray, totals: np.ndarray
    ) -> Clustering:
        """Build a clustering from one row per cluster of size, inertia and coordinate sums."""
        sizes = totals[:, :1]
        inertias = totals[:, 1]
        sums = totals[:, 2:]
        means = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
        return cls(key, centres, sizes.ravel().astype(int), inertias, means)

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)

    @property
    def inertia(self) -> float:
        """The sum of squared distances from all points to their centroids."""
        return float(self.inertias.sum())

    def centres_by_id(self) -> dict[int, list[float]]:
        """Return the centroids keyed by zero-based cluster ID."""
        return dict(enumerate(self.centres.tolist()))

    def cluster_id(self) -> Column:
        """Return an expression for the ID of the centroid nearest to a row's z-scores."""
        return nearest_centre(Z_COLUMNS, self.centres_by_id())["cluster_id"]

    def descending_by(self, values: Sequence[float]) -> Clustering:
        """Return a copy with the clusters renumbered in descending order of `values`."""
        order = np.argsort(-np.asarray(values), kind="stable")
        fields = ("centres", "sizes", "inertias", "means")
        return replace(self, **{field: getattr(self, field)[order] for field in fields})


def as_points(standardized: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select the `keys` and pack the z-scores into the array column `point`."""
    return standardized.select(*keys, F.array(*Z_COLUMNS).alias("point"))


def fit(
    points: DataFrame, k: int, settings: KMeansSettings = DEFAULT_SETTINGS
) -> Clustering:
    """Fit k-means and return the best clustering with `k` non-empty clusters."""
    return get_clustering_for_k(fit_many(points, [k], settings), k)


def fit_many(
    points: DataFrame,
    k_values: Iterable[int],
    settings: KMeansSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = (),
) -> list[Clustering]:
    """Return the best clustering per key and `k`, skipping any `k` above the distinct point count.

    `points` comes from `as_points` and is read once per pass, so it should be cheap to scan.
    """
    best: dict[tuple, Clustering] = {}
    for run in sorted(
        fit_starts(points, k_values, settings, keys), key=lambda run: run.inertia
    ):
        if run.sizes.all():
            best.setdefault((run.key, run.k), run)
    return [best[model_key] for model_key in sorted(best)]


def fit_starts(
    points: DataFrame,
    k_values: Iterable[int],
    settings: KMeansSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = (),
) -> list[Clustering]:
    """Fit on all points and return one clustering per key, `k` and initialization."""
    initial = _evaluate_models(
        points, _init_centroids(points, list(k_values), settings, keys), keys
    )
    return _run_lloyd_iterations(points, initial, settings, keys)


def get_clustering_for_k(clusterings: Iterable[Clustering], k: int) -> Clustering:
    """Return the result of `fit_many` that has `k` clusters."""
    for clustering in clusterings:
        if clustering.k == k:
            return clustering
    raise TooFewPointsError(
        f"{k} clusters need at least {k} customers with different features"
    )


def refine_centroids(
    points: DataFrame, centres: np.ndarray, settings: KMeansSettings = DEFAULT_SETTINGS
) -> Clustering:
    """Run Lloyd iterations from `centres`, up to and including the first update within tolerance.

    The centroid of an empty cluster is left unchanged.
    """
    [last] = _run_lloyd_iterations(
        points, _evaluate_models(points, [((), centres)]), settings, allow_empty=True
    )
    [final] = _evaluate_models(points, [((), last.means)])
    return replace(final, iterations=last.iterations)


def centroid_columns(k: int) -> dict[int, list[str]]:
    """Map each cluster ID to its centroid column names in the output of `fit_per_group`."""
    return {
        cluster: [f"centre_{cluster}_{axis}" for axis in Z_COLUMNS]
        for cluster in range(k)
    }


def fit_per_group(
    points: DataFrame, key: str, k: int, settings: KMeansSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row of `centroid_columns` for each group with at least `k` distinct points.

    Groups of any size share the same passes. They are fitted in batches, so the number of
    centroids in memory stays bounded regardless of the number of groups.
    """
    columns = {key: dict(points.dtypes)[key]}
    columns |= {
        name: "double" for names in centroid_columns(k).values() for name in names
    }
    n_batches = math.ceil(points.select(key).distinct().count() / GROUPS_PER_WAVE)

    def fit_batch(batch_points: DataFrame) -> DataFrame:
        models = fit_many(batch_points, [k], settings, [key])
        rows = [(*model.key, *model.centres.ravel().tolist()) for model in models]
        return create_small_dataframe(points.sparkSession, rows, columns)

    if n_batches <= 1:
        return fit_batch(points)
    batch_id = F.pmod(F.xxhash64(key), F.lit(n_batches))
    fitted = (
        materialize(fit_batch(points.filter(batch_id == i))) for i in range(n_batches)
    )
    return reduce(DataFrame.unionByName, fitted)


def assign_all(standardized: DataFrame, clusterings: Sequence[Clustering]) -> DataFrame:
    """Repeat the z-scores for each clustering, with its `k` and the nearest `cluster_id`."""
    assign = partial(
        assign_to_each, models=[clustering.centres for clustering in clusterings]
    )
    schema = keyed_schema(standardized, Z_COLUMNS, "k long, cluster_id long")
    return standardized.select(*Z_COLUMNS).mapInArrow(assign, schema)


def partial_grids(points: DataFrame, keys: Sequence[str], max_cells: int) -> DataFrame:
    """Aggregate all points for each key into a bounded number of mergeable grid summaries."""
    summarize = partial(summarize_points, keys=keys, max_cells=max_cells)
    schema = keyed_schema(points, keys, GRID_COLUMNS)
    partials = group_within_partitions(points, keys).mapInArrow(summarize, schema)
    return tree_aggregate(
        partials, keys, lambda rows: merge_rows(rows, keys, max_cells)
    )


def _init_centroids(
    points: DataFrame,
    k_values: list[int],
    settings: KMeansSettings,
    keys: Sequence[str],
) -> list[KeyedCentroids]:
    """Return the initial centroids of every run, in deterministic order."""
    seeds = [(settings.seed, run) for run in range(settings.starts)]
    max_cells = settings.grid_cells
    max_iterations = settings.max_iterations

    def sample_centroids(partials: pa.Table) -> pa.Table:
        grid = merge_partial_grids(partials, max_cells)
        k = partials["k"][0].as_py()
        centroids = init_centres(grid.means, grid.weights, k, seeds, max_iterations)
        return with_keys({"centres": centroids}, partials, keys)

    k_column = F.explode(F.lit(k_values).cast("array<int>"))
    grids = partial_grids(points, keys, max_cells).withColumn("k", k_column)
    schema = keyed_schema(points, keys, "centres array<array<double>>")
    rows = (
        repartition_and_group(grids, [*keys, "k"])
        .applyInArrow(sample_centroids, schema)
        .collect()
    )
    return [(tuple(key), np.array(centroids)) for *key, centroids in sorted(rows)]


def _evaluate_models(
    points: DataFrame, models: Sequence[KeyedCentroids], keys: Sequence[str] = ()
) -> list[Clustering]:
    """Compute cluster statistics for all models in one pass, evaluating duplicates only once."""
    if not models:
        return []
    models_by_key: dict[tuple, dict[int, np.ndarray]] = defaultdict(dict)
    seen: dict[tuple, int] = {}
    model_ids = [
        seen.setdefault((key, centroids.tobytes()), i)
        for i, (key, centroids) in enumerate(models)
    ]
    for model_id, (key, centroids) in zip(model_ids, models, strict=True):
        models_by_key[key][model_id] = centroids
    compute_totals = partial(total_by_model, keys=keys, models=models_by_key)
    sums = (
        points.mapInArrow(compute_totals, "model long, totals array<double>")
        .selectExpr("model", "posexplode(totals) AS (place, amount)")
        .groupBy("model", "place")
        .sum("amount")
    )
    totals = [
        np.zeros((len(centroids), centroids.shape[1] + 2)) for _, centroids in models
    ]
    for model_id, index, value in sums.collect():
        totals[model_id].flat[index] = value
    return [
        Clustering.from_totals(*models[model_id], totals[model_id])
        for model_id in model_ids
    ]


def _run_lloyd_iterations(
    points: DataFrame,
    clusterings: Sequence[Clustering],
    settings: KMeansSettings = DEFAULT_SETTINGS,
    keys: Sequence[str] = (),
    allow_empty: bool = False,
) -> list[Clustering]:
    """Run Lloyd iterations until each clustering converges or reaches the iteration limit.

    A clustering has converged when its next update is within tolerance. Unless `allow_empty` is
    set, it also stops before an update that would leave a cluster empty.
    """

    def needs_update(clustering: Clustering) -> bool:
        shift = ((clustering.means - clustering.centres) ** 2).sum()
        return (
            shift > settings.tolerance
            and clustering.iterations < settings.max_iterations
        )

    current = list(clusterings)
    pending = list(range(len(current)))
    while active := [index for index in pending if needs_update(current[index])]:
        next_centroids = [
            (current[index].key, current[index].means) for index in active
        ]
        pending = []
        for index, updated in zip(
            active, _evaluate_models(points, next_centroids, keys), strict=True
        ):
            if allow_empty or updated.sizes.all():
                current[index] = replace(
                    updated, iterations=current[index].iterations + 1
                )
                pending.append(index)
    return current
