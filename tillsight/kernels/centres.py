"""Per-task k-means routines: partial cluster aggregates and centre initialization."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from tillsight.kernels.batches import as_matrix, group_consecutive_by_key


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances as a matrix of shape (n_centres, n_points)."""
    return sum(
        (point_coords - centre_coords[:, None]) ** 2
        for point_coords, centre_coords in zip(points.T, centres.T, strict=True)
    )


def cluster_totals(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the weighted size, inertia and coordinate sums of each cluster.

    Points are assigned to their nearest centre, with ties broken by lowest index.
    """
    distances = squared_distances(points, centres)
    cluster_ids = distances.argmin(0)
    terms = (1, distances.min(0), *points.T)
    return np.column_stack(
        [np.bincount(cluster_ids, weights * term, len(centres)) for term in terms]
    )


def total_by_model(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    models: Mapping[tuple, Mapping[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield this task's flattened `cluster_totals` for each group key and model ID."""
    for key, chunks in group_consecutive_by_key(batches, keys):
        if key not in models:
            continue
        totals = dict.fromkeys(models[key], 0)
        for chunk in chunks:
            points = np.asfortranarray(as_matrix(chunk["point"]))
            weights = np.ones(len(points))
            for model_id, centres in models[key].items():
                totals[model_id] += cluster_totals(points, weights, centres).ravel()
        yield pa.record_batch({"model": list(totals), "totals": list(totals.values())})


def assign_to_each(
    batches: Iterator[pa.RecordBatch], models: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch of coordinates once per model, adding `k` and the nearest `cluster_id`."""
    for batch in batches:
        points = np.column_stack(batch.columns)
        for centres in models:
            batch_with_k = batch.append_column("k", pa.repeat(len(centres), len(batch)))
            yield batch_with_k.append_column(
                "cluster_id", squared_distances(points, centres).argmin(0)
            )


def init_centres(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    seeds: Sequence,
    max_iterations: int,
) -> pa.Array:
    """Fit `k` initial centres per random seed on a small weighted summary of the data."""
    points = np.asfortranarray(points)
    centre_sets = []
    for seed in seeds if k <= len(points) else ():
        initial_centres = _kmeans_plus_plus(
            points, weights, k, np.random.default_rng(seed)
        )
        centre_sets.append(
            sorted(
                _run_lloyd(points, weights, initial_centres, max_iterations).tolist()
            )
        )
    return pa.array(centre_sets, pa.list_(pa.list_(pa.float64())))


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates and keeps the one with the lowest inertia.
    """
    centres = rng.choice(points, 1, p=weights / weights.sum())
    while len(centres) < k:
        costs = squared_distances(points, centres).min(0)
        sampling_weights = weights * costs + np.finfo(float).tiny
        candidates = rng.choice(
            points, 2 + int(np.log(k)), p=sampling_weights / sampling_weights.sum()
        )
        inertias = np.minimum(costs, squared_distances(points, candidates)) @ weights
        centres = np.vstack([centres, candidates[inertias.argmin()]])
    return centres


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm until convergence or `max_iterations`.

    An empty cluster is reinitialized at the point farthest from its nearest centre.
    """
    for _ in range(max_iterations):
        totals = cluster_totals(points, weights, centres)
        if not totals[:, 0].all():
            farthest_index = squared_distances(points, centres).min(0).argmax()
            centres[totals[:, 0].argmin()] = points[farthest_index]
            continue
        means = totals[:, 2:] / totals[:, :1]
        if np.array_equal(means, centres):
            break
        centres = means
    return centres
