"""Brute-force reference implementations, written independently of the library code."""

from __future__ import annotations

import numpy as np
import pandas as pd

Z_COLUMNS = ["z_recency", "z_frequency", "z_monetary"]


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between two sets of points."""
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def z_scores(values: np.ndarray) -> np.ndarray:
    """Standardize columns using the population standard deviation; constant columns become 0."""
    values = np.asarray(values, float)
    return (values - values.mean(0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(0), 1
    )


def run_lloyd(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, int]:
    """Run k-means from the given centres and return the final centres and iteration count."""
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centres).argmin(1)
        new_centres = centres.copy()
        for cluster in np.unique(labels):
            new_centres[cluster] = points[labels == cluster].mean(0)
        if ((new_centres - centres) ** 2).sum() <= 1e-4:
            return new_centres, iteration
        centres = new_centres
    return centres, 300


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia across ten runs with k-means++ initialization."""
    rng = np.random.default_rng(7)
    inertias = []
    for _ in range(10):
        centres = rng.choice(points, 1)
        while len(centres) < k:
            weights = pairwise_distances(points, centres).min(1) ** 2
            centres = np.vstack(
                [centres, rng.choice(points, p=weights / weights.sum())]
            )
        inertias.append(
            (
                pairwise_distances(points, run_lloyd(points, centres)[0]).min(1) ** 2
            ).sum()
        )
    return min(inertias)


def inertia_and_agreement(
    points: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Return the inertia and the fraction of points assigned to their nearest cluster mean."""
    _, clusters = np.unique(labels, return_inverse=True)
    distances = pairwise_distances(
        points, pd.DataFrame(points).groupby(clusters).mean().to_numpy()
    )
    assigned_distances = distances[np.arange(len(points)), clusters]
    return (assigned_distances**2).sum(), (
        assigned_distances <= distances.min(1) + 1e-12
    ).mean()


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    _, clusters, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for i, cluster in enumerate(clusters):
        if sizes[cluster] > 1:
            sums = np.bincount(clusters, np.linalg.norm(points - points[i], axis=1))
            intra = sums[cluster] / (sizes[cluster] - 1)
            inter = np.delete(sums / sizes, cluster).min()
            scores[i] = (inter - intra) / (max(intra, inter) or 1)
    return scores


def connected_component_labels(edges: list[tuple]) -> dict:
    """Map each node in `edges` to the smallest node in its component, using label propagation."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def dbscan(
    ids: list[str], points: np.ndarray, radius: float, min_neighbours: int
) -> list[tuple]:
    """Run DBSCAN and return sorted `(id, role, cluster label)` rows."""
    distances = pairwise_distances(points, points)
    adjacency = distances <= radius
    is_core = adjacency.sum(1) >= min_neighbours
    labels = {}
    for seed in sorted(np.flatnonzero(is_core), key=lambda i: ids[i]):
        stack = [] if seed in labels else [seed]
        while stack:
            unvisited = [
                j
                for j in np.flatnonzero(adjacency[stack.pop()] & is_core)
                if j not in labels
            ]
            labels |= dict.fromkeys(unvisited, ids[seed])
            stack += unvisited

    rows = []
    for i, point_id in enumerate(ids):
        core_neighbours = np.flatnonzero(adjacency[i] & is_core)
        if is_core[i]:
            rows.append((point_id, "core", labels[i]))
        elif len(core_neighbours):
            _, _, nearest_core = min(
                (distances[i, j], ids[j], j) for j in core_neighbours
            )
            rows.append((point_id, "border", labels[nearest_core]))
        else:
            rows.append((point_id, "noise", None))
    return sorted(rows)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative; ties count as half."""
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
