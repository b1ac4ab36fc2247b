"""Per-point silhouette scores and their bounds, estimated from grid summaries of the clusters.

The mean distance from a point to a cell's points is at least the distance `d` to their centroid,
and at most `sqrt(d**2 + variance)`. The bounds are equal when the cell's points are identical.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from tillsight.kernels.batches import as_matrix, group_consecutive_by_key
from tillsight.kernels.centres import squared_distances
from tillsight.kernels.grid import Grid

POINTS_PER_BLOCK = 256
SCORES = ("lowest", "silhouette", "highest")

# Variance increases a mean distance only along the two of three axes perpendicular to it.
VARIANCE_SHARE = 2 / 3


def sum_silhouettes(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], grids: Mapping[tuple, Grid]
) -> Iterator[pa.RecordBatch]:
    """Sum the `SCORES` for each run of equal `keys`. The last key identifies the cluster."""
    for key, group_batches in group_consecutive_by_key(batches, keys):
        other_grids = [
            grid
            for grid_key, grid in grids.items()
            if grid_key[:-1] == key[:-1] and grid_key != key
        ]
        sums = np.zeros(len(SCORES))
        for points in (as_matrix(batch["point"]) for batch in group_batches):
            for start in range(0, len(points), POINTS_PER_BLOCK):
                sums += _silhouette_bounds(
                    points[start : start + POINTS_PER_BLOCK], grids[key], other_grids
                ).sum(1)
        yield pa.RecordBatch.from_pylist(
            [dict(zip([*keys, *SCORES], [*key, *sums], strict=True))]
        )


def _silhouette_bounds(
    points: np.ndarray, own_grid: Grid, other_grids: Sequence[Grid]
) -> np.ndarray:
    """Return the lower bound, estimate and upper bound of each point's silhouette score.

    The lower bound pairs the largest intra-cluster with the smallest nearest-cluster distance.
    """
    n_peers = own_grid.weights.sum() - 1
    if not n_peers or not other_grids:
        return np.zeros((len(SCORES), len(points)))
    intra_dist = _total_distance_bounds(points, own_grid)[::-1] / n_peers
    inter_dist = np.min(
        [
            _total_distance_bounds(points, grid) / grid.weights.sum()
            for grid in other_grids
        ],
        0,
    )
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros_like(max_dist),
        where=max_dist > 0,
    )


def _total_distance_bounds(points: np.ndarray, grid: Grid) -> np.ndarray:
    """Return total distances to a grid's points as three rows: lower bound, estimate, upper bound."""
    squared = squared_distances(grid.means, points)
    lower, upper = (
        (np.sqrt(squared + v) * grid.weights).sum(1) for v in (0, grid.variances)
    )
    return np.array([lower, lower + VARIANCE_SHARE * (upper - lower), upper])
