"""A fixed-size, mergeable grid summary of any number of points.

Points are aggregated per cell of the finest grid with at most `max_cells` occupied cells. Cell
width grows with distance from the origin, so long tails do not exhaust the cell budget and outliers
stay in separate cells. The cells are independent of the merge order of points or summaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillsight.kernels.batches import (
    as_matrix,
    serialize_array,
    group_consecutive_by_key,
    deserialize_array,
)

FINEST_CELLS_PER_UNIT = 2.0**52
COARSEST_LEVEL = 63
GRID_COLUMNS = "level long, cells binary, totals binary"


class Grid(NamedTuple):
    """Occupied `cells` and their `totals`: point count, sum of squared norms and vector sum.

    The cell width doubles with each `level`.
    """

    level: int
    cells: np.ndarray
    totals: np.ndarray

    @classmethod
    def of_points(cls, points: np.ndarray) -> Grid:
        """Build a grid at the finest level, with one cell per point."""
        cells = np.floor(np.arcsinh(points) * FINEST_CELLS_PER_UNIT).astype(np.int64)
        return cls(
            0,
            cells,
            np.column_stack([np.ones(len(points)), (points**2).sum(1), points]),
        )

    @classmethod
    def from_row(cls, row: dict) -> Grid:
        """Deserialize a grid from a row produced by `to_row`."""
        return cls(
            row["level"],
            deserialize_array(row["cells"]),
            deserialize_array(row["totals"]),
        )

    def to_row(self) -> dict:
        """Serialize the grid to a row matching `GRID_COLUMNS`."""
        return {
            "level": self.level,
            "cells": serialize_array(self.cells),
            "totals": serialize_array(self.totals),
        }

    @property
    def weights(self) -> np.ndarray:
        """The number of points in each cell."""
        return self.totals[:, 0]

    @property
    def means(self) -> np.ndarray:
        """The centroid of each cell."""
        return self.totals[:, 2:] / self.totals[:, :1]

    @property
    def variances(self) -> np.ndarray:
        """The mean squared distance from each cell's points to its centroid."""
        variances = self.totals[:, 1] / self.weights - (self.means**2).sum(1)
        return np.maximum(variances, 0) * (self.level > 0)


def merge_grids(grids: Sequence[Grid], max_cells: int) -> Grid:
    """Merge grids at the finest level that fits within `max_cells`, found by binary search."""
    base_level = max(grid.level for grid in grids)
    cells = np.concatenate([grid.cells >> (base_level - grid.level) for grid in grids])
    merged = _coarsen(
        Grid(base_level, cells, np.concatenate([grid.totals for grid in grids])),
        base_level,
    )
    upper_level = COARSEST_LEVEL if len(merged.cells) > max_cells else base_level
    while upper_level - merged.level > 1:
        candidate = _coarsen(merged, (upper_level + merged.level) // 2)
        if len(candidate.cells) > max_cells:
            merged = candidate
        else:
            upper_level = candidate.level
    return merged if upper_level == merged.level else _coarsen(merged, upper_level)


def _coarsen(grid: Grid, level: int) -> Grid:
    cells = grid.cells >> (level - grid.level)
    order = np.lexsort(cells.T)
    cells = cells[order]
    group_starts = np.flatnonzero(np.r_[True, (cells[1:] != cells[:-1]).any(1)])
    return Grid(
        level, cells[group_starts], np.add.reduceat(grid.totals[order], group_starts)
    )


def summarize_points(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], max_cells: int
) -> Iterator[pa.RecordBatch]:
    """Build a partial grid of the `point` column for each run of equal string or bigint `keys`."""
    for key, group_batches in group_consecutive_by_key(batches, keys):
        acc: list[Grid] = []
        for batch in group_batches:
            acc = [
                merge_grids(
                    [*acc, Grid.of_points(as_matrix(batch["point"]))], max_cells
                )
            ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(keys, key, strict=True)) | acc[0].to_row()]
        )


def merge_partial_grids(partials: pa.Table, max_cells: int) -> Grid:
    """Merge several tasks' serialized grids for one key into a single grid."""
    return merge_grids([Grid.from_row(row) for row in partials.to_pylist()], max_cells)


def merge_rows(partials: pa.Table, keys: Sequence[str], max_cells: int) -> pa.Table:
    """Like `merge_partial_grids`, but return a row that can be merged again."""
    key = {name: partials[name][0].as_py() for name in keys}
    return pa.Table.from_pylist(
        [key | merge_partial_grids(partials, max_cells).to_row()]
    )
