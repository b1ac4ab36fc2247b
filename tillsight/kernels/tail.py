"""Item-item matrix rows for long-tail products, computed against a bounded head catalog."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tillsight.kernels.batches import top_n_per_row, group_consecutive_by_key
from tillsight.kernels.gram import Band


def overlaps_with_head(
    batches: Iterator[pa.RecordBatch],
    head_sizes: np.ndarray,
    keep: Callable[[Band], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences of tail `products` with head `items`, one `block` at a time."""
    for _, group_batches in group_consecutive_by_key(batches, ["block"]):
        counts = defaultdict(lambda: np.zeros(len(head_sizes), np.int64))
        for batch in group_batches:
            for products, items in zip(batch["products"].to_pylist(), batch["items"]):
                basket = items.values.to_numpy()
                for product in products:
                    counts[product["item"], product["item_size"]][basket] += 1
        item_ids, sizes = zip(*sorted(counts), strict=True)
        shared = np.array([counts[product] for product in sorted(counts)])
        neighbors = np.flatnonzero(shared.any(0))
        row_indices = np.arange(len(item_ids))[:, None]
        sizes = np.array(sizes, float)[:, None]
        band = Band(
            row_indices,
            neighbors,
            shared[:, neighbors].astype(float),
            sizes,
            head_sizes[neighbors],
        )
        cells = band.at(*np.nonzero(keep(band) & (band.shared > 0)))
        yield pa.record_batch(cells | {"item": pa.array(item_ids).take(cells["item"])})


def best_either_way(band: Band, n: int) -> np.ndarray:
    """Return a mask of entries that may rank in the top `n` by similarity in their row or column."""
    mask = np.zeros(band.shared.shape, bool)
    squared = np.where(band.shared > 0, band.shared**2, -np.inf)
    mask[top_n_per_row(squared / band.neighbor_size, n)[:2]] = True
    mask.T[top_n_per_row((squared / band.item_size).T, n)[:2]] = True
    return mask
