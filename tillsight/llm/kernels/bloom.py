"""Mergeable Bloom filters that track hashes seen at least once and at least twice.

All bits of a hash lie in one 64-bit cell, so each task's partial filter only needs to store the
cells that it updates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tillsight.llm.kernels.arrays import pack_by_bucket, run_offsets, unpack_columns

Filters = tuple[np.ndarray, np.ndarray, np.ndarray]


def partial_filters(
    batches: Iterable[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Build partial filters from each batch of `cell` and `bits`, partitioned by shard."""
    for batch in batches:
        bits = batch["bits"].to_numpy()
        cells, once, twice = _merge(batch["cell"].to_numpy(), bits, np.zeros_like(bits))
        yield pack_by_bucket(cells % n_shards, cells=cells, once=once, twice=twice)


def seen_twice(parts: pa.Table) -> pa.Table:
    """Merge a shard's partial filters and return the nonzero cells of its seen-twice filter."""
    cells, _, twice = _merge(
        *unpack_columns(parts, cells=np.int64, once=np.int64, twice=np.int64)
    )
    return pa.table({"cell": cells[twice != 0], "twice": twice[twice != 0]})


def _merge(cells: np.ndarray, once: np.ndarray, twice: np.ndarray) -> Filters:
    """Merge entries by cell. A bit set in `once` by multiple entries is also set in `twice`."""
    order = np.argsort(cells)
    cells = cells[order]
    once = once[order]
    twice = twice[order]
    stride = 1
    while len(left := np.flatnonzero(cells[stride:] == cells[:-stride])):
        right = left + stride
        twice[right] |= twice[left] | (once[left] & once[right])
        once[right] |= once[left]
        stride *= 2
    last = run_offsets(cells)[1:] - 1
    return cells[last], once[last], twice[last]
