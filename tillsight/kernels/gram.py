"""Kernels for the item-item Gram matrix (pairwise dot products) of a bounded catalog.

Each task accumulates its customers into one dense matrix and emits it in row bands. A task's output
size is therefore bounded by the catalog size, regardless of how many customers it reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillsight.kernels.batches import (
    top_n_per_row,
    serialize_array,
    group_consecutive_by_key,
    deserialize_array,
    with_keys,
)

BAND_ROWS = 32
BAND_COLUMNS = "first_row long, cells binary"
PAIRS_PER_CHUNK = 2**17
CUSTOMERS_PER_BLOCK = 512


class Band(NamedTuple):
    """A block of matrix rows. Item arrays align with its rows, neighbor arrays with its columns."""

    item: np.ndarray
    neighbor: np.ndarray
    shared: np.ndarray
    item_size: np.ndarray
    neighbor_size: np.ndarray

    @classmethod
    def of(cls, partials: pa.Table) -> Band:
        """Build a band by summing its partial results from all tasks."""
        cells = _sum_parts(partials)
        shared, sizes = cells[:-1], cells[-1]
        items = partials["first_row"][0].as_py() + np.arange(len(shared))[:, None]
        return cls(items, np.arange(len(sizes)), shared, sizes[items], sizes)

    def at(self, rows: np.ndarray, columns: np.ndarray) -> dict[str, np.ndarray]:
        """Return the entries at the given indices as table columns."""
        arrays = np.broadcast_arrays(*self)
        return {
            name: cells[rows, columns]
            for name, cells in zip(self._fields, arrays, strict=True)
        }


# Sort keys that rank an item's neighbors by each metric. For integer inputs the first two use a
# single division, so equal ratios produce identical keys.
ORDERINGS: dict[str, Callable[[Band], np.ndarray]] = {
    "cosine": lambda b: b.shared * b.shared / b.neighbor_size,
    "jaccard": lambda b: b.shared / (b.item_size + b.neighbor_size - b.shared),
    "weighted_cosine": lambda b: np.round(
        b.shared / np.sqrt(b.item_size * b.neighbor_size), 9
    ),
}


def accumulate(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], size: int, weighted: bool
) -> Iterator[pa.RecordBatch]:
    """Aggregate one task's baskets into partial bands. The input must be sorted by `keys`.

    A band's `cells` column holds its rows, followed by the diagonal of the full matrix.
    """
    for key, group_batches in group_consecutive_by_key(batches, keys):
        half_gram = np.zeros((size, size), np.float64 if weighted else np.uint32)
        for baskets in group_batches:
            _add_baskets(half_gram, baskets, weighted)
        diagonal = half_gram.diagonal().copy()
        for first_row in range(0, size, BAND_ROWS):
            rows = slice(first_row, first_row + BAND_ROWS)
            cells = np.vstack([half_gram[rows] + half_gram[:, rows].T, diagonal])
            np.fill_diagonal(cells[:-1, rows], diagonal[rows])
            downcast = (
                cells if weighted else cells.astype(np.min_scalar_type(diagonal.max()))
            )
            band = dict(
                zip(keys, key, strict=True),
                first_row=first_row,
                cells=serialize_array(downcast),
            )
            yield pa.RecordBatch.from_pylist([band])


def _add_baskets(
    half_gram: np.ndarray, baskets: pa.RecordBatch, weighted: bool
) -> None:
    """Add each item pair in a basket to `half_gram` once, either above or below the diagonal."""
    items = baskets["items"].flatten().to_numpy().astype(np.int64)
    sizes = baskets["items"].value_lengths().to_numpy()
    pair_counts = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(items))
    if "settled" in baskets.schema.names:
        pair_counts *= pair_counts > np.repeat(baskets["settled"].to_numpy(), sizes)
    weights = baskets["weights"].flatten().to_numpy() if weighted else None
    row_offsets = items * len(half_gram)
    cells = half_gram.reshape(-1)
    for left, right in _iter_pair_chunks(pair_counts):
        increments = weights[left] * weights[right] if weighted else np.uint32(1)
        np.add.at(cells, row_offsets[left] + items[right], increments)


def _iter_pair_chunks(
    pair_counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs `(i, j)` with `i <= j < i + pair_counts[i]`, in CPU-cache-sized chunks."""
    limits = np.arange(PAIRS_PER_CHUNK, pair_counts.sum(), PAIRS_PER_CHUNK)
    for chunk in np.split(
        np.arange(len(pair_counts)), np.searchsorted(np.cumsum(pair_counts), limits)
    ):
        counts = pair_counts[chunk]
        pair_offsets = np.cumsum(counts) - counts
        left = np.repeat(chunk, counts)
        yield left, np.arange(len(left)) + np.repeat(chunk - pair_offsets, counts)


def _sum_parts(partials: pa.Table) -> np.ndarray:
    return sum(
        deserialize_array(partial.as_py()).astype(np.float64)
        for partial in partials["cells"]
    )


def merge_band(partials: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Merge several tasks' partial results for one band into a single row."""
    return with_keys(
        {"cells": [serialize_array(_sum_parts(partials))]},
        partials,
        [*keys, "first_row"],
    )


def renumber(
    batches: Iterator[pa.RecordBatch], old_numbers: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Reindex stored bands into partial bands for a new catalog. New items have old number -1."""
    retained = np.flatnonzero(old_numbers >= 0)
    for band in (band for batch in batches for band in batch.to_pylist()):
        old_cells = deserialize_array(band["cells"])[:, old_numbers[retained]]
        old_first_row = band["first_row"]
        for first_row in range(0, len(old_numbers), BAND_ROWS):
            old_rows = old_numbers[first_row : first_row + BAND_ROWS] - old_first_row
            rows = np.flatnonzero((old_rows >= 0) & (old_rows < BAND_ROWS))
            if not len(rows) and old_first_row:
                continue
            cells = np.zeros((len(old_rows) + 1, len(old_numbers)))
            cells[np.ix_(rows, retained)] = old_cells[old_rows[rows]]
            # Every stored band has the full diagonal. Only the first emits it, so it counts once.
            cells[-1, retained] = 0 if old_first_row else old_cells[-1]
            yield pa.RecordBatch.from_pylist(
                [{"first_row": first_row, "cells": serialize_array(cells)}]
            )


def filter_entries(partials: pa.Table, keep: Callable[[Band], np.ndarray]) -> pa.Table:
    """Return the entries of one band that satisfy the `keep` predicate."""
    band = Band.of(partials)
    return pa.table(band.at(*np.nonzero(keep(band))))


def top_n_entries(
    partials: pa.Table,
    keys: Sequence[str],
    metrics: Sequence[str],
    n: int,
    include_zeros: bool,
) -> pa.Table:
    """Return the top `n` neighbors per band row and metric, after the diagonal entry at rank 0."""
    band = Band.of(partials)
    tables = []
    for metric in metrics:
        with np.errstate(invalid="ignore"):
            scores = ORDERINGS[metric](band)
        scores[band.item == band.neighbor] = np.inf
        scores[band.shared == 0] = 0 if include_zeros else -np.inf
        rows, columns, ranks = top_n_per_row(scores, n + 1)
        rank_columns = {"metric": pa.repeat(metric, len(rows)), "rank": ranks}
        tables.append(with_keys(rank_columns | band.at(rows, columns), partials, keys))
    return pa.concat_tables(tables)


def best_unowned(
    batches: Iterator[pa.RecordBatch], encoder: np.ndarray, decoder: np.ndarray, n: int
) -> Iterator[pa.RecordBatch]:
    """Replace `items` with the top `n` unowned items, scored by `basket @ encoder @ decoder`."""
    for baskets in _customer_blocks(batches):
        owned = _flags(baskets["items"], len(encoder))
        scores = np.where(owned, -np.inf, owned @ encoder @ decoder)
        rows, items, ranks = top_n_per_row(scores, n)
        yield (
            baskets.drop_columns("items")
            .take(rows)
            .append_column("rank", ranks + 1)
            .append_column("item", items.astype(np.int32))
            .append_column("score", scores[rows, items].astype(np.float64))
        )


def count_hits(
    batches: Iterator[pa.RecordBatch],
    encoder: np.ndarray,
    decoder: np.ndarray,
    choices: Sequence[int],
    n: int,
) -> Iterator[pa.RecordBatch]:
    """Count customers with a held-out item in their top `n`, per number of leading `factors`."""
    for baskets in _customer_blocks(batches):
        owned, held_out = (
            _flags(baskets[name], len(encoder)) for name in ("items", "later_items")
        )
        owned = owned[held_out.any(1)]
        held_out = held_out[held_out.any(1)]
        embeddings, hits = owned @ encoder, []
        for n_factors in choices:
            scores = np.where(
                owned, -np.inf, embeddings[:, :n_factors] @ decoder[:n_factors]
            )
            rows, items, _ = top_n_per_row(scores, n)
            hits.append(len(np.unique(rows[held_out[rows, items]])))
        yield pa.record_batch({"factors": choices, "hits": hits})


def _customer_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), CUSTOMERS_PER_BLOCK):
            yield batch.slice(start, CUSTOMERS_PER_BLOCK)


def _flags(baskets: pa.ListArray, size: int) -> np.ndarray:
    mask = np.zeros((len(baskets), size), bool)
    row_indices = np.repeat(np.arange(len(baskets)), baskets.value_lengths())
    mask[row_indices, baskets.flatten().to_numpy()] = True
    return mask
