"""Helpers for processing and converting between Arrow batches and NumPy arrays."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def group_consecutive_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by `keys` into (key values, batches) pairs. Keys must be non-null."""
    chunks = (
        chunk
        for batch in batches
        if len(batch)
        for chunk in _split_on_key_change(batch, keys)
    )
    return groupby(chunks, lambda chunk: tuple(chunk[key][0].as_py() for key in keys))


def _split_on_key_change(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> list[pa.RecordBatch]:
    key_changed = np.zeros(len(batch) - 1, bool)
    for key in keys:
        key_changed |= np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
    boundaries = [0, *np.flatnonzero(key_changed) + 1, len(batch)]
    return [batch[start:stop] for start, stop in pairwise(boundaries)]


def distinct_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate rows within each batch, but not across batches."""
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def with_keys(columns: dict, group: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Build a table from `columns`, prepending the key columns of their source `group`."""
    n_rows = len(next(iter(columns.values())))
    return pa.table(
        {**{key: pa.repeat(group[key][0], n_rows) for key in keys}, **columns}
    )


def serialize_array(array: np.ndarray) -> bytes:
    """Serialize an array, including its shape and dtype, for storage in a binary column."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def deserialize_array(data: bytes) -> np.ndarray:
    """Deserialize an array written by `serialize_array`."""
    return np.load(io.BytesIO(data))


def top_n_per_row(
    scores: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and zero-based rank of each row's top `n` scores.

    Ties are broken by lowest column index, and scores of negative infinity are excluded.
    """
    n = min(n, scores.shape[1])
    thresholds = np.partition(scores, -n, axis=1)[:, -n, None]
    rows, columns = np.nonzero((scores >= thresholds) & (scores > -np.inf))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[ranks < n], columns[order][ranks < n], ranks[ranks < n]
