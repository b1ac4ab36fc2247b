"""Ragged NumPy array utilities, with conversions to Arrow columns and packed shuffle rows."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 * 2**20


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like `to_list_array`, but store raw bytes to avoid per-element serialization in Spark."""
    buffers = (offsets * values.itemsize).astype(np.int32), np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string column, which must have no nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack the columns as bytes into one row per `bucket`, preserving order within each bucket."""
    order = pc.sort_indices(pa.array(buckets)).to_numpy()
    offsets = run_offsets(buckets[order])
    packed = {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int64), **packed}
    )


def unpack_columns(rows: pa.Table, **dtypes: type) -> list[np.ndarray]:
    """Unpack each named binary column into a single flat array of the given dtype."""
    release_memory()
    return [from_binary(rows[name], dtype)[0] for name, dtype in dtypes.items()]


def slice_by_bytes(
    batches: Iterable[pa.Array | pa.RecordBatch], n_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield slices of about `n_bytes` of text, without splitting any individual text.

    Accepts string arrays or record batches with a `text` column.
    """
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        slice_ids = offsets_of(pc.binary_length(texts).to_numpy())[:-1] // n_bytes
        for start, stop in pairwise(run_offsets(slice_ids)):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS.

    Workers are reused across tasks and would otherwise retain the peak allocation of each step.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


class HashIndex:
    """A lookup index over a fixed set of 64-bit hashes. A bitmap prefilter rejects most misses."""

    FLAGS = 2**22

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self._flags = np.zeros(self.FLAGS, bool)
        self._flags[self.hashes & (self.FLAGS - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes in the input and in `self.hashes`."""
        candidates = np.flatnonzero(self._flags[hashes & (self.FLAGS - 1)])
        positions = np.searchsorted(self.hashes, hashes[candidates]).clip(
            max=len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]
