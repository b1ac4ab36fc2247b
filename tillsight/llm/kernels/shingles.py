"""Word shingling, and the map and reduce sides of the shuffle that computes document frequency."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillsight.llm.kernels.arrays import (
    HashIndex,
    to_list_array,
    slice_by_bytes,
    offsets_of,
    pack_by_bucket,
    ranges,
    run_offsets,
    unpack_columns,
)
from tillsight.llm.kernels.hashing import window_hashes, word_hashes

POSTING_DTYPES = {"key": np.int64, "shingle": np.int64, "tf": np.int32}
# Keep slices small: hashing uses about 40 times the memory of the input text.
SLICE_BYTES = 2 * 2**20


class ShingleBatch(NamedTuple):
    """Input rows, their shingle counts (`size`), and one entry per distinct (`row`, `shingle`)."""

    rows: pa.RecordBatch
    size: np.ndarray
    row: np.ndarray
    shingle: np.ndarray
    tf: np.ndarray


def compute_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[ShingleBatch]:
    """Hash shingles of `width` words. A shorter text gives one shingle, unless it has no words."""
    for rows in slice_by_bytes(batches, SLICE_BYTES):
        words, offsets = word_hashes(rows["text"])
        n_words = np.diff(offsets)
        padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
        windows = window_hashes(
            np.insert(words, np.repeat(offsets[1:], padding), 0), width
        )
        n_shingles = np.maximum(n_words + padding - width + 1, 0)
        hashes = windows[ranges(offsets_of(n_words + padding)[:-1], n_shingles)]
        for start, stop in pairwise(offsets_of(n_shingles)):
            hashes[start:stop].sort()
        row_idx = np.repeat(np.arange(len(rows)), n_shingles)
        runs = run_offsets(row_idx, hashes)
        yield ShingleBatch(
            rows,
            n_shingles,
            row_idx[runs[:-1]],
            hashes[runs[:-1]],
            np.diff(runs).astype("i4"),
        )


def count_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each `shingle` with its document frequency within the batch as `count`."""
    for batch in compute_shingles(batches, width):
        yield pa.record_batch(
            [*np.unique(batch.shingle, return_counts=True)], ["shingle", "count"]
        )


def profile_rows(
    batches: Iterable[pa.RecordBatch], width: int, common_shingles: HashIndex
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with shingle counts and the indices and term frequencies of common shingles."""
    for batch in compute_shingles(batches, width):
        entry_idx, common_idx = common_shingles.find(batch.shingle)
        offsets = np.searchsorted(batch.row[entry_idx], np.arange(len(batch.rows) + 1))
        n_distinct = np.bincount(batch.row, minlength=len(batch.rows))
        yield (
            batch.rows.drop_columns("text")
            .append_column("size", pa.array(batch.size))
            .append_column("n_distinct", pa.array(n_distinct))
            .append_column(
                "common", to_list_array(common_idx.astype(np.int32), offsets)
            )
            .append_column("common_tf", to_list_array(batch.tf[entry_idx], offsets))
        )


def build_postings(
    batches: Iterable[pa.RecordBatch],
    width: int,
    common_shingles: HashIndex,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield (`key`, `shingle`, `tf`) postings bucketed by shingle, excluding common shingles."""
    for batch in compute_shingles(batches, width):
        keys = batch.rows["key"].to_numpy()
        is_first = np.zeros(len(keys), bool)
        is_first[np.unique(keys, return_index=True)[1]] = True
        emit_mask = is_first[batch.row]
        emit_mask[common_shingles.find(batch.shingle)[0]] = False
        key = keys[batch.row[emit_mask]]
        shingle = batch.shingle[emit_mask]
        tf = batch.tf[emit_mask]
        yield pack_by_bucket(
            (shingle >> 20) % n_buckets, key=key, shingle=shingle, tf=tf
        )


def shared_postings(bucket: pa.Table, n_buckets: int) -> pa.Table:
    """Return postings with a document frequency (`df`) of at least two, bucketed by text key."""
    key, shingle, tf = unpack_columns(bucket, **POSTING_DTYPES)
    order = np.argsort(shingle)
    order = order[_is_duplicated(shingle[order])]
    order = order[np.lexsort((key[order], shingle[order]))]
    order = order[run_offsets(shingle[order], key[order])[:-1]]
    n_docs = np.diff(run_offsets(shingle[order]))
    doc_freq = np.repeat(n_docs.astype(np.int32), n_docs)
    order, doc_freq = order[doc_freq > 1], doc_freq[doc_freq > 1]
    key_order = np.argsort(key[order], kind="stable")
    key, shingle, tf = (column[order[key_order]] for column in (key, shingle, tf))
    packed = pack_by_bucket(
        key % n_buckets, key=key, shingle=shingle, tf=tf, df=doc_freq[key_order]
    )
    return pa.table(packed)


def _is_duplicated(sorted_values: np.ndarray) -> np.ndarray:
    equals_previous = np.concatenate(
        [[False], sorted_values[1:] == sorted_values[:-1], [False]]
    )
    return equals_previous[1:] | equals_previous[:-1]
