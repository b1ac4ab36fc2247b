"""Approximate substring matching of test items by word-level edit distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillsight.llm.kernels.arrays import (
    HashIndex,
    to_list_array,
    slice_by_bytes,
    offsets_of,
    ranges,
)
from tillsight.llm.kernels.hashing import window_hashes, word_hashes

# Longer segments are indexed by a prefix of this many words. This finds every occurrence, at the
# cost of a few false positives.
LOOKUP_WORDS = 8


def substring_edit_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text.

    Uses Myers' bit-vector algorithm (JACM 1999). Bit i of `vert_pos` or `vert_neg` marks a vertical
    delta of +1 or -1 at row i of the current column of the edit distance matrix.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
    return min_distance


class ItemIndex:
    """An index of test items for approximate matching.

    An item that allows k edits is split into k + 1 segments, so at least one must match exactly.
    """

    def __init__(self, items: pa.Table, error_rate: float):
        self._ids = items["item_id"].combine_chunks()
        self._words, self._offsets = word_hashes(items["text"])
        sizes = np.diff(self._offsets)
        self._budgets = np.floor(sizes * error_rate + 1e-9).astype(int)
        n_segments = np.where(sizes > 0, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(sizes)), n_segments)
        segment_idx = ranges(np.zeros_like(sizes), n_segments)
        start, stop = (
            (segment_idx + step) * sizes[item_idx] // n_segments[item_idx]
            for step in (0, 1)
        )
        widths = np.minimum(stop - start, LOOKUP_WORDS)
        self._widths = np.unique(widths).tolist()
        hashes = np.zeros(len(item_idx), np.int64)
        positions = self._offsets[item_idx] + start
        for width in self._widths:
            hashes[widths == width] = window_hashes(self._words, width)[
                positions[widths == width]
            ]
        self._index = HashIndex(hashes)
        self._pieces = np.column_stack([item_idx, start])[np.argsort(hashes)]
        self._first_piece = offsets_of(np.unique(hashes, return_counts=True)[1])

    def search(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the `item_id` and `distance` of every item matched in each text."""
        for texts in slice_by_bytes(batches):
            words, offsets = word_hashes(texts)
            hits = self._hits(words)
            hit_offsets = np.searchsorted(hits[:, 0], offsets)
            text_matches = [
                (
                    self._verify(words[start:stop], hits[low:high] - [start, 0])
                    if high > low
                    else []
                )
                for (start, stop), (low, high) in zip(
                    pairwise(offsets), pairwise(hit_offsets)
                )
            ]
            item_idx, distance = (
                np.array([m for row in text_matches for m in row], int).reshape(-1, 2).T
            )
            columns = [self._ids.take(item_idx), distance.astype(np.int32)]
            matches = pa.StructArray.from_arrays(columns, ["item_id", "distance"])
            yield to_list_array(matches, offsets_of([len(row) for row in text_matches]))

    def _hits(self, words: np.ndarray) -> np.ndarray:
        """Return a (word position, index entry) row for each segment hit, sorted by position."""
        hits_by_width = [
            self._index.find(window_hashes(words, width)) for width in self._widths
        ]
        hits = np.concatenate([np.empty((2, 0), int), *hits_by_width], axis=1).T
        return hits[np.argsort(hits[:, 0])]

    def _verify(self, words: np.ndarray, hits: np.ndarray) -> list[tuple[int, int]]:
        starts_by_item = defaultdict(set)
        for position, entry in hits.tolist():
            segments = self._pieces[
                self._first_piece[entry] : self._first_piece[entry + 1]
            ]
            for item_idx, start in segments.tolist():
                starts_by_item[item_idx].add(position - start)
        matches = []
        for item_idx, starts in sorted(starts_by_item.items()):
            pattern = self._words[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
            max_edits = int(self._budgets[item_idx])
            windows = _merge_overlapping_windows(
                (s - max_edits, s + len(pattern) + max_edits) for s in sorted(starts)
            )
            distance = min(
                substring_edit_distance(pattern, words[a:b].tolist())
                for a, b in windows
            )
            if distance <= max_edits:
                matches.append((item_idx, distance))
        return matches


def _merge_overlapping_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge sorted windows that overlap, so that no word is compared with an item twice."""
    merged: list[list[int]] = []
    for start, stop in windows:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = stop
        else:
            merged.append([max(start, 0), stop])
    return merged
