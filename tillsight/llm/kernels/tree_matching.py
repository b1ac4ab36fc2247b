"""Simple tree matching (Yang, 1991): the optimal order-preserving matching of two lists of trees.

Nodes match if their tags are equal. A pair has weight 1, plus a bonus if the styles are also equal,
plus the weight of the best matching of their children. There is no limit on the distance between
matched nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from functools import lru_cache, reduce
from itertools import accumulate, islice
from math import isqrt

import numpy as np

STYLE_WEIGHT = 4

Label = tuple[str, str]
Shape = tuple[Label, "Siblings"]
Siblings = tuple[Shape, ...]


def match_siblings(left: Siblings, right: Siblings) -> list[tuple[int, int]]:
    """Return the index pairs of a maximum-weight matching. Ties go to the earliest nodes."""
    if not left or not right:
        return []
    if left == right:
        return [(i, i) for i in range(len(left))]
    # The DP table is large for long lists, so checkpoint some rows and recompute the rest.
    next_row = _make_dp_row_updater(right)
    stride = isqrt(len(left))
    dp_rows = accumulate(left, next_row, initial=np.zeros(len(right) + 1, np.int32))
    checkpoints = list(islice(dp_rows, 0, len(left), stride))
    pairs, right_idx = [], len(right)
    for start in reversed(range(0, len(left), stride)):
        rows = list(
            accumulate(
                left[start : start + stride], next_row, initial=checkpoints.pop()
            )
        )
        for offset in reversed(range(len(rows) - 1)):
            prev_row, row = rows[offset : offset + 2]
            right_idx = int(row.searchsorted(row[right_idx]))
            if row[right_idx] > prev_row[right_idx]:
                right_idx -= 1
                pairs.append((start + offset, right_idx))
    return pairs[::-1]


def _max_matching_weight(left: Siblings, right: Siblings) -> int:
    if not left or not right:
        return 0
    if left == right:
        return (1 + STYLE_WEIGHT) * _size(left)
    return int(
        reduce(_make_dp_row_updater(right), left, np.zeros(len(right) + 1, np.int32))[
            -1
        ]
    )


def _make_dp_row_updater(right: Siblings) -> Callable[[np.ndarray, Shape], np.ndarray]:
    """Return a function that computes the next DP row: the best weight per prefix of `right`."""
    labels, label_codes = _factorize(label for label, _ in right)
    subtrees, subtree_codes = _factorize(
        (tag, children) for (tag, _), children in right
    )

    @lru_cache
    def compute_base_weights(tag: str, children: Siblings) -> np.ndarray:
        weights = [
            1 + _max_matching_weight(children, nodes) if t == tag else 0
            for t, nodes in subtrees
        ]
        return np.array(weights, np.int32)

    def next_row(prev_row: np.ndarray, node: Shape) -> np.ndarray:
        label, children = node
        weights = compute_base_weights(label[0], children)[subtree_codes]
        weights += (label_codes == labels.get(label, -1)) * np.int32(STYLE_WEIGHT)
        row = np.zeros_like(prev_row)
        np.maximum.accumulate(
            np.maximum(prev_row[1:], prev_row[:-1] + weights), out=row[1:]
        )
        return row

    return next_row


def _factorize(values: Iterable[Hashable]) -> tuple[dict, np.ndarray]:
    codes: dict = {}
    return codes, np.array([codes.setdefault(value, len(codes)) for value in values])


def _size(nodes: Siblings) -> int:
    return sum(1 + _size(children) for _, children in nodes)
