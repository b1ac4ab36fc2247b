"""Sibling matching reaches the same optimal weight as an exhaustive search."""

from functools import cache

from hypothesis import given
from hypothesis import strategies as st

from tillsight.llm.kernels.tree_matching import match_siblings

LABELS = st.tuples(st.sampled_from(["div", "ul"]), st.sampled_from(["", "a"]))
SIBLINGS = st.recursive(
    st.just(()),
    lambda children: st.lists(st.tuples(LABELS, children), max_size=7).map(tuple),
)


def pair_weight(left_node, right_node):
    return (
        1
        + 4 * (left_node[0] == right_node[0])
        + best_weight(left_node[1], right_node[1])
    )


@cache
def best_weight(left, right):
    if not left or not right:
        return 0
    weights = [best_weight(left[1:], right), best_weight(left, right[1:])]
    if left[0][0][0] == right[0][0][0]:
        weights.append(
            pair_weight(left[0], right[0]) + best_weight(left[1:], right[1:])
        )
    return max(weights)


@given(SIBLINGS, SIBLINGS)
def test_matching_preserves_order_and_maximizes_weight(left, right):
    pairs = match_siblings(left, right)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))
    assert all(left[a][0][0] == right[b][0][0] for a, b in pairs)
    assert sum(pair_weight(left[a], right[b]) for a, b in pairs) == best_weight(
        left, right
    )


def test_matches_siblings_at_large_offsets():
    div, ul = (("div", "a"), ()), (("ul", ""), ())
    assert match_siblings((div, div), (*[ul] * 5000, div, div)) == [
        (0, 5000),
        (1, 5001),
    ]
