"""Per-host page templates: merge layouts into a template and classify its slots by their content.

A layout is a tree of labels serialized as JSON. A template is a layout that has been extended until
every layout of the host fits it. Slots are numbered in document order. Classification requires only
additive statistics.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import pyarrow as pa

from tillsight.llm.kernels.dom import PROSE_TAGS
from tillsight.llm.kernels.tree_matching import Label, Shape, Siblings, match_siblings

FIRST_STEP_LAYOUTS = 16

CONSTANT_SHARE = 0.6
LINK_LIST_SHARE = 0.7
PAGES_PER_ROTATING_TEXT = 3
PARAGRAPH_TAGS = PROSE_TAGS - {"h1"} | {"flow", ""}

TEXT_TYPE = pa.struct(
    dict.fromkeys(["digest", "chars", "prose", "plain_prose"], pa.int64())
)
SLOT_CONTENT_TYPE = pa.struct(
    {
        **dict.fromkeys(["n_blocks", "chars", "link_chars"], pa.int64()),
        **dict.fromkeys(["has_headline", "has_prose"], pa.bool_()),
        "texts": pa.list_(TEXT_TYPE),
    }
)


class SlotContent(NamedTuple):
    """Content of a slot on one page. Each distinct text has the fields of `TEXT_TYPE`."""

    n_blocks: int
    chars: int
    link_chars: int
    has_headline: bool
    has_prose: bool
    texts: list[tuple[int, int, int, int]]


class TextCount(NamedTuple):
    """Counts for one distinct text in a slot.

    `prose` counts non-link characters; `plain_prose` counts those in an unstyled, text-only `div`.
    """

    digest: int
    n_pages: int
    chars: int
    prose: int
    plain_prose: int


class SlotStats(NamedTuple):
    """Slot statistics over a host's distinct pages. Only `common` texts can be constant."""

    n_pages: int
    n_blocks: int
    chars: int
    link_chars: int
    has_headline: bool
    has_prose: bool
    n_texts: int
    plain_prose: int
    common: list[TextCount]


class SlotClassification(NamedTuple):
    """A slot's boilerplate flag, constant text digests and mean length of variable prose."""

    is_template: bool
    constants: list[int]
    score: float


@dataclass(eq=False, slots=True)
class Slot:
    """A template node. Consecutive similar siblings, such as paragraphs, map to a single slot."""

    label: Label
    children: list[Slot]
    fillers: list

    def walk(self) -> Iterator[Slot]:
        """Yield this slot and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def layout(self) -> str:
        """Serialize the label tree as JSON."""
        return json.dumps((self.label, _shapes(self.children)), separators=(",", ":"))


def merge(trees: Iterable[Slot]) -> Slot:
    """Merge trees into the first, combining matched nodes' fillers and inserting the other nodes."""
    return reduce(_merge_slot, trees)


def merge_layouts(layouts: Iterable[str]) -> str:
    """Merge the layouts into the first one, in order, and return the result."""
    return merge(
        _build_slot_tree(json.loads(layout), count()) for layout in layouts
    ).layout()


def fit(template: str, layouts: Iterable[str]) -> Iterator[list[int] | None]:
    """Yield the slot IDs that each layout's nodes map to, or None if any node is unmatched."""
    root = _build_slot_tree(json.loads(template), count())
    for layout in layouts:
        tree = _build_slot_tree(json.loads(layout), count())
        slot_ids = list(_iter_matched_slots(root, tree))
        yield slot_ids if len(slot_ids) == len(list(tree.walk())) else None


def step_sizes() -> Iterator[int]:
    """Yield the number of unmatched layouts to merge per step, doubling to limit the step count."""
    return (FIRST_STEP_LAYOUTS * 2**step for step in count())


def align(layouts: Iterable[str]) -> tuple[str, dict[str, list[int]]]:
    """Build a template from distinct layouts and return it with each layout's slot IDs."""
    # Merge the largest layouts first, since they establish the order of nodes that others lack.
    unmatched = layouts = sorted(layouts, key=lambda layout: (-len(layout), layout))
    template, slots, sizes = Slot(("body", ""), [], []).layout(), {}, step_sizes()
    while unmatched:
        template = merge_layouts([template, *unmatched[: next(sizes)]])
        slots = dict(zip(layouts, fit(template, layouts)))
        unmatched = [layout for layout in layouts if slots[layout] is None]
    return template, slots


def aggregate_slot_stats(
    rows: Iterable[tuple[int, int, SlotContent]],
) -> dict[int, SlotStats]:
    """Aggregate (slot ID, page hash, slot content) rows by slot, counting duplicate pages once."""
    by_slot: dict[int, dict[int, SlotContent]] = defaultdict(dict)
    for slot, page_hash, content in rows:
        by_slot[slot][page_hash] = min(content, by_slot[slot].get(page_hash, content))
    return {
        slot: _sum_slot_stats(list(pages.values())) for slot, pages in by_slot.items()
    }


def classify_slots(
    template: str, slot_stats: Mapping[int, SlotStats]
) -> dict[int, SlotClassification]:
    """Classify every template slot that is populated on at least one page."""
    classifications = {}

    def visit(slot: Slot, parent_chars: int) -> tuple[int, int]:
        """Classify a slot and return the lengths of its variable prose and variable plain prose."""
        [slot_id] = slot.fillers
        if slot_id not in slot_stats:
            return 0, 0
        stats, constants = slot_stats[slot_id], []
        prose = plain_prose = paragraph_chars = 0
        if not slot.label[0]:
            constants = _find_constant_texts(stats, slot_stats[0].n_pages)
            prose = (
                stats.chars - stats.link_chars - sum(text.prose for text in constants)
            )
            plain_prose = stats.plain_prose - sum(
                text.plain_prose for text in constants
            )
        for child in slot.children:
            tag, (child_prose, child_plain_prose) = child.label[0], visit(
                child, stats.chars
            )
            prose += child_prose
            plain_prose += 0 if tag else child_plain_prose
            paragraph_chars += (
                child_prose if tag in PARAGRAPH_TAGS else child_plain_prose
            )
        is_template = _is_link_list(slot, stats) or _is_rotating_boilerplate(
            slot, stats, parent_chars
        )
        score = paragraph_chars / stats.n_blocks
        classifications[slot_id] = SlotClassification(
            is_template, [text.digest for text in constants], score
        )
        return (0, 0) if is_template else (prose, plain_prose)

    visit(_build_slot_tree(json.loads(template), count()), 0)
    return classifications


def _find_constant_texts(stats: SlotStats, n_pages: int) -> list[TextCount]:
    # A sentence shared by a few articles is not boilerplate, so sibling runs use a higher threshold.
    is_run = stats.n_blocks > stats.n_pages
    min_pages = (
        max(4, 0.9 * n_pages) if is_run else max(2, CONSTANT_SHARE * stats.n_pages)
    )
    constants = [text for text in stats.common if text.n_pages >= min_pages]
    is_mostly_variable = 2 * sum(text.chars for text in constants) < stats.chars
    return constants if is_mostly_variable or not is_run else []


def _is_link_list(slot: Slot, stats: SlotStats) -> bool:
    is_link_dense = (
        bool(slot.children) and stats.link_chars > LINK_LIST_SHARE * stats.chars
    )
    return is_link_dense and not stats.has_headline and not stats.has_prose


def _is_rotating_boilerplate(slot: Slot, stats: SlotStats, parent_chars: int) -> bool:
    """Check whether a slot is a small widget that rotates through a few texts, such as an ad."""
    is_widget = (
        bool(slot.label[1])
        and not stats.has_headline
        and 2 * stats.chars < parent_chars
    )
    return is_widget and stats.n_texts * PAGES_PER_ROTATING_TEXT <= stats.n_pages


def _sum_slot_stats(contents: list[SlotContent]) -> SlotStats:
    sizes = defaultdict(list)
    for content in contents:
        for digest, *size in content.texts:
            sizes[digest].append(size)
    texts = [
        TextCount(digest, len(rows), *map(sum, zip(*rows)))
        for digest, rows in sizes.items()
    ]
    return SlotStats(
        n_pages=len(contents),
        n_blocks=sum(content.n_blocks for content in contents),
        chars=sum(content.chars for content in contents),
        link_chars=sum(content.link_chars for content in contents),
        has_headline=any(content.has_headline for content in contents),
        has_prose=any(content.has_prose for content in contents),
        n_texts=len(texts),
        plain_prose=sum(text.plain_prose for text in texts),
        common=[
            text for text in texts if text.n_pages >= CONSTANT_SHARE * len(contents)
        ],
    )


def _merge_slot(slot: Slot, other: Slot) -> Slot:
    slot.fillers += other.fillers
    if other.children:
        matches = dict(match_siblings(_shapes(other.children), _shapes(slot.children)))
        merged, cursor = [], 0
        for i, child in enumerate(other.children):
            if i in matches:
                merged += slot.children[cursor : matches[i] + 1]
                cursor = matches[i] + 1
                _merge_slot(merged[-1], child)
            else:
                merged.append(child)
        slot.children = merged + slot.children[cursor:]
    return slot


def _iter_matched_slots(slot: Slot, other: Slot) -> Iterator[int]:
    yield from slot.fillers
    for other_idx, slot_idx in match_siblings(
        _shapes(other.children), _shapes(slot.children)
    ):
        yield from _iter_matched_slots(
            slot.children[slot_idx], other.children[other_idx]
        )


def _shapes(slots: list[Slot]) -> Siblings:
    return tuple([(slot.label, _shapes(slot.children)) for slot in slots])


def _build_slot_tree(shape: Shape, slot_ids: Iterator[int]) -> Slot:
    """Build a slot tree from a shape, using each slot's ID as its only filler."""
    (label, children), slot_id = shape, next(slot_ids)
    return Slot(
        tuple(label),
        [_build_slot_tree(child, slot_ids) for child in children],
        [slot_id],
    )
