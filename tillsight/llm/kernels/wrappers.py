"""Wrapper induction: infer a host's page template and use it to extract articles.

Each page's layout is aligned with the template, and unmatched nodes extend it. Slots with constant
text are boilerplate. Of the variable slots, the one with the most prose contains the article; the
others contain teasers, ads and comments.

`extract_articles` handles a host that fits in one task. Larger hosts run the same steps separately:
`outline_pages`, `extend_template`, `fit_layouts`, `judge_host` and `read_articles`.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa

from tillsight.llm.kernels.dom import PROSE_TAGS, Block, parse_page
from tillsight.llm.kernels.templates import (
    SLOT_CONTENT_TYPE,
    SlotContent,
    Slot,
    SlotStats,
    TextCount,
    SlotClassification,
    align,
    fit,
    classify_slots,
    merge,
    merge_layouts,
    aggregate_slot_stats,
)
from tillsight.llm.kernels.tree_matching import Label

HEADLINE_BONUS = 4
NON_WRAPPER_NAMES = {"aside", "comment", "comments", "footer", "header", "hidden"}


def extract_articles(pages: pa.Table) -> pa.Table:
    """Replace `html` with the extracted article `text` for all pages of one host."""
    parsed = [Page(html) for html in pages["html"].to_pylist()]
    template, slots = align({page.layout for page in parsed})
    slot_rows = (
        (slot, page.content, slot_content)
        for page in parsed
        for slot, slot_content in zip(slots[page.layout], page.fillings())
    )
    classifications = classify_slots(template, aggregate_slot_stats(slot_rows))
    texts = []
    for page in parsed:
        aligned = zip(slots[page.layout], page.places)
        block_classes = {
            block: classifications[slot]
            for slot, node in aligned
            for block in node.fillers
        }
        texts.append(_extract_article(page.tree, block_classes))
    return pages.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def outline_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each page's `html` with its content hash, layout, slot contents and parsed tree."""
    columns = {
        "content": pa.int64(),
        "layout_id": pa.int64(),
        "layout": pa.string(),
        "fillings": pa.list_(SLOT_CONTENT_TYPE),
        "tree": pa.string(),
    }
    for batch in batches:
        pages = (Page(html.as_py()) for html in batch["html"])
        rows = [
            (p.content, _digest(p.layout), p.layout, p.fillings(), p.packed())
            for p in pages
        ]
        output = batch.drop_columns("html")
        for i, (name, dtype) in enumerate(columns.items()):
            output = output.append_column(
                name, pa.array([row[i] for row in rows], dtype)
            )
        yield output


def extend_template(layouts: pa.Table) -> pa.Table:
    """Merge a host's layouts in `rank` order. The current template, if any, has rank 0."""
    layouts = layouts.sort_by("rank")
    template = merge_layouts(layout.as_py() for layout in layouts["layout"])
    has_grown = layouts["rank"][-1].as_py() > 0
    return pa.table(
        {"host": layouts["host"][:1], "template": [template], "has_grown": [has_grown]}
    )


def fit_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode `layouts`, adding each layout's `slots` in `template`, or null if it does not fit."""
    for batch in batches:
        for host, template, layout_group in zip(
            batch["host"], batch["template"], batch["layouts"]
        ):
            layouts = layout_group.as_py()
            yield pa.record_batch(
                {
                    "host": pa.repeat(host, len(layouts)),
                    "layout_id": pa.array(map(_digest, layouts), pa.int64()),
                    "layout": layouts,
                    "slots": pa.array(
                        fit(template.as_py(), layouts), pa.list_(pa.int32())
                    ),
                }
            )


def judge_host(template: pa.Table, counts: pa.Table) -> pa.Table:
    """Classify a host's template slots into a `verdict` column, given one `counts` row per slot."""
    slot_stats = {}
    for row in counts.select(["slot", *SlotStats._fields]).to_pylist():
        slot, common = row.pop("slot"), row.pop("common") or []
        slot_stats[slot] = SlotStats(
            **row, common=[TextCount(**text) for text in common]
        )
    classifications = classify_slots(template["template"][0].as_py(), slot_stats)
    serialized = pa.array(
        [json.dumps(classifications[slot]) for slot in slot_stats], pa.string()
    )
    return counts.select(["host", "slot"]).append_column("verdict", serialized)


def read_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each page's article `text` from its `tree` and slot classifications (`verdicts`)."""
    for batch in batches:
        pages = zip(batch["tree"], batch["verdicts"])
        texts = [
            _extract_article(*_deserialize_tree(tree.as_py(), classes.as_py()))
            for tree, classes in pages
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


class Page:
    """A parsed page. `layout` is its single-page template; duplicates share a `content` hash."""

    def __init__(self, html: str):
        self.tree = _remove_boilerplate(parse_page(html))
        self.content = _digest(" ".join(_iter_texts(self.tree, set())))
        root = _build_page_template(self.tree)
        self.layout = root.layout()
        self.places = list(root.walk())

    def fillings(self) -> list[SlotContent]:
        """Return the slot content for each node in the page's layout."""
        blocks = (block for node in self.places for block in node.fillers)
        plain_blocks = {
            text for block in blocks if _is_plain_div(block) for text in block.children
        }
        return [_compute_slot_stats(node, plain_blocks) for node in self.places]

    def packed(self) -> str:
        """Serialize the tree as JSON, including each block's node index in the layout."""
        node_indices = {
            block: i for i, node in enumerate(self.places) for block in node.fillers
        }

        def serialize(b: Block) -> tuple:
            fields = b.tag, b.style, b.text, b.chars, b.link_chars, b.has_headline
            return node_indices[b], [serialize(child) for child in b.children], *fields

        return json.dumps(
            serialize(self.tree), ensure_ascii=False, separators=(",", ":")
        )


def _deserialize_tree(
    tree_json: str, classes_json: str
) -> tuple[Block, dict[Block, SlotClassification]]:
    classifications = [
        SlotClassification(*fields) for fields in json.loads(classes_json)
    ]
    block_classes = {}

    def deserialize(
        node_idx: int, children: list, tag: str, style: str, *rest: object
    ) -> Block:
        block = Block(
            tag, style, set(), [deserialize(*child) for child in children], *rest
        )
        block_classes[block] = classifications[node_idx]
        return block

    return deserialize(*json.loads(tree_json)), block_classes


def _build_page_template(block: Block) -> Slot:
    children = (
        [merge(map(_build_page_template, run)) for run in _group_sibling_runs(block)]
        if block.children
        else []
    )
    return Slot(_block_label(block), children, [block])


def _compute_slot_stats(node: Slot, plain_blocks: set[Block]) -> SlotContent:
    blocks, sizes = node.fillers, {}
    # Paragraphs are never rotating widgets, and their texts are counted in their descendant nodes.
    for block in blocks if node.label != ("flow", "") else ():
        digest = _digest(block.text or "\n".join(_iter_texts(block, set())))
        chars, prose, plain_prose = sizes.get(digest, (0, 0, 0))
        block_prose = block.chars - block.link_chars
        sizes[digest] = (
            chars + block.chars,
            prose + block_prose,
            plain_prose + block_prose * (block in plain_blocks),
        )
    return SlotContent(
        n_blocks=len(blocks),
        chars=sum(block.chars for block in blocks),
        link_chars=sum(block.link_chars for block in blocks),
        has_headline=any(block.has_headline for block in blocks),
        has_prose=any(map(_has_prose, blocks)),
        texts=[(digest, *size) for digest, size in sizes.items()],
    )


def _extract_article(
    page: Block, block_classes: dict[Block, SlotClassification]
) -> str:
    """Extract the variable text of the top-ranked slot, its headline and same-style siblings."""
    path = max(
        _iter_candidate_paths([page]),
        key=lambda path: _rank(path, block_classes[path[-1]].score),
    )
    articles = [block for block in path if block.tag == "article"]
    region = articles[-1:] or _expand_to_siblings(path)
    boilerplate = {
        block
        for block, classification in block_classes.items()
        if classification.is_template
        or (
            classification.constants and _digest(block.text) in classification.constants
        )
    }
    # If nothing varies here, the host's pages are near-duplicates and the constant text is content.
    excluded = boilerplate if block_classes[path[-1]].score or not articles else set()
    if articles:
        excluded = excluded - set(_iter_headlines(articles[-1]))
    return " ".join(text for block in region for text in _iter_texts(block, excluded))


def _iter_candidate_paths(path: list[Block]) -> Iterator[list[Block]]:
    yield path
    for child in path[-1].children:
        if child.tag and (
            child.tag not in PROSE_TAGS or child.has_headline and child.tag != "h1"
        ):
            yield from _iter_candidate_paths([*path, child])


def _rank(path: list[Block], score: float) -> tuple[bool, float]:
    in_article = any(block.tag == "article" and block.has_headline for block in path)
    in_content_tag = any(block.tag in ("article", "main") for block in path)
    near_headline = any(
        block.has_headline for block in path[-2:] if block is not path[0]
    )
    has_own_headline = any(child.tag == "h1" for child in path[-1].children)
    bonus = HEADLINE_BONUS ** (in_content_tag + near_headline + has_own_headline / 2)
    return in_article, (score + 1) * bonus


def _digest(text: str) -> int:
    return int.from_bytes(
        blake2b(text.encode(), digest_size=8).digest(), "big", signed=True
    )


def _block_label(block: Block) -> Label:
    is_flow = (
        block.tag in PROSE_TAGS
        and block.tag not in ("h1", "ol", "ul")
        and not block.style
    )
    return ("flow", "") if is_flow else (block.tag, block.style)


def _group_sibling_runs(block: Block) -> list[list[Block]]:
    """Group consecutive children that are paragraphs or share a style into runs."""

    def group_key(child: Block) -> Label | Block:
        return (
            _block_label(child)
            if child.style or child.tag in PROSE_TAGS or not child.tag
            else child
        )

    return [list(run) for _, run in groupby(block.children, group_key)]


def _remove_boilerplate(page: Block) -> Block:
    """Prune blocks marked up as menus, ads or other boilerplate, unless they wrap the article."""

    def prune(block: Block, in_article: bool) -> None:
        def should_keep(child: Block) -> bool:
            hints = child.hints - {"header"} if in_article else child.hints
            prose = child.chars - child.link_chars
            page_prose = page.chars - page.link_chars
            has_most_prose = prose > (0.5 if child.has_headline else 0.9) * page_prose
            wraps_article = (
                has_most_prose and not hints & NON_WRAPPER_NAMES and _has_prose(child)
            )
            return not hints or child.tag == "main" or wraps_article

        block.children = [child for child in block.children if should_keep(child)]
        for child in block.children:
            if child.tag:
                prune(child, in_article or child.tag in ("article", "main"))
        if block is not page:
            block.chars = sum(child.chars for child in block.children)
            block.link_chars = sum(child.link_chars for child in block.children)
            block.has_headline = block.tag == "h1" or any(
                c.has_headline for c in block.children
            )

    prune(page, False)
    return page


def _expand_to_siblings(path: list[Block]) -> list[Block]:
    """Expand a block to include the siblings that continue it and a closely preceding headline."""
    target = path[-1]
    if len(path) == 1:
        return [target]
    siblings = path[-2].children
    can_expand = target.style or target.tag == "section"
    indices = [
        i
        for i, block in enumerate(siblings)
        if block is target
        or (can_expand and _block_label(block) == _block_label(target))
    ]
    span = siblings[indices[0] : indices[-1] + 1]
    region = [
        b
        for b in span
        if b.tag != "div" or not b.style or _block_label(b) == _block_label(target)
    ]
    if any(block.has_headline for block in region):
        return region
    for parent, child in [(path[-2], region[0]), *zip(path[-3::-1], path[-2::-1])][:2]:
        preceding = parent.children[: parent.children.index(child)]
        for i in reversed(range(len(preceding))):
            if preceding[i].has_headline:
                return [
                    preceding[i],
                    *filter(_is_paragraph, preceding[i + 1 :]),
                    *region,
                ]
    return region


def _is_paragraph(block: Block) -> bool:
    return not block.tag or block.tag in PROSE_TAGS or _is_plain_div(block)


def _is_plain_div(block: Block) -> bool:
    return (
        block.tag == "div"
        and not block.style
        and not any(c.tag for c in block.children)
    )


def _has_prose(block: Block) -> bool:
    is_prose = block.tag == "p" and 2 * block.link_chars < block.chars
    return is_prose or any(map(_has_prose, block.children))


def _iter_headlines(block: Block) -> Iterator[Block]:
    for child in block.children:
        if block.tag == "h1":
            yield child
        elif child.has_headline:
            yield from _iter_headlines(child)


def _iter_texts(block: Block, excluded: set[Block]) -> Iterator[str]:
    if block not in excluded:
        if block.text:
            yield block.text
        for child in block.children:
            yield from _iter_texts(child, excluded)
