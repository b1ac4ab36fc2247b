"""Parse HTML into a tree of block elements, with inline markup flattened into text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

MAX_DEPTH = 100

# HTML elements grouped by parsing and rendering behaviour.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select textarea".split()
)
LAYOUT_TAGS = set(
    "address article caption center details div fieldset main section summary".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | LAYOUT_TAGS | set("table td th tr".split())
CONTROL_TAGS = {"button", "select", "textarea"}
ROW_AND_CELL_TAGS = {"td", "th", "tr"}
IMPLICITLY_CLOSED_BY = {
    "li": {"li"} | ROW_AND_CELL_TAGS,
    "dd": {"dd", "dt"} | ROW_AND_CELL_TAGS,
    "dt": {"dd", "dt"} | ROW_AND_CELL_TAGS,
    "td": ROW_AND_CELL_TAGS,
    "th": ROW_AND_CELL_TAGS,
    "tr": {"tr"},
    "p": BLOCK_TAGS - CONTROL_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo recommended related replies reply responses share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar trending".split()
)
ARTICLE_NAMES = set("article entry post story".split())
# Keywords indicating that a name describes a state or topic, not boilerplate, as in "has-sidebar".
QUALIFIERS = set("category has no tag with without".split())


@dataclass(eq=False, slots=True)
class Block:
    """An element, or a text node if `tag` is empty. Character counts include all descendants."""

    tag: str
    style: str = ""
    hints: set[str] = field(default_factory=set)
    children: list[Block] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False


def parse_page(html: str) -> Block:
    """Parse any string into a block tree, inferring missing end tags and ignoring unmatched ones."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._root = Block("body")
        self._open: list[tuple[str, Block]] = [("", self._root)]
        self._n_open: Counter[str] = Counter()
        self._unshown: list[str] = []
        self._pending: list[str] = []
        self._in_link, self._link_chars = False, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unshown:
            self._unshown += [tag] if tag == self._unshown[0] else []
        elif tag in VOID_TAGS:
            self._pending.append(" " if tag in ("br", "hr") else "")
        elif tag in NON_TEXT_TAGS:
            self._unshown.append(tag)
        elif tag not in ("html", "head", "body"):
            style, hints = (
                _read_attributes(dict(attrs)) if attrs and tag != "a" else ("", set())
            )
            hints |= BOILERPLATE_TAGS & {tag}
            is_code = self._n_open["pre"] and tag not in BLOCK_TAGS
            if tag in BLOCK_TAGS or self._n_open[tag] or (hints and not is_code):
                self._start_block(Block(tag, style, hints, has_headline=tag == "h1"))
            self._in_link |= tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if self._unshown:
            self._unshown = self._unshown[tag == self._unshown[0] :]
        elif tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            while self._end_block() != tag:
                continue
        elif tag in BLOCK_TAGS:
            self._pending.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._pending.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse "<![" as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(start, report)

    def finish(self) -> Block:
        while len(self._open) > 1:
            self._end_block()
        self._end_text()
        return self._root

    def _start_block(self, block: Block) -> None:
        self._end_text()
        while block.tag in IMPLICITLY_CLOSED_BY.get(self._open[-1][0], ()):
            self._end_block()
        # Elements beyond the depth limit still split the text, but reuse their parent's node.
        self._open.append(
            (block.tag, block if len(self._open) < MAX_DEPTH else self._open[-1][1])
        )
        self._n_open[block.tag] += 1

    def _end_block(self) -> str:
        self._end_text()
        tag, block = self._open.pop()
        self._n_open[tag] -= 1
        if block is not self._open[-1][1]:
            self._attach(block)
        return tag

    def _end_text(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            link_chars = min(self._link_chars, len(text))
            self._attach(Block("", text=text, chars=len(text), link_chars=link_chars))
        self._pending, self._link_chars = [], 0

    def _attach(self, block: Block) -> None:
        parent = self._open[-1][1]
        parent.children.append(block)
        parent.chars += block.chars
        parent.link_chars += block.link_chars
        parent.has_headline |= block.has_headline


def _read_attributes(attributes: dict[str, str | None]) -> tuple[str, set[str]]:
    """Return an element's class or id without numeric suffixes, and its boilerplate hints."""
    classes, element_id, role, css = (
        attributes.get(k) or "" for k in ("class", "id", "role", "style")
    )
    hints = set()
    for token in f"{classes} {element_id} {role}".split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", token)}
        words -= {"header"} if words & ARTICLE_NAMES else set()
        hints |= set() if words & QUALIFIERS else words & BOILERPLATE_NAMES
    if "hidden" in attributes or "display:none" in css.replace(" ", ""):
        hints.add("hidden")
    return re.sub(r"(?<=[-_])\d+", "", classes or element_id), hints
