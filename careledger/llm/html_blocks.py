"""Parsing HTML pages into leaf blocks of text.

A leaf block is the text between two block-level tags. Like a browser, the parser tolerates malformed markup: end tags
can be missing or unmatched, and nesting can be arbitrarily deep. Parsing time is linear in the page's length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import groupby

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p li dt dd pre blockquote td th caption figcaption".split()
)
GROUPING_TAGS = frozenset(
    "blockquote details dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_TAG_KINDS = (
    dict.fromkeys(GROUPING_TAGS, "group")
    | dict.fromkeys(PROSE_TAGS, "prose")
    | dict.fromkeys(HEADINGS, "heading")
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html legend
    main menu nav ol search section summary table tbody tfoot thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never body text.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes and the containers that limit the search for them.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_CONTROL_TAGS = frozenset("button input select textarea".split())
_NAME_PARTS = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``names`` combines its ``classes`` with its ``id``, ``role`` and ``itemprop`` values.

    ``block`` is the nearest block-level element, and ``holder`` is the nearest block-level or named element. Either
    may be the element itself.
    """

    tag: str
    parent: Element | None
    classes: tuple[str, ...] = ()
    names: tuple[str, ...] = ()
    silent: bool = False
    in_link: bool = False
    has_controls: bool = False
    block: Element | None = None
    holder: Element | None = None
    depth: int = 0

    @property
    def kind(self) -> str:
        """The tag's category (heading, prose, group or inline), or the tag itself for other block-level elements."""
        return _TAG_KINDS.get(self.tag, self.tag if self.block is self else "inline")


@dataclass(slots=True)
class Piece:
    """A span of a block's text, including whitespace, that belongs to one named inline element or to the block."""

    text: str
    holder: Element


@dataclass(slots=True)
class Block:
    """A leaf block with its text, link density, block-level element and pieces."""

    text: str
    link_share: float
    element: Element
    pieces: list[Piece]


class Page:
    """A parsed page. ``blocks`` are in document order, with character references decoded and whitespace collapsed.

    ``elements`` are ordered by the position of their start tags.
    """

    def __init__(self, html: str) -> None:
        parser = _BlockParser()
        parser.feed(html)
        parser.close()
        self.blocks = parser.blocks
        self.elements = parser.elements
        self.title = normalize_whitespace(parser.title)


def normalize_whitespace(texts: Iterable[str]) -> str:
    """Concatenate texts, trim the result and collapse each run of whitespace to a single space."""
    return " ".join("".join(texts).split())


@lru_cache(maxsize=2**14)
def _parse_attribute_names(attribute: str) -> tuple[str, ...]:
    """Split an attribute value into kebab-case names without digits: "adSlot_2" becomes "ad-slot"."""
    return tuple(
        filter(
            None,
            ("-".join(_NAME_PARTS.findall(name)).lower() for name in attribute.split()),
        )
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("html", None)
        root.block = root.holder = root
        self.elements = [root]
        self.blocks = []
        self.title = []
        self._current = root
        self._open = defaultdict(list)
        self._runs = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._current.silent:
            self._end_block()
        if tag in _BLOCK_TAGS or tag == "a":
            self._close_implied(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _CONTROL_TAGS:
            self._current.has_controls = True
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent, attributes = self._current, dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        # Custom element tags are author-defined, so treat them as class names.
        classes = _parse_attribute_names(
            f"{tag if '-' in tag else ''} {attributes.get('class') or ''}"
        )
        names = classes + _parse_attribute_names(
            " ".join(filter(None, map(attributes.get, ("id", "role", "itemprop"))))
        )
        is_ignored = parent.silent or is_hidden or tag in _IGNORED_TAGS
        element = Element(
            tag,
            parent,
            classes,
            names,
            is_ignored,
            parent.in_link or "href" in attributes,
        )
        element.block, element.depth = (
            element if tag in _BLOCK_TAGS else parent.block
        ), parent.depth + 1
        element.holder = element if names or tag in _BLOCK_TAGS else parent.holder
        self.elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def handle_endtag(self, tag: str) -> None:
        element = self._innermost(tag)
        if tag in _BLOCK_TAGS and not (element or self._current).silent:
            self._end_block()
        if not element:
            return
        # A misnested inline end tag does not close blocks opened after its start tag.
        if (
            tag in _BLOCK_TAGS
            or element.silent
            or element.in_link
            or element.block is self._current.block
        ):
            self._close(element)

    def handle_data(self, data: str) -> None:
        if not self._current.silent:
            self._runs.append((data, self._current))
        elif self._current.tag == "title" and not self._current.parent.silent:
            self.title.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The standard parser rejects all but a few keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _innermost(self, *tags: str) -> Element | None:
        return max(
            (self._open[tag][-1] for tag in tags if self._open[tag]),
            key=lambda el: el.depth,
            default=None,
        )

    def _close_implied(self, tag: str) -> None:
        block = self._current.block
        if tag == "a":
            if (link := self._innermost("a")) and link.block is block:
                self._close(link)
            return
        if (
            block.tag == "p" or block.tag in HEADINGS and tag in PROSE_TAGS
        ) and block.silent == self._current.silent:
            self._close(block)
        if tag in _IMPLIED_END_TAGS:
            open_element, container = (
                self._innermost(*tags) for tags in _IMPLIED_END_TAGS[tag]
            )
            if open_element and (not container or container.depth < open_element.depth):
                self._close(open_element)

    def _close(self, element: Element) -> None:
        if element.parent.block is not self._current.block and not element.silent:
            self._end_block()
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if text := normalize_whitespace(data for data, _ in runs):
            visible = [
                (len(data.strip()), element)
                for data, element in runs
                if data and not data.isspace()
            ]
            link_density = sum(
                size for size, element in visible if element.in_link
            ) / sum(size for size, _ in visible)
            self.blocks.append(
                Block(text, link_density, visible[0][1].block, _pieces(runs))
            )


def _pieces(runs: list[tuple[str, Element]]) -> list[Piece]:
    """Merge consecutive text runs with the same ``holder`` into pieces.

    Whitespace-only groups add a space to both adjacent pieces, so the separator remains if either is dropped.
    """
    pieces, separator = [], ""
    for container, group in groupby(runs, key=lambda run: run[1].holder):
        text = "".join(data for data, _ in group)
        if text.strip():
            pieces.append(Piece(separator + text, container))
            separator = ""
        elif text and pieces:
            pieces[-1].text += " "
            separator = " "
    return pieces
