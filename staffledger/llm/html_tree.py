"""Parse a web page into an element tree and text lines, tolerating malformed HTML like a browser.

A line is a run of text uninterrupted by block-level tags. Named inline elements (those with a
class, id or similar attribute) split a line into fragments.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as page text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements that carry no page content but help classify the elements that contain them.
_WIDGET_TYPE_BY_TAG = {
    **dict.fromkeys("button input select textarea".split(), "control"),
    **dict.fromkeys("iframe ins script".split(), "embed"),
    "time": "time",
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from ``first`` to ``end`` (exclusive).

    ``names`` holds its naming attributes as (attribute, value) pairs. ``box`` is the nearest
    block-level element enclosing its text, and ``span`` is the nearest named inline element within
    that block. ``fittings`` holds the widget types found among its descendants.
    """

    tag: str
    names: tuple[tuple[str, str], ...] = ()
    parent: Element | None = None
    box: Element | None = None
    span: Element | None = None
    is_unseen: bool = False
    is_link: bool = False
    first: int = 0
    end: int = 0
    fittings: frozenset[str] = frozenset()

    def holds(self, position: int) -> bool:
        return self.first <= position < self.end


class Fragment(NamedTuple):
    """Part of a line's text, with its preceding separator and its named inline element."""

    text: str
    joint: str
    span: Element | None


class Line(NamedTuple):
    """A line's full text, fragments, link density and enclosing block-level element."""

    text: str
    fragments: list[Fragment]
    link_share: float
    box: Element


class Page(NamedTuple):
    """A page's title, block-level elements (parents before children) and lines."""

    title: str
    boxes: list[Element]
    lines: list[Line]


def parse_page(html: str | None) -> Page:
    """Parse a page, decoding character references and collapsing whitespace."""
    html = (html or "").removeprefix("\N{BYTE ORDER MARK}")
    # Unlike browsers, HTMLParser fails on overlong numeric references and unknown marked sections.
    html = _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html).replace(
        "<![", "<!-["
    )
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    return parser.page()


class _PageParser(HTMLParser):
    """Tracks open elements and collects the text between block-level tags."""

    def __init__(self):
        super().__init__()
        self._root = self._open = Element("")
        self._root.box = self._root.parent = self._root
        self._open_tags: Counter[str] = Counter()
        self._title: list[str] = []
        self._pieces: list[tuple[Element | None, str]] = []
        self._link_characters = 0
        self._boxes, self._lines = [self._root], []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_implied(tag)
        parent, attributes = self._open, dict(attrs)
        if tag in _WIDGET_TYPE_BY_TAG:
            parent.fittings |= {_WIDGET_TYPE_BY_TAG[tag]}
        is_hidden = (
            parent.is_unseen
            or tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        )
        if is_block and not is_hidden:
            self._end_line()
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        names = tuple(
            (name, attributes[name])
            for name in _NAMING_ATTRIBUTES
            if attributes.get(name)
        )
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._open = element = Element(
            tag,
            names,
            parent,
            parent.box,
            parent.span,
            is_hidden,
            is_link,
            len(self._lines),
        )
        self._open_tags[tag] += 1
        if is_block or tag in _SKIPPED_TAGS:
            element.box, element.span = element, None
            self._boxes.append(element)
        # Ignore names inside code, where they are only used for syntax highlighting.
        elif names and not (self._open_tags["pre"] or self._open_tags["code"]):
            element.span = None if tag in ("html", "body") else element

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                continue
        elif tag == "p" and not self._open.is_unseen:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._open.tag == "title":
            self._title.append(data)
        if not self._open.is_unseen:
            self._pieces.append((self._open.span, data))
            self._link_characters += len(data.strip()) if self._open.is_link else 0

    def page(self) -> Page:
        """Close any remaining open elements and return the parsed page."""
        while self._open is not self._root:
            self._close_innermost()
        self._end_line()
        self._root.end = len(self._lines)
        return Page(" ".join("".join(self._title).split()), self._boxes, self._lines)

    def _end_implied(self, tag: str) -> None:
        while (
            block := self._open.box
        ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(block.tag)

    def _close_innermost(self) -> str:
        element = self._open
        if element.tag in _BLOCK_TAGS and not element.is_unseen:
            self._end_line()
        element.end = len(self._lines)
        self._open = element.parent
        self._open.fittings |= element.fittings
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        fragments, separator = [], "\n"
        for span, chunks in groupby(self._pieces, itemgetter(0)):
            raw_text = "".join(map(itemgetter(1), chunks))
            separator = separator or " " * raw_text[:1].isspace()
            if text := " ".join(raw_text.split()):
                fragments.append(Fragment(text, separator, span))
                separator = " " * raw_text[-1].isspace()
        if text := "".join(separator + text for text, separator, _ in fragments)[1:]:
            link_density = min(self._link_characters / len(text), 1.0)
            self._lines.append(Line(text, fragments, link_density, self._open.box))
        self._pieces, self._link_characters = [], 0
