"""Split a web page into leaf blocks and extract features from their text and ancestors.

A leaf block is a line of the page, or a fragment of one. Class names and headings have no
hard-coded meaning: they are encoded as words and character n-grams, whose weights are learned.

The headline's ancestors form the page's *spine*. They contain the whole article, so their names
(class, id, etc.) do not distinguish individual blocks. An element attached directly to the spine
is a *branch*, and a block inherits features from the elements between it and the spine.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

from staffledger.llm.html_tree import Element, Line, Page, parse_page

# Features for blocks in the headline's ``article`` element, and for blocks on an unnamed path.
IN_ARTICLE, UNNAMED = "article=own", "named=False"

_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_SENTENCE_TERMINATORS = ".!?。"
# Blocks with at least this many characters count as prose even without a sentence terminator.
_MIN_PROSE_LENGTH = 80
# Texts with at most this many characters may be labels for the content that follows.
_MAX_LABEL_LENGTH = 32
_NGRAM_SIZE = 4
_MAX_DEPTH = 8
_SEPARATORS = ("", " ", "\n")


class Block(NamedTuple):
    """A leaf block's text, features and relationship to the previous block.

    ``is_sibling`` is true if both blocks have the same parent and names. ``joint`` is the
    whitespace separator between them.
    """

    text: str
    features: list[str]
    is_sibling: bool
    joint: str = "\n"


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return the blocks in page order, decoding character references and collapsing whitespace."""
    page = parse_page(html)
    return list(_Layout(page).blocks()) if page.lines else []


def join_blocks(blocks: Sequence[Block], mask: Sequence[bool]) -> str:
    """Join the blocks selected by ``mask``, using the strongest separator between each pair."""
    parts, separator = [], ""
    for block, is_selected in zip(blocks, mask):
        separator = max(separator, block.joint, key=_SEPARATORS.index)
        if is_selected:
            parts += [separator, block.text]
            separator = ""
    return "".join(parts[1:])


class _Path(NamedTuple):
    """The path from the spine to an element, with its branch, depth and accumulated features."""

    branch: Element
    depth: int
    features: frozenset[str]
    is_named: bool


class _Layout:
    """Locates a page's headline and prose, and derives block features from their positions."""

    def __init__(self, page: Page):
        self._title, elements, self._lines = page
        self._containers = [line.box.parent.box for line in self._lines]
        self._prose_before = [0, *accumulate(map(_is_prose, self._lines))]
        self._size_before = [0, *accumulate(len(line.text) for line in self._lines)]
        self._links_before = [
            0,
            *accumulate(len(x.text) * x.link_share for x in self._lines),
        ]
        non_link_chars = Counter()
        for line, container in zip(self._lines, self._containers):
            non_link_chars[container] += len(line.text) * (1 - line.link_share)
        self._densest = max(non_link_chars, key=non_link_chars.get)

        self._headline, self._core = self._find_headline()
        start = (
            self._core if self._headline is None else self._lines[self._headline].box
        )
        spine = list(_iter_ancestors(start))
        self._article = next(
            (element for element in spine if element.tag == "article"), None
        )
        self._has_article = any(element.tag == "article" for element in elements)
        self._core = self._article or self._core
        self._paths = self._trace_paths(elements, set(spine))

    def blocks(self) -> Iterator[Block]:
        """Yield a block with its features for each fragment of each line."""
        heading_features = []
        heading_scope_end = 0
        previous_key = None
        for position, line in enumerate(self._lines):
            container = self._containers[position]
            words = _label_words(line.text)
            if line.box.tag in _HEADING_TAGS and position != self._headline:
                heading_features = [f"heading={word}" for word in words]
                heading_scope_end = container.end
            features = [
                *self._of_place(position, line.box),
                *_extract_text_features(line, self._title),
                *(f"word={word}" for word in words),
                *(heading_features if position < heading_scope_end else ()),
            ]
            for text, separator, span in line.fragments:
                span_features = _extract_name_features(span) if span else ()
                if span and len(line.fragments) > 1:
                    span_features = [
                        "inline",
                        *(f"inline {feature}" for feature in span_features),
                    ]
                sibling_key = container, line.box.names, span and span.names
                yield Block(
                    text,
                    [*features, *span_features],
                    sibling_key == previous_key,
                    separator,
                )
                previous_key = sibling_key

    def _find_headline(self) -> tuple[int | None, Element]:
        """Return the best headline's position and the smallest element containing it and prose.

        Headings are ranked by being inside an article, length of title match, being ``h1`` and
        proximity to prose. If no heading is an ``h1`` or appears in the title, fall back to the
        container with the most non-link text.
        """
        best_rank, headline, first_prose, next_prose = (), None, None, None
        for position, line in reversed(list(enumerate(self._lines))):
            if line.box.tag not in _HEADING_TAGS[:3]:
                next_prose = position if _is_prose(line) else next_prose
            elif line.box.tag == "h1" or line.text in self._title:
                nearest_ancestors = zip(_iter_ancestors(line.box), range(_MAX_DEPTH))
                prose_position = position if next_prose is None else next_prose
                rank = (
                    any(element.tag == "article" for element, _ in nearest_ancestors)
                    and line.link_share < 1,
                    len(line.text) * (line.text in self._title),
                    line.box.tag == "h1",
                    position - (next_prose or len(self._lines)),
                )
                if rank >= best_rank:
                    best_rank, headline, first_prose = rank, position, prose_position
        if headline is None:
            return None, self._densest
        ancestors = _iter_ancestors(self._containers[headline])
        return headline, next(
            element for element in ancestors if element.holds(first_prose)
        )

    def _trace_paths(
        self, elements: list[Element], spine: set[Element]
    ) -> dict[Element, _Path]:
        def get_signature(element: Element) -> tuple:
            return (
                element.parent.box,
                element.tag,
                dict(element.names).get("class", "").partition(" ")[0],
            )

        signature_counts = Counter(
            get_signature(element)
            for element in elements
            if element.end - element.first > 1
        )
        paths = {}
        for element in elements:
            if element in spine:
                paths[element] = _Path(element, 0, frozenset(), False)
                continue
            branch, depth, features, is_named = paths[element] = paths[
                element.parent.box
            ]
            if depth < _MAX_DEPTH and element.end > element.first:
                name_features = _extract_name_features(element)
                element_features = [f"in={element.tag}", *name_features]
                if (
                    element.end - element.first > 1
                    and signature_counts[get_signature(element)] > 1
                ):
                    element_features.append(f"repeated={element.tag}")
                branch = branch if depth else element
                paths[element] = _Path(
                    branch,
                    depth + 1,
                    features.union(element_features),
                    is_named or bool(name_features),
                )
        return paths

    def _of_place(self, position: int, element: Element) -> list[str]:
        branch, depth, inherited_features, is_named = self._paths[element]
        core = self._core
        cumulative_prose = self._prose_before
        cumulative_chars = self._size_before
        # A headline with a single sentence may be only the header of an article that follows.
        is_short_core = (
            cumulative_prose[core.end] - cumulative_prose[core.first] < 2
            and not self._article
        )
        if position < core.first:
            zone = "before"
        elif position >= core.end:
            zone = "after" if is_short_core else "beyond"
        elif self._headline is not None and position <= self._headline:
            zone = "headline" if position == self._headline else "above"
        elif cumulative_prose[branch.first] <= cumulative_prose[core.first]:
            zone = "opening"
        else:
            zone = (
                "within"
                if cumulative_prose[branch.end] < cumulative_prose[core.end]
                else "closing"
            )
        article_status = (
            "own"
            if self._article and self._article.holds(position)
            else self._has_article
        )
        link_chars = self._links_before[branch.end] - self._links_before[branch.first]
        link_density = link_chars / (
            cumulative_chars[branch.end] - cumulative_chars[branch.first]
        )
        starts_with_heading = self._lines[branch.first].box.tag in _HEADING_TAGS
        return [
            *inherited_features,
            *(
                f"fitting={widget_type}"
                for widget_type in (branch.fittings if depth else ())
            ),
            *(f"own_fitting={widget_type}" for widget_type in element.fittings),
            f"tag={element.tag}",
            f"named={is_named}",
            f"article={article_status}",
            f"article={article_status}/{is_named}",
            f"zone={zone}",
            f"zone={zone}/{is_named}",
            f"depth={min(depth, 4)}/{core.holds(position)}",
            f"branch={branch.tag}/{core.holds(position)}/{is_named}/{starts_with_heading}",
            f"branch_links={round(link_density * 3)}",
            f"densest={self._densest.holds(position)}/{zone}/{is_short_core}",
            f"beside_prose={self._containers[position] is self._densest}/{bool(element.names)}",
        ]


def _iter_ancestors(element: Element) -> Iterator[Element]:
    """Yield a block-level element, then its block-level ancestors up to the root."""
    yield element
    while element.parent is not element:
        element = element.parent.box
        yield element


def _is_prose(line: Line) -> bool:
    is_sentence = (
        line.text[-1] in _SENTENCE_TERMINATORS or len(line.text) >= _MIN_PROSE_LENGTH
    )
    return is_sentence and line.link_share < 0.5 and line.box.tag not in _HEADING_TAGS


def _extract_text_features(line: Line, title: str) -> list[str]:
    return [
        f"length={min(len(line.text).bit_length(), 10)}",
        f"links={round(line.link_share * 3)}",
        f"sentence={line.text[-1] in _SENTENCE_TERMINATORS}",
        f"copyright={'©' in line.text}",
        f"title={title.startswith(line.text)}",
    ]


def _label_words(text: str) -> list[str]:
    """Return a short text's words plus a whole-phrase token, or an empty list for longer text."""
    words = (
        _TEXT_WORD_PATTERN.findall(text.lower())
        if len(text) <= _MAX_LABEL_LENGTH
        else []
    )
    return [*words, f"^{' '.join(words)}$"] if words else []


def _extract_name_features(element: Element) -> list[str]:
    """Return full-name, word and character n-gram features for an element's names.

    The id of a heading or section is an anchor. Apart from a few that are recognised by their full
    name, anchors describe the topic, so their words get a separate feature prefix.
    """
    features = set()
    for attribute, value in element.names:
        for name in value.split():
            words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
            features.add(f"name={' '.join(words)}")
            if attribute == "id" and element.tag in ("section", *_HEADING_TAGS):
                features.update(
                    [f"anchor={min(len(words), 2)}", *(f"anchor={w}" for w in words)]
                )
                continue
            for word in (f"^{word}$" for word in words):
                ngrams = (
                    word[i : i + _NGRAM_SIZE]
                    for i in range(len(word) - _NGRAM_SIZE + 1)
                )
                features.update(f"name~{part}" for part in (word, *ngrams))
    return sorted(features)
