"""Generate synthetic pages with ground-truth labels by placing a page's words in a random layout.

Crawled pages with semantic markup cover only a few layouts. Synthetic pages add training examples
for the rest: parts identified by class instead of tag, or not at all; articles and sections with
misleading names; and adverts, forms and comments nested in the article or one of its paragraphs.
"""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from random import Random

from staffledger.llm import page_names
from staffledger.llm.page_names import CONTENT, PASSAGE, PHRASE

_TAG_BY_PART = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "comments": "section",
}
_PARTS_BEFORE_ARTICLE = ("notice", "header", "menu", "form", "advert", "sidebar")
_PARTS_WITHIN_ARTICLE = ("advert", "advert", "sidebar", "form", "notice", "menu")
_PARTS_AFTER_ARTICLE = (
    "comments",
    "form",
    "sidebar",
    "advert",
    "menu",
    "footer",
    "notice",
)


class RandomPage:
    """A synthetic page built from ``words``, exposing its ``html`` and ``main_blocks`` texts."""

    def __init__(self, words: Sequence[str], rng: Random):
        self._words, self._random = words, rng
        self._style = rng.choice(["tags", "tags", "names", "names", "bare"])
        self._bare_box = rng.choice(
            ["<div>{}</div>", "<table><tr><td>{}</td></tr></table>"]
        )
        self._paragraph_tags = rng.choice([["p"], ["p"], ["p", "p", "div"], ["div"]])
        self.main_blocks: set[str] = set()
        self._other_blocks: set[str] = set()
        headline = self._main(3, 12)
        article = self._article(headline)
        if self._style != "bare" and self._chance(0.4):
            wrapper = rng.choice(["<main>{}</main>", '<div id="main">{}</div>'])
            article = wrapper.format(
                article + self._parts(_PARTS_AFTER_ARTICLE[:4], 0.3)
            )
        body = (
            self._parts(_PARTS_BEFORE_ARTICLE, 0.5)
            + article
            + self._parts(_PARTS_AFTER_ARTICLE, 0.5)
        )
        body = f"<div>{body}</div>" if self._chance(0.5) else body
        title = headline if self._chance(0.7) else self._text(2, 5)
        self.html = (
            f"<html><head><title>{title}</title></head><body>{body}</body></html>"
        )

    def _article(self, headline: str) -> str:
        heading = (
            f"<h1>{headline}</h1>" if self._chance(0.85) else f"<h2>{headline}</h2>"
        )
        if self._chance(0.25):
            lead_paragraph = f"<p>{self._main(10, 30)}</p>" * self._chance(0.4)
            tag = (
                "div"
                if self._style == "bare"
                else self._random.choice(["header", "div"])
            )
            heading = f"<{tag}>{heading}{lead_paragraph}</{tag}>"
        passages = [
            self._passage() for _ in range(self._random.choice([1, 2, 3, 5, 8]))
        ]
        for _ in range(self._random.choice([0, 0, 1, 3])):
            passages.insert(self._random.randint(1, len(passages)), self._section())
        if self._style != "bare":
            for _ in range(self._random.randrange(4)):
                part = self._part(self._random.choice(_PARTS_WITHIN_ARTICLE))
                passages.insert(self._random.randint(0, len(passages)), part)
        body = "".join(passages)
        if self._chance(0.35):
            tag = self._random.choice(["div", "div", "section"])
            body = f"<{tag}{self._own_name(CONTENT, 0.7)}>{body}</{tag}>"
        if self._style != "bare":
            body += self._parts(["footer"], 0.2, unnamed=0) + self._parts(
                ["comments"], 0.35
            )
        content = heading + body if self._chance(0.93) else body
        if self._style == "bare":
            return self._bare_box.format(content)
        article_tags = ["article"] * (5 if self._style == "tags" else 1)
        tag = self._random.choice([*article_tags, "main", "div"])
        return f"<{tag}{self._own_name(CONTENT, 0.6)}>{content}</{tag}>"

    def _section(self) -> str:
        """Render a heading and passages, with an optional anchor id on the heading or wrapper."""
        anchor = (
            f' id="{page_names.generate_topic_anchor(self._random)}"'
            * self._chance(0.7)
        )
        passages = "".join(self._passage() for _ in range(self._random.randint(1, 3)))
        tag = self._random.choice(["section", "section", "div", ""])
        heading = self._main(1, 5)
        if not tag:
            return f"<h2{anchor}>{heading}</h2>{passages}"
        attribute = anchor if tag == "section" else self._own_name(PASSAGE, 0.7)
        return f"<{tag}{attribute}>{f'<h2>{heading}</h2>' * self._chance(0.85)}{passages}</{tag}>"

    def _paragraph_text(self) -> str:
        """Generate main text that may contain an inline link, marked-up phrase or advert."""
        words = self._main(1, self._random.choice([4, 20, 60, 150])).split(" ")
        if len(words) > 3 and self._chance(0.3):
            words[1] = f'<a href="#">{words[1]}</a>'
        if self._style != "bare" and self._chance(0.3):
            tag = self._random.choice(["span", "span", "a"])
            is_advert = self._chance(0.5)
            attribute = (
                self._attribute("advert") if is_advert else self._own_name(PHRASE, 1)
            )
            words.append(
                f"<{tag}{attribute}>{(self._text if is_advert else self._main)(1, 9)}</{tag}>"
            )
            words += [self._main(1, 40)] * self._chance(0.7)
        return " ".join(words)

    def _passage(self) -> str:
        """Render a paragraph or, occasionally, a heading, list, table, quotation or caption."""
        if self._chance(0.7):
            tag = self._random.choice(self._paragraph_tags)
            return (
                f"<{tag}{self._own_name(PASSAGE, 0.2)}>{self._paragraph_text()}</{tag}>"
            )
        outer, inner, max_items, max_words = self._random.choice(
            [
                ("{}", "<h2>{}</h2>", 1, 8),
                ("{}", "<h3>{}</h3>", 1, 8),
                ("{}", "<pre>{}</pre>", 1, 30),
                ("<ul>{}</ul>", "<li>{}</li>", 5, 15),
                ("<ol>{}</ol>", "<li>{}</li>", 5, 15),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 4, 4),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 40),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1, 12),
            ]
        )
        items = range(self._random.randint(1, max_items))
        outer = outer.replace(">", f"{self._own_name(PASSAGE, 0.2)}>", 1)
        return outer.format(
            "".join(inner.format(self._main(1, max_words)) for _ in items)
        )

    def _parts(
        self, parts: Sequence[str], probability: float, unnamed: float = 0.25
    ) -> str:
        sampled_parts = [part for part in parts if self._chance(probability)]
        return "".join(
            self._part(part, self._chance(unnamed)) for part in sampled_parts
        )

    def _part(self, part: str, is_unnamed: bool = False) -> str:
        """Render a boilerplate part of the page."""
        if part == "comments":
            content = self._comments()
        elif part == "sidebar" and self._style == "tags" and self._chance(0.3):
            teasers = (
                self._links(1, 1) + self._paragraphs(1, 1, 8, 30) for _ in range(3)
            )
            content = "".join(f"<article>{teaser}</article>" for teaser in teasers)
        elif part == "form":
            content = f"<form><label>{self._text(1, 12)}</label><input></form>"
        elif part == "menu":
            content = self._links(2, 7)
        elif part == "header":
            tag = self._random.choice(["h1", "h2", "div", "p"])
            content = f"<{tag}>{self._text(1, 5)}</{tag}>{self._links(0, 4)}"
        elif self._chance(0.5):
            content = self._text(1, self._random.choice([8, 16, 50]))
        else:
            content = self._random.choice(
                [self._links(1, 5), f"<h3>{self._text(1, 4)}</h3>", ""]
            )
            content += self._paragraphs(0 if content else 1, 2, 3, 40)
        if self._style != "bare" and part != "menu" and self._chance(0.15):
            content += self._paragraphs(2, 5, 30, 150)
        if part == "footer" and self._chance(0.5):
            content = f"&copy; {content}"
        heading = page_names.choose_heading(part, self._random)
        if (
            heading
            and heading not in self.main_blocks
            and self._chance(0.9 if is_unnamed else 0.3)
        ):
            self._other_blocks.add(heading)
            content = (
                "<{0}>{1}</{0}>".format(self._random.choice(["h2", "h3"]), heading)
                + content
            )
        return self._box(part, content, is_unnamed)

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "li", "div" if self._style == "bare" else "article"]
        )
        attribute = self._attribute("comments") * (
            self._style != "bare" and self._chance(0.4)
        )
        inner = self._random.choice(
            ["{}", f"<div{self._own_name(CONTENT, 0.7)}>{{}}</div>"]
        )
        has_author = self._chance(0.5)
        has_time = self._chance(0.3)
        entries = "".join(
            f"<{tag}{attribute}>{self._links(1, 1) * has_author}"
            f"{f'<div><time>{self._text(1, 3)}</time></div>' * has_time}"
            f"{inner.format(self._paragraphs(1, 2, 3, 90))}</{tag}>"
            for _ in range(self._random.randint(1, 4))
        )
        return f"<ol>{entries}</ol>" if tag == "li" else entries

    def _box(self, part: str, content: str, is_unnamed: bool) -> str:
        if self._style == "bare":
            return self._bare_box.format(content)
        if is_unnamed:
            tag = self._random.choice(["div", "section"])
            attribute = (
                f' class="{page_names.generate_nonsemantic_name(self._random)}"'
                * self._chance(0.4)
            )
            return f"<{tag}{attribute}>{content}</{tag}>"
        if self._style == "tags" and part in _TAG_BY_PART and part != "comments":
            return f"<{_TAG_BY_PART[part]}>{content}</{_TAG_BY_PART[part]}>"
        if (
            content.startswith(("<ol>", "<ul>"))
            and content.endswith("l>")
            and self._chance(0.7)
        ):
            return content.replace(">", f"{self._attribute(part)}>", 1)
        tags = [
            "div",
            "div",
            "div" if "<" in content else "p",
            _TAG_BY_PART.get(part, "div"),
        ]
        tag = self._random.choice(tags)
        embed = "<script></script>" * (part == "advert" and self._chance(0.3))
        return f"<{tag}{self._attribute(part)}>{content}{embed}</{tag}>"

    def _attribute(self, part: str) -> str:
        attribute = "id" if self._chance(0.25) else "class"
        return f' {attribute}="{page_names.generate_semantic_name(part, self._random)}"'

    def _own_name(self, part: str, probability: float) -> str:
        """Return an optional semantic, non-semantic or misleading class for an article element."""
        if self._style == "bare" or not self._chance(probability):
            return ""
        class_names = [page_names.generate_semantic_name(part, self._random)]
        if self._chance(0.3):
            class_names = [page_names.generate_nonsemantic_name(self._random)]
        if part == CONTENT and self._chance(0.25):
            class_names.append(page_names.generate_misleading_class(self._random))
        return f' class="{" ".join(class_names)}"'

    def _links(self, min_count: int, max_count: int) -> str:
        count = self._random.randint(min_count, max_count)
        links = [
            f'<a href="#">{self._text(1, self._random.choice([2, 8]))}</a>'
            for _ in range(count)
        ]
        if self._chance(0.3):
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _paragraphs(
        self, min_count: int, max_count: int, min_words: int, max_words: int
    ) -> str:
        count = self._random.randint(min_count, max_count)
        return "".join(
            f"<p>{self._text(min_words, max_words)}</p>" for _ in range(count)
        )

    def _main(self, min_words: int, max_words: int) -> str:
        return self._phrase(min_words, max_words, self.main_blocks, self._other_blocks)

    def _text(self, min_words: int, max_words: int) -> str:
        return self._phrase(min_words, max_words, self._other_blocks, self.main_blocks)

    def _phrase(
        self,
        min_words: int,
        max_words: int,
        target_blocks: set[str],
        excluded_blocks: set[str],
    ) -> str:
        """Generate and record random text not in ``excluded_blocks``, so each text has one label."""
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        text = " ".join(words) + ("." if max_words > 15 and self._chance(0.8) else "")
        while text in excluded_blocks:
            text = f"{words[0]} {text}"
        target_blocks.add(text)
        return escape(text)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
