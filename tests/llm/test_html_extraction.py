"""Tests for HTML block parsing, CRF inference and main-text extraction on unseen layouts.

CRF inference is checked against brute-force enumeration. All test pages are synthetic.
"""

import math
import re
from html import unescape
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import transform

from staffledger.llm import queries
from staffledger.llm.crf import BlockLabeller, compute_marginals
from staffledger.llm.html_blocks import Block, join_blocks, extract_leaf_blocks
from staffledger.llm.html_extraction import (
    extract_main_text,
    label_pages,
    extract_page_blocks,
    train_labeller,
)
from staffledger.llm.page_layouts import RandomPage
from tests.llm.corpus import generate_text, with_conflicting_columns, words
from tests.llm.held_out_pages import HEADLINE, HELD_OUT_PAGES
from tests.support import to_multiset, collect_by_key, make_dataframe, collect_rows

FIRST, SECOND, REMARK = (f"{generate_text(45, seed)}." for seed in range(3))
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/shop">Shop</a></ul>'
STORY = f"<h1>Tides</h1><p>{FIRST}</p><h2>Why</h2><ul><li>The moon<li>The sun</ul><p>{SECOND}</p>"
STORY_TEXT = f"Tides\n{FIRST}\nWhy\nThe moon\nThe sun\n{SECOND}"
LAYOUTS = {
    "semantic": f"""
        <header><h1>The Daily</h1><nav>{MENU}</nav></header><main><article>{STORY}</article>
        <section id="comments"><h3>2 comments</h3><article><p>{REMARK}</p></article></section>
        </main><aside><p>{REMARK}</p></aside><footer>&copy; The Daily</footer>""",
    "named": f"""
        <div class="cookie-bar">We use cookies to improve this site.</div>
        <div id="topNav">{MENU}</div>
        <div class="page has-sidebar"><div class="post-body">{STORY}</div>
        <div class="comment-list"><div class="comment"><p>{REMARK}</p><p>{REMARK}</p></div></div>
        <div class="sidebar"><h4>Popular</h4>{MENU}</div></div>
        <div class="site-footer">Imprint</div>""",
    "bare": f"<div>{MENU}</div><div>{STORY}</div><div>&copy; 2024 The Daily</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<tr><td>&copy; 2024 The Daily</table>",
    "interrupted": f"""
        <article>{STORY.replace("<h2>", '<div class="ad-slot">Buy boats today.</div><h2>')}
        <form><label>Your email</label><input><button>Join</button></form>
        <div class="share">{MENU}</div><div class="comments"><p>{REMARK}</p></div></article>""",
    "unnamed comments": f"<div>{STORY}</div><div><div><p>{REMARK}</p></div><p>{REMARK}</p></div>",
    "teasers": f"""
        <article>{STORY}</article>
        <div><article><h3><a href="/next">Next</a></h3><p>{REMARK}</p></article></div>""",
    "wrapped": f'<form id="page"><nav>{MENU}</nav><article>{STORY}</article></form>',
    "comments open": f'{MENU}<article class="post comments-open">{STORY}</article>',
    **{
        name: f"<nav>{MENU}</nav><article>{story}</article><footer>&copy; The Daily</footer>"
        for name, story in {
            "side effects": STORY.replace("<h2>", '<section id="side-effects"><h2>'),
            "legal background": STORY.replace(
                "</ul>", '</ul><section id="legal-background">'
            ),
            "social impact": STORY.replace("<h2>", '<h2 id="social-impact">'),
            "comment list": f'{STORY}<ol class="commentlist"><li><p>{REMARK}</p></li></ol>',
            "comment service": f'{STORY}<div id="disqus_thread"><p>{REMARK}</p></div>',
            "nested article": f"{STORY}<section><h2>Comments</h2><article><p>{REMARK}</article>",
            "ad service": STORY.replace(
                "<h2>", '<div class="adsbygoogle">Buy a boat.</div><h2>'
            ),
            "inline advert": STORY.replace(
                " ", ' <span class="advert">Buy a boat.</span> ', 1
            ),
            "inline names": STORY.replace(
                "The sun", '<b class="term">The</b> s<i id="x">un</i>'
            ),
        }.items()
    },
}


def pages(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return train_labeller(
        label_pages(queries.read_corpus_table(spark, small_dir, "pages"))
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp;&amp;&#233;<br>d </p>", ["a bc &é d"]),
        ("<p><b>one<p>two</p>three<hr>four", ["one", "two", "three", "four"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        ('<p hidden>x<p>a<span style="display: none">x</span> b<svg/>c', ["a bc"]),
        ('</div>1 < 2<![odd[ x ]]><p title="a>b">c', ["1 < 2", "c"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("a&#" + "9" * 5000, ["a\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(7),
)
def test_extracts_blocks_from_edge_case_markup(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2, 2))
    kinds = rng.integers(2, size=6)
    weights = {
        labels: math.exp(
            emissions @ labels
            + sum(
                transitions[kind][label_pair]
                for kind, label_pair in zip(kinds[1:], pairwise(labels))
            )
        )
        for labels in product((0, 1), repeat=6)
    }
    labeller = BlockLabeller(
        dict(zip("abcdef", emissions.tolist())), transitions.tolist()
    )
    blocks = [
        Block("", [feature], bool(kind)) for feature, kind in zip("abcdef", kinds)
    ]
    assert tuple(labeller.viterbi(blocks)) == max(weights, key=weights.get)
    (marginals,), _ = compute_marginals(emissions[None], transitions[kinds[1:]][None])
    assert marginals == pytest.approx(
        np.average(list(weights), axis=0, weights=list(weights.values()))
    )


def extract_page_text(labeller, html):
    blocks = extract_leaf_blocks(html)
    return join_blocks(blocks, labeller.viterbi(blocks))


def test_tied_blocks_are_excluded_from_main_text():
    tie_labeller = BlockLabeller({"tag=p": 1.0}, np.zeros((2, 2, 2)).tolist())
    assert (
        extract_page_text(tie_labeller, "<div>tied</div><p>likelier</p><div>tied</div>")
        == "likelier"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_hand_written_layouts(labeller, layout):
    assert extract_page_text(labeller, LAYOUTS[layout]) == STORY_TEXT


def test_accuracy_on_held_out_hand_written_pages(labeller):
    exact_matches = 0
    for annotated_html in HELD_OUT_PAGES.values():
        lines = (
            re.sub("<[^>]*>", "", line)
            for line in re.findall(r"(?s)\[(.*?)\]", annotated_html)
        )
        expected = [" ".join(line.split()) for line in lines]
        html = f"<title>{HEADLINE} | Quay Notes</title>" + re.sub(
            r"[\[\]]", "", annotated_html
        )
        actual = extract_page_text(labeller, html).split("\n")
        assert [line for line in actual if line in expected] == expected
        exact_matches += actual == expected
    assert exact_matches >= 0.9 * len(HELD_OUT_PAGES)


def test_accuracy_on_held_out_random_layouts(labeller):
    rng = Random("held out")
    vocabulary = words(500, "held out")
    is_correct = []
    for _ in range(200):
        page = RandomPage(vocabulary, rng)
        blocks = extract_leaf_blocks(page.html)
        labels = labeller.viterbi(blocks)
        is_correct += [
            label == (block.text in page.main_blocks)
            for block, label in zip(blocks, labels)
        ]
    assert np.mean(is_correct) >= 0.97


def test_crf_learns_custom_labels(spark):
    rows = [
        (n, None, f"<p>{generate_text(9, n)}</p><aside>note {n}</aside>")
        for n in range(30)
    ]
    is_note = transform("blocks", lambda text: text.startswith("note"))
    note_labeller = train_labeller(
        extract_page_blocks(pages(spark, rows[1:])).withColumn("is_main", is_note)
    )
    assert collect_rows(
        extract_main_text(pages(spark, rows[:1]), note_labeller), "text"
    ) == [("note 0",)]


def test_handles_edge_case_rows(spark, labeller):
    long_html = f"<article>{f'<p>{FIRST}</p>' * 8000}</article>"
    rows = [
        (1, "a", None),
        (2, None, ""),
        (3, "c", f"<nav>{MENU}</nav>"),
        (4, "d", long_html),
    ]
    rows += [(None, "e", LAYOUTS["semantic"])] * 2
    result = extract_main_text(pages(spark, rows), labeller)
    texts = ["", "", "", "\n".join([FIRST] * 8000), STORY_TEXT, STORY_TEXT]
    expected = [(page_id, url, text) for (page_id, url, _), text in zip(rows, texts)]
    assert to_multiset(collect_rows(result, "page_id", "url", "text")) == to_multiset(
        expected
    )


def test_handles_empty_input(spark):
    empty_df = pages(spark, [])
    assert extract_main_text(empty_df, train_labeller(label_pages(empty_df))).isEmpty()


def test_page_main_text_query_extracts_every_article(spark, large_dir):
    def extract_article_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", " ", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    html_by_id = collect_by_key(
        queries.read_corpus_table(spark, large_dir, "pages"), "page_id", "html"
    )
    expected = {
        page_id: extract_article_text(html) for page_id, html in html_by_id.items()
    }
    result = collect_by_key(
        queries.page_main_text(spark, large_dir), "page_id", "text", "n_chars"
    )
    assert result == {page_id: (text, len(text)) for page_id, text in expected.items()}
