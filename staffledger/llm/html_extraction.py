"""Extract the main text of web pages by labelling blocks with a conditional random field (CRF).

A *labelled page* is a row with ``html`` and ``is_main``, an array with one flag per block in the
order returned by :func:`extract_page_blocks`. If no manual labels are available,
:func:`label_pages` generates training data from the crawl itself.
"""

from __future__ import annotations

from itertools import compress
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from staffledger.llm.crf import BlockLabeller, fit_labeller
from staffledger.llm.execution import (
    bounded_sample,
    map_slices,
    materialize,
    repartition_small_input,
)
from staffledger.llm.html_blocks import (
    IN_ARTICLE,
    UNNAMED,
    Block,
    join_blocks,
    extract_leaf_blocks,
)
from staffledger.llm.page_layouts import RandomPage

SAMPLE_PAGES = 300
RANDOM_LAYOUTS = 1000
MAX_CHAINS = 2000

_CHAIN_BLOCKS = 48
# Elements that HTML semantics define as separate from the surrounding article.
_NON_CONTENT_FEATURES = frozenset(
    f"in={tag}" for tag in "article aside dialog footer form nav".split()
)
_CHAIN_SCHEMA = "chain array<struct<features: array<string>, is_sibling: boolean, is_main: boolean>>"


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_blocks`` and ``n_main_blocks`` for each page.

    ``text`` contains the main blocks in page order, joined by newlines, with character references
    decoded and whitespace collapsed within each block. Fragments of a line stay on the same line.
    A block is excluded if both labels are equally likely. Runs in a single pass with no shuffle.

    ``text`` is empty if ``html`` is null, empty or has no main blocks. Malformed markup is parsed
    leniently, as in a browser, and long pages are not truncated. Pages are processed independently,
    so IDs and URLs may be null or duplicated. Empty input produces empty output, and extra columns
    are ignored.
    """

    def extract_slice(batch: pa.RecordBatch) -> list:
        texts, n_blocks, n_main_blocks = [], [], []
        for html in batch["html"].to_pylist():
            blocks = extract_leaf_blocks(html)
            labels = labeller.viterbi(blocks)
            texts.append(join_blocks(blocks, labels))
            n_blocks.append(len(blocks))
            n_main_blocks.append(sum(labels))
        return [batch["page_id"], batch["url"], texts, n_blocks, n_main_blocks]

    schema = "page_id long, url string, text string, n_blocks int, n_main_blocks int"
    return map_slices(
        repartition_small_input(_select_page_columns(pages)),
        "html",
        extract_slice,
        schema,
    )


def train_labeller(
    labelled_pages: DataFrame, max_chains: int = MAX_CHAINS
) -> BlockLabeller:
    """Fit the CRF on a sample of at most ``max_chains`` sequences of up to 48 labelled blocks.

    Pages with a null ``html`` or ``is_main`` are skipped. A mismatch between a page's label count
    and block count raises an error. With no labels, the model classifies no block as main text.
    """

    def build_chains(batch: pa.RecordBatch) -> list:
        chains = []
        for html, labels in zip(
            batch["html"].to_pylist(), batch["is_main"].to_pylist()
        ):
            blocks = [
                (sorted(block.features), block.is_sibling, bool(is_main))
                for block, is_main in zip(
                    extract_leaf_blocks(html), labels, strict=True
                )
            ]
            starts = range(0, len(blocks), _CHAIN_BLOCKS)
            chains += [blocks[start : start + _CHAIN_BLOCKS] for start in starts]
        return [chains]

    pages = labelled_pages.select("html", "is_main").dropna()
    chains = materialize(map_slices(pages, "html", build_chains, _CHAIN_SCHEMA))
    sample = bounded_sample(chains, col("chain"), max_chains).toArrow()
    return fit_labeller(sample["chain"].combine_chunks())


def label_pages(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    random_layouts: int = RANDOM_LAYOUTS,
) -> DataFrame:
    """Generate labelled pages from a sample of at most ``sample_pages`` unlabelled pages.

    Pages whose tags unambiguously identify the article are labelled from those tags, which lets the
    model learn the names this crawl uses for boilerplate. Words from all sampled pages also fill
    about ``random_layouts`` synthetic layouts, so the CRF generalises to pages without such tags.
    Labels are never derived from class names.
    """
    sample = materialize(
        bounded_sample(
            _select_page_columns(pages), struct("page_id", "html"), sample_pages
        )
    )
    sample = sample.filter(col("html") != "")
    layouts_per_page = -(-random_layouts // max(sample.count(), 1))

    def label_slice(batch: pa.RecordBatch) -> list:
        htmls, labels = [], []
        for html in batch["html"].to_pylist():
            blocks = extract_leaf_blocks(html)
            if inferred_labels := _infer_labels_from_tags(blocks):
                htmls.append(html)
                labels.append(inferred_labels)
            words = " ".join(block.text for block in blocks).split()
            rng = Random(html)
            for _ in range(layouts_per_page if words else 0):
                page = RandomPage(words, rng)
                htmls.append(page.html)
                labels.append(
                    [
                        block.text in page.main_blocks
                        for block in extract_leaf_blocks(page.html)
                    ]
                )
        return [htmls, labels]

    return map_slices(
        repartition_small_input(sample),
        "html",
        label_slice,
        "html string, is_main array<boolean>",
    )


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``html`` and ``blocks`` (as text) for manual labelling."""

    def extract_block_texts(batch: pa.RecordBatch) -> list:
        blocks = [
            [block.text for block in extract_leaf_blocks(html)]
            for html in batch["html"].to_pylist()
        ]
        return [batch["page_id"], batch["html"], blocks]

    schema = "page_id long, html string, blocks array<string>"
    return map_slices(_select_page_columns(pages), "html", extract_block_texts, schema)


def _select_page_columns(pages: DataFrame) -> DataFrame:
    return pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )


def _infer_labels_from_tags(blocks: list[Block]) -> list[bool] | None:
    """Label each block by whether it belongs to the headline's article.

    Returns None if no block does, or if a named element in the article makes the labels ambiguous.
    """
    labels = [
        IN_ARTICLE in features and _NON_CONTENT_FEATURES.isdisjoint(features)
        for _, features, *_ in blocks
    ]
    is_unambiguous = all(
        UNNAMED in block.features for block in compress(blocks, labels)
    )
    return labels if any(labels) and is_unambiguous else None
