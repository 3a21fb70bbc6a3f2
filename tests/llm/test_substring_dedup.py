"""Test suffix tree substring deduplication against brute-force sliding window counts."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staffledger.llm import queries, queries_sql
from staffledger.llm.arrays import split_words
from staffledger.llm.substring_dedup import remove_repeated_passages
from staffledger.llm.suffix_tree import (
    KNOWN_REPEAT,
    PrefixPartitioner,
    Suffixes,
    get_prefix_lengths,
    find_repeated_suffixes,
)
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    replace_words,
    generate_text,
)
from tests.support import collect_rows


def reference_substring_dedup(rows, window):
    doc_words = [
        [word.decode() for word in (text or "").encode().split()] for _, text in rows
    ]
    doc_ngrams = [
        list(zip(*(words[shift:] for shift in range(window)))) for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        covered = {start + offset for start in starts for offset in range(window)}
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(words)), covered.__contains__)
            if is_covered
        ]
        removed_spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in covered
        )
        yield doc_id, len(words), len(covered), removed_spans, deduped_text


def assert_matches_reference(spark, rows, window=35, **options):
    result_df = remove_repeated_passages(documents(spark, rows), window, **options)
    assert Counter(map(repr, collect_rows(result_df))) == Counter(
        map(repr, reference_substring_dedup(rows, window))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2**30]), min_size=8, max_size=80), st.integers(1, 8)
)
def test_repeated_suffixes_match_brute_force(symbols, depth):
    ngrams = [tuple(symbols[i : i + depth]) for i in range(len(symbols) - depth + 1)]
    actual = find_repeated_suffixes(np.array(symbols), np.arange(len(ngrams)), depth)
    assert actual.tolist() == [
        i for i, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1
    ]


def test_extending_frequent_prefixes_reduces_partition_skew():
    rng = random.Random(1)
    skewed_text = " ".join(
        rng.choices(["the", "of", "a", "b", "c"], [6, 1, 1, 1, 1], k=20_000)
    )
    suffixes = Suffixes(split_words(pa.array([skewed_text, "spam " * 10_000])), 35)
    lengths = get_prefix_lengths(35)
    counts = Counter(
        np.concatenate([suffixes.prefixes(n) for n in lengths]).view(np.int64).tolist()
    )
    frequent_prefixes = pd.Index(
        [prefix for prefix, count in counts.items() if count > 100]
    )

    fixed_partitions = PrefixPartitioner(20, lengths, pd.Index([0])).assign(suffixes)
    adaptive_partitions = PrefixPartitioner(20, lengths, frequent_prefixes).assign(
        suffixes
    )
    assert np.bincount(fixed_partitions).max() > 9000
    assert (
        np.bincount(adaptive_partitions[adaptive_partitions != KNOWN_REPEAT]).max()
        < 2000
    )
    assert (adaptive_partitions == KNOWN_REPEAT).sum() == 10_000 - 34


@pytest.mark.parametrize(
    "options", [{}, {"group_suffixes": 200}, {"group_suffixes": 200, "max_prefixes": 5}]
)
def test_removes_repeated_passages_regardless_of_partitioning(spark, options):
    boilerplate = generate_text(50, "common")
    story = generate_text(300, "story")
    texts = [
        *(
            f"{generate_text(seed % 9, seed)} {boilerplate} {generate_text(seed % 4, -seed)}"
            for seed in range(1, 60)
        ),
        *(story, replace_words(story, 40, 75, 200), story.upper()),
        *(
            f"{generate_text(9, seed)} {generate_text(35, 'just enough')} {generate_text(9, seed + 1)}"
            for seed in (70, 80)
        ),
        *(
            f"{generate_text(9, seed)} {generate_text(34, 'too short')} {generate_text(9, seed + 1)}"
            for seed in (90, 99)
        ),
        f"{generate_text(40, 'refrain')}\nbridge\t{generate_text(40, 'refrain')}",
        *("la " * 35, "lo " * 36),
    ]
    assert_matches_reference(spark, list(enumerate(texts)), **options)


@pytest.mark.parametrize("window", [1, 8, 12])
def test_custom_window_sizes_with_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(12)]
    assert_matches_reference(
        spark, [*enumerate(texts), (99, "unique")], window, group_suffixes=100
    )


def test_edge_case_rows(spark):
    shared_suffix = generate_text(40, "ending")
    rows = [
        *[(1, None), (2, ""), (3, " \r\n"), (4, " naïve\xa0word \x00 😀 ")],
        *[
            (5, f"{generate_text(300_000, 'long')} {shared_suffix}"),
            (None, shared_suffix),
            (None, generate_text(50, "own")),
        ],
        *[(6, generate_text(36, "twice"))] * 2,
        (6, generate_text(36, "same id")),
    ]
    assert_matches_reference(spark, rows)


def test_empty_input(spark):
    assert_matches_reference(spark, [])


def test_standard_query_matches_sql(spark, medium_dir):
    result_df = queries.repeated_passages(spark, medium_dir)
    assert_matches_corpus_sql(
        result_df, medium_dir, "documents", queries_sql.REPEATED_PASSAGES
    )
