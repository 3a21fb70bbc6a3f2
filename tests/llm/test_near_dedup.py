"""Tests for HyperMinHash estimates against exact Jaccard, and clusters against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from staffledger.llm import hyperminhash, queries, queries_sql
from staffledger.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    replace_words,
    reference_connected_components,
    generate_text,
    words,
)
from tests.support import to_multiset, collect_by_key, collect_rows


def shingles(text):
    tokens = text.encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def build_sketches(texts):
    shingle_sets = hyperminhash.build_shingle_sets(pa.array(texts), 5)
    return hyperminhash.sketch(shingle_sets), shingle_sets.sizes()


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    bucket_three_hashes = [3 << 56 | 0b1_0000000101_1 << 37, 3 << 56 | 1 << 51]
    shingle_sets = hyperminhash.ShingleSets(
        np.array(bucket_three_hashes, np.uint64), np.array([0, 2])
    )
    (registers,) = hyperminhash.sketch(shingle_sets)
    assert registers[3] == 4 << 10 | 0b101
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [40, 4000])
def test_estimates_approximate_exact_jaccard_similarity(size):
    base = words(2 * size, seed=1)
    texts = [
        " ".join(base[shift : shift + size])
        for shift in (0, size // 8, size // 2, size)
    ]
    registers, sizes = build_sketches(texts)
    estimates, _ = hyperminhash.estimate_jaccard(
        registers[0], sizes[0], registers, sizes
    )
    shingle_sets = list(map(shingles, texts))
    expected = [
        len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
        for other in shingle_sets
    ]
    assert estimates == pytest.approx(expected, abs=0.1)


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers, sizes = build_sketches(
        [generate_text(2000, seed) for seed in range(150)]
    )
    observed = [
        ((left == right) & (left != 0)).sum()
        for left, right in combinations(registers, 2)
    ]
    (expected,) = hyperminhash.expected_collisions(sizes[0], sizes[:1])
    assert np.mean(observed) == pytest.approx(expected, rel=0.15)


@pytest.mark.parametrize("union", [4, 12, 400])
def test_pairs_at_threshold_share_an_lsh_band(union):
    token_lists = [words(union + 4, seed) for seed in range(300)]
    band_width = hyperminhash.choose_band_width(0.75, 1e-5)
    band_keys = [
        hyperminhash.compute_band_keys(
            build_sketches([" ".join(text[start:]) for text in token_lists])[0],
            band_width,
        )
        for start in (0, union // 4)
    ]
    assert (band_keys[0] == band_keys[1]).any(axis=1).all()


@pytest.mark.parametrize("block_bytes", [4 << 20, 12_000])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(3)
    base = generate_text(80, "base")
    chain_words = words(200, "chain")
    texts = [
        *(
            replace_words(base, *rng.sample(range(80), rng.randint(1, 4)))
            for _ in range(60)
        ),
        *(" ".join(chain_words[start : start + 74]) for start in range(0, 120, 10)),
        *(
            f"{generate_text(20, 'notice')} {generate_text(rng.randint(1, 6), seed)}"
            for seed in range(30)
        ),
        *(" ".join(words(104, "edge")[:length]) for length in (104, 79)),
        *(" ".join(words(104, "beyond")[:length]) for length in (104, 78)),
    ]
    docs = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs.items()}
    edges = [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if 100 * len(shingle_sets[left] & shingle_sets[right])
        >= 75 * len(shingle_sets[left] | shingle_sets[right])
    ]
    expected = reference_connected_components(docs, edges)
    result = find_near_duplicates(documents(spark, docs), block_bytes=block_bytes)
    assert collect_by_key(result, "doc_id", "n_shingles", "component_id", "kept") == {
        doc_id: (len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in expected.items()
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text(300_000, "long")
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \t\n")],
        *[(5, "One two"), (6, "ONE\x0btwo "), (7, "one two three"), (8, "É"), (9, "é")],
        *[
            (10, long_text),
            (11, replace_words(long_text, 5, 299_990)),
            (12, "a\x1fb\xa0c"),
        ],
        *[(None, "one two"), (13, "twice"), (13, "twice")],
    ]
    assert to_multiset(
        collect_rows(find_near_duplicates(documents(spark, rows)))
    ) == to_multiset(
        [
            *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4)),
            *((doc_id, 1, doc_id, True) for doc_id in (5, 7, 8, 9, 12, 13, 13)),
            *[(6, 1, 5, False), (10, 299_996, 10, True), (11, 299_996, 10, False)],
            (None, 1, None, True),
        ]
    )


def test_drop_near_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    docs = documents(
        spark, [(1, "same"), (1, "same"), (2, "SAME"), (3, None), (None, "same")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(collect_rows(deduped_df, "doc_id", "kept")) == to_multiset(
        (doc_id, "extra") for doc_id in (1, 3, None)
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicate_documents_query_matches_sql(spark, medium_dir):
    result = queries.near_duplicate_documents(spark, medium_dir)
    assert_matches_corpus_sql(
        result, medium_dir, "documents", queries_sql.NEAR_DUPLICATE_DOCUMENTS
    )
