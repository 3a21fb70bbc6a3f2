"""Test product quantization against a brute-force k-means reference implementation."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from staffledger.errors import StaffLedgerError
from staffledger.llm import queries, queries_sql
from staffledger.llm.part_trie import PartTrie
from staffledger.llm.vector_codes import decode_vector, encode_vectors, train_codebooks
from tests.llm.corpus import assert_matches_corpus_sql, with_conflicting_columns
from tests.support import to_multiset, make_dataframe, collect_rows


def embeddings(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label int"
    return with_conflicting_columns(make_dataframe(spark, schema, rows).repartition(3))


def find_nearest_centroid(subvector, codebook):
    """Return the nearest centroid's ``(squared distance, index)``, breaking ties by lowest index."""
    distances = (
        sum((a - b) ** 2 for a, b in zip(subvector, centroid)) for centroid in codebook
    )
    return min((distance, index) for index, distance in enumerate(distances))


def reference_product_quantization(
    rows, num_subvectors, num_centroids, num_iterations, scale
):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    sub_dim = len(rows[0][1]) // num_subvectors
    codebooks, subspace_matches = [], []
    for start in range(0, num_subvectors * sub_dim, sub_dim):
        subvectors = [
            [math.floor(scale * x) for x in row[1][start : start + sub_dim]]
            for row in rows
        ]
        codebook = subvectors[:num_centroids]
        for _ in range(num_iterations):
            labels = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for index in set(labels):
                members = [
                    subvector
                    for subvector, label in zip(subvectors, labels)
                    if label == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(codebook)
        subspace_matches.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    codes = [
        (
            row[0],
            bytes(index for _, index in matches),
            sum(distance for distance, _ in matches),
        )
        for row, matches in zip(rows, zip(*subspace_matches))
    ]
    return codebooks, codes


@settings(deadline=None)
@given(st.integers(1, 200), st.integers(1, 5), st.integers(1, 9), st.integers(0, 1000))
def test_trie_assignment_matches_brute_force(num_rows, sub_dim, block_nodes, seed):
    rng = np.random.default_rng(seed)
    subvectors = rng.integers(-2, 2, (num_rows, sub_dim))
    codebook = rng.integers(-2, 2, (6, sub_dim))
    weights = rng.integers(1, 9, num_rows)
    trie = PartTrie(subvectors, weights)
    assignment = trie.assign(codebook, block_nodes)
    distances, labels = np.array(
        [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
    ).T
    assert (assignment.entry[trie.leaf_of_row] == labels).all()
    assert (assignment.distance[trie.leaf_of_row] == distances).all()
    for index in range(len(codebook)):
        assert assignment.weights[index] == weights[labels == index].sum()
        assert (
            assignment.sums[index] == (weights * (labels == index)) @ subvectors
        ).all()


def test_common_prefixes_share_trie_nodes():
    trie = PartTrie(np.array([[1, 5, 3], [-1, 0, 0], [1, 5, 2], [1, 4, 2], [1, 5, 3]]))
    assert [level.tolist() for level in trie.values] == [
        [-1, 1],
        [0, 4, 5],
        [0, 2, 2, 3],
    ]
    assert trie.leaf_weights.tolist() == [1, 1, 1, 2]


def make_random_vector(seed, dim=16):
    rng = random.Random(seed)
    return [rng.gauss(0, 0.3) for _ in range(dim)]


VALID_VECTORS = [
    *((vec_id, make_random_vector(vec_id)) for vec_id in range(10, 130)),
    # Many duplicates of one vector, which also make three of the initial centroids identical.
    *((vec_id, make_random_vector(10)) for vec_id in [4, 5, *range(200, 260)]),
    *[
        (None, make_random_vector("null id")),
        (11, make_random_vector("same id")),
        (12, make_random_vector(12)),
        (6, [0.0] * 16),
    ],
]
INVALID_VECTORS = [
    *[
        (0, None),
        (1, []),
        (2, make_random_vector(2, 15)),
        (3, make_random_vector(3, 32)),
    ],
    *(
        (-1, [invalid, *make_random_vector(1, 15)])
        for invalid in (None, math.nan, math.inf, -math.inf)
    ),
]


@pytest.mark.parametrize(
    ("usable", "options"),
    [
        (VALID_VECTORS, (8, 16, 6, 4096)),
        (VALID_VECTORS, (2, 5, 2, 3)),
        (VALID_VECTORS[:3], (8, 16, 6, 4096)),
    ],
    ids=["standard", "coarse, with many ties", "fewer vectors than entries"],
)
def test_codebooks_and_codes_match_reference(spark, usable, options):
    vectors_df = embeddings(spark, [*usable, *INVALID_VECTORS])
    expected_codebooks, expected_codes = reference_product_quantization(
        usable, *options
    )
    codebooks = train_codebooks(vectors_df, *options)
    assert codebooks.entries.tolist() == expected_codebooks
    assert to_multiset(
        collect_rows(encode_vectors(vectors_df, codebooks))
    ) == to_multiset(expected_codes)


def test_decoded_vectors_match_reported_error_and_reencode_losslessly(spark):
    vectors_by_id = dict(VALID_VECTORS[:120])
    codebooks = train_codebooks(
        embeddings(spark, list(vectors_by_id.items())), rounds=1
    )
    codes_df = encode_vectors(embeddings(spark, list(vectors_by_id.items())), codebooks)
    decoded_df = codes_df.withColumn("embedding", decode_vector(col("code"), codebooks))
    for vec_id, _, error, embedding in collect_rows(decoded_df):
        residual = np.floor(np.array(vectors_by_id[vec_id]) * 4096) - np.floor(
            np.array(embedding) * 4096
        )
        assert residual @ residual == error
    reencoded = collect_rows(encode_vectors(decoded_df, codebooks))
    assert to_multiset(reencoded) == to_multiset(
        (vec_id, code, 0) for vec_id, code, _ in collect_rows(codes_df)
    )


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS[:3]])
def test_returns_empty_result_without_valid_vectors(spark, rows):
    vectors_df = embeddings(spark, rows)
    assert encode_vectors(vectors_df, train_codebooks(vectors_df)).isEmpty()


def test_raises_when_sums_would_overflow(spark):
    with pytest.raises(StaffLedgerError, match="lower scale"):
        train_codebooks(embeddings(spark, [(1, [1e30] * 8)]))


def test_standard_query_matches_sql(spark, medium_dir, tmp_path):
    labelled_rows = [
        (vec_id, make_random_vector(vec_id), vec_id % 3 or None)
        for vec_id in range(10, 60)
    ]
    edge_case_df = embeddings(
        spark, [*labelled_rows, INVALID_VECTORS[0], *INVALID_VECTORS[4:]]
    )
    edge_case_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    for data_dir in (medium_dir, str(tmp_path)):
        result_df = queries.vector_codes(spark, data_dir)
        assert_matches_corpus_sql(
            result_df, data_dir, "embeddings", queries_sql.VECTOR_CODES
        )
