"""Test k-means-based embedding deduplication against brute-force pairwise cosine similarity."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from staffledger.llm import embedding_dedup, queries, queries_sql
from staffledger.llm.embedding_dedup import (
    Cells,
    embedding_duplicates,
    spherical_k_means,
)
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_by_key, make_dataframe, collect_rows


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, "vec_id bigint, embedding array<double>", list(rows))
    )


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_k_means_recovers_orthogonal_centroids():
    rng = np.random.default_rng(0)
    centroids = spherical_k_means(
        rotate_vectors(np.tile(np.eye(4), (50, 1)), 0.95, rng), 4
    )
    assert centroids.diagonal() == pytest.approx(1, abs=0.01)


def test_equidistant_vector_is_assigned_to_first_cell_and_probes_second():
    assert Cells(np.eye(3), 0.01).locate(unit(np.array([[0.0, 1, 1]]))).to_pylist() == [
        [1, 2]
    ]


def test_sample_respects_byte_limit_and_all_vectors_are_assigned(spark):
    vectors = np.tile(np.random.default_rng(4).normal(size=(100, 128)), (2, 1))
    with patch.object(
        embedding_dedup, "spherical_k_means", wraps=spherical_k_means
    ) as fit_spy:
        result_df = embedding_duplicates(
            embeddings(spark, enumerate(vectors)), sample_bytes=20 << 10
        )
    assert fit_spy.call_args.args[0].nbytes == 20 << 10
    assert collect_rows(result_df, "n_links") == [(1,)] * 200


def test_recall_of_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    originals = unit(rng.normal(size=(2000, 64)))
    vectors = np.vstack([originals, rotate_vectors(originals, 0.9501, rng)])
    link_counts = collect_by_key(
        embedding_duplicates(embeddings(spark, enumerate(vectors))), "vec_id", "n_links"
    )
    true_counts = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert all(
        link_counts[vec_id] <= true_count
        for vec_id, true_count in enumerate(true_counts)
    )
    assert sum(link_counts.values()) >= 0.98 * true_counts.sum()


def test_counts_each_link_once_with_unbounded_border_and_small_blocks(spark):
    rng = np.random.default_rng(2)
    originals = unit(rng.normal(size=(300, 5)))
    cluster = rotate_vectors(np.tile(originals[:1], (200, 1)), 0.97, rng)
    vectors = np.vstack(
        [originals, cluster, cluster[:30], rotate_vectors(originals[:40], 0.9499, rng)]
    )
    is_linked = vectors @ vectors.T >= 0.95
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(is_linked, 1)).tolist()
    )
    embeddings_df = embeddings(spark, enumerate(vectors))
    result_df = embedding_duplicates(
        embeddings_df, border_sigmas=math.inf, block_rows=40
    )
    assert collect_by_key(result_df, "vec_id", "n_links", "component_id", "kept") == {
        vec_id: (is_linked[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in components.items()
    }


def test_handles_invalid_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    duplicates = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    unmatched = [(23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), (None, [1.0, 1.0])]
    result_df = embedding_duplicates(
        embeddings(spark, [*enumerate(invalid_vectors), *duplicates, *unmatched])
    )
    assert to_multiset(collect_rows(result_df)) == to_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 23, 24, None]),
            *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicates),
        ]
    )


def test_empty_input(spark):
    assert embedding_duplicates(embeddings(spark, [])).isEmpty()


def test_near_duplicate_query_matches_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(3)
    originals = unit(rng.normal(size=(200, 64)))
    vectors = np.vstack(
        [originals, *(rotate_vectors(originals[:50], c, rng) for c in (0.99, 0.9))]
    )
    embeddings_df = embeddings(
        spark, [*enumerate(vectors), (-1, None), (-2, [0.0] * 64)]
    )
    embeddings_df.toPandas().to_parquet(tmp_path / "embeddings.parquet")
    result_df = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert_matches_corpus_sql(
        result_df, tmp_path, "embeddings", queries_sql.NEAR_DUPLICATE_EMBEDDINGS
    )
