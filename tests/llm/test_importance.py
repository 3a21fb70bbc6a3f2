"""Tests for importance resampling against pure-Python n-gram counts and weights."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staffledger.llm import queries, queries_sql
from staffledger.llm.hashed_ngrams import WORD_PATTERN, HashedNgrams
from staffledger.llm.importance import resample_by_importance, compute_importance_scores
from tests.llm.corpus import assert_matches_corpus_sql, documents, generate_text, words
from tests.support import to_multiset, collect_rows

COLUMNS = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]


def split(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def hash_ngrams(text, features):
    tokens = split(text)
    return [
        zlib.crc32(" ".join(tokens[start : start + n]).encode()) % features.buckets
        for n in range(features.shortest, features.longest + 1)
        for start in range(len(tokens) - n + 1)
    ]


def reference_scores(rows, targets, features, percent, min_words):
    corpus_counts = Counter(
        bucket for _, text in rows for bucket in hash_ngrams(text, features)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngrams(text, features)
    )
    corpus_size, target_size = (
        counts.total() + features.buckets for counts in (corpus_counts, target_counts)
    )
    scored = []
    for doc_id, text in rows:
        buckets = hash_ngrams(text, features)
        ratios = (
            (target_counts[b] + 1)
            * corpus_size
            / ((corpus_counts[b] + 1) * target_size)
            for b in buckets
        )
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        digest = hashlib.sha256(
            f"2024:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored.append(
            [
                doc_id,
                len(split(text)),
                len(buckets),
                weight,
                weight + gumbel_noise,
                None,
            ]
        )
    eligible = [row for row in scored if row[1] >= min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[5] = rank
    return scored


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aZ9 _-\n\0éÉ中😀") | st.text(), max_size=5),
    st.integers(1, 300),
    st.sampled_from([HashedNgrams(), HashedNgrams(1, 2, 7), HashedNgrams(2, 3, 1000)]),
)
def test_histograms_match_reference_across_chunk_boundaries(texts, repeats, features):
    texts = [text and text * repeats for text in texts]
    n_words, buckets, counts, offsets = features.count(
        pa.array(["skipped", *texts])[1:]
    )
    assert list(n_words) == [len(split(text)) for text in texts]
    for text, start, end in zip(texts, offsets, offsets[1:]):
        histogram = dict(zip(buckets[start:end], counts[start:end]))
        assert histogram == Counter(hash_ngrams(text, features))


VOCABULARY = [*words(60, "vocabulary"), "École", "école", "A_b", "中文", "x-1"]
TARGETS = [" ".join(VOCABULARY[:15] * 3), None, "", "ÉCOLE, école!"]
ROWS = [
    *(
        (doc_id, " ".join(random.Random(doc_id).choices(VOCABULARY, k=doc_id % 30)))
        for doc_id in range(90)
    ),
    *[
        (90, None),
        (91, ""),
        (92, "?! ..."),
        (93, generate_text(150_000, "long")),
        (94, "w" * 3_000_000),
    ],
    *[
        (None, TARGETS[0]),
        (None, None),
        (95, TARGETS[0]),
        (95, TARGETS[0]),
        (95, "same id"),
    ],
]


@pytest.mark.parametrize(
    ("targets", "features", "percent", "min_words"),
    [
        (TARGETS, HashedNgrams(), 10, 20),
        (TARGETS, HashedNgrams(1, 2, 64), 100, 0),
        ([], HashedNgrams(), 0, 5),
    ],
)
def test_scores_match_reference_on_edge_case_rows(
    spark, targets, features, percent, min_words
):
    target_df = documents(spark, enumerate(targets))
    result = compute_importance_scores(
        documents(spark, ROWS), target_df, percent, min_words, features
    )
    expected = reference_scores(ROWS, targets, features, percent, min_words)
    assert to_multiset(collect_rows(result, *COLUMNS)) == to_multiset(expected)


def test_score_ties_are_broken_by_doc_id(spark):
    rows = [(doc_id, "one text") for doc_id in range(400)]
    result = compute_importance_scores(
        documents(spark, rows), documents(spark, rows), 100, 0
    )
    ranked = collect_rows(result.orderBy("rank"), "score", "doc_id")
    assert len({score for score, _ in ranked}) < len(ranked)
    assert ranked == sorted(ranked, key=lambda row: (-row[0], row[1]))


def test_resampling_selects_documents_similar_to_target(spark):
    def generate_topic_text(topic, seed):
        return " ".join(random.Random(seed).choices(words(40, topic), k=30))

    docs = documents(
        spark,
        {doc_id: generate_topic_text(doc_id % 10, doc_id) for doc_id in range(200)},
    )
    sampled_df = resample_by_importance(
        docs, documents(spark, {i: generate_topic_text(3, -i) for i in range(1, 20)})
    )
    assert sampled_df.columns == docs.columns
    assert sorted(collect_rows(sampled_df, "doc_id")) == [
        (doc_id,) for doc_id in range(3, 200, 10)
    ]


def test_handles_empty_input(spark):
    assert compute_importance_scores(
        documents(spark, []), documents(spark, {1: "a target"})
    ).isEmpty()


def test_importance_resampling_query_matches_sql(spark, medium_dir):
    result = queries.importance_resampling(spark, medium_dir)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    sql = queries_sql.IMPORTANCE_RESAMPLING
    assert_matches_corpus_sql(result, medium_dir, "documents benchmark", sql)
