"""Tests for Kneser-Ney models against the recursive definition, and language ID on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from staffledger.llm import queries
from staffledger.llm.kneser_ney import hash_ngrams, compute_probabilities
from staffledger.llm.language_id import (
    drop_rejected,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import to_multiset, collect_by_key, make_dataframe, collect_rows

# Syllables used to generate text in two synthetic languages.
SYLLABLES = {
    "kana": "ka ki ku ma mi mo ra ro na".split(),
    "drum": "dor bel um ist eng ül".split(),
}


def generate_language_text(lang, n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, "lang string, text string", rows)
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, generate_language_text(lang, 60, seed))
        for lang in SYLLABLES
        for seed in range(100)
    ]
    return make_labelled_df(
        spark, [*rows, (None, "stray text"), ("none", None), ("digits", "123")]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples)


def reference_entropy(training_text, text, order):
    def extract_ngrams(raw_text):
        padded = " " * (order - 1) + "".join(
            f"{word} " for word in re.findall("[a-zü]+", raw_text.lower())
        )
        return [
            padded[start : start + order] for start in range(len(padded) - order + 1)
        ]

    counts = {order: Counter(extract_ngrams(training_text))}
    for n in reversed(range(1, order)):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        successor_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        count_freqs = Counter(order_counts.values())
        discount = min(
            max((count_freqs[1] + 3) / (count_freqs[1] + 2 * count_freqs[2] + 4), 0.1),
            0.9,
        )
        backoff_mass = discount * len(successor_counts) * probability(ngram[1:])
        return (max(order_counts[ngram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


def test_cross_entropy_matches_reference_and_ties_resolve_to_first_language(spark):
    training_text = generate_language_text("drum", 80, 1)
    tied_model = train_language_model(
        make_labelled_df(spark, [("b", training_text), ("a", training_text)])
    )
    texts = [generate_language_text("drum", 9, 2), "DORbel, 12 xyz...", "ü"]
    entropies, _ = tied_model.cross_entropies(pa.array(texts))
    assert entropies[:, 0] == pytest.approx(
        [reference_entropy(training_text, t, 4) for t in texts]
    )
    assert list(tied_model.predict(pa.array(texts))[0]) == ["a"] * 3


def test_small_sample_model_is_normalised_and_distinguishes_languages(examples):
    small_model = train_language_model(examples, max_characters=3000)
    ngrams = np.array(
        [[*map(ord, "kam"), code_point] for code_point in range(1, 2**16 + 1)],
        np.uint32,
    )
    assert [
        probs.sum() for probs in compute_probabilities(small_model.models, ngrams)
    ] == pytest.approx([1, 1])
    expected = list(SYLLABLES) * 20
    texts = [
        generate_language_text(lang, 10, f"held out {i}")
        for i, lang in enumerate(expected)
    ]
    assert list(small_model.predict(pa.array(texts))[0]) == expected


def test_sampling_keeps_whole_texts_with_all_their_ngrams(spark):
    # No two texts share a character, so the model's n-grams identify which texts were sampled.
    texts = [
        "".join(chr(0x4E00 + 20 * i + offset) for offset in range(20))
        for i in range(300)
    ]
    training_df = make_labelled_df(
        spark, [*(("large", text) for text in texts), ("small", "abc")]
    )
    large_model, _ = train_language_model(
        training_df, order=2, max_characters=4000
    ).models
    coverage_counts = Counter()
    for text in texts:
        code_points = np.array([*map(ord, text)], np.uint32)
        coverage_counts[
            np.mean(
                large_model.grams.get(
                    hash_ngrams([code_points[:-1], code_points[1:]]), 0.0
                )
                > 0
            )
        ] += 1
    assert set(coverage_counts) == {0, 1} and 1400 <= 20 * coverage_counts[1] <= 2000


def test_known_languages_are_accepted_and_others_rejected(spark, model):
    known = {seed: lang for seed, lang in enumerate(list(SYLLABLES) * 30, 1000)}
    unknown = {
        1: "This sentence is in neither of the languages.",
        2: "Это совсем другой язык",
    }
    texts = {
        doc_id: generate_language_text(lang, doc_id % 50 + 2, doc_id)
        for doc_id, lang in known.items()
    } | unknown
    result = identify_languages(documents(spark, texts), model)
    predictions = collect_by_key(result, "doc_id", "lang_pred", "rejected", "score")
    assert model.languages == ["drum", "kana"]
    assert {doc_id: predictions[doc_id][:2] for doc_id in known} == {
        doc_id: (known[doc_id], False) for doc_id in known
    }
    assert all(
        predictions[doc_id][0] in SYLLABLES and predictions[doc_id][1]
        for doc_id in unknown
    )
    assert all(
        0 <= score < 0.5 if rejected else 0.5 <= score <= 1
        for _, rejected, score in predictions.values()
    )


def test_handles_edge_case_rows(spark, model):
    mostly_drum = f"{generate_language_text('kana', 2000, 1)} {generate_language_text('drum', 300_000, 2)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... \u0301"),
        (4, mostly_drum),
        *[(None, "KAMI, RO!")] * 2,
    ]
    docs = documents(spark, rows)
    result = collect_rows(identify_languages(docs, model))
    assert to_multiset(row[:2] for row in result) == to_multiset(
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (4, "drum"),
            (None, "kana"),
            (None, "kana"),
        ]
    )
    assert {row[2:] for row in result if row[1] == "und"} == {(0.0, None, True)}
    accepted_df = drop_rejected(docs, model)
    assert to_multiset(collect_rows(accepted_df, "doc_id", "score")) == to_multiset(
        (n, "extra") for n in (4, None, None)
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert collect_rows(
        identify_languages(documents(spark, {1: "kami"}), empty_model)
    ) == [(1, "und", 0.0, None, True)]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_document_languages_query_accuracy_on_held_out_split(spark, medium_dir):
    labels = collect_by_key(
        queries.read_corpus_table(spark, medium_dir, "documents"), "doc_id", "lang"
    )
    result = queries.document_languages(spark, medium_dir).filter("held_out")
    predictions = collect_by_key(result, "doc_id", "lang_pred", "rejected")
    assert set(predictions) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean(
            [predictions[doc_id] == (labels[doc_id], False) for doc_id in predictions]
        )
        >= 0.98
    )
