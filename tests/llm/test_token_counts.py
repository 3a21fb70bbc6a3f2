"""Test token counts against the ``tokenizers`` library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from staffledger.llm import queries
from staffledger.llm.arrays import utf8_bytes
from staffledger.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset, collect_by_key, collect_rows

FRAGMENTS = [
    *"    \n\t\xa0\x85\u2003\u3000\x1fa1é'.😀中",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def counter(tokenizer):
    return TokenCounter(tokenizer)


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_counts_match_reference_for_arbitrary_text(tokenizer, counter, texts):
    counts = counter.count(*utf8_bytes(pa.array(texts)))
    assert counts.tolist() == [reference_token_count(tokenizer, text) for text in texts]


def test_single_token_fast_path_excludes_tokens_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert find_single_token_strings(tokenizer) == set(vocabulary) - {"abc"}
    assert TokenCounter(tokenizer).count(
        *utf8_bytes(pa.array(["abc", "ab"]))
    ).tolist() == [2, 1]


def test_edge_case_rows(spark, path, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (3, generate_text(300_000, 1)),
        (4, "x" * 20_000),
        *[(5, "é")] * 2,
    ]
    assert to_multiset(
        collect_rows(count_tokens(documents(spark, rows), path))
    ) == to_multiset(
        (doc_id, len((text or "").encode()), reference_token_count(tokenizer, text))
        for doc_id, text in rows
    )


def test_empty_input(spark, path):
    assert count_tokens(documents(spark, []), path).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []), queries.get_tokenizer_path("word_bpe_49k.json")
        )


def test_standard_query_matches_reference(spark, medium_dir, tokenizer):
    texts = collect_by_key(
        queries.read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected_counts = {
        doc_id: reference_token_count(tokenizer, text) for doc_id, text in texts.items()
    }
    actual = collect_by_key(
        queries.token_counts(spark, medium_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == {
        doc_id: (count, count > 512) for doc_id, count in expected_counts.items()
    }
