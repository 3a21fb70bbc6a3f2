"""Count byte-level BPE tokens, with a fast path for pre-tokens that encode to a single token.

A vocabulary string does not always encode to one token, because the merge order may split it
differently. Each vocabulary string is therefore tokenized once before the job starts, and only
those that yield a single token use the fast path. All other pre-tokens go through the BPE merges.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from staffledger.llm.arrays import split_into_chunks, list_sums, utf8_bytes
from staffledger.llm.execution import (
    select_keyed_texts,
    map_slices,
    repartition_small_input,
)

_SPACE = ord(" ")
# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_TWO_BYTE_SPACE_LEADS = [0xC2]
_THREE_BYTE_SPACE_LEADS = [0xE1, 0xE2, 0xE3]
_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_LENGTH = 40


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, in one shuffle-free pass.

    ``tokenizer_path`` points to a byte-level BPE file for the ``tokenizers`` library and is read
    only on the driver. Counts match that library's output without added special tokens,
    truncation or padding. A special token that appears in the text counts as one token.

    Null or empty texts have zero bytes and tokens, and long texts are never truncated. Rows are
    processed independently, so ids may be null or duplicated. Empty input gives empty output, and
    other columns are ignored.
    """
    counter = TokenCounter(Tokenizer.from_file(tokenizer_path))

    def count_slice(batch: pa.RecordBatch) -> list:
        data, offsets = utf8_bytes(batch["text"])
        return [batch["doc_id"], np.diff(offsets), counter.count(data, offsets)]

    texts = repartition_small_input(select_keyed_texts(docs).drop("text_key"))
    return map_slices(
        texts, "text", count_slice, "doc_id long, n_bytes long, n_tokens long"
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly their own token."""
    tokenize = tokenizer.model.tokenize
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(
        string
        for string, token_id in vocabulary.items()
        if [token.id for token in tokenize(string)] == [token_id]
    )


class TokenCounter:
    """Counts tokens per text, tokenizing each distinct space-delimited chunk only once."""

    def __init__(self, tokenizer: Tokenizer):
        _validate_byte_level_tokenizer(tokenizer)
        self._model = tokenizer.model
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._whole_tokens = find_single_token_strings(tokenizer)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_tokens = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._remembered: dict[str, int] = {}

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each text, given the concatenated bytes and text offsets."""
        if len(self._remembered) > _MAX_CACHED_CHUNKS:
            self._remembered.clear()
        chunks = split_into_chunks(data, offsets, _find_safe_boundaries(data))
        distinct = chunks.distinct.to_numpy(zero_copy_only=False)
        counts = [
            self._remembered.get(chunk) or self._count_chunk(chunk)
            for chunk in distinct
        ]
        return list_sums(np.array(counts, np.int64)[chunks.codes], chunks.offsets)

    def _count_chunk(self, chunk: str) -> int:
        parts = self._added_tokens.split(chunk)
        count = len(parts) - 1
        for part in parts:
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(part):
                is_single_token = pre_token in self._whole_tokens
                count += 1 if is_single_token else len(self._model.tokenize(pre_token))
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self._remembered[chunk] = count
        return count


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces not preceded by whitespace, which always start a pre-token."""
    spaces = np.flatnonzero(data == _SPACE)
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    may_follow_whitespace = (
        (prev1 <= _SPACE)
        | np.isin(prev2, _TWO_BYTE_SPACE_LEADS)
        | np.isin(prev3, _THREE_BYTE_SPACE_LEADS)
    )
    return spaces[~may_follow_whitespace]


def _validate_byte_level_tokenizer(tokenizer: Tokenizer) -> None:
    """Raise ``ValueError`` if a chunk's tokenization could depend on the surrounding text."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_supported = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not model["dropout"]
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE without normaliser, prefix space or dropout is counted"
        )
