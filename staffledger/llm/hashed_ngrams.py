"""Count word n-grams in a batch of texts using CRC-32 feature hashing."""

from __future__ import annotations

import zlib
from itertools import chain, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from staffledger.llm.arrays import lengths_to_offsets, concat_ranges, utf8_bytes

# A word is a run of any characters except ASCII controls, spaces, punctuation and uppercase.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The pre-tokeniser keeps per-byte tables and is fastest when they fit in the CPU cache.
_CHUNK_BYTES = 1024


class Histograms(NamedTuple):
    """Per-text word counts and sparse histograms (non-empty buckets and their counts)."""

    n_words: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


class HashedNgrams(NamedTuple):
    """Hashes all n-grams of ``shortest`` to ``longest`` words into ``buckets`` buckets."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def count(self, texts: pa.Array) -> Histograms:
        """Count each text's hashed n-grams after ASCII lowercasing. Null texts have no n-grams."""
        data, text_offsets = utf8_bytes(pc.ascii_lower(texts))
        # Append a space to each text so that words don't merge across text boundaries.
        data = np.insert(data, text_offsets[1:], ord(" "))
        starts, ends = word_offsets(data.tobytes())
        word_bounds = np.searchsorted(
            starts, text_offsets + np.arange(len(text_offsets))
        )
        n_words = np.diff(word_bounds)
        if self.longest > 1:
            data, starts, ends = _join_words(data, starts, ends)

        flat_indices = []
        for ngram_size in range(self.shortest, self.longest + 1):
            n_windows = np.maximum(n_words - ngram_size + 1, 0)
            first_words = concat_ranges(word_bounds[:-1], n_windows)
            checksums = _compute_checksums(
                data.tobytes(), starts[first_words], ends[first_words + ngram_size - 1]
            )
            rows = np.repeat(np.arange(len(texts)), n_windows)
            flat_indices.append(rows * self.buckets + checksums % self.buckets)
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        offsets = np.searchsorted(
            unique_indices, np.arange(len(texts) + 1) * self.buckets
        )
        return Histograms(n_words, unique_indices % self.buckets, counts, offsets)


def word_offsets(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word in UTF-8 ``data``.

    Every non-ASCII character is a word character, as is each of its bytes. The data can therefore
    be decoded as one character per byte, which makes the pre-tokeniser return byte offsets.
    """
    tokenize = Split(
        Regex(WORD_PATTERN), behavior="removed", invert=True
    ).pre_tokenize_str
    decoded = data.decode("latin-1")
    offset_chunks = [np.empty(0, np.int64)]
    for start, end in pairwise([*range(0, len(data), _CHUNK_BYTES), len(data)]):
        spans = map(itemgetter(1), tokenize(decoded[start:end]))
        offset_chunks.append(np.fromiter(chain.from_iterable(spans), np.int64) + start)
    starts, ends = np.concatenate(offset_chunks).reshape(-1, 2).T
    # Merge contiguous spans, which only occur when a chunk boundary splits a word.
    split_indices = np.flatnonzero(starts[1:] == ends[:-1])
    return np.delete(starts, split_indices + 1), np.delete(ends, split_indices)


def _join_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repack the words with one space after each, so every n-gram is a contiguous byte range."""
    lengths = ends - starts + 1
    joined = data[concat_ranges(starts, lengths)]
    offsets = lengths_to_offsets(lengths)
    joined[offsets[1:] - 1] = ord(" ")
    return joined, offsets[:-1], offsets[1:] - 1


def _compute_checksums(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    ngrams = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(zlib.crc32, ngrams), np.int64, len(starts))
