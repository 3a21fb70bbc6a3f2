"""Vectorised helpers for splitting a batch of texts into words or chunks and hashing word spans.

Variable-length lists are stored as one flat array with ``offsets``, as in Arrow: list ``i`` is
``values[offsets[i] : offsets[i + 1]]``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so every output bit depends on all 64 input bits."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Chunks(NamedTuple):
    """Dictionary-encoded text chunks: the distinct values and a list of codes per text."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> Chunks:
    """Split the output of :func:`utf8_bytes` before each byte position in ``split_points``."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(
        pa.large_string(), len(bounds) - 1, buffers
    ).dictionary_encode()
    return Chunks(
        chunks.dictionary, chunks.indices.to_numpy(), np.searchsorted(bounds, offsets)
    )


class Words(NamedTuple):
    """A flat array of words with per-text offsets."""

    values: pa.Array
    offsets: np.ndarray

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within one text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    if is_word.all():
        return Words(tokens, offsets)
    return Words(tokens.filter(is_word), lengths_to_offsets(is_word)[offsets])


class SpanHashes:
    """A 64-bit rolling hash that uses prefix sums to hash any word span in constant time."""

    def __init__(self, words: pa.Array):
        encoded = words.dictionary_encode()
        vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        weights = np.cumprod(np.full(len(words), _INVERSE_BASE, np.uint64))
        self._scales = np.cumprod(np.full(len(words), _BASE, np.uint64))
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(hashes[encoded.indices.to_numpy()] * weights, out=self._sums[1:])

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hash of each word span given by ``starts`` and ``lengths``."""
        return mix_hashes(
            (self._sums[starts + lengths] - self._sums[starts]) * self._scales[starts]
        )
