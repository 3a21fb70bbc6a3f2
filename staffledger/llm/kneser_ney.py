"""Character n-gram extraction and interpolated Kneser-Ney models stored in sorted hash arrays.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Text is lower-cased, and each run of non-letters is collapsed to a single space.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from staffledger.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    mix_hashes,
)

_SPACE = ord(" ")
# Unseen characters back off to a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 1 << 16


class TextNgrams(NamedTuple):
    """Dictionary-encoded n-grams: the distinct n-grams and a list of codes for each text."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def extract_ngrams(texts: pa.Array, order: int) -> TextNgrams:
    """Extract one n-gram of code points per character. Texts without letters produce none."""
    padding = order - 1
    padded = [
        f"{' ' * padding}{text if text and any(map(str.isalpha, text)) else ''} "
        for text in texts.to_pylist()
    ]
    text_offsets = lengths_to_offsets(
        np.fromiter(map(len, padded), np.int64, len(padded))
    )
    symbols = _normalise_code_points(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    is_target = symbols != _SPACE
    is_target[1:] |= symbols[:-1] != _SPACE
    keep_mask = is_target.copy()
    keep_mask[concat_ranges(text_offsets[:-1], np.full(len(padded), padding))] = True
    offsets = lengths_to_offsets(list_sums(is_target, text_offsets))
    symbols, ngram_starts = (
        symbols[keep_mask],
        np.flatnonzero(is_target[keep_mask]) - padding,
    )

    n_windows = len(symbols) - padding
    hashes = hash_ngrams([symbols[shift : shift + n_windows] for shift in range(order)])
    codes, unique_hashes = pd.factorize(hashes[ngram_starts], size_hint=1 << 16)
    start_by_code = np.empty(len(unique_hashes), np.int64)
    start_by_code[codes] = ngram_starts
    return TextNgrams(
        symbols[start_by_code[:, None] + np.arange(order)], codes, offsets
    )


def hash_ngrams(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash n-grams given as one array per position. Trailing zeros do not affect the hash."""
    factors = mix_hashes(np.arange(1, len(columns) + 1, dtype=np.uint64)) | 1
    return sum(column * factor for column, factor in zip(columns, factors))


class HashTable(NamedTuple):
    """A lookup table keyed by 64-bit hash, stored as parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning ``default`` for missing hashes."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities and per-context backoff weights for one language."""

    grams: HashTable
    contexts: HashTable


def build_character_model(
    ngrams: Sequence[str], probabilities: np.ndarray, order: int
) -> CharacterModel:
    """Index n-grams of all orders, using each context's remaining mass as its backoff weight."""
    code_points = np.array(ngrams, f"U{order}").view(np.uint32).reshape(-1, order)
    hashes = hash_ngrams(code_points.T)
    sort_idx = np.argsort(hashes)
    is_context = (
        np.arange(order) < np.count_nonzero(code_points, axis=1, keepdims=True) - 1
    )
    contexts, context_idx = np.unique(
        hash_ngrams((code_points * is_context).T), return_inverse=True
    )
    backoff_weights = np.maximum(
        1 - np.bincount(context_idx, probabilities, len(contexts)), 1e-15
    )
    return CharacterModel(
        HashTable(hashes[sort_idx], probabilities[sort_idx]),
        HashTable(contexts, backoff_weights),
    )


def compute_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the probability of each n-gram's last character given its context."""
    levels = []
    for length in range(1, ngrams.shape[1] + 1):
        suffix = list(ngrams[:, -length:].T)
        context = [*suffix[:-1], np.zeros_like(suffix[-1])]
        levels.append(
            [
                np.unique(hash_ngrams(columns), return_inverse=True)
                for columns in (suffix, context)
            ]
        )
    for model in models:
        interpolated = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for (suffixes, suffix_idx), (contexts, context_idx) in levels:
            interpolated *= model.contexts.get(contexts, 1.0)[context_idx]
            interpolated += model.grams.get(suffixes, 0.0)[suffix_idx]
        yield interpolated


def _normalise_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lower-case letters and combining marks, and replace every other character with a space."""
    is_present = np.zeros(int(code_points.max()) + 1, bool)
    is_present[code_points] = True
    lookup = np.full(len(is_present), _SPACE, np.uint32)
    for code_point in np.flatnonzero(is_present).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup[code_points]
