"""HyperMinHash sketches of shingle sets (Yu and Weber, "MinHash in LogLog space", 2020).

A set's hashes are partitioned into buckets, and each bucket's minimum is stored in floating-point
form: a 16-bit register with six bits for the leading-zero count and ten for the mantissa.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staffledger.llm.arrays import (
    SpanHashes,
    lengths_to_offsets,
    concat_ranges,
    mix_hashes,
    split_words,
)

BUCKETS = 256
EMPTY = 0

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
# Limited to the number of bits a double can represent exactly.
_VALUE_BITS = 52


class ShingleSets(NamedTuple):
    """Sorted, deduplicated shingle hashes for each text in a batch."""

    hashes: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of distinct shingles in each text."""
        return np.diff(self.offsets)

    def of(self, row: int) -> np.ndarray:
        """Return the shingle hashes of the text at index ``row``."""
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash and deduplicate each text's shingles of ``shingle_size`` words after ASCII lowercasing.

    A shorter text yields a single shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    widths = np.minimum(np.diff(words.offsets), shingle_size)
    counts = np.where(widths > 0, np.diff(words.offsets) - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = SpanHashes(words.values).at(starts, np.repeat(widths, counts))
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )


def sketch(shingle_sets: ShingleSets) -> np.ndarray:
    """Compute a sketch for each set, as one row of ``BUCKETS`` registers."""
    sizes = shingle_sets.sizes()
    buckets = (shingle_sets.hashes >> (64 - _BUCKET_BITS)).astype(np.int64)
    values = (shingle_sets.hashes & ((1 << _VALUE_BITS) - 1) | 1) / float(
        1 << _VALUE_BITS
    )
    min_values = np.ones(len(sizes) * BUCKETS)
    np.minimum.at(
        min_values, np.repeat(np.arange(len(sizes)) * BUCKETS, sizes) + buckets, values
    )
    fraction, exponent = np.frexp(min_values)
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.uint16)
    # The count is 1-based so that a bucket with no hashes encodes as EMPTY.
    leading_zeros = (1 - exponent).astype(np.uint16)
    return (leading_zeros << _MANTISSA_BITS | mantissa).reshape(-1, BUCKETS)


def choose_band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band width that meets the false negative limit at ``threshold``."""
    widths = range(1, BUCKETS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (BUCKETS // width) <= max_miss_rate
    ]
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Hash each band of ``band_width`` registers to a 64-bit key. Sketches must be non-empty."""
    n_bands = BUCKETS // band_width
    bands = _densify(registers)[:, : n_bands * band_width].reshape(
        -1, n_bands, band_width
    )
    keys = mix_hashes(np.arange(1, n_bands + 1, dtype=np.uint64))
    for column in range(band_width):
        keys = mix_hashes(keys + bands[:, :, column])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its fixed, random probe sequence.

    Short texts would otherwise collide on their empty bands (Shrivastava, "Optimal Densification
    for Fast and Accurate Minwise Hashing", 2017).
    """
    sort_keys = mix_hashes(np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64))
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == EMPTY)
    for source_buckets in sort_keys.reshape(BUCKETS, BUCKETS).argsort(axis=0):
        densified[rows, buckets] = fill_values = registers[
            rows, source_buckets[buckets]
        ]
        rows = rows[fill_values == EMPTY]
        buckets = buckets[fill_values == EMPTY]
    return densified


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. Two minima collide if they
    fall in the same mantissa quantisation step, whose width halves with each leading zero.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    lower_bounds = 0.5 ** np.arange(1, 33)
    joint_survival = np.exp(-np.outer(rate + other_rates, lower_bounds))
    overlap = (
        (joint_survival - joint_survival**2) @ lower_bounds / (1 << _MANTISSA_BITS)
    )
    return BUCKETS * rate * other_rates / (rate + other_rates) * overlap


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between one sketch and each of the others.

    Returns the collision-corrected estimates and the number of occupied buckets used for each.
    """
    is_occupied = registers != EMPTY
    n_matches = np.count_nonzero((other_registers == registers) & is_occupied, axis=1)
    n_occupied = np.count_nonzero((other_registers != EMPTY) | is_occupied, axis=1)
    return (n_matches - expected_collisions(size, other_sizes)) / n_occupied, n_occupied
