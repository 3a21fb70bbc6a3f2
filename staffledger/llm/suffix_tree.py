"""Word-level suffix tree of a corpus: suffix partitioning and per-group subtree construction.

Only repeats of at least ``window`` words matter, so each suffix is truncated to that depth.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from staffledger.llm.arrays import SpanHashes, Words

# Maximum length, in words, of a prefix read at an anchor.
ANCHOR_WORDS = 8
# Sentinel group ID for a suffix that is already known to repeat and needs no subtree.
KNOWN_REPEAT = -1


class Suffixes:
    """All suffixes of at least ``window`` words in a batch of texts.

    A suffix's *anchor* is the position of its minimizer: the ``ANCHOR_WORDS``-gram with the smallest
    hash in its window. Identical windows have the same anchor, so partitioning by the prefix at the
    anchor still co-locates all copies of a window. Adjacent suffixes usually share an anchor too, so
    they can be shuffled as a single span of text instead of one window per suffix.
    """

    def __init__(self, words: Words, window: int):
        self.starts = words.window_starts(window)
        self._window = window
        self._hashes = SpanHashes(words.values)
        width = min(ANCHOR_WORDS, window)
        positions = np.arange(max(len(words.values) - width + 1, 0))
        packed_keys = self._hashes.at(positions, width) >> 32 << 32 | positions.astype(
            np.uint64
        )
        minimizers = _sliding_minimum(packed_keys, window - width + 1)[self.starts]
        self._anchors = (minimizers & 0xFFFFFFFF).astype(np.int64)

    def prefixes(
        self, length: int, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the selected suffixes' prefix hashes for a length from :func:`get_prefix_lengths`."""
        prefix_starts = self.starts if length == self._window else self._anchors
        return self._hashes.at(prefix_starts[indices], length)


def get_prefix_lengths(window: int) -> list[int]:
    """Return the successive lengths a frequent prefix is extended to, ending at the full window."""
    return [*range(1, min(ANCHOR_WORDS + 1, window)), window]


class PrefixPartitioner(NamedTuple):
    """Partition suffixes into roughly equal-sized ``groups`` by variable-length prefix.

    A prefix is extended through ``lengths`` until it no longer appears in ``frequent``.
    """

    groups: int
    lengths: list[int]
    frequent: pd.Index

    def assign(self, suffixes: Suffixes) -> np.ndarray:
        """Return each suffix's group ID, or ``KNOWN_REPEAT`` if even its full window is frequent."""
        group_ids = np.full(len(suffixes.starts), KNOWN_REPEAT)
        unassigned = np.arange(len(group_ids))
        for length in self.lengths:
            prefix_hashes = suffixes.prefixes(length, unassigned)
            is_rare = self.frequent.get_indexer(prefix_hashes.view(np.int64)) < 0
            group_ids[unassigned[is_rare]] = prefix_hashes[is_rare] % self.groups
            unassigned = unassigned[~is_rare]
        return group_ids


def find_repeated_suffixes(
    symbols: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return indices into ``starts`` of suffixes whose first ``depth`` symbols match another's.

    These suffixes lie under an internal node at ``depth``. The subtree is built breadth-first, with
    each internal node branching on as many symbols as can be bit-packed into one integer with its
    node ID. Children with a single suffix are leaves and are pruned, so only the frontier of
    internal nodes is held in memory.
    """
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    suffix_indices = np.arange(len(starts))
    node_ids = np.zeros(len(starts), np.int64)
    current_depth = 0
    while current_depth < depth and len(suffix_indices):
        edge_length = min(
            (63 - int(node_ids.max()).bit_length()) // symbol_bits,
            depth - current_depth,
        )
        labels = node_ids
        positions = starts[suffix_indices] + current_depth
        for offset in range(edge_length):
            labels = labels << symbol_bits | symbols[positions + offset]
        child_ids = pd.factorize(labels)[0]
        is_internal = np.bincount(child_ids)[child_ids] > 1
        suffix_indices = suffix_indices[is_internal]
        node_ids = child_ids[is_internal]
        current_depth = current_depth + edge_length
    return suffix_indices


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values by doubling the span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
