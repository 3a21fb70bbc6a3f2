"""Deterministic SentencePiece BPE segmentation, which applies merges in rank order."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 40


class PieceMerger:
    """Applies BPE merges using a model's piece ``ranks`` and caches results for recent words."""

    def __init__(self, ranks: Mapping[str, float], has_byte_pieces: bool):
        self._ranks = ranks
        self._has_byte_pieces = has_byte_pieces
        self._remembered: dict[str, bytes] = {}

    def piece_sizes(self, words: list[str]) -> list[bytes]:
        """Return the piece sizes, in UTF-8 bytes, for each non-empty word."""
        if len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        return [self._remembered.get(word) or self._measure(word) for word in words]

    def _measure(self, word: str) -> bytes:
        sizes = []
        for piece in self._merge(word):
            size = len(piece.encode())
            sizes += (
                [1] * size
                if self._has_byte_pieces and piece not in self._ranks
                else [size]
            )
        packed = bytes(sizes)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._remembered[word] = packed
        return packed

    def _merge(self, word: str) -> list[str]:
        """Merge the lowest-rank adjacent pair, leftmost on ties, until no merges remain."""
        ranks, length = self._ranks, len(word)
        # `ends` maps a piece's start to its end (0 if no piece starts there); `starts` is the inverse.
        ends = [*range(1, length + 1), 0]
        starts = list(range(-1, length))
        heap = [
            (ranks[pair], start, start + 2)
            for start in range(length - 1)
            if (pair := word[start : start + 2]) in ranks
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (merged := word[starts[start] : end]) in ranks:
                heapq.heappush(heap, (ranks[merged], starts[start], end))
            if end < length and (merged := word[start : ends[end]]) in ranks:
                heapq.heappush(heap, (ranks[merged], start, ends[end]))
        return [word[start:end] for start, end in enumerate(ends) if end]
