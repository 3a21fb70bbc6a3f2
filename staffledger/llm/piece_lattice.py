"""Segmentation lattices for SentencePiece models, with Viterbi and n-best search.

Lattices are built over UTF-8 bytes, with a plain space in place of the model's whitespace marker.
Scores are fixed-point integers, so sums and tie comparisons are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from staffledger.llm.arrays import (
    to_list_array,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)
from staffledger.llm.piece_merges import PieceMerger

SCORE_UNIT = 2.0**-20
# Lower than any path score, but can be added to one without overflow.
IMPOSSIBLE_SCORE = -(1 << 60)

_SPACE_MARK = "▁"
_NO_PIECE = -1
# As in SentencePiece, an out-of-vocabulary character scores this far below the lowest piece score.
_UNKNOWN_PENALTY = 10.0
# Early merges are mostly absorbed by later ones, so the head of the distribution is flattened.
_FIRST_MERGE_RANK = 256


class PieceModel:
    """A SentencePiece vocabulary stored as a byte trie, with a log-probability for each piece.

    Unigram scores are already log-probabilities and are used directly. BPE scores only rank pieces
    by frequency, so they are converted to log-probabilities using the Zipf-Mandelbrot law.
    BPE models also have a ``merger``, which reproduces their native segmentation.
    """

    def __init__(self, processor: SentencePieceProcessor):
        self._processor = processor
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        surfaces = [self._surface(piece) for piece in ids]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        self.unknown = processor.unk_id()
        self.byte_pieces = np.array(
            sorted(filter(processor.is_byte, ids), key=surfaces.__getitem__)
        )
        self._are_joined = np.zeros(1 << 16, bool)
        pairs = [
            left << 8 | right
            for piece in normal_ids
            for left, right in pairwise(surfaces[piece])
        ]
        self._are_joined[pairs] = self._are_joined.reshape(256, 256)[:, 0x80:0xC0] = (
            True
        )

        normal_scores = np.array(processor.get_score(normal_ids))
        self.merger = None
        are_ranks = (normal_scores == np.round(normal_scores)).all()
        if are_ranks:
            ranks = dict(
                zip(
                    (surfaces[piece].decode() for piece in normal_ids),
                    (-normal_scores).tolist(),
                )
            )
            normal_scores = _compute_log_probabilities(normal_scores)
            self.merger = PieceMerger(ranks, len(self.byte_pieces) > 0)
        scores = np.full(len(ids), normal_scores.min() - _UNKNOWN_PENALTY)
        scores[normal_ids] = normal_scores
        # The last entry is the score of _NO_PIECE.
        self.scores = np.append(
            np.round(scores / SCORE_UNIT).astype(np.int64), IMPOSSIBLE_SCORE
        )

        # A trie node's id is the index of its incoming transition; the root is -1.
        transitions, terminal_nodes = {}, []
        for piece in normal_ids:
            node = -1
            for byte in surfaces[piece]:
                node = transitions.setdefault(node << 8 | byte, len(transitions))
            terminal_nodes.append(node)
        self.trie = pd.Index(list(transitions))
        self.piece_at_node = np.full(len(transitions), _NO_PIECE, np.int32)
        self.piece_at_node[terminal_nodes] = normal_ids

    def normalize(self, text: str | None) -> str:
        """Apply the normalization rules that the model uses before segmentation."""
        return self._processor.normalize(text or "").replace(_SPACE_MARK, " ")

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the byte offsets that no piece or character spans, which every path must visit."""
        return (
            np.flatnonzero(
                ~self._are_joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
            )
            + 1
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Null and out-of-range ids map to the unknown piece."""
        pieces = ids.flatten().fill_null(self.unknown).to_numpy()
        pieces = np.where(
            (pieces >= 0) & (pieces < len(self._surfaces)), pieces, self.unknown
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            to_list_array(self._surfaces.take(pieces), offsets), b""
        )
        dummy_prefix = b" " if self._adds_space else b""
        return [
            data.removeprefix(dummy_prefix).decode(errors="replace")
            for data in joined.to_pylist()
        ]

    def _surface(self, piece: int) -> bytes:
        name = self._processor.id_to_piece(piece)
        if self._processor.is_byte(piece):
            return bytes.fromhex(name[3:5])
        if self._processor.is_control(piece) or self._processor.is_unknown(piece):
            return self._processor.decode([piece]).encode()
        return name.replace(_SPACE_MARK, " ").encode()


class Lattice:
    """Concatenated lattices for a batch of non-empty words, with forward Viterbi scores.

    A word of n bytes has n + 1 consecutive nodes. ``pieces[node, k]`` is the piece of k + 1 bytes
    ending at a node, and ``forward[node]`` is the score of the best path from the word's start.

    For BPE models, each path's score starts at the log-probability of the word's native BPE
    segmentation, and only other pieces add to its cost. The native segmentation thus ranks first.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        data, offsets = utf8_bytes(words)
        lengths = np.diff(offsets)
        self._scores = model.scores
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = self._firsts + lengths
        self._pieces = _build_edges(model, data, offsets)
        self._forward = np.zeros(len(self._pieces), np.int64)
        self._prepaid_sizes = np.zeros(len(self._pieces), np.uint8)
        if model.merger:
            self._prepay(
                model.merger.piece_sizes(words.to_numpy(zero_copy_only=False).tolist())
            )
        active_words = np.arange(len(words))
        for position in range(1, lengths.max(initial=0) + 1):
            active_words = active_words[lengths[active_words] >= position]
            nodes = self._firsts[active_words] + position
            self._forward[nodes] = self._arrivals(nodes, position).max(axis=0)

    def best_paths(self) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each word's best path, its score, and its margin over the second-best path."""
        best_pieces = np.full(len(self._pieces), _NO_PIECE, np.int32)
        margins = np.full(len(self._lasts), -IMPOSSIBLE_SCORE)
        words = np.arange(len(self._lasts))
        nodes = self._lasts
        while len(words):
            incoming_scores = self._arrivals(
                nodes, int((nodes - self._firsts[words]).max())
            )
            best_edges = incoming_scores.argmax(axis=0)
            best_pieces[nodes] = self._pieces[nodes, best_edges]
            # The second-best path is the best one that joins the best path via a different edge.
            incoming_scores[best_edges, np.arange(len(words))] = IMPOSSIBLE_SCORE
            margins[words] = np.minimum(
                margins[words], self._forward[nodes] - incoming_scores.max(axis=0)
            )
            nodes = nodes - best_edges - 1
            is_active = nodes > self._firsts[words]
            words, nodes = words[is_active], nodes[is_active]
        path_nodes = np.flatnonzero(best_pieces != _NO_PIECE)
        offsets = np.searchsorted(path_nodes, np.append(self._firsts, len(best_pieces)))
        return (
            to_list_array(best_pieces[path_nodes], offsets),
            self._forward[self._lasts],
            margins,
        )

    def paths(self, word_index: int) -> Iterator[tuple[int, list[int]]]:
        """Yield the score and pieces of every path through a word, best first, using backward A*.

        Each hypothesis is a path suffix. The forward score of its first node is an exact heuristic
        for the remaining prefix, so no expansion is wasted. Ties are broken in LIFO order, which
        makes the first path match :meth:`best_paths`.
        """
        first = int(self._firsts[word_index])
        last = int(self._lasts[word_index])
        forward = self._forward[first : last + 1].tolist()
        bpe_sizes = self._prepaid_sizes[first : last + 1].tolist()
        tiebreaker = count(0, -1)
        heap = [(-forward[-1], next(tiebreaker), last - first, 0, None)]
        while heap:
            _, _, position, score, tail = heapq.heappop(heap)
            if position == 0:
                pieces = []
                while tail:
                    piece, tail = tail
                    pieces.append(piece)
                yield forward[0] + score, pieces
                continue
            incoming_pieces = self._pieces[first + position, :position].tolist()
            for start, piece in enumerate(
                reversed(incoming_pieces), position - len(incoming_pieces)
            ):
                if piece != _NO_PIECE:
                    is_bpe_edge = position - start == bpe_sizes[position]
                    new_score = (
                        score if is_bpe_edge else score + int(self._scores[piece])
                    )
                    priority = -(forward[start] + new_score)
                    heapq.heappush(
                        heap,
                        (priority, next(tiebreaker), start, new_score, (piece, tail)),
                    )

    def _prepay(self, piece_sizes: list[bytes]) -> None:
        """Set each word's start score to its BPE score and record each piece's size at its end."""
        sizes, offsets = utf8_bytes(pa.array(piece_sizes, pa.large_binary()))
        word_indices = np.repeat(np.arange(len(piece_sizes)), np.diff(offsets))
        end_nodes = lengths_to_offsets(sizes)[1:] + word_indices
        self._prepaid_sizes[end_nodes] = sizes
        scores = self._scores[self._pieces[end_nodes, sizes - 1]]
        self._forward[self._firsts] = list_sums(scores, offsets)

    def _arrivals(self, nodes: np.ndarray, max_length: int) -> np.ndarray:
        """Return the best path score for each node (columns) and incoming piece length (rows)."""
        pieces = np.ascontiguousarray(self._pieces[nodes, :max_length].T)
        sizes = np.arange(1, len(pieces) + 1)[:, None]
        scores = self._scores[pieces]
        scores[sizes == self._prepaid_sizes[nodes]] = 0
        return self._forward.take(nodes - sizes, mode="clip") + scores


def _compute_log_probabilities(rank_scores: np.ndarray) -> np.ndarray:
    weights = 1 / (
        _FIRST_MERGE_RANK + np.argsort(np.argsort(-rank_scores, kind="stable"))
    )
    return np.log(weights / weights.sum())


def _build_edges(
    model: PieceModel, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Traverse the trie from all characters at once, indexing pieces by end node and length."""
    lengths = np.diff(offsets)
    node_before = np.arange(len(data)) + np.repeat(np.arange(len(lengths)), lengths)
    remaining_bytes = np.repeat(offsets[1:], lengths) - np.arange(len(data))
    char_starts = np.flatnonzero((data & 0xC0) != 0x80)
    widths = np.diff(char_starts, append=len(data))

    matches = []
    starts = char_starts
    trie_nodes = np.full(len(char_starts), -1)
    while len(starts):
        trie_nodes = model.trie.get_indexer(
            trie_nodes << 8 | data.take(starts + len(matches), mode="clip")
        )
        is_active = (trie_nodes >= 0) & (remaining_bytes[starts] > len(matches))
        starts = starts[is_active]
        trie_nodes = trie_nodes[is_active]
        matches.append((node_before[starts], model.piece_at_node[trie_nodes]))
    shape = len(data) + len(lengths), max(len(matches) - 1, widths.max(initial=1))
    pieces = np.full(shape, _NO_PIECE, np.int32)
    for column, (nodes, piece_ids) in enumerate(matches[:-1]):
        pieces[nodes + column + 1, column] = piece_ids

    is_unknown = pieces[node_before[char_starts] + widths, widths - 1] == _NO_PIECE
    char_starts = char_starts[is_unknown]
    widths = widths[is_unknown]
    if len(model.byte_pieces):
        fallback_offsets = concat_ranges(char_starts, widths)
        pieces[node_before[fallback_offsets] + 1, 0] = model.byte_pieces[
            data[fallback_offsets]
        ]
    else:
        pieces[node_before[char_starts] + widths, widths - 1] = model.unknown
    return pieces
