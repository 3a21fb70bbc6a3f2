"""SentencePiece n-best encoding and decoding.

Texts are split into *words* at boundaries that no piece can span. A text's lattice is therefore a
chain of word lattices, and each distinct word in a slice is processed once. The n best paths can
differ from the best one only in the n - 1 words with the smallest margin between their best and
second-best paths, so A* search is limited to those words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, concat, get, reverse, size
from sentencepiece import SentencePieceProcessor

from staffledger.llm.arrays import (
    to_list_array,
    split_into_chunks,
    list_sums,
    lengths_to_offsets,
    utf8_bytes,
)
from staffledger.llm.execution import (
    select_keyed_texts,
    map_slices,
    repartition_small_input,
)
from staffledger.llm.piece_lattice import SCORE_UNIT, Lattice, PieceModel

N_BEST = 4

_DECODE_BATCH_SIZE = 256
_EDITS_SCHEMA = "array<struct<start: int, end: int, ids: array<int>>>"
_ENCODED_SCHEMA = f"""
    doc_id long, ids array<int>, n_pieces long, score double,
    alternatives array<struct<score: double, edits: {_EDITS_SCHEMA}>>, round_trip boolean
"""


def load_piece_model(model_path: str) -> PieceModel:
    """Load a SentencePiece model on the driver, from where it is shipped to tasks."""
    return PieceModel(SentencePieceProcessor(model_file=model_path))


def encode_pieces(
    docs: DataFrame, model: PieceModel, n_best: int = N_BEST
) -> DataFrame:
    """Compute the ``n_best`` most likely segmentations of each text in one pass without a shuffle.

    Each output row has ``doc_id``, the best segmentation's ``ids``, ``n_pieces`` and ``score`` (a
    log-probability), the remaining segmentations as ``alternatives`` in descending score order, and
    ``round_trip``: whether the ids decode to exactly the input text. An alternative stores only the
    ranges of ``ids`` that it replaces; use :func:`segmentation` to reconstruct it.

    For unigram models the results match SentencePiece's n-best output. SentencePiece has no n-best
    mode for BPE models; there, ``ids`` matches its native encoding, and an alternative is penalized
    by the log-probability of each piece that it introduces.

    Out-of-vocabulary characters fall back to byte pieces, or to the unknown piece if the model has
    no byte fallback. Ties prefer the segmentation with shorter pieces towards the end. Null texts
    are treated as empty and have no pieces, and long texts are not truncated. Rows are independent,
    so document ids may be null or duplicated. Empty input produces empty output, and other columns
    are ignored.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    texts = repartition_small_input(select_keyed_texts(docs).drop("text_key"))
    return map_slices(
        texts,
        "text",
        partial(_encode_batch, model=model, n_best=n_best),
        _ENCODED_SCHEMA,
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode a column of piece ids to text. Null and empty arrays decode to an empty string."""

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = range(0, len(id_lists), _DECODE_BATCH_SIZE)
        batches = (
            model.decode(id_lists.slice(offset, _DECODE_BATCH_SIZE))
            for offset in offsets
        )
        return pa.array([text for batch in batches for text in batch], pa.string())

    return decode(ids.cast("array<int>"))


def segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's segmentation at ``rank`` (1-based), or null if absent."""
    if rank < 1:
        raise ValueError("ranks start at 1")
    if rank == 1:
        return col("ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["end"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    return aggregate(reverse(get("alternatives", rank - 2)["edits"]), "ids", apply_edit)


def _encode_batch(batch: pa.RecordBatch, model: PieceModel, n_best: int) -> list:
    texts = batch["text"].fill_null("").to_pylist()
    data, offsets = utf8_bytes(pa.array(map(model.normalize, texts), pa.large_string()))
    words = split_into_chunks(data, offsets, model.word_starts(data))
    lattice = Lattice(model, words.distinct)
    best_pieces, word_scores, margins = lattice.best_paths()
    piece_offsets = lengths_to_offsets(
        pc.list_value_length(best_pieces).to_numpy()[words.codes]
    )
    ids = to_list_array(
        best_pieces.take(words.codes).flatten(), piece_offsets[words.offsets]
    )
    scores = list_sums(word_scores[words.codes], words.offsets)

    @cache
    def get_alternatives(word_index: int) -> list[tuple[int, list[int]]]:
        (best_score, _), *other_paths = islice(lattice.paths(word_index), n_best)
        return [(best_score - score, pieces) for score, pieces in other_paths]

    alternatives = []
    for score, (first, end) in zip(scores.tolist(), pairwise(words.offsets.tolist())):
        codes = words.codes[first:end]
        starts = piece_offsets[first : end + 1]
        candidate_positions = _smallest_k_indices(margins[codes], n_best - 1)
        ranked = _rank_edits(
            candidate_positions, codes, starts - starts[0], get_alternatives, n_best
        )
        alternatives.append(
            [((score - cost) * SCORE_UNIT, edits) for cost, edits in ranked[1:]]
        )
    round_trip = [decoded == text for decoded, text in zip(model.decode(ids), texts)]
    n_pieces = pc.list_value_length(ids)
    return [
        batch["doc_id"],
        ids,
        n_pieces,
        scores * SCORE_UNIT,
        alternatives,
        round_trip,
    ]


def _smallest_k_indices(values: np.ndarray, k: int) -> list[int]:
    """Return the sorted indices of the ``k`` smallest values. Ties prefer the lower index."""
    if len(values) <= k:
        return list(range(len(values)))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return sorted(
        candidates[np.argsort(values[candidates], kind="stable")[:k]].tolist()
    )


def _rank_edits(
    positions: list[int],
    codes: np.ndarray,
    starts: np.ndarray,
    get_alternatives: Callable,
    n_best: int,
) -> list[tuple[int, list]]:
    """Return the ``n_best`` lowest-cost edit combinations for the words at ``positions``.

    The first entry has no edits.
    """
    ranked = [(0, [])]
    for position in positions:
        span = starts[position : position + 2].tolist()
        ranked += [
            (cost + extra_cost, [*edits, (*span, pieces)])
            for extra_cost, pieces in get_alternatives(int(codes[position]))
            for cost, edits in ranked
        ]
        ranked = sorted(ranked)[:n_best]
    return ranked
