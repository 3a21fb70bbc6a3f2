"""Word-level edit similarity between two arrays, using only built-in Spark functions.

Spark's Levenshtein distance works on strings, so the words of each pair are indexed and encoded as
one character per index. The encoding is collision-free regardless of the number of words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    call_function,
    char,
    concat_ws,
    decode,
    find_in_set,
    floor,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    lpad,
    position,
    reverse,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    zip_with,
)

from staffledger.functions.conditions import first_match
from staffledger.llm.execution import bind_value

# Keeps a product like 5 * (1 - 0.8) from rounding down to 0.
_ROUNDING_TOLERANCE = 1e-9
_CHUNK_WORDS = 12
_ANCHOR_WORDS = 3
_LOOKAHEAD_WORDS = 2 * _CHUNK_WORDS
# Start of a contiguous range of about a million code points.
_FIRST_SYMBOL = 0x10000


def max_allowed_edits(max_length: Column, similarity: float) -> Column:
    """Return the maximum edit distance for similar lines, given the longer line's word count."""
    return floor(max_length * (1 - similarity) + _ROUNDING_TOLERANCE).cast("int")


def are_similar(left: Column, right: Column, similarity: float) -> Column:
    """Return whether ``1 - edit_distance / max_length`` is at least ``similarity``.

    Words must not contain commas. The exact edit distance takes quadratic time, so it is computed
    only when the linear-time lower and upper bounds are inconclusive.
    """
    max_length = greatest(size(left), size(right))
    max_edits = max_allowed_edits(max_length, similarity)

    def lower_bound(source: Column, target: Column) -> Column:
        return max_length - size(source) + size(array_except(source, target))

    return (
        when(lower_bound(left, right) > max_edits, False)
        .when(_count_positional_edits(left, right) <= max_edits, True)
        .when(_count_chunked_edits(left, right) <= max_edits, True)
        .when(lower_bound(right, left) > max_edits, False)
        .otherwise(_is_within_edit_distance(left, right, max_edits))
    )


def _is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    def compute_distance(vocabulary: Column) -> Column:
        def encode_word(word: Column) -> Column:
            return lpad(F.hex(_FIRST_SYMBOL + find_in_set(word, vocabulary)), 8, "0")

        encoded_strings = (
            decode(unhex(concat_ws("", transform(words, encode_word))), "UTF-32")
            for words in (left, right)
        )
        return call_function("levenshtein", *encoded_strings, max_edits)

    return bind_value(array_join(left, ","), compute_distance) >= 0


def _count_positional_edits(left: Column, right: Column) -> Column:
    """Count edits, inserting or deleting only at the first mismatch and substituting elsewhere."""
    max_length, min_length = (
        func(size(left), size(right)) for func in (greatest, least)
    )

    def match_mask(source: Column, target: Column) -> Column:
        return zip_with(source, target, lambda x, y: x.eqNullSafe(y))

    def count_edits(prefix_length: Column) -> Column:
        suffixes = (
            F.slice(reverse(words), 1, min_length - prefix_length)
            for words in (left, right)
        )
        return max_length - min_length + size(array_remove(match_mask(*suffixes), True))

    first_mismatch = array_position(match_mask(left, right), False).cast("int")
    return bind_value(
        when(max_length > min_length, first_mismatch - 1).otherwise(0), count_edits
    )


def _count_chunked_edits(left: Column, right: Column) -> Column:
    """Sum the edit distances between each chunk of ``left`` and the next segment of ``right``.

    A segment ends at the next chunk's first words (the anchor), so an insertion or deletion does
    not misalign the rest of the line. A chunk with no approximate match gets an empty segment and
    widens the lookahead, which handles long inserted or deleted passages. The result is an upper
    bound on the edit distance for any segmentation.
    """

    def align_chunk(acc: Column, start: Column) -> Column:
        edits, offset, lookahead = (acc[i] for i in range(3))
        chunk = F.slice(left, start + 1, _CHUNK_WORDS)
        anchor = F.slice(left, start + _CHUNK_WORDS + 1, _ANCHOR_WORDS)

        def build_length_case(length: int) -> tuple[Column, int]:
            return (
                get(left, start + _CHUNK_WORDS) == get(right, offset + length),
                length,
            )

        def find_segment_length(window: Column) -> Column:
            anchor_pos = position(_wrap_with_commas(anchor), window)
            num_unmatched = size(
                array_except(chunk, F.slice(right, offset + 1, _CHUNK_WORDS))
            )
            return (
                when(
                    window.contains(_wrap_with_commas(anchor)),
                    _count_commas(F.left(window, anchor_pos)) - 1,
                )
                .when(2 * num_unmatched <= size(array_distinct(chunk)), _CHUNK_WORDS)
                .otherwise(0)
            )

        def advance(length: Column) -> Column:
            chunk_edits = _chunk_edit_distance(
                chunk, F.slice(right, offset + 1, length)
            )
            next_lookahead = (
                when(length == 0, lookahead).otherwise(0) + _LOOKAHEAD_WORDS
            )
            return array(edits + chunk_edits, offset + length, next_lookahead)

        last_chunk_case = start + _CHUNK_WORDS >= size(left), size(right)
        common_cases = (build_length_case(_CHUNK_WORDS + delta) for delta in (0, -1, 1))
        fallback_length = bind_value(
            _wrap_with_commas(F.slice(right, offset + 1, lookahead)),
            find_segment_length,
        )
        return bind_value(
            first_match([last_chunk_case, *common_cases], otherwise=fallback_length),
            advance,
        )

    starts = sequence(lit(0), size(left) - 1, lit(_CHUNK_WORDS))
    return aggregate(
        starts, lit([0, 0, _LOOKAHEAD_WORDS]).cast("array<int>"), align_chunk
    )[0]


def _chunk_edit_distance(chunk: Column, segment: Column) -> Column:
    def compute_distance(vocabulary: Column) -> Column:
        encoded_strings = (
            concat_ws(
                "", transform(words, lambda word: char(find_in_set(word, vocabulary)))
            )
            for words in (chunk, segment)
        )
        return levenshtein(*encoded_strings)

    return when(chunk == segment, 0).otherwise(
        bind_value(array_join(chunk, ","), compute_distance)
    )


def _wrap_with_commas(words: Column) -> Column:
    return concat_ws(",", lit(""), words, lit(""))


def _count_commas(text: Column) -> Column:
    return size(split(text, ",")) - 1
