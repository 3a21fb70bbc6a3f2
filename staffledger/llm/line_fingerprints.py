"""Line normalisation and SimHash fingerprinting, using only built-in Spark functions.

SimHash (Charikar, 2002) sets each bit by a majority vote over word hashes. If every word in a line
voted on every bit, editing a fifth of the words would flip a fifth of the bits, and no block wide
enough for a join key would stay intact. Instead, each 64-bit block is computed from one short
*segment*: a word and its neighbours. An edit changes only the blocks of the segments it overlaps.

A line has one segment per word. Two adjacent segments form a *shingle*, whose blocks determine its
bucket. The non-overlapping shingles that cover the line are its *anchors*. An edit changes at most
one anchor, and there are more anchors than allowed edits. By the pigeonhole principle, the longer
of two similar lines therefore has an anchor in the same bucket as one of the other's shingles.
"""

from __future__ import annotations

from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    ceil,
    col,
    explode_outer,
    floor,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from staffledger.llm.execution import HASHES, ROW_KEY, TEXTS, evaluate_once, materialize
from staffledger.llm.word_edits import max_allowed_edits

# Columns that identify a line's location in the corpus.
PLACE = [*ROW_KEY, "line_number"]

_SIGN = r"\x{3040}-\x{9FFF}"
_LETTER = r"\p{L}\p{N}\p{M}"
_COMMONEST = f" {ascii_lowercase}{digits}ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
# Split words on anything but letters, digits and marks, and after each Chinese or kana character.
# The most common characters are listed individually and excluded first to avoid most Unicode lookups.
_WORD_BREAK = f"[^{_COMMONEST}](?:(?<=([{_SIGN}]))|(?<![{_LETTER}])) ?"
_STRETCH_WORDS = 4
# Padding hashes for neighbours outside a line or segment. They are complements, so they cancel out.
_NO_WORD_BEFORE = 0x5851F42D4C957F2D
_NO_WORD_AFTER = ~_NO_WORD_BEFORE
_ROUNDING = 1e-6


def normalised(line: Column) -> Column:
    """Normalise a line to lower-case words separated only by spaces."""
    return trim(regexp_replace(lower(line), _WORD_BREAK, "$1 "))


def add_words(rows: DataFrame, name: str, normalised_line: Column) -> DataFrame:
    """Split a :func:`normalised` line into words and add them as the column ``name``."""
    tokens = col(name)
    words = when(array_contains(tokens, ""), array_remove(tokens, "")).otherwise(tokens)
    tokenised = rows.withColumn(name, evaluate_once(split(normalised_line, " ")))
    return tokenised.withColumn(name, evaluate_once(words))


def has_word(line: Column) -> Column:
    """Check whether a line is non-empty once :func:`normalised`."""
    return line.rlike(f"[{_SIGN}{_LETTER}]")


def materialize_distinct_lines(texts: DataFrame) -> DataFrame:
    """Materialize each distinct line's ``words``, ``length``, first occurrence (``place``) and id.

    ``words`` is a single space-delimited string. The id, ``line``, is a surrogate key that is valid
    only for this materialization. It takes less shuffle space than a hash.
    """
    normalised_line = col("spaced")
    single_spaced = when(
        normalised_line.contains("  "), regexp_replace(normalised_line, "  +", " ")
    ).otherwise(normalised_line)
    n_spaces = octet_length(normalised_line) - octet_length(
        replace(normalised_line, lit(" "))
    )
    lines = (
        texts.select(
            *ROW_KEY, posexplode(split("text", "\n")).alias("line_number", "raw")
        )
        .select(*PLACE, evaluate_once(normalised(col("raw"))).alias("spaced"))
        .filter(normalised_line != "")
        .groupBy(single_spaced.alias("spaced"))
        .agg(F.min(struct(*PLACE)).alias("place"))
        .select("place", normalised_line.alias("words"), (n_spaces + 1).alias("length"))
        .withColumn("line", monotonically_increasing_id())
    )
    return materialize(lines, **HASHES, **TEXTS)


def compute_line_fingerprints(
    texts: DataFrame, similarity: float, all_blocks: bool = False
) -> DataFrame:
    """Apply :func:`materialize_distinct_lines` and then :func:`fingerprint_lines` to ``texts``."""
    return fingerprint_lines(materialize_distinct_lines(texts), similarity, all_blocks)


def fingerprint_lines(
    lines: DataFrame, similarity: float, all_blocks: bool = False
) -> DataFrame:
    """Compute the segment ``block`` and shingle ``bucket`` at each ``position`` of each line.

    ``draw`` is a cheap hash that is the same for equal shingles. A line too short to be similar to
    any other produces one row with a null position and block, unless ``all_blocks`` is set.
    """
    length = col("length")
    position = col("position")
    width = choose_shingle_width(similarity)
    middle, after, before, after_next = (
        when(lit(i < width), get("words", position + offset))
        for i, offset in enumerate([0, 1, -1, 2])
    )
    block = segment_simhash(before, middle, after)
    # A repeated word dominates both segments' votes, so hash its neighbours to avoid bucket skew.
    neighbour_hash = when(middle == after, xxhash64(before, after_next))
    allows_edits = (
        max_allowed_edits(floor(length / similarity + _ROUNDING), similarity) > 0
    )
    positions = when(allows_edits | all_blocks, sequence(lit(0), length - 1))
    tokenised = lines.withColumn("words", evaluate_once(split("words", " ")))
    return tokenised.withColumn("position", explode_outer(positions)).select(
        "line",
        length,
        position,
        when(position.isNotNull(), block).alias("block"),
        xxhash64(
            block, segment_simhash(middle, after, after_next), neighbour_hash
        ).alias("bucket"),
        F.hash(middle).alias("draw"),
    )


def is_anchor(position: Column, similarity: float) -> Column:
    """Check whether the shingle at ``position`` is an anchor."""
    return position % choose_shingle_width(similarity) == 0


def count_spare_anchors(length: Column, similarity: float) -> Column:
    """Count the anchors a line can skip and still have one intact after the maximum allowed edits."""
    return (
        ceil(length / choose_shingle_width(similarity))
        - max_allowed_edits(length, similarity)
        - 1
    )


def segment_simhash(before: Column, middle: Column, after: Column) -> Column:
    """Compute a segment's SimHash as the bitwise majority of its three word hashes."""

    def hash_word(word: Column, default: int) -> Column:
        return when(word.isNull(), default).otherwise(xxhash64(word))

    left = hash_word(before, _NO_WORD_BEFORE)
    right = hash_word(after, _NO_WORD_AFTER)
    return left.bitwiseAND(right).bitwiseOR(
        xxhash64(middle).bitwiseAND(left.bitwiseOR(right))
    )


def choose_shingle_width(similarity: float) -> int:
    """Return the shingle width. Lower thresholds need shorter anchors so that one stays intact."""
    return 1 + sum(
        n * (1 - similarity) < 1 - _ROUNDING for n in range(2, _STRETCH_WORDS + 1)
    )
