"""Corpus-wide removal of exact and near-duplicate lines, using only built-in Spark functions.

1. Compute one SimHash block per word of each distinct line. Similar lines always share some blocks.
2. Generate candidate pairs from lines that match on the blocks of one of the longer line's anchors,
   at an offset within their edit budget.
3. Prune oversized buckets, such as those from boilerplate or many variants of one line, to probes
   (lines that cannot skip their anchor there) and lines of compatible length. Initially pair each
   member with only three pivots, which links a large cluster with a linear number of pairs.
4. Look up words for candidates only, and link the pairs that meet the edit similarity threshold.
5. Compare still-unconnected members of oversized buckets in tiles, so that no link is missed.
6. Keep the first occurrence in the corpus from each connected component.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    array_size,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from staffledger.llm.execution import (
    HASHES,
    ROW_KEY,
    evaluate_once,
    select_keyed_texts,
    materialize,
    repartition_small_input,
)
from staffledger.llm.groups import (
    TILE_COLUMNS,
    assign_tiles,
    merge_components,
    add_component,
    find_multi_component_groups,
)
from staffledger.llm.line_fingerprints import (
    materialize_distinct_lines,
    fingerprint_lines,
    has_word,
    is_anchor,
    count_spare_anchors,
    choose_shingle_width,
)
from staffledger.llm.word_edits import max_allowed_edits, are_similar
from staffledger.operators.components import connected_components
from staffledger.operators.skew import join_summary, union_all
from staffledger.session import stash_lifetime

SIMILARITY = 0.8
BUCKET_LINES = 8
BLOCK_LINES = 200

# One row per word is several times the input size, so a large corpus is shuffled in several passes.
_MOST_PARTS = 3
_WORDS_WORTH_A_PART = 4_000_000
_STRETCHES_WORTH_SPREADING = 5_000
_PROBE_HITS = 100
_MASK_LONGS = 8
_TALLIES = 16
_LENGTH_CLASSES_A_DOUBLING = 6

# A bucket member: a line, the first and last positions of its shingles there, and its anchor count.
_MEMBER = ["line", "length", "earliest", "latest", "anchors"]
_IN_TILE = [*_MEMBER, "component", "seeks", "previous", "mask", "tallies"]
_AS_OTHER = {name: f"other_{name}" for name in _IN_TILE}
_PAIR = ["line", "other_line"]


class LineSearchConfig(NamedTuple):
    """Similarity threshold and search settings for line deduplication.

    Two lines are similar if ``1 - edit distance / longer line's length``, measured in words, is at
    least ``similarity``. Pairs below the threshold are never linked.

    A bucket with more than ``bucket_lines`` lines is oversized. Members that its pivots leave
    unconnected are compared in tiles of ``block_lines`` per side, so the clusters match those of an
    all-pairs comparison regardless of either setting. Tiling is quadratic in the number of
    dissimilar lines that share over a fifth of their words in phrases. Disabling ``exhaustive``
    skips tiling and can miss pairs that co-occur only in oversized buckets.
    """

    similarity: float = SIMILARITY
    exhaustive: bool = True
    bucket_lines: int = BUCKET_LINES
    block_lines: int = BLOCK_LINES


def remove_duplicate_lines(
    docs: DataFrame, similarity: float = SIMILARITY, **options: int
) -> DataFrame:
    """Keep one occurrence from each cluster of exact or near-duplicate lines.

    Returns ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` for each row. Text
    is split on line feeds, and retained lines are unchanged. Comparison ignores case, punctuation
    and whitespace. See :class:`LineSearchConfig` for ``similarity`` and ``options``.

    The earliest occurrence in the document with the lowest id is retained. Lines without words are
    always retained, and long lines are compared in full. Null text stays null and has zero lines.
    Rows with a null id are excluded from matching and returned unchanged. Duplicate rows are treated
    as the same document and get the same result. Empty input produces empty output, and other
    columns are ignored.
    """
    texts = select_keyed_texts(docs)
    retained_lines = _find_retained_lines(
        texts, LineSearchConfig(similarity, **options)
    )
    return _filter_lines(texts, retained_lines).drop("text_key")


def drop_duplicate_lines(
    docs: DataFrame, similarity: float = SIMILARITY, **options: int
) -> DataFrame:
    """Deduplicate lines as in :func:`remove_duplicate_lines`, preserving all other columns.

    Documents left blank after lines are removed are dropped.
    """
    other_columns = [name for name in docs.columns if name != "text"]
    texts = select_keyed_texts(
        docs, struct(*(docs[f"`{name}`"] for name in other_columns)).alias("others")
    )
    deduplicated = _filter_lines(
        texts,
        _find_retained_lines(
            texts.drop("others"), LineSearchConfig(similarity, **options)
        ),
    )
    return deduplicated.filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    ).select(
        *(
            name if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def bucket_members(
    fingerprints: DataFrame,
    similarity: float = SIMILARITY,
    shard: int = 0,
    n_shards: int = 1,
) -> DataFrame:
    """Return the lines of each ``bucket`` where one line's anchor matches another's shingle.

    ``size`` is the bucket's member count. Equal shingles fall in the same ``shard``, so the union of
    all ``n_shards`` covers every member. A single shuffle co-locates each bucket in one task, which
    does the remaining work.
    """
    shingles = _select_shingles(fingerprints, shard, n_shards).repartition("bucket")
    members = _join_anchors(shingles, col("bucket") == col("other_bucket"), similarity)
    return members.withColumn("size", count("*").over(Window.partitionBy("bucket")))


def _get_skewed_bucket_members(
    fingerprints: DataFrame, similarity: float, shard: int, n_shards: int
) -> DataFrame:
    """Compute :func:`bucket_members` with extra shuffles so a bucket can be split across tasks."""
    # As with lookup join keys, this lets a skewed bucket be split, but one long is faster to probe.
    join_condition = bitwise_not("bucket") == bitwise_not("other_bucket")
    with stash_lifetime() as keep:
        shingles = materialize(_select_shingles(fingerprints, shard, n_shards))
        members = keep(
            materialize(_join_anchors(shingles, join_condition, similarity), **HASHES)
        )
    bucket_sizes = materialize(members.groupBy("bucket").agg(count("*").alias("size")))
    return members.join(bucket_sizes, "bucket")


def _select_shingles(fingerprints: DataFrame, shard: int, n_shards: int) -> DataFrame:
    position = col("position")
    # Unlike a scalar literal, an array literal lets all shards reuse the same generated code.
    in_shard = position.isNotNull() & array_contains(
        lit([shard]), pmod("draw", lit(n_shards))
    )
    # Each column takes eight bytes in a shuffle, so pack length and position into one long.
    packed = shiftleft(col("length").cast("long"), 32).bitwiseOR(position).alias("spot")
    return fingerprints.filter(in_shard).select("bucket", "line", packed)


def _join_anchors(
    shingles: DataFrame, join_condition: Column, similarity: float
) -> DataFrame:
    """Join ``shingles`` to per-bucket anchor statistics, returning one row per bucket and line."""
    position = col("position")
    is_single_line = col("is_lone")
    at_anchor = is_anchor(position, similarity)
    length_and_position = {
        "length": shiftright("spot", 32).cast("int"),
        "position": col("spot").bitwiseAND(0xFFFFFFFF).cast("int"),
    }
    anchor_stats = (
        # The generator blocks predicate pushdown, so both sides of the join can reuse one shuffle.
        shingles.withColumn("spot", evaluate_once(col("spot")))
        .withColumns(length_and_position)
        .filter(at_anchor)
        .groupBy(col("bucket").alias("other_bucket"))
        .agg(
            (F.min("line") == F.max("line")).alias("is_lone"),
            F.max("line").alias("other_line"),
            F.max("length").alias("other_length"),
            F.min(position).alias("other_earliest"),
            F.max(position).alias("other_latest"),
            count("*").alias("other_anchors"),
        )
    )
    may_match = when(
        is_single_line, _other_line_takes_precedence() & _can_align(similarity)
    ).otherwise(col("length") <= col("other_length"))
    sides = when(is_single_line, lit([True, False])).otherwise(lit([True]))

    def select_side(name: str) -> Column:
        return when(col("is_own"), col(name)).otherwise(col(_AS_OTHER[name]))

    return (
        shingles.join(anchor_stats.hint("shuffle_hash"), join_condition)
        .withColumns(length_and_position)
        .withColumns({"earliest": position, "latest": position})
        .filter(may_match)
        # Anchors from several lines match each other. A sole anchor line is emitted with its matches.
        .withColumn("is_own", explode(sides))
        .groupBy(
            "bucket",
            select_side("line").alias("line"),
            select_side("length").alias("length"),
        )
        .agg(
            F.min(select_side("earliest")).alias("earliest"),
            F.max(select_side("latest")).alias("latest"),
            coalesce(
                F.max(when(~col("is_own"), col("other_anchors"))), count_if(at_anchor)
            ).alias("anchors"),
        )
    )


def find_candidate_pairs(
    members: DataFrame, config: LineSearchConfig, oversized: DataFrame | None = None
) -> DataFrame:
    """Return the distinct initial candidate pairs, with ``line`` greater than ``other_line``.

    Small buckets produce all pairs, while oversized buckets produce only pairs with a pivot. Their
    other pairs are deferred to :func:`_find_remaining_pairs` until these have been verified.
    ``oversized`` optionally specifies which members of oversized buckets to compare (default: all).
    """
    if oversized is None:
        oversized = members.filter(_is_oversized_bucket(config))
    small_buckets = members.filter(~_is_oversized_bucket(config)).select(
        "bucket", *_MEMBER
    )
    anchor_members = small_buckets.filter(col("anchors") > 0).withColumnsRenamed(
        _AS_OTHER
    )
    small_bucket_pairs = small_buckets.join(
        anchor_members.hint("shuffle_hash"), "bucket"
    ).filter(_other_line_takes_precedence())
    pivot_pairs = (
        oversized.select("bucket", *_MEMBER)
        .join(_hint_hash_join(_select_pivots(oversized)), "bucket")
        .filter(col("line") != col("other_line"))
    )
    return (
        union_all([small_bucket_pairs, pivot_pairs])
        .filter(_can_align(config.similarity))
        .select(*_order_pair_descending("line"))
        .distinct()
    )


def _is_oversized_bucket(config: LineSearchConfig) -> Column:
    return col("size") > config.bucket_lines


def _get_oversized_bucket_members(
    members: DataFrame, config: LineSearchConfig
) -> DataFrame:
    """Return the members of oversized buckets that need to be compared.

    An exhaustive search finds every similar pair in a small bucket or in one where the longer line
    is a probe (``seeks``). It therefore needs only probes and lines of a compatible length.
    """
    oversized = members.filter(_is_oversized_bucket(config))
    if not config.exhaustive:
        return oversized
    length = col("length")
    probes = _find_probe_members(oversized, config.similarity)
    length_mask = _length_bitmask(
        length - max_allowed_edits(length, config.similarity), length
    )
    bucket_masks = _hint_hash_join(
        probes.groupBy("bucket").agg(bit_or(length_mask).alias("lengths"))
    )
    probe_flags = probes.withColumn("seeks", lit(True)).hint("shuffle_hash")
    candidates = (
        oversized.join(bucket_masks, "bucket")
        .filter(col("lengths").bitwiseAND(_length_bitmask(length, length)) != 0)
        .join(probe_flags, ["bucket", "line", "length"], "left")
        .select("bucket", *_MEMBER, col("seeks").isNotNull().alias("seeks"))
    )
    return materialize(candidates, **HASHES)


def _find_probe_members(oversized: DataFrame, similarity: float) -> DataFrame:
    """Find the buckets each line must probe after using its spare anchors to skip the largest."""
    cumulative_anchors = F.sum("anchors").over(
        Window.partitionBy("line").orderBy(desc("size"), "bucket")
    )
    probes = (
        oversized.filter(col("anchors") > 0)
        .withColumn("spent", cumulative_anchors)
        .filter(col("spent") > count_spare_anchors(col("length"), similarity))
    )
    return materialize(probes.select("bucket", "line", "length"), **HASHES)


def _length_bitmask(min_length: Column, max_length: Column) -> Column:
    """Return a bitmask of the length bins that overlap a range. The last bin is unbounded."""
    first_bin, last_bin = (
        least(log2(greatest(length, lit(1))) * _LENGTH_CLASSES_A_DOUBLING, lit(63))
        for length in (min_length, max_length)
    )
    all_bits = lit(-1).cast("long")
    upper_bound_mask = call_function(
        "shiftrightunsigned", all_bits, 63 - last_bin.cast("int")
    )
    return call_function("shiftleft", all_bits, first_bin.cast("int")).bitwiseAND(
        upper_bound_mask
    )


def _select_pivots(oversized: DataFrame) -> DataFrame:
    """Select each bucket's most central and shortest members, plus a random one in case of outliers.

    Centrality is the number of oversized buckets containing a line, which favours an original over
    its variants. Among lines that quote the same passage, the shortest is closest to all the others.
    """
    member = struct(*(col(name).alias(_AS_OTHER[name]) for name in _MEMBER))
    sort_keys = (
        struct("centrality", "line"),
        struct(-col("length"), "line"),
        xxhash64("line"),
    )
    return (
        oversized.withColumn("centrality", count("*").over(Window.partitionBy("line")))
        .groupBy("bucket")
        .agg(
            array(*(max_by(member, sort_key) for sort_key in sort_keys)).alias("pivots")
        )
        .select("bucket", inline("pivots"))
    )


def _hint_hash_join(summary: DataFrame) -> DataFrame:
    """Materialize a few rows per key for a hash join that avoids sorting and can split hot keys."""
    return materialize(summary, **HASHES).hint("shuffle_hash")


def _find_retained_lines(texts: DataFrame, config: LineSearchConfig) -> DataFrame:
    """Return, per document, the line numbers that come first in their cluster, as ``kept``."""
    if not 0 < config.similarity <= 1:
        raise ValueError("similarity must lie in (0, 1]")
    with stash_lifetime() as keep:
        lines = materialize_distinct_lines(
            repartition_small_input(texts.dropna(subset=["doc_id", "text"]))
        )
        clustered = add_component(
            lines.drop("words"), "line", _cluster_similar_lines(lines, config)
        )
        first_occurrences = (
            clustered.groupBy("component")
            .agg(F.min("place").alias("place"))
            .select("place.*")
        )
        retained_lines = first_occurrences.groupBy(*ROW_KEY).agg(
            collect_list("line_number").alias("kept")
        )
        return keep(materialize(retained_lines))


def _cluster_similar_lines(lines: DataFrame, config: LineSearchConfig) -> DataFrame:
    """Compute the connected components of the line similarity graph."""
    with stash_lifetime() as keep:
        members = _get_all_bucket_members(lines, config.similarity)
        oversized = keep(_get_oversized_bucket_members(members, config))
        pairs = keep(
            materialize(find_candidate_pairs(members, config, oversized), **HASHES)
        )
    candidates = pairs.select(explode(array(*_PAIR)).alias("line"))
    line_words = _lookup_line_words(
        lines,
        candidates.union(oversized.select("line")) if config.exhaustive else candidates,
    )
    components = connected_components(
        _links(pairs, line_words, config.similarity), *_PAIR
    )
    if not config.exhaustive:
        return components
    oversized = materialize(add_component(oversized, "line", components), **HASHES)
    unresolved = _find_unresolved_members(oversized, config.similarity)
    if unresolved.isEmpty():
        return components
    line_words = _lookup_line_words(line_words, unresolved)
    pairs = materialize(_find_remaining_pairs(unresolved, line_words, config), **HASHES)
    return merge_components(components, _links(pairs, line_words, config.similarity))


def _get_all_bucket_members(lines: DataFrame, similarity: float) -> DataFrame:
    n_words = lines.agg(F.sum("length")).first()[0] or 1
    n_shards = min(ceil(n_words / _WORDS_WORTH_A_PART), _MOST_PARTS)
    fingerprints = fingerprint_lines(lines, similarity)
    member_dfs = []
    if skewed_sizes := _find_skewed_buckets(lines, similarity, n_words / n_shards):
        all_fingerprints = fingerprints.withColumn(
            "bucket", evaluate_once(col("bucket"))
        )
        is_skewed = col("bucket").isin(*skewed_sizes)
        fingerprints = all_fingerprints.filter(~is_skewed)
        skewed = all_fingerprints.filter(is_skewed)
        n_skewed_shards = min(
            ceil(n_shards * sum(skewed_sizes.values()) / n_words), n_shards
        )
        member_dfs += [
            _get_skewed_bucket_members(skewed, similarity, i, n_skewed_shards)
            for i in range(n_skewed_shards)
        ]
    for shard in range(n_shards):
        member_dfs.append(
            materialize(
                bucket_members(fingerprints, similarity, shard, n_shards), **HASHES
            )
        )
    return union_all(member_dfs)


def _find_skewed_buckets(
    lines: DataFrame, similarity: float, words_per_shard: float
) -> dict[int, float]:
    """Estimate shingle counts for buckets larger than a shard's average shuffle partition.

    The estimates come from a sample of lines and only affect each bucket's execution strategy.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_fraction = _PROBE_HITS / max(
        words_per_shard / n_partitions, _STRETCHES_WORTH_SPREADING
    )
    largest_buckets = (
        fingerprint_lines(lines.sample(sample_fraction, seed=0), similarity)
        .filter(col("position").isNotNull())
        .groupBy("bucket")
        .count()
        .filter(col("count") >= _PROBE_HITS)
        .orderBy(desc("count"), "bucket")
        .take(n_partitions * _MOST_PARTS)
    )
    return {
        bucket: sample_count / sample_fraction
        for bucket, sample_count in largest_buckets
    }


def _find_unresolved_members(oversized: DataFrame, similarity: float) -> DataFrame:
    """Return the members of oversized buckets that could still link two components in the bucket.

    Any missing link involves a probe and a line flagged ``is_stray``, so the smaller of the two
    sets is marked ``leads`` and drives the tiling.
    """
    length, is_probe = col("length"), col("seeks")
    flagged = materialize(find_multi_component_groups(oversized, "bucket"), **HASHES)
    probe_stats = flagged.groupBy("bucket").agg(
        F.min(when(is_probe, length - max_allowed_edits(length, similarity))).alias(
            "shortest"
        ),
        F.max(when(is_probe, length)).alias("longest"),
        (count_if(is_probe) < count_if("is_stray")).alias("seekers_lead"),
    )
    drives_tiling = when(col("seekers_lead"), is_probe).otherwise(col("is_stray"))
    unresolved = (
        join_summary(flagged, probe_stats.hint("shuffle_hash"), ["bucket"], "inner")
        .filter(length.between(col("shortest"), col("longest")))
        .select("bucket", *_MEMBER, "component", is_probe, drives_tiling.alias("leads"))
    )
    return materialize(unresolved, **HASHES)


def _find_remaining_pairs(
    unresolved: DataFrame, spelled: DataFrame, config: LineSearchConfig
) -> DataFrame:
    """Pair each probe with possible matches in the same bucket but a different component."""
    profiled = unresolved.join(_build_word_profiles(spelled), "line")
    profiled = materialize(
        profiled.withColumn("previous", _previous_bucket(config.similarity)), **HASHES
    )
    tiles = assign_tiles(
        profiled, "bucket", "line", col("leads"), lit(1 / config.block_lines)
    )
    join_keys = ["bucket", *TILE_COLUMNS]
    left, right = (
        tiles.filter(col("block") == col(side)).select(*join_keys, *_IN_TILE)
        for side in TILE_COLUMNS
    )
    is_ordered = (col("left_block") < col("right_block")) | (
        col("line") < col("other_line")
    )
    components_differ = col("component") != col("other_component")
    longer_is_probe = when(
        _other_line_takes_precedence(), col("other_seeks")
    ).otherwise(col("seeks"))
    is_first_match = coalesce(col("previous") != col("other_previous"), lit(True))
    may_match = _can_align(config.similarity) & _profiles_compatible(config.similarity)
    return (
        left.join(right.withColumnsRenamed(_AS_OTHER).hint("merge"), join_keys)
        .filter(
            is_ordered
            & components_differ
            & longer_is_probe
            & is_first_match
            & may_match
        )
        .select(*_order_pair_descending("line"), *_order_pair_descending("component"))
        .distinct()
    )


def _previous_bucket(similarity: float) -> Column:
    """Return the bucket of the line's preceding shingle, or null if it may yield fewer matches.

    Lines with the same previous bucket were already paired there, so a shared passage produces
    each pair only once.
    """
    offset = -choose_shingle_width(similarity)
    previous_window = (
        Window.partitionBy("line").orderBy("earliest").rangeBetween(offset, offset)
    )
    is_covered = ~col("seeks") | bool_or("seeks").over(previous_window)
    return when(
        is_covered & (col("earliest") == col("latest")),
        F.max("bucket").over(previous_window),
    )


def _build_word_profiles(spelled: DataFrame) -> DataFrame:
    """Build a bitmask (``mask``) and a histogram (``tallies``) of word hashes for each ``line``.

    The bitmask distinguishes lines with many distinct words, and the histogram distinguishes lines
    that repeat a few words.
    """
    slot = col("slot")
    bit = call_function("shiftleft", lit(1).cast("long"), slot % 64)
    mask_longs = (
        when(shiftright(slot, 6) == i, bit).otherwise(0) for i in range(_MASK_LONGS)
    )
    bin_counts = (count_if(slot % _TALLIES == i) for i in range(_TALLIES))
    return (
        spelled.select("line", explode(split("words", " ")).alias("word"))
        .withColumn("slot", pmod(F.hash("word"), lit(64 * _MASK_LONGS)))
        .groupBy("line")
        .agg(
            array(*map(bit_or, mask_longs)).alias("mask"),
            array(*bin_counts).alias("tallies"),
        )
    )


def _profiles_compatible(similarity: float) -> Column:
    """Check whether the difference between two word profiles is within the edit budget."""
    max_length = greatest("length", "other_length")
    max_edits = max_allowed_edits(max_length, similarity)

    def is_within_budget(length_col: str, mask_col: str, other_mask_col: str) -> Column:
        missing_bits = (
            bit_count(col(mask_col)[i].bitwiseAND(bitwise_not(col(other_mask_col)[i])))
            for i in range(_MASK_LONGS)
        )
        return max_length - col(length_col) + sum(missing_bits) <= max_edits

    # A substitution changes at most two histogram bins, and an insertion changes one.
    bin_diffs = zip_with(
        "tallies", "other_tallies", lambda left, right: F.abs(left - right)
    )
    length_diff = F.abs(col("length") - col("other_length")).cast("long")
    return (
        is_within_budget("length", "mask", "other_mask")
        & is_within_budget("other_length", "other_mask", "mask")
        & (
            aggregate(bin_diffs, length_diff, lambda acc, diff: acc + diff)
            <= 2 * max_edits
        )
    )


def _order_pair_descending(name: str) -> tuple[Column, Column]:
    other_name = _AS_OTHER[name]
    return greatest(name, other_name).alias(name), least(name, other_name).alias(
        other_name
    )


def _other_line_takes_precedence() -> Column:
    """Check whether the pair uses the other line's anchors (longer line, then higher id)."""
    has_lower_id = (col("length") == col("other_length")) & (
        col("line") < col("other_line")
    )
    return (col("length") < col("other_length")) | has_lower_id


def _can_align(similarity: float) -> Column:
    """Check whether the length differences before and after a block are within the edit budget."""
    max_edits = max_allowed_edits(greatest("length", "other_length"), similarity)
    length_diff = col("length") - col("other_length")
    return (
        (F.abs(length_diff) <= max_edits)
        & (2 * (col("latest") - col("other_earliest")) >= length_diff - max_edits)
        & (2 * (col("earliest") - col("other_latest")) <= length_diff + max_edits)
    )


def _links(pairs: DataFrame, spelled: DataFrame, similarity: float) -> DataFrame:
    """Return the candidate ``pairs`` that meet the similarity threshold."""
    other_words = spelled.toDF(*(f"other_{name}" for name in spelled.columns))
    with_line_words = join_summary(
        repartition_small_input(pairs), spelled, ["line"], "inner"
    )
    joined = join_summary(with_line_words, other_words, ["other_line"], "inner")
    for name in ("words", "other_words"):
        joined = joined.withColumn(name, evaluate_once(split(name, " ")))
    matches = joined.filter(are_similar(col("words"), col("other_words"), similarity))
    return materialize(matches.select(pairs.columns), **HASHES)


def _lookup_line_words(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Look up the ``words`` of each distinct line in ``candidates``."""
    line_ids = candidates.select("line").distinct().hint("shuffle_hash")
    return materialize(lines.select("line", "words").join(line_ids, "line"), **HASHES)


def _filter_lines(texts: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Keep only retained lines and lines without words, and add ``n_lines`` and ``n_removed``."""
    lines = col("lines")
    removed_indices = col("surplus")
    indices = sequence(lit(0), array_size(lines) - 1)
    candidate_indices = array_except(indices, coalesce("kept", array()))
    duplicate_indices = F.filter(
        candidate_indices, lambda i: col("doc_id").isNotNull() & has_word(lines[i])
    )
    output_lines = transform(array_except(indices, removed_indices), lambda i: lines[i])
    n_removed = zeroifnull(array_size(removed_indices)).cast("long")
    text = when(n_removed > 0, array_join(output_lines, "\n")).otherwise(col("text"))
    return (
        join_summary(texts, retained_lines.hint("shuffle_hash"), ROW_KEY)
        .withColumn("lines", evaluate_once(split("text", "\n")))
        .withColumn("surplus", evaluate_once(duplicate_indices))
        .withColumn("text", evaluate_once(text))
        .withColumn("n_lines", zeroifnull(array_size(lines)).cast("long"))
        .withColumn("n_removed", n_removed)
        .drop("lines", "kept", "surplus")
    )
