"""Near-duplicate detection using HyperMinHash sketches and exact Jaccard verification.

1. Sketch every document and select one representative per distinct shingle set.
2. Assign representatives to LSH buckets by band of registers. Buckets with the same minimum id form
   one *neighbourhood*, so near duplicates are compared once or twice rather than once per band.
3. Within each neighbourhood, estimate similarities from the sketches and verify likely pairs. A
   task emits only the edges that merge components, never all matching pairs.
4. Split neighbourhoods too large for one task into random blocks and link within those first, which
   merges large duplicate clusters at linear cost. Compare any documents that remain unmerged with
   the rest of the neighbourhood, in tiles.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from staffledger.llm.arrays import (
    to_list_array,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)
from staffledger.llm.execution import (
    ROW_KEY,
    filter_by_row_key,
    select_keyed_texts,
    map_groups,
    map_slices,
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
from staffledger.llm.hyperminhash import (
    BUCKETS,
    ShingleSets,
    compute_band_keys,
    choose_band_width,
    estimate_jaccard,
    build_shingle_sets,
    sketch,
)
from staffledger.operators.components import connected_components
from staffledger.operators.skew import join_summary, salted_join

SHINGLE_WORDS = 5
THRESHOLD = 0.75
BLOCK_BYTES = 4 << 20

# LSH false negative rate: the probability that a pair exactly at the threshold shares no band.
_MISS_RATE = 1e-5
# A pair is verified unless its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5
# Per-member overhead added to the text size, to bound the number of members in a block.
_MEMBER_BYTES = 4096
_LINK_SCHEMA = "component long, other_component long"


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component)
    and ``kept`` (whether the two ids are equal) for each row. Text is split on ASCII whitespace,
    A to Z are lower-cased, and shingles are compared by 64-bit hashes. ``block_bytes`` limits how
    much text a task compares at once and does not affect the result.

    A text shorter than a shingle yields one shingle, and long texts are never truncated. Null,
    empty and blank texts match nothing. Rows with a null id also match nothing and are kept with a
    null component. Rows with the same id are treated as one document and share its component. Empty
    input gives empty output, and other columns are ignored.
    """
    return _assign_components(docs, threshold, shingle_words, block_bytes).drop(
        "text_key"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, deduplicated by id and text."""
    duplicate_keys = materialize(
        _assign_components(docs, threshold, shingle_words, BLOCK_BYTES)
        .groupBy(*ROW_KEY, "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    exact_duplicates = filter_by_row_key(
        docs, duplicate_keys.filter("kept"), "left_semi"
    )
    return filter_by_row_key(docs, duplicate_keys, "left_anti").union(
        exact_duplicates.dropDuplicates(["doc_id", "text"])
    )


def _assign_components(
    docs: DataFrame, threshold: float, shingle_words: int, block_bytes: int
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must lie in (0, 1], and a shingle needs a word")
    texts = select_keyed_texts(docs)
    sketches = materialize(_compute_sketches(texts, shingle_words))
    representatives = materialize(
        _select_representatives(sketches, choose_band_width(threshold, _MISS_RATE))
    )
    candidates = materialize(_find_candidates(representatives, texts))
    components = _find_components(candidates, threshold, shingle_words, block_bytes)
    digest_components = add_component(representatives, "doc_id", components).select(
        "digest", "component"
    )
    doc_id = col("doc_id")
    component_id = when(doc_id.isNotNull(), coalesce("component", doc_id))
    return salted_join(sketches, digest_components, "digest", "doc_id", "left").select(
        *ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's sketch registers and a 128-bit digest of its full shingle set."""

    def sketch_slice(batch: pa.RecordBatch) -> list:
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        digests = [
            xxhash.xxh3_128_hexdigest(shingle_sets.of(row)) for row in range(len(batch))
        ]
        registers = [row.tobytes() for row in sketch(shingle_sets)]
        return [
            batch["doc_id"],
            batch["text_key"],
            shingle_sets.sizes(),
            digests,
            registers,
        ]

    schema = (
        "doc_id long, text_key long, n_shingles long, digest string, registers binary"
    )
    return map_slices(repartition_small_input(texts), "text", sketch_slice, schema)


def _select_representatives(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return the minimum ``doc_id`` and LSH buckets for each distinct, non-empty shingle set."""

    def assign_buckets(batch: pa.RecordBatch) -> list:
        registers = (
            utf8_bytes(batch["registers"])[0].view(np.uint16).reshape(-1, BUCKETS)
        )
        keys = compute_band_keys(registers, band_width)
        buckets = to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
        return [batch["digest"], batch["doc_id"], buckets]

    distinct_sketches = (
        sketches.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
        .groupBy("digest", "registers")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    schema = "digest string, doc_id long, buckets array<long>"
    return map_slices(distinct_sketches, "registers", assign_buckets, schema)


def _find_candidates(representatives: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the representatives that share a bucket, with their texts and neighbourhoods."""
    doc_buckets = representatives.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("neighbourhood"), count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    memberships = (
        salted_join(doc_buckets, shared_buckets, "bucket", "doc_id", "inner")
        .groupBy("doc_id")
        .agg(collect_set("neighbourhood").alias("neighbourhoods"))
    )
    return (
        texts.join(memberships, "doc_id")
        .dropDuplicates(ROW_KEY)
        .select("doc_id", "text", octet_length("text").alias("bytes"), "neighbourhoods")
    )


def _find_components(
    candidates: DataFrame, threshold: float, shingle_words: int, block_bytes: int
) -> DataFrame:
    """Compute connected components over all verified matches within neighbourhoods."""
    find_edges = partial(
        _link_members, threshold=threshold, shingle_words=shingle_words
    )
    block_fraction = (col("bytes") + _MEMBER_BYTES) / block_bytes
    members = candidates.select(
        "doc_id", "text", "bytes", explode("neighbourhoods").alias("neighbourhood")
    )
    block_counts = materialize(
        members.groupBy("neighbourhood").agg(
            ceil(F.sum(block_fraction)).alias("blocks")
        )
    )
    is_large = col("blocks") > 1

    # Hash-partition large neighbourhoods with two salts so blocks overlap and their edges connect.
    partitioned = (
        join_summary(members, block_counts, ["neighbourhood"], "inner")
        .withColumn("deal", explode(sequence(lit(0), is_large.cast("int"))))
        .withColumn("block", pmod(xxhash64("doc_id", "deal"), col("blocks")))
        .withColumn("component", col("doc_id"))
    )
    edges = map_groups(
        partitioned, ["neighbourhood", "deal", "block"], find_edges, _LINK_SCHEMA
    )
    components = connected_components(edges, "component", "other_component")
    if block_counts.filter(is_large).isEmpty():
        return components

    large_neighbourhoods = join_summary(
        members, block_counts.filter(is_large), ["neighbourhood"], "inner"
    )
    labelled = add_component(large_neighbourhoods, "doc_id", components)
    unresolved = materialize(find_multi_component_groups(labelled, "neighbourhood"))
    tiles = assign_tiles(
        unresolved, "neighbourhood", "doc_id", col("is_stray"), block_fraction
    )
    return merge_components(
        components,
        map_groups(tiles, ["neighbourhood", *TILE_COLUMNS], find_edges, _LINK_SCHEMA),
    )


def _link_members(
    members: pa.Table, threshold: float, shingle_words: int
) -> np.ndarray:
    """Verify matches in a block and map each merged ``component`` to its new, smaller label."""
    shingle_sets = build_shingle_sets(members["text"].combine_chunks(), shingle_words)
    registers = sketch(shingle_sets)
    sizes = shingle_sets.sizes()
    min_ratio = Fraction(threshold).limit_denominator(10_000)
    initial_labels = members["component"].to_numpy()
    labels = initial_labels.copy()
    for row in np.flatnonzero(sizes)[1:]:
        size = sizes[row]
        passes_size_filter = _meets_threshold(
            np.minimum(sizes[:row], size), np.maximum(sizes[:row], size), min_ratio
        )
        candidates = np.flatnonzero(passes_size_filter & (labels[:row] != labels[row]))
        estimates, n_buckets = estimate_jaccard(
            registers[row], size, registers[candidates], sizes[candidates]
        )
        margins = (
            _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_buckets)
            + 1 / n_buckets
        )
        is_likely = estimates + margins >= threshold
        pending = candidates[is_likely][np.argsort(-estimates[is_likely])]
        # Verifying the top candidate is usually enough, so start with a batch of one.
        batch_size = 1
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            n_shared = _intersection_sizes(shingle_sets, row, batch)
            matches = batch[
                _meets_threshold(n_shared, size + sizes[batch] - n_shared, min_ratio)
            ]
            if len(matches):
                labels_to_merge = labels[[row, *matches]]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                pending = pending[labels[pending] != labels[row]]
            batch_size *= 8
    is_relabelled = labels != initial_labels
    return np.stack([initial_labels[is_relabelled], labels[is_relabelled]])


def _intersection_sizes(
    shingle_sets: ShingleSets, row: int, other_rows: np.ndarray
) -> np.ndarray:
    row_hashes = shingle_sets.of(row)
    starts = shingle_sets.offsets[other_rows]
    sizes = shingle_sets.offsets[other_rows + 1] - starts
    other_hashes = shingle_sets.hashes[concat_ranges(starts, sizes)]
    is_shared = (
        row_hashes.take(np.searchsorted(row_hashes, other_hashes), mode="clip")
        == other_hashes
    )
    return list_sums(is_shared, lengths_to_offsets(sizes))


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, min_ratio: Fraction
) -> np.ndarray:
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator
