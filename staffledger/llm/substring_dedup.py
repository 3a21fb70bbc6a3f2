"""Remove repeated passages using a prefix-partitioned, word-level suffix tree.

The partitioning follows Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (2011).

1. Extend prefixes until each matches few suffixes, then pack them into groups that fit in a task's
   memory.
2. Shuffle the words of each suffix to its group and build one subtree per group.
3. Treat suffixes under deep internal nodes as repeats. Merge consecutive repeats within a document
   into maximal repeated passages and remove them.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, desc, struct

from staffledger.llm.arrays import (
    Words,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from staffledger.llm.execution import (
    ROW_KEY,
    select_keyed_texts,
    map_groups,
    map_slices,
    materialize,
    repartition_small_input,
)
from staffledger.llm.suffix_tree import (
    KNOWN_REPEAT,
    PrefixPartitioner,
    Suffixes,
    get_prefix_lengths,
    find_repeated_suffixes,
)
from staffledger.operators.skew import join_summary

WINDOW_WORDS = 35
SUFFIXES_PER_GROUP = 400_000
MAX_PREFIXES = 1_000_000

# A prefix is considered frequent, and is extended, if it would exceed this fraction of a group.
_FREQUENT_PREFIX_FRACTION = 1 / 8
# Expected sample count for a prefix exactly at the frequency threshold.
_SAMPLE_HITS = 20
_PACKETS_SCHEMA = """
    group int, words binary,
    stretches array<struct<doc_id: long, text_key: long, start: int, suffixes: int>>
"""
_REPEATS_SCHEMA = "doc_id long, text_key long, start int, end int"
_RESULT_SCHEMA = """
    doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>,
    text string
"""


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    group_suffixes: int = SUFFIXES_PER_GROUP,
    max_prefixes: int = MAX_PREFIXES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and any repeats within a single document. Words
    are split on ASCII whitespace and compared without normalization. Returns each row's ``doc_id``,
    ``n_words``, ``n_removed``, ``removed`` (the passages as zero-based word ranges) and ``text``
    (the remaining words joined by single spaces).

    ``group_suffixes`` is the target number of suffixes per subtree, and ``max_prefixes`` caps the
    frequent-prefix table sent to every task. Neither affects the result.

    Null or blank text has no words and is returned as an empty string. Text shorter than the window
    keeps all its words, and very long text is searched in full. IDs only label the output and may be
    null or duplicated; duplicate rows count as repeats. Empty input produces empty output, and other
    columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = repartition_small_input(select_keyed_texts(docs))
    partitioning = _plan_partitioning(texts, window, group_suffixes, max_prefixes)
    pack_fn = partial(_pack_suffixes, window=window, partitioning=partitioning)
    packets = map_slices(texts, "text", pack_fn, _PACKETS_SCHEMA)
    repeats = materialize(
        map_groups(
            packets,
            ["group"],
            partial(_find_repeated_ranges, window=window),
            _REPEATS_SCHEMA,
        )
        .groupBy(ROW_KEY)
        .agg(collect_set(struct("start", "end")).alias("repeats"))
    )
    return map_slices(
        join_summary(texts, repeats, ROW_KEY),
        "text",
        _remove_repeated_ranges,
        _RESULT_SCHEMA,
    )


def _plan_partitioning(
    texts: DataFrame, window: int, group_suffixes: int, max_prefixes: int
) -> PrefixPartitioner:
    """Build a partitioner from the frequent prefixes in a sample of all suffixes.

    Frequent prefixes are used to balance the groups. A frequent full-window prefix is a known
    repeat and needs no subtree.
    """
    rate = min(1.0, _SAMPLE_HITS / (group_suffixes * _FREQUENT_PREFIX_FRACTION))
    sample_fn = partial(_sample_prefixes, window=window, rate=rate)
    prefix_counts = materialize(
        map_slices(texts, "text", sample_fn, "length int, prefix long")
        .groupBy("length", "prefix")
        .agg(count("*").alias("hits"))
    )
    is_frequent = col("hits") >= _SAMPLE_HITS
    length_stats = (
        prefix_counts.groupBy("length")
        .agg(F.sum("hits").alias("hits"), count_if(is_frequent).alias("frequent"))
        .collect()
    )
    # If too many prefixes are frequent, raise the minimum length so shorter ones need no entry.
    lengths = get_prefix_lengths(window)
    while (
        lengths[1:]
        and sum(row.frequent for row in length_stats if row.length in lengths)
        > max_prefixes
    ):
        lengths = lengths[1:]
    frequent_prefixes = (
        prefix_counts.where(is_frequent & col("length").isin(lengths))
        .orderBy(desc("hits"), "prefix")
        .limit(max_prefixes)
        .toArrow()
    )
    estimated_suffixes = max((row.hits for row in length_stats), default=0) / rate
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_groups = max(math.ceil(estimated_suffixes / group_suffixes), 4 * num_partitions)
    return PrefixPartitioner(
        num_groups, lengths, pd.Index(frequent_prefixes["prefix"].to_numpy()).unique()
    )


def _sample_prefixes(batch: pa.RecordBatch, window: int, rate: float) -> list:
    """Sample suffixes at ``rate`` and return their prefix hashes at every prefix length."""
    words = split_words(batch["text"])
    starts = words.window_starts(window)
    rng = np.random.default_rng(batch["text_key"].to_numpy().view(np.uint64))
    sampled_starts = starts[rng.random(len(starts)) < rate]
    widths = np.full(len(sampled_starts), window)
    suffixes = Suffixes(
        Words(
            words.values.take(concat_ranges(sampled_starts, widths)),
            lengths_to_offsets(widths),
        ),
        window,
    )
    lengths = get_prefix_lengths(window)
    prefix_hashes = np.concatenate([suffixes.prefixes(length) for length in lengths])
    return [np.repeat(lengths, len(sampled_starts)), prefix_hashes.view(np.int64)]


def _pack_suffixes(
    batch: pa.RecordBatch, window: int, partitioning: PrefixPartitioner
) -> list:
    """Build one packet per group with its spans of consecutive suffixes and their compressed words.

    Known repeats are shuffled without their words and get negative group IDs derived from their
    document. This avoids skew when a large fraction of the corpus shares the same passage.
    """
    words = split_words(batch["text"])
    suffixes = Suffixes(words, window)
    group_ids = partitioning.assign(suffixes)
    row_indices = np.repeat(np.arange(len(batch)), np.diff(words.offsets))[
        suffixes.starts
    ]
    run_starts, run_lengths = _find_runs(group_ids, row_indices)
    known_repeats = run_starts[group_ids[run_starts] == KNOWN_REPEAT]
    doc_hashes = batch["doc_id"].fill_null(0).to_numpy() ^ batch["text_key"].to_numpy()
    group_ids[known_repeats] = ~(
        doc_hashes[row_indices[known_repeats]] % partitioning.groups
    )
    order = np.argsort(group_ids[run_starts], kind="stable")
    run_starts = run_starts[order]
    run_lengths = run_lengths[order]
    group_ids, row_indices, starts = (
        group_ids[run_starts],
        row_indices[run_starts],
        suffixes.starts[run_starts],
    )
    spans = pa.StructArray.from_arrays(
        [
            *batch.select(ROW_KEY).take(row_indices).columns,
            starts - words.offsets[row_indices],
            run_lengths,
        ],
        [*ROW_KEY, "start", "suffixes"],
    )
    passages = _extract_passages(
        words.values, starts, starts + run_lengths + window - 1
    )
    group_offsets = np.append(_find_runs(group_ids)[0], len(group_ids))
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        (
            compressor.compress(b" ".join(passages[start:end]))
            if group_ids[start] >= 0
            else None
        )
        for start, end in pairwise(group_offsets)
    ]
    return [
        group_ids[group_offsets[:-1]],
        payloads,
        to_list_array(spans, group_offsets),
    ]


def _extract_passages(
    words: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Return the words in each ``[start, end)`` range, joined by spaces."""
    joined = pc.binary_join(
        to_list_array(words.cast(pa.binary()), [0, len(words)]), b" "
    )[0].as_py()
    byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    return [
        joined[start : end - 1]
        for start, end in zip(
            byte_offsets[starts].tolist(), byte_offsets[ends].tolist()
        )
    ]


def _find_repeated_ranges(packets: pa.Table, window: int) -> list:
    """Return the word ranges covered by the repeated suffixes in one group."""
    spans = pc.list_flatten(packets["stretches"]).combine_chunks()
    doc_ids, text_keys, doc_positions, suffix_counts = spans.flatten()
    doc_positions = doc_positions.to_numpy()
    suffix_counts = suffix_counts.to_numpy()
    if packets["group"][0].as_py() < 0:
        return [
            doc_ids,
            text_keys,
            doc_positions,
            doc_positions + suffix_counts + window - 1,
        ]
    passages = map(
        zstandard.ZstdDecompressor().decompress, packets["words"].to_pylist()
    )
    words = split_words(
        pa.array(passages, pa.large_binary()).view(pa.large_string())
    ).values

    span_starts = lengths_to_offsets(suffix_counts + window - 1)[:-1]
    suffix_starts = concat_ranges(span_starts, suffix_counts)
    symbols = words.dictionary_encode().indices.to_numpy()
    repeat_starts = suffix_starts[
        find_repeated_suffixes(symbols, suffix_starts, window)
    ]

    span_indices = np.searchsorted(span_starts, repeat_starts, side="right") - 1
    run_starts, run_lengths = _find_runs(
        span_indices, repeat_starts - np.arange(len(repeat_starts))
    )
    span_indices = span_indices[run_starts]
    starts = (
        doc_positions[span_indices]
        + repeat_starts[run_starts]
        - span_starts[span_indices]
    )
    return [
        doc_ids.take(span_indices),
        text_keys.take(span_indices),
        starts,
        starts + run_lengths + window - 1,
    ]


def _remove_repeated_ranges(batch: pa.RecordBatch) -> list:
    """Merge each document's repeated ranges into maximal passages and join the remaining words."""
    words = split_words(batch["text"])
    repeats = batch["repeats"].flatten()
    repeats_per_row = pc.list_value_length(batch["repeats"]).fill_null(0).to_numpy()
    row_offsets = np.repeat(words.offsets[:-1], repeats_per_row)
    start_counts, end_counts = (
        np.bincount(
            row_offsets + repeats.field(field_name).to_numpy(),
            minlength=len(words.values) + 1,
        )
        for field_name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    n_words = np.diff(words.offsets)
    row_indices = np.repeat(np.arange(len(batch)), n_words)
    run_starts, run_lengths = _find_runs(row_indices, is_removed)
    run_starts, run_lengths = (
        run_starts[is_removed[run_starts]],
        run_lengths[is_removed[run_starts]],
    )
    starts = run_starts - words.offsets[row_indices[run_starts]]
    removed_ranges = pa.StructArray.from_arrays(
        [starts, starts + run_lengths], ["start", "end"]
    )
    remaining_offsets = lengths_to_offsets(~is_removed)[words.offsets]
    remaining_words = to_list_array(
        words.values.filter(~is_removed).cast(pa.string()), remaining_offsets
    )
    return [
        batch["doc_id"],
        n_words,
        n_words - np.diff(remaining_offsets),
        to_list_array(removed_ranges, np.searchsorted(run_starts, words.offsets)),
        pc.binary_join(remaining_words, " "),
    ]


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of rows that are equal in all columns."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))
