"""Split a corpus into shuffled, stratified shards that preserve its source distribution.

1. Shuffle and rank the rows of each source by a seeded hash.
2. Give the row with rank r out of n the fractional position (r + phase) / n. Each source gets its
   own random phase so that small sources don't all cluster in the middle.
3. Sort by fractional position to interleave the sources evenly, then split into equal-sized shards.
   Any contiguous range of slots within a shard also preserves the source distribution.

Both rankings use range-partitioned sorts on the keys alone, so a large source does not cause skew.
The text column is shuffled only after shards and slots have been assigned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from staffledger.llm.execution import (
    HASHES,
    ROW_KEY,
    TEXTS,
    select_keyed_texts,
    materialize,
)
from staffledger.operators.ordering import with_consecutive_ids
from staffledger.operators.skew import join_summary
from staffledger.session import stash_lifetime

NUM_SHARDS = 16
SEED = 0
TARGET_FILE_BYTES = 256 << 20

_SOURCE_ROW_KEY = ["source", *ROW_KEY]
_RUN_LENGTH = 10_000


def assign_shards(
    docs: DataFrame,
    num_shards: int = NUM_SHARDS,
    seed: int = SEED,
    source: Column | str = "source",
) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``source`` and zero-based ``shard`` and ``slot``.

    Shard row counts differ by at most one, and slots are contiguous. ``source`` is the column or
    expression to stratify by, such as a combination of source and language. Assignments are
    deterministic for the same rows and ``seed``, regardless of input partitioning.

    No rows are dropped or modified, including those with null, empty or very long text. Null
    sources form one stratum. IDs may be null or duplicated, and identical texts get no special
    handling. Each duplicate row gets its own slot. With fewer rows than shards, the last shards are
    empty. Empty input produces empty output, and other columns are ignored.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    stratum = col(source) if isinstance(source, str) else source
    keyed_docs = select_keyed_texts(docs, stratum.cast("string").alias("source"))
    with stash_lifetime() as retain:
        key_counts = materialize(
            keyed_docs.groupBy(_SOURCE_ROW_KEY).agg(count("*").alias("copies")),
            **HASHES,
        )
        assignments = materialize(
            _split_into_shards(_interleave_sources(key_counts, seed), num_shards),
            **HASHES,
        )
        sharded_docs = join_summary(
            assignments,
            _deduplicate_rows(keyed_docs, key_counts),
            _SOURCE_ROW_KEY,
            "inner",
        ).select("doc_id", "text", "source", "shard", "slot")
        return retain(materialize(sharded_docs, **TEXTS))


def write_shards(
    sharded_docs: DataFrame, output_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new ``output_dir`` and read it back.

    Each shard is written to a ``shard=<number>`` partition. Reading its files in name order yields
    rows in slot order. Each file holds about ``file_bytes`` of text, so large shards are written in
    parallel.
    """
    shard_sizes = sharded_docs.groupBy("shard").agg(
        count("*").alias("slots"), F.sum(octet_length("text")).alias("bytes")
    )
    num_shards, max_slots, max_bytes = shard_sizes.agg(
        F.max("shard") + 1, F.max("slots"), F.max("bytes")
    ).first()
    files_per_shard = max(math.ceil((max_bytes or 0) / file_bytes), 1)
    file_id = col("shard") * files_per_shard + _integer_divide(
        col("slot") * files_per_shard, max_slots or 1
    )
    repartitioned = sharded_docs.repartitionById(
        (num_shards or 1) * files_per_shard, file_id.cast("int")
    )
    repartitioned.sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard", **TEXTS
    )
    return (
        sharded_docs.sparkSession.read.schema(sharded_docs.schema)
        .parquet(output_dir)
        .select(sharded_docs.columns)
    )


def compute_shard_mixtures(sharded_docs: DataFrame) -> DataFrame:
    """Return actual (``n_rows``) and expected (``n_expected``) row counts per shard and source."""
    counts = materialize(
        sharded_docs.groupBy("shard", "source").agg(count("*").alias("n_rows"))
    )
    total_rows = counts.agg(F.sum("n_rows")).scalar()
    with_totals = counts
    for col_name in ("shard", "source"):
        totals = counts.groupBy(col_name).agg(F.sum("n_rows").alias(f"in_{col_name}"))
        with_totals = join_summary(with_totals, totals, [col_name])
    expected = col("in_shard") / total_rows * col("in_source")
    return with_totals.select(*counts.columns, expected.alias("n_expected"))


def _interleave_sources(key_counts: DataFrame, seed: int) -> DataFrame:
    """Explode each key into ``copies`` rows and assign each its interleaved ``position``."""
    # Generate copy numbers in chunks so a heavily duplicated key never builds one huge array.
    chunks = key_counts.withColumn(
        "run", explode(sequence(lit(1), "copies", lit(_RUN_LENGTH)))
    )
    copy_numbers = sequence("run", least(col("run") + _RUN_LENGTH - 1, "copies"))
    exploded = chunks.select(*_SOURCE_ROW_KEY, explode(copy_numbers).alias("copy"))
    sort_hash = xxhash64(lit(seed), *ROW_KEY, "copy")
    shuffled = with_consecutive_ids(
        exploded, "number", ["source", sort_hash, *ROW_KEY, "copy"]
    )
    source_stats = shuffled.groupBy("source").agg(
        F.min("number").alias("first"), count("*").alias("size")
    )
    phase = shiftrightunsigned(xxhash64(lit(seed), "source"), 11) / float(1 << 53)
    fraction = (col("number") - col("first") + phase) / col("size")
    ranked = join_summary(
        shuffled, materialize(source_stats), ["source"], "inner"
    ).select(*_SOURCE_ROW_KEY, "number", fraction.alias("fraction"))
    return with_consecutive_ids(ranked, "position", ["fraction", "number"], after=-1)


def _split_into_shards(ordered_keys: DataFrame, num_shards: int) -> DataFrame:
    """Map positions to shards and slots, spreading any remainder rows over the first shards."""
    base_size, remainder = divmod(ordered_keys.count(), num_shards)
    position = col("position")
    shard = when(
        position < remainder * (base_size + 1), _integer_divide(position, base_size + 1)
    ).otherwise(_integer_divide(position - remainder, max(base_size, 1)))
    slot = position - shard * base_size - least(shard, lit(remainder))
    return ordered_keys.select(
        *_SOURCE_ROW_KEY, shard.cast("int").alias("shard"), slot.alias("slot")
    )


def _deduplicate_rows(keyed_docs: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Deduplicate ``keyed_docs``, shuffling only the rows known to have duplicate keys."""
    duplicate_keys = materialize(key_counts.filter(col("copies") > 1).drop("copies"))
    if duplicate_keys.isEmpty():
        return keyed_docs
    deduplicated = join_summary(
        keyed_docs, duplicate_keys, _SOURCE_ROW_KEY, "left_semi"
    ).dropDuplicates(_SOURCE_ROW_KEY)
    return join_summary(
        keyed_docs, duplicate_keys, _SOURCE_ROW_KEY, "left_anti"
    ).unionByName(deduplicated)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
