"""Spark execution helpers for corpus operators: row keys, materialization and Arrow batching."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staffledger.functions.conditions import is_true
from staffledger.session import SPLIT_FLAG, apply_defaults, split_stash, stash

# Composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY = ["doc_id", "text_key"]
# Parquet write options for hashes (which don't benefit from dictionaries or statistics) and text.
HASHES = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
TEXTS = {"compression": "zstd"}

_SLICE_BYTES = 2 << 20
_BYTES_WORTH_A_TASK = 8 << 20
_CLEAN_UP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a hash of the text as ``text_key``, ``text`` and ``extra_cols``."""
    text = col("text").cast("string")
    text_key = xxhash64(text).alias("text_key")
    return docs.select(col("doc_id").cast("long"), text_key, text, *extra_cols)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so Spark evaluates it once per row.

    The optimiser would otherwise inline the expression into later filters and lambda functions,
    where it is re-evaluated for every array element. Generators are never inlined.
    """
    return explode(array(value))


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Can be nested inside other expressions."""
    return F.transform(array(value), lambda x: func(x))[0]


def filter_by_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Return the ``docs`` whose row key is (``left_semi``) or is not (``left_anti``) in ``keys``."""
    keys = materialize(keys.select(ROW_KEY))
    same_text = xxhash64(docs["text"].cast("string")) == keys["text_key"]
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]) & same_text, how)


def materialize(
    rows: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files.

    Downstream steps can then survive executor loss, and a job only needs enough local disk for its
    largest step rather than for all steps combined.
    """
    with _enable_shuffle_cleanup(rows.sparkSession):
        return stash(rows, partition_by, **options)


def materialize_split(
    rows: DataFrame, condition: Column, **options: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` on ``condition`` and :func:`materialize` both sides in one pass.

    Returns the matching rows, then the rest. The first can be released without affecting the second.
    """
    flagged = rows.withColumn(SPLIT_FLAG, is_true(condition))
    # Tasks fall back to sorting by partition at this many open writers. Two partitions stay below it.
    applied = apply_defaults(rows.sparkSession, {_MAX_OPEN_FILES: "3"})
    try:
        return split_stash(materialize(flagged, SPLIT_FLAG, **options))
    finally:
        for name in applied:
            rows.sparkSession.conf.unset(name)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, a session-wide setting, unless already configured."""
    applied = apply_defaults(spark, {_CLEAN_UP_SHUFFLES: "true"})
    try:
        yield
    finally:
        for name in applied:
            spark.conf.unset(name)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores. Larger inputs already split well."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    if size_bytes < cores * _BYTES_WORTH_A_TASK and 0 < len(rows.inputFiles()) < cores:
        return rows.repartition(cores)
    return rows


def bounded_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest ``key`` hashes, regardless of partitioning."""
    fraction = (2 * size + 100) / max(rows.count(), 1)
    uniform_hash = shiftrightunsigned(xxhash64(key), 11) / float(1 << 53)
    return rows.where(uniform_hash < fraction).orderBy(uniform_hash).limit(size)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about 2 MiB of data in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_slices(
    rows: DataFrame,
    column: str,
    transform: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each slice from :func:`slice_batches`.

    ``transform`` must return the columns of ``schema``.
    """
    arrow_schema = _arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column):
            yield pa.record_batch(list(transform(batch)), schema=arrow_schema)

    return rows.mapInArrow(transform_batches, schema)


def map_batches(
    rows: DataFrame, transform: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``transform`` to each non-empty Arrow batch. Intended for narrow rows.

    ``transform`` must return the columns of ``schema``.
    """
    arrow_schema = _arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(list(transform(batch)), schema=arrow_schema)

    return rows.mapInArrow(transform_batches, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``transform`` to each group. Groups must be bounded in size.

    ``transform`` must return the columns of ``schema``.
    """
    arrow_schema = _arrow_schema(schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(transform(group)), schema=arrow_schema), schema
    )


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
