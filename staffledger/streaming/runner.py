"""Stream deduplication and idempotent micro-batch commits to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staffledger.session import apply_defaults
from staffledger.sources.warehouse import Transaction, Warehouse

# State is unbounded without a watermark, so keep it on disk in RocksDB instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how often or how late duplicates arrive.

    Spark shuffles all duplicates of a streaming row to one task before dropping any. Deduplicating
    within each Arrow batch first cuts the rows shuffled for a hot key by a factor of thousands.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that runs ``process_batch`` in one transaction per micro-batch.

    Each commit records the batch ID, which makes writes idempotent. If the job stops before Spark
    checkpoints a committed batch, the replayed batch is not written again.
    """
    step = f"stream {name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as transaction:
            if transaction.is_done(step, batch_id):
                # Spark commits a batch's state only after all of its rows have been consumed.
                batch.write.format("noop").mode("append").save()
            else:
                process_batch(transaction, batch, batch_id)
                transaction.mark_done(step, batch_id)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with _apply_state_settings(df.sparkSession):
        return (
            df.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .option("checkpointLocation", f"{warehouse.path}/streams/{name}")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily default any unset state store settings so that a starting query copies them."""
    applied_keys = apply_defaults(spark, STATE_SETTINGS)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
