"""Append-only streaming output tables, each merged on read with a single aggregation."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from staffledger.sources.warehouse import Snapshot, Transaction, Warehouse

# The micro-batch ID column, and its sentinel value for rows loaded before the first batch.
BATCH, OPENING = "batch", -1


class Journal(NamedTuple):
    """A merge-on-read table to which each micro-batch appends only its changed rows.

    ``settle`` merges the appended rows into the current state, keeping the same columns. The
    metadata columns in ``bookkeeping`` are hidden from readers.
    """

    name: str
    settle: Callable[[DataFrame], DataFrame]
    bookkeeping: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"{self.name}_journal"

    def append(self, transaction: Transaction, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's rows, tagged with its batch ID."""
        transaction.append(
            self.table, df.withColumn(BATCH, lit(batch_id).cast("bigint"))
        )

    def current(self, source: Warehouse | Snapshot) -> DataFrame:
        """Return the current state without metadata columns."""
        return self.settle(source.read(self.table)).drop(BATCH, *self.bookkeeping)

    def compact(self, transaction: Transaction) -> None:
        """Rewrite the table as its merged state. Streaming jobs never call this themselves."""
        merged = self.settle(transaction.read(self.table))
        transaction.replace(
            self.table, merged, transaction.partition_column(self.table)
        )


def latest_per_key(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return the row with the highest batch ID for each key."""
    latest = max_by(struct(*df.columns), BATCH).alias("latest")
    return df.groupBy(*key_columns).agg(latest).select("latest.*")
