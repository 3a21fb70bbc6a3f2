"""Insert helpers for the core tables: id assignment, column defaults and audit logging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from staffledger.functions.fields import default_value
from staffledger.operators.changes import build_audit_entries
from staffledger.operators.ordering import SortOrder, with_consecutive_ids
from staffledger.operators.payments import PAY_MONTH
from staffledger.operators.skew import join_summary
from staffledger.plans.layouts import sort_by_pay_month
from staffledger.sources.schemas import AUDIT_LOG, Table
from staffledger.sources.warehouse import Snapshot, Transaction


def get_max_id(rows: DataFrame, table: Table) -> int:
    """Return the maximum primary key in ``rows``, or 0 if there are no rows."""
    return rows.agg(F.max(table.key)).first()[0] or 0


def get_max_stored_id(transaction: Transaction, table: Table) -> int:
    """Return the maximum primary key in a table, or 0 if it is empty or doesn't exist yet.

    The result is saved as a high-water mark, so the next call can skip older files using Parquet
    statistics.
    """
    if not transaction.has(table.name):
        return 0
    rows = transaction.read(table.name)
    step = f"{table.name} ids"
    watermark = transaction.progress(step)
    recent_max_id = (
        0
        if watermark is None
        else get_max_id(rows.filter(col(table.key) >= watermark), table)
    )
    max_id = recent_max_id or get_max_id(rows, table)
    transaction.mark_done(step, max_id)
    return max_id


def assign_next_ids(
    transaction: Transaction, table: Table, rows: DataFrame, order: SortOrder
) -> DataFrame:
    """Assign consecutive ids starting after the maximum stored id. Gaps are not reused."""
    return with_consecutive_ids(
        rows, table.key, order, after=get_max_stored_id(transaction, table)
    )


def filter_unprocessed_rows(
    snapshot: Snapshot, tracking_table: str, rows: DataFrame, *keys: str
) -> DataFrame:
    """Return the rows whose key has not been recorded in ``tracking_table`` by a previous run.

    Entries below the minimum incoming key can't match, so the scan skips their files.
    """
    if not snapshot.has(tracking_table):
        return rows
    min_key = rows.agg(F.min(keys[0])).scalar()
    return join_summary(
        rows,
        snapshot.read(tracking_table).filter(col(keys[0]) >= min_key),
        keys,
        "left_anti",
    )


def insert(transaction: Transaction, table: Table, rows: DataFrame) -> DataFrame:
    """Append rows in the table's layout and return them as written.

    Missing columns are filled with their default values.
    """
    missing_fields = [field for field in table.fields if field.name not in rows.columns]
    with_defaults = rows.withColumns(
        {field.name: default_value(field) for field in missing_fields}
    )
    output = with_defaults.select(*table.columns)
    if transaction.partition_column(table.name) == PAY_MONTH:
        output = sort_by_pay_month(output)
    return transaction.append(table.name, output).select(*table.columns)


def log_changes(
    transaction: Transaction,
    changes: DataFrame,
    user: str | None,
    order: Sequence[str] = (),
) -> None:
    """Append audit entries for ``changes``, assigning ids by ``order`` and then by employee.

    Each entry records the current time and ``user``, which defaults to the user running the job.
    """
    entries = build_audit_entries(changes, *order)
    if user is not None:
        entries = entries.withColumn("modified_by", lit(user))
    with_ids = assign_next_ids(transaction, AUDIT_LOG, entries, [*order, "record_id"])
    insert(transaction, AUDIT_LOG, with_ids)
