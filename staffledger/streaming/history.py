"""Maintain the audit log and salary history from the employee change stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from staffledger.operators.changes import (
    build_audit_entries,
    audit_metadata_columns,
    changed_employee_id,
)
from staffledger.operators.history import build_employee_history, with_period_ends
from staffledger.operators.skew import transform_by_key_class, join_summary
from staffledger.plans.merges import log_feed
from staffledger.session import run_concurrently, stash
from staffledger.sources.schemas import AUDIT_LOG, EMPLOYEE_CHANGES, Table
from staffledger.sources.warehouse import Transaction, Warehouse
from staffledger.streaming.journals import OPENING, Journal, latest_per_key
from staffledger.streaming.pruning import in_ranges, compute_key_ranges
from staffledger.streaming.runner import start_stream

# Each file in this table is sorted by employee ID, so a micro-batch can skip most unrelated rows.
HISTORY_ENTRIES = "live_history_entries"

_SOURCE_KEY = ["source_table", "source_id"]
# On timestamp ties, audit log entries come first, as that table name sorts before the feed's.
_ORDER_COLUMNS = ["modified_date", *_SOURCE_KEY]

LIVE_SALARY_HISTORY = Journal(
    "live_salary_history",
    lambda df: latest_per_key(df, *_SOURCE_KEY).filter(~col("withdrawn")),
    ("withdrawn",),
)


def track_salary_history(
    warehouse: Warehouse,
    changes: DataFrame,
    user: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Log each salary or department change once and maintain the SCD Type 2 salary history.

    The history is initialized from the audit log on the first run. Late changes are ordered by
    event time, so they can split a period or affect whether a later entry starts one. Changes with
    no author are attributed to ``user``, which defaults to the user running the job.
    """
    with warehouse.transaction() as transaction:
        if not transaction.has(HISTORY_ENTRIES):
            initial_history = build_employee_history(transaction.read(AUDIT_LOG.name))
            sorted_entries = _to_history_entries(initial_history, AUDIT_LOG).orderBy(
                "employee_id"
            )
            entries = transaction.append(HISTORY_ENTRIES, sorted_entries)
            LIVE_SALARY_HISTORY.append(transaction, _build_periods(entries), OPENING)
    valid_changes = changes.filter(changed_employee_id().isNotNull())
    process_batch = partial(_process_change_batch, user=user)
    return start_stream(
        valid_changes, warehouse, LIVE_SALARY_HISTORY.name, process_batch, every
    )


def _process_change_batch(
    transaction: Transaction, batch: DataFrame, number: int, user: str | None
) -> None:
    run_concurrently(
        transaction.spark,
        partial(log_feed, transaction, batch, user),
        partial(_update_history, transaction, batch, number, user),
    )


def _update_history(
    transaction: Transaction, batch: DataFrame, number: int, user: str | None
) -> None:
    """Recompute periods for the batch's employees and append those that may have changed."""
    after_image = [
        col(f"new_{name}").alias(name) for name in ("salary", "department_id")
    ]
    audit_entries = build_audit_entries(
        batch, "change_id", *after_image, *audit_metadata_columns(user)
    )
    incoming = _to_history_entries(
        audit_entries.withColumnRenamed("record_id", "employee_id"), EMPLOYEE_CHANGES
    )
    in_batch_ranges = in_ranges(
        "employee_id", compute_key_ranges(incoming, "employee_id")
    )
    is_streamed = col("source_table") == EMPLOYEE_CHANGES.name
    existing = transaction.read(HISTORY_ENTRIES).filter(in_batch_ranges & is_streamed)
    new_entries = join_summary(incoming, existing, _SOURCE_KEY, "left_anti")
    sorted_entries = new_entries.distinct().sortWithinPartitions("employee_id")
    appended = transaction.append(HISTORY_ENTRIES, sorted_entries)
    affected = appended.groupBy("employee_id").agg(
        F.min("modified_date").alias("changed_from")
    )
    pruned_entries = transaction.read(HISTORY_ENTRIES).filter(in_batch_ranges)
    entries = stash(join_summary(pruned_entries, affected, ["employee_id"], "inner"))

    changed_from = col("changed_from")
    periods = _build_periods(entries).filter(
        coalesce("valid_to", changed_from) >= changed_from
    )
    candidate_keys = entries.filter(col("modified_date") >= changed_from).select(
        *_SOURCE_KEY
    )
    updates = periods.join(candidate_keys, _SOURCE_KEY, "full").fillna(
        {"withdrawn": True}
    )
    LIVE_SALARY_HISTORY.append(transaction, updates, number)


def _to_history_entries(df: DataFrame, source: Table) -> DataFrame:
    return df.select(
        lit(source.name).alias("source_table"),
        col(source.key).alias("source_id"),
        "employee_id",
        "salary",
        "department_id",
        "modified_date",
        "modified_by",
    )


def _build_periods(entries: DataFrame) -> DataFrame:
    """Return the entries that start a period, with ``valid_from`` and ``valid_to`` bounds."""
    periods = transform_by_key_class(
        entries, "employee_id", partial(with_period_ends, order=_ORDER_COLUMNS)
    )
    leading_columns = [
        *_SOURCE_KEY,
        "employee_id",
        "salary",
        "department_id",
        "valid_from",
        "valid_to",
    ]
    other_columns = [name for name in periods.columns if name not in leading_columns]
    return periods.select(
        *leading_columns, *other_columns, lit(False).alias("withdrawn")
    )
