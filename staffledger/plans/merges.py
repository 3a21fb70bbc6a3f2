"""Merge change feeds and corrections into the employees table and the audit log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from staffledger.functions.conditions import is_true
from staffledger.operators import intake
from staffledger.operators.changes import (
    apply_latest_changes,
    build_audit_entries,
    audit_metadata_columns,
    get_latest_changes,
    row_image_columns,
    replay_changes,
    validate_changes,
)
from staffledger.operators.skew import join_summary
from staffledger.plans.inserts import (
    insert,
    log_changes,
    filter_unprocessed_rows,
    assign_next_ids,
)
from staffledger.session import checkpoint, run_concurrently, stash
from staffledger.sources.schemas import AUDIT_LOG, DEPARTMENTS, EMPLOYEES, PAYROLL
from staffledger.sources.warehouse import Snapshot, Transaction, Warehouse

CORRECTION_RECEIPTS = "correction_receipts"
CORRECTION_QUARANTINE = "correction_quarantine"
MERGED_CHANGES = "merged_changes"
AUDITED_CHANGES = "audited_changes"
CHANGE_RECEIPTS = "change_receipts"
CHANGE_QUARANTINE = "change_quarantine"


def merge_employee_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Rewrite employees with a batch of inserts, updates and deletes applied.

    A change is ignored unless it is newer than the last one merged for the same employee, so late
    or duplicate deliveries never overwrite newer data.
    """
    with warehouse.transaction() as transaction:
        _merge_feed(transaction, changes)


def append_audit_log(
    warehouse: Warehouse, changes: DataFrame, user: str | None = None
) -> None:
    """Log each change exactly once across runs, preserving its original author and timestamp.

    Changes with no author are attributed to ``user``, which defaults to the user running the job.
    """
    with warehouse.transaction() as transaction:
        log_feed(transaction, changes, user)


def merge_and_log_changes(
    warehouse: Warehouse, changes: DataFrame, user: str | None = None
) -> None:
    """Perform :func:`merge_employee_changes` and :func:`append_audit_log` in a single commit."""
    with warehouse.transaction() as transaction:
        run_concurrently(
            transaction.spark,
            partial(_merge_feed, transaction, changes),
            partial(log_feed, transaction, changes, user),
        )


def commit_employee_changes(
    warehouse: Warehouse, changes: DataFrame, user: str | None = None
) -> None:
    """Apply changes that satisfy the employees table's constraints and quarantine the rest.

    Unlike a plain merge, this does not rely on the feed's before images: audit entries record the
    actual previous values. Employees, audit entries and a receipt for every change are committed
    atomically, so no change is applied twice. A change that arrives after a newer one for the same
    employee is rejected as ``superseded``.
    """
    with warehouse.transaction() as transaction:
        employees, *related_tables = transaction.read_all(
            EMPLOYEES, DEPARTMENTS, PAYROLL
        )
        new_changes = filter_unprocessed_rows(
            transaction, CHANGE_RECEIPTS, changes, "change_id"
        )
        validated = validate_changes(new_changes, *related_tables)
        flagged = _flag_stale_changes(transaction, validated, "change_id")
        validated = stash(
            intake.reject_if(flagged, col("is_stale"), "superseded").drop("is_stale")
        )
        accepted = intake.get_accepted_lines(validated)
        rejected = validated.dropna(subset="reason")
        audit_entries, *_ = run_concurrently(
            transaction.spark,
            partial(log_feed, transaction, replay_changes(accepted, employees), user),
            partial(_merge_feed, transaction, accepted),
            partial(transaction.append, CHANGE_QUARANTINE, rejected),
        )
        outcome = coalesce("reason", lit("applied")).alias("outcome")
        receipts = validated.select("change_id", "employee_id", outcome)
        audit_ids = audit_entries.select("change_id", AUDIT_LOG.key)
        transaction.append(
            CHANGE_RECEIPTS, receipts.join(audit_ids, "change_id", "left")
        )


def log_feed(
    transaction: Transaction, changes: DataFrame, user: str | None
) -> DataFrame:
    """Log the changes not logged by a previous run, and return their audit entries with ids."""
    entries = build_audit_entries(
        filter_unprocessed_rows(transaction, AUDITED_CHANGES, changes, "change_id"),
        "change_id",
        *audit_metadata_columns(user),
    )
    with_ids = assign_next_ids(
        transaction, AUDIT_LOG, entries.distinct(), ["change_id"]
    )
    insert(transaction, AUDIT_LOG, with_ids)
    transaction.append(AUDITED_CHANGES, with_ids.select("change_id", AUDIT_LOG.key))
    return with_ids


def merge_employee_corrections(
    warehouse: Warehouse, lines: DataFrame, user: str | None = None
) -> None:
    """Apply and audit each valid correction exactly once across runs, and quarantine the rest."""
    with warehouse.transaction() as transaction:
        employees, departments = transaction.read_all(EMPLOYEES, DEPARTMENTS)
        new_lines = filter_unprocessed_rows(
            transaction, CORRECTION_RECEIPTS, lines, "line_id"
        )
        validated = checkpoint(
            intake.validate_corrections(new_lines, employees, departments)
        )
        prior_corrections = None
        if transaction.has(CORRECTION_RECEIPTS):
            prior_corrections = intake.get_accepted_lines(
                transaction.read(CORRECTION_RECEIPTS)
            )
        corrected = checkpoint(
            intake.apply_corrections(
                employees, intake.get_accepted_lines(validated), prior_corrections
            )
        )
        before_image = row_image_columns(
            "old", salary=col("old_salary"), department_id=col("old_department_id")
        )
        receipts = validated.select("line_id", "employee_id", "sets", "reason")
        run_concurrently(
            transaction.spark,
            partial(
                transaction.replace,
                EMPLOYEES.name,
                corrected.select(*EMPLOYEES.columns),
            ),
            partial(
                log_changes,
                transaction,
                corrected.select(*before_image, *row_image_columns("new")),
                user,
            ),
            partial(
                transaction.append,
                CORRECTION_QUARANTINE,
                intake.get_rejected_lines(validated),
            ),
            partial(transaction.append, CORRECTION_RECEIPTS, receipts),
        )


def _merge_feed(transaction: Transaction, changes: DataFrame) -> None:
    latest = _flag_stale_changes(
        transaction, get_latest_changes(changes), "last_change_id"
    )
    latest = transaction.append(
        MERGED_CHANGES, latest.filter(~col("is_stale")).drop("is_stale")
    )
    employees = apply_latest_changes(transaction.read(EMPLOYEES.name), latest)
    transaction.replace(EMPLOYEES.name, employees)


def _flag_stale_changes(
    snapshot: Snapshot, changes: DataFrame, change_id_column: str
) -> DataFrame:
    """Add ``is_stale``: whether the same or a newer change was already merged for the employee."""
    if not snapshot.has(MERGED_CHANGES):
        return changes.withColumn("is_stale", lit(False))
    max_change_id = F.max("last_change_id").alias("merged_up_to")
    watermarks = snapshot.read(MERGED_CHANGES).groupBy("employee_id").agg(max_change_id)
    is_stale = is_true(col(change_id_column) <= col("merged_up_to"))
    flagged = join_summary(changes, watermarks, ["employee_id"]).withColumn(
        "is_stale", is_stale
    )
    return flagged.drop("merged_up_to")
