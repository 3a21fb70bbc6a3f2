"""Load payroll lines, new hires and bonuses.

Each load atomically commits the new rows, the rejected lines and a receipt for every line. Loads
are idempotent: lines that already have a receipt are skipped, so a feed can be safely replayed.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from staffledger.operators import intake
from staffledger.operators.bonuses import build_bonus_payments
from staffledger.operators.changes import build_insert_changes
from staffledger.plans.inserts import (
    insert,
    log_changes,
    filter_unprocessed_rows,
    assign_next_ids,
)
from staffledger.session import checkpoint, run_concurrently
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES, PAYROLL, Table
from staffledger.sources.warehouse import Transaction, Warehouse

PAYROLL_RECEIPTS = "payroll_receipts"
PAYROLL_QUARANTINE = "payroll_quarantine"
HIRE_RECEIPTS = "hire_receipts"
HIRE_QUARANTINE = "hire_quarantine"
BONUS_RECEIPTS = "bonus_receipts"

_LINE_ID_COLUMNS = ("line_id", "batch_id")


def load_payroll(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append valid payroll lines in line order and quarantine the rest with a rejection reason."""
    with warehouse.transaction() as transaction:
        validated = _validate_new_payroll_lines(transaction, lines)
        _write_load_outputs(
            transaction,
            PAYROLL,
            validated,
            ["line_id"],
            PAYROLL_RECEIPTS,
            PAYROLL_QUARANTINE,
        )


def load_payroll_batches(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append batches in which every line is valid and quarantine all lines of the other batches.

    Each batch is processed once. Its late-arriving lines are quarantined as ``batch_closed``.
    """
    with warehouse.transaction() as transaction:
        validated = _validate_new_payroll_lines(transaction, lines)
        if transaction.has(PAYROLL_RECEIPTS):
            receipts = transaction.read(PAYROLL_RECEIPTS)
            validated = intake.reject_batches(validated, receipts, "batch_closed")
        validated = intake.roll_back_bad_batches(checkpoint(validated))
        order = ["batch_id", "line_id"]
        _write_load_outputs(
            transaction, PAYROLL, validated, order, PAYROLL_RECEIPTS, PAYROLL_QUARANTINE
        )


def load_new_hires(
    warehouse: Warehouse, lines: DataFrame, user: str | None = None
) -> None:
    """Append and audit valid new hires in line order, and quarantine the rest."""
    with warehouse.transaction() as transaction:
        new_lines = filter_unprocessed_rows(
            transaction, HIRE_RECEIPTS, lines, "line_id"
        )
        validated = intake.validate_new_hires(
            new_lines, *transaction.read_all(EMPLOYEES, DEPARTMENTS)
        )
        inserted = _write_load_outputs(
            transaction,
            EMPLOYEES,
            validated,
            ["line_id"],
            HIRE_RECEIPTS,
            HIRE_QUARANTINE,
        )
        log_changes(transaction, build_insert_changes(inserted), user)


def post_bonuses(warehouse: Warehouse, ratings: DataFrame, pay_date: date) -> DataFrame:
    """Post bonuses for the year of ``pay_date`` and return the inserted payments.

    An employee gets at most one bonus per year, so a rerun pays only newly rated employees.
    """
    bonus_key = ("bonus_year", "employee_id")
    with warehouse.transaction() as transaction:
        bonuses = build_bonus_payments(
            ratings, transaction.read(EMPLOYEES.name), pay_date
        )
        bonuses = bonuses.withColumn("bonus_year", lit(pay_date.year))
        unpaid = filter_unprocessed_rows(
            transaction, BONUS_RECEIPTS, bonuses, *bonus_key
        )
        payments = assign_next_ids(transaction, PAYROLL, unpaid, ["employee_id"])
        transaction.append(BONUS_RECEIPTS, payments.select(*bonus_key, PAYROLL.key))
        return insert(transaction, PAYROLL, payments)


def _validate_new_payroll_lines(
    transaction: Transaction, lines: DataFrame
) -> DataFrame:
    new_lines = filter_unprocessed_rows(transaction, PAYROLL_RECEIPTS, lines, "line_id")
    return intake.validate_payroll_lines(new_lines, transaction.read(EMPLOYEES.name))


def _write_load_outputs(
    transaction: Transaction,
    table: Table,
    validated: DataFrame,
    order: list[str],
    receipts_table: str,
    quarantine_table: str,
) -> DataFrame:
    """Write the target, quarantine and receipts tables, and return the rows added to ``table``."""
    is_valid = col("reason").isNull()
    # Valid lines sort first so they get the next ids; ids assigned to rejected lines are unused.
    lines = validated.withColumn("sent", when(~is_valid, col("sent")))
    with_ids = assign_next_ids(transaction, table, lines, [~is_valid, *order])
    loaded_columns = [when(is_valid, col(name)).alias(name) for name in table.columns]
    outcome = coalesce("reason", lit(intake.LOADED)).alias("outcome")
    inserted, *_ = run_concurrently(
        transaction.spark,
        partial(insert, transaction, table, intake.get_accepted_lines(with_ids)),
        partial(
            transaction.append, quarantine_table, intake.get_rejected_lines(with_ids)
        ),
        partial(
            transaction.append,
            receipts_table,
            with_ids.select(*_LINE_ID_COLUMNS, outcome, *loaded_columns),
        ),
    )
    return inserted
