"""Maintain audit entries, an employee replica and budget status from the employee change stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from staffledger.functions import policy
from staffledger.functions.money import TOTAL, coalesce_zero
from staffledger.operators.changes import (
    build_audit_entries,
    audit_metadata_columns,
    get_latest_changes,
)
from staffledger.operators.staff import aggregate_staffing
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES
from staffledger.sources.warehouse import Transaction, Warehouse
from staffledger.streaming.journals import OPENING, Journal, latest_per_key
from staffledger.streaming.runner import deduplicate_stream, start_stream

CHANGE_AUDIT = "change_audit"
OPENING_BALANCES = "budget_opening_balances"
LIVE_EMPLOYEES = Journal(
    "live_employees",
    lambda df: latest_per_key(df, EMPLOYEES.key).filter(~col("removed")),
    ("removed",),
)
BUDGET_STATUS = Journal("budget_status", lambda df: latest_per_key(df, DEPARTMENTS.key))


def audit_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    user: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append an audit entry for each salary or department change, with its ID, author and time.

    Changes with no author are attributed to ``user``, which defaults to the user running the job.
    """

    def append_entries(
        transaction: Transaction, entries: DataFrame, batch_id: int
    ) -> None:
        transaction.append(CHANGE_AUDIT, entries)

    entries = deduplicate_stream(
        build_audit_entries(changes, "change_id", *audit_metadata_columns(user)),
        "change_id",
    )
    warehouse.declare(CHANGE_AUDIT, entries.schema)
    return start_stream(entries, warehouse, CHANGE_AUDIT, append_entries, every)


def mirror_employees(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a replica of the employees table, with the ``last_change_id`` applied to each row.

    The streaming state holds each employee's latest change, including deletes, so a late-arriving
    older change cannot overwrite a newer one or restore a deleted employee.
    """
    with warehouse.transaction() as transaction:
        if not transaction.has(LIVE_EMPLOYEES.table):
            defaults = {
                "last_change_id": lit(None).cast("bigint"),
                "removed": lit(False),
            }
            initial_employees = transaction.read(EMPLOYEES.name).withColumns(defaults)
            LIVE_EMPLOYEES.append(transaction, initial_employees, OPENING)
    updates = get_latest_changes(changes)
    return start_stream(
        updates, warehouse, LIVE_EMPLOYEES.name, LIVE_EMPLOYEES.append, every
    )


def track_budget_status(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each department's active headcount, total salary and budget status.

    Balances are initialized from the employees table on the first run. Each change then subtracts
    its before image from the old department and adds its after image to the new one. Only images
    in which the employee is active are counted.
    """

    def update_status(
        transaction: Transaction, updated_deltas: DataFrame, batch_id: int
    ) -> None:
        balances = updated_deltas.join(
            transaction.read(OPENING_BALANCES), "department_id"
        )
        headcount = col("headcount") + col("people")
        total_salary = col("bill") + col("pay")
        BUDGET_STATUS.append(
            transaction,
            _compute_budget_status(balances, headcount, total_salary),
            batch_id,
        )

    with warehouse.transaction() as transaction:
        if not transaction.has(OPENING_BALANCES):
            _initialize_balances(transaction)
    deltas = array(
        _build_balance_delta("old", -1), _build_balance_delta("new", 1)
    ).alias("sides")
    cumulative_deltas = (
        deduplicate_stream(changes.select("change_id", deltas), "change_id")
        .select(inline("sides"))
        .filter(col("is_active") & col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.sum("people").alias("people"), F.sum("pay").alias("pay"))
    )
    return start_stream(
        cumulative_deltas, warehouse, BUDGET_STATUS.name, update_status, every
    )


def _build_balance_delta(prefix: str, sign: int) -> Column:
    return struct(
        col(f"{prefix}_department_id").alias("department_id"),
        col(f"{prefix}_is_active").alias("is_active"),
        lit(sign).alias("people"),
        (coalesce_zero(f"{prefix}_salary") * sign).alias("pay"),
    )


def _initialize_balances(transaction: Transaction) -> None:
    balances = (
        transaction.read(DEPARTMENTS.name)
        .join(
            aggregate_staffing(transaction.read(EMPLOYEES.name)),
            "department_id",
            "left",
        )
        .withColumns(
            {"headcount": coalesce_zero("headcount"), "bill": coalesce_zero("bill")}
        )
        .select("department_id", "budget", "headcount", "bill")
    )
    balances = transaction.replace(OPENING_BALANCES, balances)
    BUDGET_STATUS.append(
        transaction,
        _compute_budget_status(balances, col("headcount"), col("bill")),
        OPENING,
    )


def _compute_budget_status(
    balances: DataFrame, headcount: Column, total_salary: Column
) -> DataFrame:
    return balances.select(
        "department_id",
        headcount.alias("employee_count"),
        total_salary.cast(TOTAL).alias("total_salary"),
        policy.budget_status(total_salary, col("budget")).alias("budget_status"),
    )
