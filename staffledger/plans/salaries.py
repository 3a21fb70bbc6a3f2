"""Salary adjustments. Each commits the updated employees table and its audit entries atomically."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, inline

from staffledger.errors import ValidationError
from staffledger.functions.money import Number
from staffledger.operators import raise_queue, raises
from staffledger.operators.changes import row_image_columns
from staffledger.operators.raises import RaiseTerms
from staffledger.operators.skew import union_all
from staffledger.plans.inserts import log_changes, filter_unprocessed_rows
from staffledger.session import run_concurrently, stash
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES
from staffledger.sources.warehouse import Transaction, Warehouse

BUDGET_DECISIONS = "budget_decisions"
APPLIED_REQUESTS = "applied_raise_requests"
RAISE_OUTCOMES = "raise_outcomes"


def write_proposal(
    transaction: Transaction, proposal: DataFrame, user: str | None
) -> None:
    """Validate every ``new_salary``, then write the employees table and its audit entries."""
    changes = proposal.select(
        *row_image_columns("old"), *row_image_columns("new", salary=col("new_salary"))
    )
    run_concurrently(
        transaction.spark,
        partial(
            transaction.replace, EMPLOYEES.name, _build_validated_employees(proposal)
        ),
        partial(log_changes, transaction, changes, user),
    )


def adjust_salaries(
    warehouse: Warehouse,
    terms: RaiseTerms,
    as_of: date | None = None,
    user: str | None = None,
    call_id: str | None = None,
) -> None:
    """Apply a salary raise atomically. Nothing is written on :class:`ValidationError`.

    Repeated calls compound. Pass a ``call_id`` to make the call idempotent.
    """
    with warehouse.transaction() as transaction:
        if _claim_call(transaction, call_id):
            proposal = raises.propose_raise(
                transaction.read(EMPLOYEES.name), terms, as_of
            )
            write_proposal(transaction, proposal, user)


def run_adjustments(
    warehouse: Warehouse,
    terms_by_call_id: Mapping[str, RaiseTerms],
    as_of: date | None = None,
    user: str | None = None,
) -> dict[str, ValidationError]:
    """Apply raises in order, each in its own transaction, and return the errors by call id.

    A call that fails validation is rolled back and doesn't block the next. A restart resumes after
    the last committed call, so earlier rejected calls can't be applied out of order.
    """
    snapshot = warehouse.snapshot()
    call_ids = list(terms_by_call_id)
    committed_ids = {
        call_id
        for call_id in terms_by_call_id
        if snapshot.is_done(_format_call_step(call_id))
    }
    resume_index = max(
        (call_ids.index(call_id) + 1 for call_id in committed_ids), default=0
    )
    failures = {
        call_id: ValidationError("refused in an earlier run")
        for call_id in call_ids[:resume_index]
        if call_id not in committed_ids
    }
    for call_id in call_ids[resume_index:]:
        try:
            adjust_salaries(warehouse, terms_by_call_id[call_id], as_of, user, call_id)
        except ValidationError as error:
            failures[call_id] = error
    return failures


def raise_within_budgets(
    warehouse: Warehouse,
    pct: Number,
    cap: Number | None,
    user: str | None = None,
    call_id: str | None = None,
) -> None:
    """Apply a capped raise in departments with enough budget, and persist each budget decision.

    As with :func:`adjust_salaries`, a ``call_id`` makes the call idempotent.
    """
    with warehouse.transaction() as transaction:
        if _claim_call(transaction, call_id):
            employees, departments = transaction.read_all(EMPLOYEES, DEPARTMENTS)
            decisions = raises.check_raise_budget(employees, departments, pct, cap)
            decisions = transaction.replace(BUDGET_DECISIONS, decisions)
            write_proposal(
                transaction,
                raises.propose_raise_within_budget(employees, decisions, pct, cap),
                user,
            )


def apply_raise_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    as_of: date | None = None,
    user: str | None = None,
    wave_size: int = raise_queue.RAISE_WAVE_SIZE,
) -> None:
    """Apply queued raise requests in id order, writing an audit entry for each change.

    The whole queue is applied in one commit, which also marks the requests as applied: any
    overflow leaves all salaries unchanged, and reruns are idempotent. Requests with a null
    percentage are skipped. ``wave_size`` bounds task memory and doesn't affect the result.
    """
    requests = requests.filter(col("pct").isNotNull())
    with warehouse.transaction() as transaction:
        pending = filter_unprocessed_rows(
            transaction, APPLIED_REQUESTS, requests, "request_id"
        )
        pending = transaction.append(APPLIED_REQUESTS, pending)
        employees = transaction.read(EMPLOYEES.name)
        waves = raise_queue.split_into_waves(
            raise_queue.filter_applicable_requests(pending, employees), wave_size
        )
        updated_employees, proposals = _apply_raise_waves(employees, waves, as_of)
        applied_raises = proposals.select(
            "employee_id", "department_id", inline("raises")
        )
        changes = applied_raises.select(
            "request_id",
            *row_image_columns("old", salary=col("old_salary")),
            *row_image_columns("new", salary=col("new_salary")),
        )
        outcomes = applied_raises.groupBy("employee_id").agg(
            count("*").alias("changes"), F.max("request_id").alias("last_request_id")
        )
        run_concurrently(
            transaction.spark,
            partial(transaction.replace, EMPLOYEES.name, updated_employees),
            partial(log_changes, transaction, changes, user, order=["request_id"]),
            partial(transaction.append, RAISE_OUTCOMES, outcomes),
        )


def _format_call_step(call_id: str) -> str:
    return f"raise {call_id}"


def _claim_call(transaction: Transaction, call_id: str | None) -> bool:
    """Record ``call_id``, if any, in the transaction. Return False if it was already committed."""
    if call_id is None:
        return True
    step = _format_call_step(call_id)
    is_new = not transaction.is_done(step)
    transaction.mark_done(step)
    return is_new


def _apply_raise_waves(
    employees: DataFrame, waves: Iterable[DataFrame], as_of: date | None
) -> tuple[DataFrame, DataFrame]:
    """Apply the waves in order and return the updated employees and the union of all proposals.

    Only the salaries changed so far are carried forward between waves.
    """
    current_employees = employees
    proposals = []
    accumulated_updates = None
    for wave in waves:
        wave_input = current_employees.select(
            "employee_id", "department_id", "hire_date", "salary", "is_active"
        )
        proposal = stash(raise_queue.propose_wave(wave_input, wave, as_of))
        _validate_proposal(proposal)
        proposals.append(proposal)
        updates = proposal.filter(array_size("raises") > 0).select(
            "employee_id", "new_salary"
        )
        if accumulated_updates is not None:
            updates = stash(
                updates.union(
                    accumulated_updates.join(updates, "employee_id", "left_anti")
                )
            )
        accumulated_updates = updates
        current_employees = (
            employees.join(accumulated_updates, "employee_id", "left")
            .withColumn("salary", coalesce("new_salary", "salary"))
            .select(*EMPLOYEES.columns)
        )
    return current_employees, union_all(proposals)


def _build_validated_employees(proposal: DataFrame) -> DataFrame:
    """Validate the proposed salaries and return the updated employees table."""
    _validate_proposal(proposal)
    return raises.accept_proposal(proposal).select(*EMPLOYEES.columns)


def _validate_proposal(proposal: DataFrame) -> None:
    invalid_rows = proposal.filter(col("new_salary").isNull())
    invalid_count, first_employee_id = invalid_rows.agg(
        count("*"), F.min("employee_id")
    ).first()
    if invalid_count:
        raise ValidationError(
            f"{invalid_count} salaries would be null or too large, the first for employee {first_employee_id}"
        )
