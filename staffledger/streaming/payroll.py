"""Maintain monthly department totals from the stream of payroll lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staffledger.functions.dates import date_literal
from staffledger.functions.pay import combined_report_totals, report_totals
from staffledger.operators import intake
from staffledger.operators.payments import PAY_MONTH, pay_month, with_current_department
from staffledger.operators.staff import filter_known_departments
from staffledger.session import checkpoint, run_concurrently, stash
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES
from staffledger.sources.warehouse import Transaction, Warehouse
from staffledger.streaming.journals import BATCH, Journal
from staffledger.streaming.runner import deduplicate_stream, start_stream

LINES_RECEIVED = "live_payroll_lines"
LINES_QUARANTINE = "live_payroll_quarantine"
PEOPLE_PAID = "live_payroll_people"

_REPORT_KEY = [PAY_MONTH, "department_id"]
_EMPLOYEE_PAID_KEY = [*_REPORT_KEY, "employee_id"]
_EMPLOYEE_PAID_SCHEMA = "pay_month date, department_id bigint, employee_id bigint"
_REPORT_SCHEMA = """
    pay_month date, department_id bigint, employees_paid bigint, total_gross decimal(38, 2),
    total_deductions decimal(38, 2), total_net decimal(38, 2), batch bigint
"""


def _aggregate_report_totals(amounts: DataFrame, *extra_aggs: Column) -> DataFrame:
    employees_paid = F.sum("employees_paid").alias("employees_paid")
    return amounts.groupBy(*_REPORT_KEY).agg(
        employees_paid, *combined_report_totals(), *extra_aggs
    )


# Each micro-batch appends deltas, so it never has to read the existing totals.
LIVE_PAYROLL_REPORT = Journal(
    "live_payroll_report",
    lambda df: _aggregate_report_totals(df, F.max(BATCH).alias(BATCH)),
)


def report_payroll(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Add each valid line to its monthly report exactly once, and quarantine invalid lines.

    Pay is attributed to the employee's department as recorded in the warehouse at processing
    time.
    """
    table_schemas = {
        LIVE_PAYROLL_REPORT.table: _REPORT_SCHEMA,
        PEOPLE_PAID: _EMPLOYEE_PAID_SCHEMA,
    }
    with warehouse.transaction() as transaction:
        for name, ddl in table_schemas.items():
            transaction.declare(name, StructType.fromDDL(ddl), partition_by=PAY_MONTH)
    new_lines = deduplicate_stream(lines, "line_id")
    return start_stream(
        new_lines, warehouse, LIVE_PAYROLL_REPORT.name, _process_payroll_batch, every
    )


def _process_payroll_batch(
    transaction: Transaction, batch: DataFrame, number: int
) -> None:
    employees, departments = transaction.read_all(EMPLOYEES, DEPARTMENTS)
    # Read the lines back to detach them from the stateful plan, where joins cannot use AQE.
    lines = transaction.append(LINES_RECEIVED, batch)
    validated = checkpoint(intake.validate_payroll_lines(lines, employees))
    subtotals = intake.get_accepted_lines(validated).groupBy("employee_id", pay_month())
    subtotals = with_current_department(subtotals.agg(*report_totals()), employees)
    subtotals = stash(filter_known_departments(subtotals, departments))

    newly_paid = _record_newly_paid_employees(
        transaction, subtotals.select(*_EMPLOYEE_PAID_KEY)
    )
    deltas = subtotals.withColumn("employees_paid", lit(0)).unionByName(
        newly_paid.withColumn("employees_paid", lit(1)), allowMissingColumns=True
    )
    run_concurrently(
        transaction.spark,
        partial(
            transaction.append, LINES_QUARANTINE, intake.get_rejected_lines(validated)
        ),
        partial(
            LIVE_PAYROLL_REPORT.append,
            transaction,
            _aggregate_report_totals(deltas),
            number,
        ),
    )


def _record_newly_paid_employees(
    transaction: Transaction, payees: DataFrame
) -> DataFrame:
    """Record and return the ``payees`` not yet counted for their month and department.

    Only the batch's month partitions are read, and a semi join limits that scan's output to the
    batch's employees.
    """
    # Safe to collect: there is only one row per calendar month.
    months = [
        date_literal(month)
        for (month,) in payees.select(PAY_MONTH).distinct().collect()
    ]
    existing = transaction.read(PEOPLE_PAID).filter(col(PAY_MONTH).isin(months))
    newly_paid = payees.join(
        existing.join(payees, _EMPLOYEE_PAID_KEY, "left_semi"),
        _EMPLOYEE_PAID_KEY,
        "left_anti",
    )
    return transaction.append(PEOPLE_PAID, newly_paid.hint("rebalance", PAY_MONTH))
