"""Reports materialized as warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from staffledger.operators import history, payroll_reports, sketches
from staffledger.operators.payments import PAY_MONTH, filter_paid_in_months, pay_month
from staffledger.plans.inserts import get_max_id
from staffledger.sources.schemas import AUDIT_LOG, DEPARTMENTS, EMPLOYEES, PAYROLL
from staffledger.sources.warehouse import Snapshot, Warehouse

PAYROLL_REPORT = "payroll_report"
PAY_STATEMENTS = "pay_statements"
SALARY_HISTORY = "salary_history"
HISTORY_QUARANTINE = "history_quarantine"
PEOPLE_PAID_SKETCHES = "people_paid_sketches"


def refresh_payroll_report(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Incrementally refresh the payroll report, recomputing only months with new payments.

    The first run writes all months. Payroll is append-only with increasing ids, so later runs use
    the last reported id as a high-water mark. ``refreshed`` flags recomputed months.
    Other months keep the department assignments from when they were reported; ``rebuild``
    rewrites all months using current assignments.
    """
    with warehouse.transaction() as transaction:
        payroll = transaction.read(PAYROLL.name)
        watermark = transaction.progress(PAYROLL_REPORT)
        if rebuild or watermark is None:
            report = _build_report_rows(transaction, payroll, refreshed=False)
            transaction.replace(PAYROLL_REPORT, report, partition_by=PAY_MONTH)
            transaction.mark_done(PAYROLL_REPORT, get_max_id(payroll, PAYROLL))
            return
        new_payments = payroll.filter(col(PAYROLL.key) > watermark)
        # Only one row per calendar month is collected to the driver.
        max_id_by_month = dict(
            new_payments.groupBy(pay_month()).agg(F.max(PAYROLL.key)).collect()
        )
        if max_id_by_month:
            months = list(max_id_by_month)
            report = _build_report_rows(
                transaction, filter_paid_in_months(payroll, months), refreshed=True
            )
            transaction.replace_partitions(PAYROLL_REPORT, report, months)
            transaction.mark_done(PAYROLL_REPORT, max(max_id_by_month.values()))


def write_pay_statements(warehouse: Warehouse) -> None:
    """Write annual pay statements for every employee, partitioned by year."""
    with warehouse.transaction() as transaction:
        payroll, employees = transaction.read_all(PAYROLL, EMPLOYEES)
        statements = payroll_reports.annual_pay_statements(payroll, employees)
        transaction.replace(PAY_STATEMENTS, statements, partition_by="pay_year")


def write_salary_history(warehouse: Warehouse) -> None:
    """Write the salary and department history, and quarantine invalid audit entries."""
    with warehouse.transaction() as transaction:
        audit_log = transaction.read(AUDIT_LOG.name)
        transaction.replace(SALARY_HISTORY, history.salary_history(audit_log))
        transaction.replace(HISTORY_QUARANTINE, history.find_invalid_entries(audit_log))


def write_people_paid_sketches(warehouse: Warehouse) -> None:
    """Write distinct-count sketches of employees paid per location and month.

    The sketches can be merged over any period.
    """
    with warehouse.transaction() as transaction:
        tables = transaction.read_all(PAYROLL, EMPLOYEES, DEPARTMENTS)
        transaction.replace(
            PEOPLE_PAID_SKETCHES, sketches.people_paid_sketches(*tables)
        )


def _build_report_rows(
    snapshot: Snapshot, payments: DataFrame, refreshed: bool
) -> DataFrame:
    employees, departments = snapshot.read_all(EMPLOYEES, DEPARTMENTS)
    report = payroll_reports.payroll_report_by_month(payments, employees, departments)
    # Rebalance so that a small month is written as one file and a large one is split across tasks.
    return report.withColumn("refreshed", lit(refreshed)).hint("rebalance", PAY_MONTH)
