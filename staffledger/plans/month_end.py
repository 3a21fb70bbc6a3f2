"""Month-end job: load payroll, build the monthly report, apply the raise and write a summary."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from staffledger.functions.money import coalesce_zero
from staffledger.operators.payments import PAY_MONTH
from staffledger.operators.payroll_reports import monthly_payroll_report
from staffledger.operators.raises import RaiseTerms, propose_raise
from staffledger.operators.staff import department_payroll_summary
from staffledger.plans.loads import load_payroll
from staffledger.plans.salaries import write_proposal
from staffledger.sources.parquet import read_table, list_existing_tables, verify_schemas
from staffledger.sources.schemas import (
    AUDIT_LOG,
    DEPARTMENTS,
    EMPLOYEES,
    PAYROLL,
    PAYROLL_INTAKE,
)
from staffledger.sources.warehouse import Transaction, Warehouse

MONTH_END_REPORT = "month_end_report"
MONTH_END_SUMMARY = "month_end_summary"


def month_end_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    month: date,
    terms: RaiseTerms,
    user: str | None = None,
) -> DataFrame:
    """Close a month and return its summary, one row per department.

    The warehouse in ``output_dir`` is initialized from the tables in ``input_dir`` and persists
    across months. The load is one commit; the report, the raise and the summary are a second.
    A rerun after an interruption completes the remaining steps; a closed month is left unchanged.
    """
    warehouse = Warehouse(spark, output_dir)
    month = month.replace(day=1)
    step = f"month end {month:%Y-%m}"
    if not warehouse.snapshot().is_done(step):
        verify_schemas(spark, input_dir, PAYROLL_INTAKE)
        optional_tables = list_existing_tables(spark, input_dir, [AUDIT_LOG])
        warehouse.adopt(input_dir, PAYROLL, EMPLOYEES, DEPARTMENTS, *optional_tables)
        load_payroll(warehouse, read_table(spark, input_dir, PAYROLL_INTAKE))
        with warehouse.transaction() as transaction:
            if not transaction.is_done(step):
                _close_month(transaction, month, terms, user)
                transaction.mark_done(step)
    return (
        warehouse.read(MONTH_END_SUMMARY)
        .filter(col(PAY_MONTH) == month)
        .drop(PAY_MONTH)
    )


def _close_month(
    transaction: Transaction, month: date, terms: RaiseTerms, user: str | None
) -> None:
    payroll, employees, departments = transaction.read_all(
        PAYROLL, EMPLOYEES, DEPARTMENTS
    )

    def append_with_pay_month(table_name: str, df: DataFrame) -> DataFrame:
        return transaction.append(table_name, df.withColumn(PAY_MONTH, lit(month)))

    report = monthly_payroll_report(payroll, employees, departments, month)
    payroll_totals = append_with_pay_month(MONTH_END_REPORT, report).drop(
        "department_name"
    )

    proposal = propose_raise(employees, terms, as_of=month)
    write_proposal(transaction, proposal, user)
    salary_changes = proposal.filter(col("new_salary") != col("salary"))

    summary = (
        department_payroll_summary(transaction.read(EMPLOYEES.name), departments)
        .join(payroll_totals, "department_id", "left")
        .join(salary_changes.groupBy("department_id").count(), "department_id", "left")
        .select(
            "department_id",
            coalesce_zero("employees_paid").alias("employees_paid"),
            "total_net",
            coalesce_zero("count").alias("salaries_changed"),
            "employee_count",
            col("total_salary_budget").alias("total_salary"),
        )
    )
    append_with_pay_month(MONTH_END_SUMMARY, summary)
