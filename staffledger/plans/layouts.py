"""Partition and sort tables to minimize the data scanned by common queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staffledger.functions.conditions import is_true
from staffledger.operators.identity import NAME_KEYS, with_name_keys
from staffledger.operators.payments import PAY_MONTH, pay_month
from staffledger.sources.schemas import EMPLOYEES, PAYROLL
from staffledger.sources.warehouse import Warehouse

EMPLOYEES_BY_NAME = "employees_by_name"


def sort_by_pay_month(payroll: DataFrame) -> DataFrame:
    """Add the pay month and sort by month and employee.

    The primary key is the last sort column so that a pooled account can span multiple files.
    """
    with_month = payroll.select(*PAYROLL.columns, pay_month())
    return with_month.orderBy(PAY_MONTH, "employee_id", PAYROLL.key)


def store_payroll_by_month(warehouse: Warehouse) -> None:
    """Rewrite payroll partitioned by month, with a range of employee ids per file.

    This enables partition pruning by month and file skipping by employee via Parquet statistics.
    Subsequent loads preserve the layout.
    """
    with warehouse.transaction() as transaction:
        payroll = sort_by_pay_month(transaction.read(PAYROLL.name))
        transaction.replace(PAYROLL.name, payroll, partition_by=PAY_MONTH)


def store_employees_by_name(warehouse: Warehouse) -> None:
    """Write a copy of employees optimized for searches.

    The copy is partitioned by active status and sorted by name and department.
    """
    with warehouse.transaction() as transaction:
        directory = (
            with_name_keys(transaction.read(EMPLOYEES.name))
            .withColumn("active", is_true(col("is_active")))
            .orderBy("active", *NAME_KEYS, "department_id", EMPLOYEES.key)
        )
        transaction.replace(EMPLOYEES_BY_NAME, directory, partition_by="active")
