"""Tests for the on-disk layout and refresh of stored reports and tables."""

import re
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from staffledger.operators.history import build_employee_history
from staffledger.operators.payroll_controls import missed_payments
from staffledger.operators.payroll_reports import (
    monthly_payroll_report,
    payroll_report_by_month,
)
from staffledger.plans import layouts, loads, reports, views
from staffledger.sources.parquet import read_tables
from staffledger.sources.schemas import (
    AUDIT_LOG,
    DEPARTMENTS,
    EMPLOYEES,
    PAYROLL,
    PAYROLL_INTAKE,
)
from tests.support import (
    to_multiset,
    collect_by_key,
    employee,
    make_dataframe,
    collect_rows,
)

REPORT_TABLES = (PAYROLL, EMPLOYEES, DEPARTMENTS)


def files_by_partition(table):
    """Return a partitioned table's local file paths, grouped by partition value."""
    files = {}
    for uri in table.inputFiles():
        path = urlparse(uri).path
        files.setdefault(re.search(r"=([^=/]+)/[^/]+$", path)[1], set()).add(path)
    return files


def read_parquet_rows(path, *columns):
    return list(zip(*pq.ParquetFile(path).read(columns).to_pydict().values()))


def pay(spark, warehouse, *pay_dates):
    intake_rows = [
        (i, 1, 1, pay_date, "10", "0", "0", "1") for i, pay_date in enumerate(pay_dates)
    ]
    loads.load_payroll(warehouse, make_dataframe(spark, PAYROLL_INTAKE, intake_rows))


def test_payroll_by_month_preserves_rows_and_sorts_each_file(spark, stocked):
    original_rows = collect_rows(stocked.read(PAYROLL.name))
    layouts.store_payroll_by_month(stocked)
    assert to_multiset(
        collect_rows(stocked.read(PAYROLL.name), *PAYROLL.columns)
    ) == to_multiset(original_rows)

    pay(spark, stocked, "2040-05-05", "2023-11-11")
    files = files_by_partition(stocked.read(PAYROLL.name))
    assert "2040-05-01" in files
    for month, paths in files.items():
        for rows in (
            read_parquet_rows(path, "employee_id", "pay_date") for path in paths
        ):
            employee_ids = [
                employee_id for employee_id, _ in rows if employee_id is not None
            ]
            assert employee_ids == sorted(employee_ids)
            assert {pay_date.replace(day=1).isoformat() for _, pay_date in rows} == {
                month
            }


def test_monthly_report_prunes_other_partitions(stocked):
    november = date(2023, 11, 1)
    unpartitioned_tables = stocked.snapshot().read_all(*REPORT_TABLES)
    expected = collect_rows(monthly_payroll_report(*unpartitioned_tables, november))
    layouts.store_payroll_by_month(stocked)
    for month, paths in files_by_partition(stocked.read(PAYROLL.name)).items():
        for path in paths if month != november.isoformat() else ():
            with open(path, "wb") as file:
                file.write(b"deliberately corrupted for this test")
    tables = stocked.snapshot().read_all(*REPORT_TABLES)
    assert collect_rows(monthly_payroll_report(*tables, november)) == expected


def test_employees_by_name_is_sorted_and_partitioned_by_active_flag(stocked):
    layouts.store_employees_by_name(stocked)
    files = files_by_partition(stocked.read(layouts.EMPLOYEES_BY_NAME))
    assert set(files) == {"true", "false"}
    for active, paths in files.items():
        for path in paths:
            assert {bool(flag) for (flag,) in read_parquet_rows(path, "is_active")} == {
                active == "true"
            }
            keys = read_parquet_rows(
                path, "last_name_key", "first_name_key", "department_id"
            )
            non_null_keys = [key for key in keys if None not in key]
            assert non_null_keys == sorted(non_null_keys)


@pytest.mark.parametrize("stored_by_month", [False, True])
def test_refresh_rewrites_only_affected_partitions(
    spark, warehouse, small_dir, stored_by_month
):
    warehouse.adopt(small_dir, *REPORT_TABLES)
    if stored_by_month:
        layouts.store_payroll_by_month(warehouse)
    reports.refresh_payroll_report(warehouse)
    before = files_by_partition(warehouse.read(reports.PAYROLL_REPORT))

    pay(spark, warehouse, "2022-03-31", "2024-07-01")
    reports.refresh_payroll_report(warehouse)
    snapshot = warehouse.snapshot()
    report = snapshot.read(reports.PAYROLL_REPORT)
    after = files_by_partition(report)
    rewritten = {month for month in after if after[month] != before.get(month)}
    assert rewritten == {"2022-03-01", "2024-07-01"}
    recomputed = payroll_report_by_month(*snapshot.read_all(*REPORT_TABLES))
    assert to_multiset(collect_rows(report.drop("refreshed"))) == to_multiset(
        collect_rows(recomputed)
    )

    reports.refresh_payroll_report(warehouse)
    assert warehouse.snapshot().version == snapshot.version


def test_rebuild_attributes_all_months_to_current_departments(warehouse, small_dir):
    reports.refresh_payroll_report(warehouse.adopt(small_dir, *REPORT_TABLES))
    with warehouse.transaction() as transaction:
        reassigned = transaction.read(EMPLOYEES.name).withColumn(
            "department_id", lit(1).cast("long")
        )
        transaction.replace(EMPLOYEES.name, reassigned)
    reports.refresh_payroll_report(warehouse, rebuild=True)
    assert set(
        collect_rows(warehouse.read(reports.PAYROLL_REPORT), "department_id")
    ) == {(1,)}


def test_pay_statements_are_partitioned_by_year(warehouse, small_dir):
    reports.write_pay_statements(warehouse.adopt(small_dir, PAYROLL, EMPLOYEES))
    partitions = files_by_partition(warehouse.read(reports.PAY_STATEMENTS))
    assert set(partitions) == {"2022", "2023", "2024"}


def test_each_employee_audit_entry_is_in_history_or_quarantine(stocked):
    reports.write_salary_history(stocked)
    audit_log = stocked.read(AUDIT_LOG.name)
    reasons = collect_by_key(
        stocked.read(reports.HISTORY_QUARANTINE), "audit_id", "reason"
    )
    history_ids = [
        key for (key,) in collect_rows(build_employee_history(audit_log), "audit_id")
    ]
    employee_entries = collect_rows(
        audit_log.filter(col("table_name") == "Employees"), "audit_id"
    )
    assert sorted([*reasons, *history_ids]) == sorted(
        key for (key,) in employee_entries
    )
    assert set(reasons.values()) == {"no_employee", "no_time", "unreadable_value"}


def test_missed_payments_finds_gaps_in_multi_year_range(spark):
    unpaid_months = {(2005, 4), (2005, 5), (2005, 6), (2011, 12)}
    months = [(year, month) for year in range(2000, 2012) for month in range(1, 13)]
    payments = [
        (0, 1, date(*month, 28), 1) for month in months if month not in unpaid_months
    ]
    employees = make_dataframe(
        spark, EMPLOYEES, [employee(1, hire_date=date(1999, 1, 1))]
    )
    payroll = make_dataframe(spark, PAYROLL, payments)
    gaps = missed_payments(employees, payroll, date(2000, 1, 9), date(2011, 12, 9))
    assert sorted(collect_rows(gaps)) == [
        (1, date(2005, 4, 1), date(2005, 6, 1), 3),
        (1, date(2011, 12, 1), date(2011, 12, 1), 1),
    ]


def test_run_sql_can_query_tables_and_views(spark, small_dir):
    employees, departments = read_tables(spark, small_dir, EMPLOYEES, DEPARTMENTS)
    tables = {"employees": employees, "departments": departments}
    query = """
        SELECT (SELECT count_if(is_active) FROM employees JOIN departments USING (department_id)),
               (SELECT count(*) FROM active_employees),
               (SELECT count(*) FROM retention_risk),
               (SELECT sum(employee_count) FROM department_payroll_summary)
    """
    counts = views.run_sql(tables, query).first()
    assert len(set(counts)) == 1 and counts[0] > 0
