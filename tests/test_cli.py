"""End-to-end CLI tests covering warehouse setup, jobs and queries."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from staffledger.cli import main
from staffledger.queries.catalog import STANDARD_QUERIES
from staffledger.sources.schemas import (
    AUDIT_LOG,
    DEPARTMENTS,
    EMPLOYEES,
    PAYROLL,
    PROJECTS,
)
from tests.support import employee, write_tables

pytestmark = pytest.mark.usefixtures("spark")

# (command, whether it reads the input directory, one of its output tables), in dependency order.
DAILY_JOB_SEQUENCE = [
    ("setup", True, "projects"),
    ("load-payroll-batches", True, "payroll_receipts"),
    ("load-payroll", True, "payroll_quarantine"),
    ("stream-audit", True, "change_audit"),
    ("stream-employees --files-per-batch 1", True, "live_employees_journal"),
    ("stream-budgets", True, "budget_status_journal"),
    ("stream-payroll", True, "live_payroll_report_journal"),
    ("stream-denials", True, "denied_access_alerts_journal"),
    ("stream-unexplained", True, "unexplained_changes_journal"),
    ("stream-history --user clerk", True, "live_salary_history_journal"),
    ("compact live_employees_journal", False, "live_employees_journal"),
    ("merge-changes", True, "merged_changes"),
    ("commit-changes", True, "change_receipts"),
    ("consolidate-duplicates", True, "consolidated_records"),
    ("load-hires --user clerk", True, "hire_receipts"),
    ("merge-corrections", True, "correction_receipts"),
    ("post-bonuses --pay-date 2024-06-30", True, "bonus_receipts"),
    ("adjust-salaries --pct 2.5 --min-salary 60000 --user lead", False, "audit_log"),
    ("raise-within-budgets --pct 1", False, "budget_decisions"),
    ("apply-raise-requests --as-of 2024-06-30", True, "raise_outcomes"),
    (
        "month-end --month 2024-07-01 --pct 1 --department-id 1",
        True,
        "month_end_summary",
    ),
    (
        'insert departments {"department_name":"Yard","budget":0.005}',
        False,
        "departments",
    ),
    ("compact audit_log", False, "audit_log"),
    ("arrange", False, "employees_by_name"),
    ("refresh-report", False, "payroll_report"),
    ("pay-statements", False, "pay_statements"),
    ("salary-history", False, "salary_history"),
    ("score-attrition", False, "attrition_scores"),
    ("score-salaries", False, "expected_salaries"),
    ("score-payments", False, "payroll_anomaly_scores"),
    ("forecast --month 2024-07-01 --months 6", False, "payroll_forecast"),
]


def test_all_jobs_share_one_warehouse(warehouse, small_dir, tmp_path):
    for command, reads_input, table in DAILY_JOB_SEQUENCE:
        data_args = ["--data", small_dir] if reads_input else []
        assert main([*command.split(), *data_args, "--warehouse", warehouse.path]) == 0
        assert not warehouse.read(table).isEmpty(), command

    query = """
        SELECT (SELECT count(*) = count(DISTINCT employee_id) FROM employees) AS employees_unique,
               (SELECT count(*) = max(payroll_id) FROM payroll) AS payroll_gapless,
               (SELECT count(*) FROM live_employees)
                   = (SELECT count(*) FROM live_employees_journal) AS journal_folded,
               count(DISTINCT audit_id) = max(audit_id) AS audit_gapless,
               count_if(modified_by = 'lead') > 0 AS raise_logged
        FROM audit_log
    """
    output_path = tmp_path / "answer"
    assert (
        main(
            ["sql", query, "--warehouse", warehouse.path, "--output", str(output_path)]
        )
        == 0
    )
    (checks,) = pq.read_table(output_path).to_pylist()
    assert checks == dict.fromkeys(checks, True)


@pytest.mark.parametrize(
    ("command", "column", "values"),
    [
        ("check", "rule", ["too_long"]),
        ("promotions --as-of 2025-01-01", "seniority", ["Senior"]),
        ("monthly-report --month 2024-07-31", "total_net", [90]),
        ("monthly-report --month 2024-07-31 --legacy", "total_net", [90, 90]),
        ("check-budget --pct 1500.004", "proposed_total_salary", [1600, None]),
        ("check-budget --pct 10 --department-id 404", "is_within_budget", [1]),
        (
            "bonus --employee-id 1 --rating 5 --as-of 2021-01-01",
            "calculated_bonus",
            [10],
        ),
        ("bonus --employee-id 1 --rating 3 --base-pct 50", "calculated_bonus", [20]),
        ("headcount", "workload_score", [0, None]),
        ("headcount --department-id 1 --legacy", "workload_score", [10]),
        (
            "headcount --department-id 404",
            "recommendation",
            ["HeadCount appears optimal"],
        ),
    ],
)
def test_query_commands_return_expected_values(
    warehouse, tmp_path, command, column, values
):
    tables = {
        DEPARTMENTS: [(1, "Depot", 1000), (2, "Yard", 1000)],
        EMPLOYEES: [employee(1, salary=100)],
        PAYROLL: [(1, 1, date(2024, 7, 1), 100, 0, 0, 10)],
        PROJECTS: [(1, 2, "Gate" * 26, "Active")],
        AUDIT_LOG: [],
    }
    warehouse.adopt(write_tables(tmp_path / "input", tables), *tables)
    output_path = tmp_path / "answer"
    assert (
        main(
            [
                *command.split(),
                "--warehouse",
                warehouse.path,
                "--output",
                str(output_path),
            ]
        )
        == 0
    )
    assert Counter(pq.read_table(output_path)[column].to_pylist()) == Counter(values)


def test_list_and_query_commands_print_results(small_dir, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(STANDARD_QUERIES)
    assert main(["query", "retention_risk", "--data", small_dir]) == 0
    assert "Low Risk" in capsys.readouterr().out


def test_validation_failure_prints_error_and_exits_nonzero(stocked, capsys):
    assert main(["adjust-salaries", "--warehouse", stocked.path, "--pct", "5000"]) == 1
    assert "pct" in capsys.readouterr().err


@pytest.mark.parametrize(
    "options", [[], ["--pct", "ten"], ["--pct", "1", "--as-of", "June"]]
)
def test_missing_or_invalid_options_are_usage_errors(options):
    with pytest.raises(SystemExit) as exc_info:
        main(["adjust-salaries", "--warehouse", "unused", *options])
    assert exc_info.value.code == 2
