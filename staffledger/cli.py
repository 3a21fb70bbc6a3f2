"""Run workforce and payroll jobs on Spark."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import fields
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staffledger.errors import StaffLedgerError
from staffledger.models import anomalies, attrition, expected_salary, forecast
from staffledger.operators import (
    bonuses,
    budgets,
    headcount,
    payroll_reports,
    quality,
    staff,
)
from staffledger.operators.raises import RaiseTerms
from staffledger.plans import (
    consolidation,
    layouts,
    loads,
    merges,
    migration,
    month_end,
    reports,
    salaries,
    setup,
    views,
)
from staffledger.queries.catalog import STANDARD_QUERIES
from staffledger.session import build_session
from staffledger.sources import schemas
from staffledger.sources.parquet import read_feed, read_table, verify_schemas
from staffledger.sources.warehouse import Warehouse
from staffledger.streaming import access, employees, history, payroll


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None


def _parse_date(text: str) -> date:
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a day written YYYY-MM-DD"
        ) from None


def _parse_json_row(text: str) -> dict[str, object]:
    with suppress(ValueError):
        if isinstance(row := json.loads(text, parse_float=str), dict):
            return row
    raise argparse.ArgumentTypeError(f"{text!r} is not a JSON object")


_CORE_TABLES = {table.name: table for table in schemas.CORE_TABLES}
_JOURNALS = {
    journal.table: journal
    for journal in (
        employees.LIVE_EMPLOYEES,
        employees.BUDGET_STATUS,
        history.LIVE_SALARY_HISTORY,
        payroll.LIVE_PAYROLL_REPORT,
        access.DENIED_ACCESS_ALERTS,
        access.UNEXPLAINED_CHANGES,
    )
}
_ARGUMENTS = {
    "name": {
        "choices": STANDARD_QUERIES,
        "metavar": "NAME",
        "help": "see the list command",
    },
    "text": {"help": "a Spark SQL query"},
    "table": {"help": "a table of the warehouse"},
    "core_table": {"choices": _CORE_TABLES},
    "rows": {
        "type": _parse_json_row,
        "nargs": "+",
        "help": "JSON objects from column name to value",
    },
    "--data": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "--warehouse": {"required": True, "help": "folder that the jobs commit to"},
    "--output": {
        "help": "new folder for the whole result as Parquet (default: show a preview)"
    },
    "--user": {"help": "name for the audit log (default: whoever runs the job)"},
    "--as-of": {
        "type": _parse_date,
        "help": "day on which tenure is measured (default: today)",
    },
    "--month": {"type": _parse_date, "required": True, "help": "any day of the month"},
    "--months": {
        "type": int,
        "default": 3,
        "choices": range(1, 13),
        "help": "default: 3",
    },
    "--pay-date": {
        "type": _parse_date,
        "required": True,
        "help": "also selects the year of the ratings",
    },
    "--pct": {
        "type": _parse_decimal,
        "required": True,
        "help": "the raise; 10 means ten percent",
    },
    "--department-id": {"type": int, "help": "only this department (default: all)"},
    "--employee-id": {"type": int, "required": True},
    "--rating": {"type": int, "required": True, "help": "from 1 to 5"},
    "--base-pct": {
        "type": _parse_decimal,
        "help": "bonus percentage for a rating of 3 (default: 5)",
    },
    "--legacy": {
        "action": "store_true",
        "help": "use the legacy rules, to reconcile a migration",
    },
    "--max-adjustment": {
        "type": _parse_decimal,
        "help": "cap on one person's increase",
    },
    "--min-salary": {
        "type": _parse_decimal,
        "help": "give the low-pay raise to salaries below this",
    },
    "--max-salary": {
        "type": _parse_decimal,
        "help": "give the high-pay raise to salaries above this",
    },
    "--tenure-years": {
        "type": int,
        "help": "give the long-service raise from this tenure on",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "redo all months, not just those with new pay",
    },
    "--call-id": {"help": "a name that makes the call take effect only once"},
    "--every": {
        "help": 'keep running at an interval such as "1 minute" (default: catch up, stop)'
    },
    "--files-per-batch": {
        "type": int,
        "help": "largest number of new files in a micro-batch",
    },
}
_LOAD_ARGS = ("--data", "--warehouse")
_STREAM_ARGS = (*_LOAD_ARGS, "--every", "--files-per-batch")
_RAISE_ARGS = tuple(f"--{field.name.replace('_', '-')}" for field in fields(RaiseTerms))


class CommandContext:
    """Parsed options and table access for a single CLI invocation."""

    def __init__(self, options: argparse.Namespace) -> None:
        self.options = options

    @property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def terms(self) -> RaiseTerms:
        return RaiseTerms(
            **{
                field.name: getattr(self.options, field.name)
                for field in fields(RaiseTerms)
            }
        )

    def input(self, table: schemas.Table) -> DataFrame:
        """Read an input table after validating its schema."""
        verify_schemas(self.spark, self.options.data, table)
        return read_table(self.spark, self.options.data, table)

    def stored(self, *tables: schemas.Table) -> list[DataFrame]:
        """Read the given tables from the latest warehouse snapshot."""
        return self.warehouse.snapshot().read_all(*tables)

    def request(self, **values: object) -> DataFrame:
        """Build a single-row request DataFrame from the given column values."""
        return self.spark.range(1).select(
            *(lit(v).alias(name) for name, v in values.items())
        )

    def feed(self, table: schemas.Table) -> DataFrame:
        """Read an input table as a stream."""
        return read_feed(
            self.spark, self.options.data, table, self.options.files_per_batch
        )


Handler = Callable[[CommandContext], DataFrame | None]
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("list")
def _list(run: CommandContext) -> None:
    """List the standard queries."""
    for name, query in STANDARD_QUERIES.items():
        print(f"{name:32}{query.__doc__}")


@_command("query", "name", "--data", "--output")
def _query(run: CommandContext) -> DataFrame:
    """Run a standard query over an input directory."""
    return STANDARD_QUERIES[run.options.name](run.spark, run.options.data)


@_command("sql", "text", "--warehouse", "--as-of", "--output")
def _sql(run: CommandContext) -> DataFrame:
    """Run a SQL query over the warehouse tables, streaming outputs and standard views."""
    snapshot = run.warehouse.snapshot()
    table_names = {
        schemas.EMPLOYEES.name,
        schemas.DEPARTMENTS.name,
        *snapshot.table_names,
    }
    tables = {name: snapshot.read(name) for name in table_names}
    journals = [journal for name, journal in _JOURNALS.items() if snapshot.has(name)]
    tables |= {journal.name: journal.current(snapshot) for journal in journals}
    return views.run_sql(tables, run.options.text, run.options.as_of)


@_command("setup", *_LOAD_ARGS)
def _setup(run: CommandContext) -> None:
    """Validate the five core tables and copy them into the warehouse."""
    setup.set_up_tables(run.warehouse, run.options.data)


@_command("migrate", *_LOAD_ARGS, "--output")
def _migrate(run: CommandContext) -> DataFrame:
    """Initialize a warehouse with the core table rows that satisfy all constraints."""
    return migration.migrate_stored_tables(
        run.spark, run.options.data, run.options.warehouse
    )


@_command("check", "--warehouse", "--output")
def _check(run: CommandContext) -> DataFrame:
    """List the core table rows that violate a constraint."""
    return quality.find_constraint_violations(
        dict(zip(_CORE_TABLES, run.stored(*schemas.CORE_TABLES)))
    )


@_command("insert", "core_table", "rows", "--warehouse", "--user")
def _insert(run: CommandContext) -> None:
    """Atomically insert a few rows into a core table with auto-incremented ids."""
    table = _CORE_TABLES[run.options.core_table]
    setup.insert_values(run.warehouse, table, run.options.rows, run.options.user)


@_command("compact", "table", "--warehouse")
def _compact(run: CommandContext) -> None:
    """Compact a table's small files or a stream's journal."""
    with run.warehouse.transaction() as transaction:
        if run.options.table in _JOURNALS:
            _JOURNALS[run.options.table].compact(transaction)
        else:
            transaction.compact(run.options.table)


@_command("arrange", "--warehouse")
def _optimize_layout(run: CommandContext) -> None:
    """Optimize the storage layout: payroll by month, and a copy of employees by name."""
    layouts.store_payroll_by_month(run.warehouse)
    layouts.store_employees_by_name(run.warehouse)


@_command("load-payroll", *_LOAD_ARGS)
def _load_payroll(run: CommandContext) -> None:
    """Load new payroll records and quarantine invalid ones."""
    loads.load_payroll(run.warehouse, run.input(schemas.PAYROLL_INTAKE))


@_command("load-payroll-batches", *_LOAD_ARGS)
def _load_payroll_batches(run: CommandContext) -> None:
    """Load each new payroll batch atomically."""
    loads.load_payroll_batches(run.warehouse, run.input(schemas.PAYROLL_INTAKE))


@_command("load-hires", *_LOAD_ARGS, "--user")
def _load_hires(run: CommandContext) -> None:
    """Load and audit the new hires."""
    loads.load_new_hires(
        run.warehouse, run.input(schemas.EMPLOYEE_INTAKE), run.options.user
    )


@_command("merge-corrections", *_LOAD_ARGS, "--user")
def _merge_corrections(run: CommandContext) -> None:
    """Apply and audit the new corrections to employees."""
    intake_df = run.input(schemas.EMPLOYEE_INTAKE)
    merges.merge_employee_corrections(run.warehouse, intake_df, run.options.user)


@_command("merge-changes", *_LOAD_ARGS, "--user")
def _merge_changes(run: CommandContext) -> None:
    """Merge the change feed into employees as is, and log it in the same commit."""
    changes_df = run.input(schemas.EMPLOYEE_CHANGES)
    merges.merge_and_log_changes(run.warehouse, changes_df, run.options.user)


@_command("commit-changes", *_LOAD_ARGS, "--user")
def _commit_changes(run: CommandContext) -> None:
    """Apply and audit valid employee changes, and quarantine those that violate a constraint."""
    changes_df = run.input(schemas.EMPLOYEE_CHANGES)
    merges.commit_employee_changes(run.warehouse, changes_df, run.options.user)


@_command("consolidate-duplicates", *_LOAD_ARGS, "--user")
def _consolidate_duplicates(run: CommandContext) -> None:
    """Merge duplicate employee records, along with their payments and ratings."""
    warehouse = run.warehouse.adopt(run.options.data, schemas.RATINGS)
    consolidation.consolidate_duplicate_employees(warehouse, run.options.user)


@_command("post-bonuses", *_LOAD_ARGS, "--pay-date", "--output")
def _post_bonuses(run: CommandContext) -> DataFrame:
    """Add the year's bonuses to payroll, once per employee."""
    return loads.post_bonuses(
        run.warehouse, run.input(schemas.RATINGS), run.options.pay_date
    )


@_command(
    "adjust-salaries", "--warehouse", *_RAISE_ARGS, "--as-of", "--user", "--call-id"
)
def _adjust_salaries(run: CommandContext) -> None:
    """Apply and audit one raise."""
    options = run.options
    salaries.adjust_salaries(
        run.warehouse, run.terms, options.as_of, options.user, options.call_id
    )


@_command(
    "raise-within-budgets",
    "--warehouse",
    "--pct",
    "--max-adjustment",
    "--user",
    "--call-id",
)
def _raise_within_budgets(run: CommandContext) -> None:
    """Apply and audit a raise in the departments that would stay within budget."""
    options = run.options
    salaries.raise_within_budgets(
        run.warehouse,
        options.pct,
        options.max_adjustment,
        options.user,
        options.call_id,
    )


@_command("apply-raise-requests", *_LOAD_ARGS, "--as-of", "--user")
def _apply_raise_requests(run: CommandContext) -> None:
    """Apply and audit pending raise requests."""
    requests_df = run.input(schemas.RAISE_REQUESTS)
    salaries.apply_raise_requests(
        run.warehouse, requests_df, run.options.as_of, run.options.user
    )


@_command("month-end", *_LOAD_ARGS, "--month", *_RAISE_ARGS, "--user", "--output")
def _month_end(run: CommandContext) -> DataFrame:
    """Run the month-end close: load payroll, report, apply the raise and summarize."""
    options = run.options
    return month_end.month_end_run(
        run.spark,
        options.data,
        options.warehouse,
        options.month,
        run.terms,
        options.user,
    )


@_command("monthly-report", "--warehouse", "--month", "--legacy", "--output")
def _monthly_report(run: CommandContext) -> DataFrame:
    """Report one month's payroll by department."""
    tables = run.stored(schemas.PAYROLL, schemas.EMPLOYEES, schemas.DEPARTMENTS)
    if run.options.legacy:
        return payroll_reports.legacy_monthly_payroll_report(*tables, run.options.month)
    return payroll_reports.monthly_payroll_report(*tables, run.options.month)


@_command("promotions", "--warehouse", "--as-of", "--output")
def _promotions(run: CommandContext) -> DataFrame:
    """Report each employee's seniority and raise eligibility."""
    tables = run.stored(schemas.EMPLOYEES, schemas.DEPARTMENTS)
    return staff.promotion_eligibility(*tables, run.options.as_of)


@_command("check-budget", "--warehouse", "--pct", "--department-id", "--output")
def _check_budget(run: CommandContext) -> DataFrame:
    """Check a proposed raise against the budget of one or all departments."""
    employees_df, departments_df = run.stored(schemas.EMPLOYEES, schemas.DEPARTMENTS)
    department_id = run.options.department_id
    selected_df = (
        departments_df
        if department_id is None
        else run.request(department_id=department_id)
    )
    pct = lit(run.options.pct).alias("pct")
    requests_df = selected_df.select(
        "department_id", pct, lit(None).alias("request_id")
    )
    return budgets.budget_compliance(requests_df, employees_df, departments_df).drop(
        "request_id"
    )


@_command(
    "bonus",
    "--warehouse",
    "--employee-id",
    "--rating",
    "--base-pct",
    "--as-of",
    "--output",
)
def _bonus(run: CommandContext) -> DataFrame:
    """Calculate an employee's bonus for a given rating."""
    options = run.options
    rating_df = run.request(
        rating_id=None,
        employee_id=options.employee_id,
        performance_rating=options.rating,
        base_pct=options.base_pct,
    )
    bonus_df = bonuses.performance_bonus(
        rating_df, *run.stored(schemas.EMPLOYEES), options.as_of
    )
    return bonus_df.drop("rating_id")


@_command("headcount", "--warehouse", "--department-id", "--legacy", "--output")
def _headcount(run: CommandContext) -> DataFrame:
    """Recommend increasing, maintaining or reducing headcount for one or all departments."""
    tables = run.stored(schemas.EMPLOYEES, schemas.DEPARTMENTS, schemas.PROJECTS)
    department_id = run.options.department_id
    requests_df = (
        None if department_id is None else run.request(department_id=department_id)
    )
    if run.options.legacy:
        return headcount.legacy_optimal_headcount(*tables, requests_df)
    return headcount.optimal_headcount(*tables, requests_df)


@_command("refresh-report", "--warehouse", "--rebuild")
def _refresh_report(run: CommandContext) -> None:
    """Refresh the stored payroll report covering all months."""
    reports.refresh_payroll_report(run.warehouse, run.options.rebuild)


@_command("pay-statements", "--warehouse")
def _pay_statements(run: CommandContext) -> None:
    """Write annual pay statements for all employees."""
    reports.write_pay_statements(run.warehouse)


@_command("salary-history", "--warehouse")
def _salary_history(run: CommandContext) -> None:
    """Rebuild the salary history from the audit log."""
    reports.write_salary_history(run.warehouse)


@_command("score-attrition", "--warehouse", "--as-of")
def _score_attrition(run: CommandContext) -> None:
    """Train the attrition model and score every employee."""
    attrition.run_attrition_model(run.warehouse, run.options.as_of)


@_command("score-salaries", "--warehouse", "--as-of")
def _score_salaries(run: CommandContext) -> None:
    """Train the expected salary model and flag underpaid employees."""
    expected_salary.run_expected_salary_model(run.warehouse, run.options.as_of)


@_command("score-payments", "--warehouse")
def _score_payments(run: CommandContext) -> None:
    """Compute anomaly scores for payments."""
    anomalies.run_anomaly_scores(run.warehouse)


@_command("forecast", "--warehouse", "--month", "--months")
def _forecast(run: CommandContext) -> None:
    """Forecast each department's gross pay, starting from the given month."""
    forecast.run_payroll_forecast(run.warehouse, run.options.month, run.options.months)


@_command("stream-audit", *_STREAM_ARGS, "--user")
def _stream_audit(run: CommandContext) -> None:
    """Write audit entries from the change stream."""
    changes_df = run.feed(schemas.EMPLOYEE_CHANGES)
    options = run.options
    employees.audit_changes(
        run.warehouse, changes_df, options.user, options.every
    ).awaitTermination()


@_command("stream-history", *_STREAM_ARGS, "--user")
def _stream_history(run: CommandContext) -> None:
    """Update the audit log and salary history from the change stream."""
    changes_df = run.feed(schemas.EMPLOYEE_CHANGES)
    options = run.options
    warehouse = run.warehouse.adopt(options.data, schemas.AUDIT_LOG)
    history.track_salary_history(
        warehouse, changes_df, options.user, options.every
    ).awaitTermination()


@_command("stream-employees", *_STREAM_ARGS)
def _stream_employees(run: CommandContext) -> None:
    """Maintain a replica of the employees table from the change stream."""
    changes_df = run.feed(schemas.EMPLOYEE_CHANGES)
    warehouse = run.warehouse.adopt(run.options.data, schemas.EMPLOYEES)
    employees.mirror_employees(
        warehouse, changes_df, run.options.every
    ).awaitTermination()


@_command("stream-budgets", *_STREAM_ARGS)
def _stream_budgets(run: CommandContext) -> None:
    """Update each department's budget status from the change stream."""
    changes_df = run.feed(schemas.EMPLOYEE_CHANGES)
    warehouse = run.warehouse.adopt(
        run.options.data, schemas.EMPLOYEES, schemas.DEPARTMENTS
    )
    employees.track_budget_status(
        warehouse, changes_df, run.options.every
    ).awaitTermination()


@_command("stream-payroll", *_STREAM_ARGS)
def _stream_payroll(run: CommandContext) -> None:
    """Update monthly totals from the stream of payroll records."""
    intake_df = run.feed(schemas.PAYROLL_INTAKE)
    warehouse = run.warehouse.adopt(
        run.options.data, schemas.EMPLOYEES, schemas.DEPARTMENTS
    )
    payroll.report_payroll(warehouse, intake_df, run.options.every).awaitTermination()


@_command("stream-denials", *_STREAM_ARGS)
def _stream_denials(run: CommandContext) -> None:
    """Alert on repeated requests that a user's roles do not authorize."""
    tables = run.feed(schemas.ACCESS_LOG), run.input(schemas.ROLE_MEMBERS)
    query = access.alert_on_denied_access(
        run.warehouse, *tables, every=run.options.every
    )
    query.awaitTermination()


@_command("stream-unexplained", *_STREAM_ARGS)
def _stream_unexplained(run: CommandContext) -> None:
    """Track changes that have no matching request in the access log."""
    feeds = run.feed(schemas.EMPLOYEE_CHANGES), run.feed(schemas.ACCESS_LOG)
    access.find_unexplained_changes(
        run.warehouse, *feeds, run.options.every
    ).awaitTermination()


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` (default: ``sys.argv[1:]``) and return the exit code."""
    parser = argparse.ArgumentParser(prog="staffledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    options = parser.parse_args(argv)
    try:
        result_df = options.handler(CommandContext(options))
        if result_df is not None and options.output:
            result_df.write.parquet(options.output)
        elif result_df is not None:
            result_df.show(truncate=False)
    except (StaffLedgerError, AnalysisException) as error:
        print(f"staffledger: {error}", file=sys.stderr)
        return 1
    return 0
