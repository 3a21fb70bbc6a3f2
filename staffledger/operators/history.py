"""Salary and department history, reconstructed by parsing the audit log.

The history consists of employee audit entries that have an employee id, a timestamp and a
well-formed new value. Each employee's entries are ordered by timestamp and then by audit id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    inline,
    lag,
    last_day,
    lit,
    sequence,
    struct,
    to_date,
    when,
    year,
)

from staffledger.functions.audit_text import (
    AUDITED_TABLE,
    EMPTY_STATE,
    extract_department_id,
    is_well_formed,
    extract_salary,
)
from staffledger.functions.conditions import is_true
from staffledger.functions.dates import month_count, month_diff
from staffledger.functions.money import TOTAL, coalesce_zero, total
from staffledger.operators.ordering import with_previous
from staffledger.operators.skew import transform_by_key_class

_EMPLOYEE_KEY = ["employee_id"]
_ORDER_COLUMNS = ["modified_date", "audit_id"]


def build_employee_history(audit_log: DataFrame) -> DataFrame:
    """Return valid entries with ``salary`` and ``department_id`` parsed from the new value."""
    new_value = col("new_value")
    valid_entries = _filter_dated_entries(audit_log).filter(is_well_formed(new_value))
    return valid_entries.select(
        "audit_id",
        col("record_id").alias("employee_id"),
        "modified_date",
        "modified_by",
        "old_value",
        new_value,
        extract_salary(new_value).alias("salary"),
        extract_department_id(new_value).alias("department_id"),
    )


def find_invalid_entries(audit_log: DataFrame) -> DataFrame:
    """Return the employee audit entries excluded from the history, each with its ``reason``."""
    reason = (
        when(col("record_id").isNull(), "no_employee")
        .when(col("modified_date").isNull(), "no_time")
        .when(~is_true(is_well_formed(col("new_value"))), "unreadable_value")
    )
    entries = audit_log.filter(col("table_name") == AUDITED_TABLE)
    return entries.withColumn("reason", reason).filter(col("reason").isNotNull())


def get_latest_states(history: DataFrame, *periods: Column) -> DataFrame:
    """Return the latest entry per employee, or per employee and period."""
    entry = struct(*_ORDER_COLUMNS, "salary", "department_id")
    latest = history.groupBy(*_EMPLOYEE_KEY, *periods).agg(F.max(entry).alias("entry"))
    return latest.select("*", "entry.*").drop("entry")


def salary_history(audit_log: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of salary and department. A deletion only closes a period."""
    periods = _apply_per_employee(
        audit_log, ["salary", "department_id"], with_period_ends
    )
    return periods.select(
        "audit_id", "employee_id", "salary", "department_id", "valid_from", "valid_to"
    )


def with_period_ends(
    entries: DataFrame, heavy: bool, order: Sequence[str] = _ORDER_COLUMNS
) -> DataFrame:
    """Return the entries that start a period in each employee's ``order``, with validity bounds."""
    state = struct("salary", "department_id")
    entries = with_previous(entries, _EMPLOYEE_KEY, order, "before", state, heavy)
    changes = entries.filter(~state.eqNullSafe(col("before"))).drop("before")
    reverse_order = [desc(name) for name in order]
    return (
        with_previous(
            changes,
            _EMPLOYEE_KEY,
            reverse_order,
            "valid_to",
            col("modified_date"),
            heavy,
        )
        .filter(col("salary").isNotNull())
        .withColumnRenamed("modified_date", "valid_from")
    )


def audit_trail_gaps(audit_log: DataFrame) -> DataFrame:
    """Find entries whose old value differs from the previous new value, with the likely cause."""

    def with_previous_entry(entries: DataFrame, heavy: bool) -> DataFrame:
        entry = struct("audit_id", "old_value", "new_value")
        return with_previous(
            entries, _EMPLOYEE_KEY, _ORDER_COLUMNS, "before", entry, heavy
        )

    previous = col("before")
    old = col("old_value")
    new = col("new_value")
    expected = coalesce(previous["new_value"], lit(EMPTY_STATE))
    finding = (
        when(previous.isNull(), "no_insert")
        .when(
            old.eqNullSafe(previous["old_value"]) & (new == previous["new_value"]),
            "logged_twice",
        )
        .otherwise("missing_change")
    )
    return (
        _apply_per_employee(audit_log, ["old_value", "new_value"], with_previous_entry)
        .filter(~old.eqNullSafe(expected))
        .select(
            "audit_id",
            "employee_id",
            previous["audit_id"].alias("previous_audit_id"),
            finding.alias("finding"),
            expected.alias("expected_value"),
            old,
        )
    )


def overdue_raises(
    audit_log: DataFrame, employees: DataFrame, as_of: date, months: int
) -> DataFrame:
    """Find active employees with no logged raise for at least ``months`` months up to ``as_of``.

    For employees who never had a raise, months count from their first logged salary.
    ``unlogged_raise`` flags those whose current salary exceeds the last one logged by ``as_of``,
    and who therefore may not be overdue.
    """

    def with_previous_salary(entries: DataFrame, heavy: bool) -> DataFrame:
        salary_entries = entries.filter(
            col("salary").isNotNull() & _is_on_or_before(lit(as_of))
        )
        return with_previous(
            salary_entries,
            _EMPLOYEE_KEY,
            _ORDER_COLUMNS,
            "before",
            col("salary"),
            heavy,
        )

    entry_date = to_date("modified_date")
    last_raise = F.max(when(col("salary") > col("before"), entry_date))
    months_waited = month_diff(coalesce(last_raise, F.min(entry_date)), lit(as_of))
    overdue = (
        _apply_per_employee(audit_log, ["salary"], with_previous_salary)
        .groupBy(*_EMPLOYEE_KEY)
        .agg(
            last_raise.alias("last_raise_on"),
            months_waited.alias("months_waited"),
            F.max(struct(*_ORDER_COLUMNS, "salary"))["salary"].alias("logged_salary"),
        )
        .filter(col("months_waited") >= months)
    )
    active = employees.filter("is_active").select(
        "employee_id", "department_id", "salary"
    )
    unlogged_raise = col("salary") > col("logged_salary")
    return active.join(overdue, "employee_id").withColumn(
        "unlogged_raise", unlogged_raise
    )


def workforce_as_of(audit_log: DataFrame, employees: DataFrame, day: date) -> DataFrame:
    """Return a snapshot of salaries and departments at the end of ``day``, with current salary."""
    current_salaries = employees.select(
        "employee_id", col("salary").alias("current_salary")
    )
    return (
        get_latest_states(
            build_employee_history(audit_log).filter(_is_on_or_before(lit(day)))
        )
        .filter(col("salary").isNotNull())
        .select(
            "employee_id",
            "salary",
            "department_id",
            col("modified_date").alias("since"),
        )
        .join(current_salaries, "employee_id", "left")
    )


def audit_snapshot_reconciliation(
    audit_log: DataFrame, employees: DataFrame
) -> DataFrame:
    """Find employees whose stored state differs from their latest state in the audit log."""
    logged = get_latest_states(build_employee_history(audit_log)).select(
        "employee_id",
        col("salary").alias("logged_salary"),
        col("department_id").alias("logged_department_id"),
    )
    salary = col("salary")
    logged_salary = col("logged_salary")
    department_differs = coalesce_zero("department_id") != coalesce_zero(
        "logged_department_id"
    )
    finding = (
        when(salary.isNull(), when(logged_salary.isNotNull(), "not_stored"))
        .when(logged_salary.isNull(), "not_logged")
        .when((salary != logged_salary) | department_differs, "differs")
    )
    return (
        employees.join(logged, "employee_id", "full")
        .select(
            "employee_id",
            finding.alias("finding"),
            salary,
            "department_id",
            logged_salary,
            "logged_department_id",
        )
        .filter(col("finding").isNotNull())
    )


def department_transfers(audit_log: DataFrame) -> DataFrame:
    """Aggregate transfers by year and department pair. Duplicate entries count once."""
    old, new = col("old_value"), col("new_value")
    transfers = _filter_dated_entries(audit_log).filter(
        (col("operation_type") == "UPDATE")
        & is_well_formed(old)
        & is_well_formed(new)
        & (
            coalesce_zero(extract_department_id(old))
            != coalesce_zero(extract_department_id(new))
        )
        & extract_salary(old).isNotNull()
        & extract_salary(new).isNotNull()
    )
    return (
        transfers.select("record_id", "modified_date", old, new)
        .distinct()
        .groupBy(
            year("modified_date").alias("move_year"),
            extract_department_id(old).alias("from_department_id"),
            extract_department_id(new).alias("to_department_id"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("record_id").alias("employees"),
            total(extract_salary(new) - extract_salary(old)).alias("salary_change"),
        )
    )


def headcount_by_month(
    audit_log: DataFrame, departments: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute month-end headcount, total salary and turnover for every department.

    To avoid generating a row per employee per month, each change becomes a negative delta for the
    old department and a positive delta for the new one. Running sums of the deltas give the totals.
    """
    start_month = lit(first_month)
    # Month index -1 covers everything before the first month.
    month = greatest(month_diff(start_month, "modified_date"), lit(-1)).alias("month")
    history = build_employee_history(audit_log).filter(
        _is_on_or_before(last_day(lit(last_month)))
    )
    monthly_deltas = (
        _build_state_deltas(get_latest_states(history, month))
        .groupBy("department_id", "month")
        .agg(
            F.sum("people").alias("people"),
            F.sum(col("people") * col("salary")).alias("salaries"),
            count_if(col("moved") & (col("people") > 0)).alias("arrivals"),
            count_if(col("moved") & (col("people") < 0)).alias("departures"),
        )
    )
    months = sequence(lit(-1), lit(month_count(first_month, last_month) - 1))
    running_window = Window.partitionBy("department_id").orderBy("month")
    return (
        departments.select("department_id", explode(months).alias("month"))
        .join(monthly_deltas, ["department_id", "month"], "left")
        .select(
            "department_id",
            last_day(add_months(start_month, "month")).alias("month_end"),
            coalesce_zero(F.sum("people").over(running_window)).alias("on_file"),
            coalesce_zero(F.sum("salaries").over(running_window))
            .cast(TOTAL)
            .alias("total_salary"),
            coalesce_zero("arrivals").alias("arrivals"),
            coalesce_zero("departures").alias("departures"),
        )
        .filter(col("month_end") >= start_month)
    )


def _build_state_deltas(month_end_states: DataFrame) -> DataFrame:
    """Emit headcount deltas per month-end state: -1 for the previous state, +1 for the new one."""
    employee_window = Window.partitionBy(*_EMPLOYEE_KEY).orderBy("month")
    department_id = when(col("salary").isNotNull(), col("department_id"))
    state = struct(department_id.alias("department_id"), "salary")
    before, after = col("before"), col("after")
    deltas = array(
        before.withField("people", lit(-1)), after.withField("people", lit(1))
    )
    return (
        month_end_states.withColumns(
            {"before": lag(state).over(employee_window), "after": state}
        )
        .withColumn(
            "moved", ~before["department_id"].eqNullSafe(after["department_id"])
        )
        .select("month", "moved", inline(deltas))
        .filter(col("department_id").isNotNull())
    )


def _filter_dated_entries(audit_log: DataFrame) -> DataFrame:
    entries = audit_log.filter(col("table_name") == AUDITED_TABLE)
    return entries.filter(
        col("record_id").isNotNull() & col("modified_date").isNotNull()
    )


def _is_on_or_before(day: Column) -> Column:
    return col("modified_date") < date_add(day, 1).cast("timestamp_ntz")


def _apply_per_employee(
    audit_log: DataFrame,
    columns: list[str],
    transform: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    entries = build_employee_history(audit_log).select(
        *_EMPLOYEE_KEY, *_ORDER_COLUMNS, *columns
    )
    raw_keys = audit_log.select(col("record_id").alias("employee_id")).dropna()
    return transform_by_key_class(entries, "employee_id", transform, weigh=raw_keys)
