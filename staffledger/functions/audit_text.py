"""The audit log's text for an employee's state, such as ``Salary:512.50; Department:7``.

A null shows as nothing, so someone who is not on file reads ``Salary:; Department:``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, nullif, substring_index

from staffledger.functions.money import MONEY

# Table name and field prefixes used in employee audit entries.
AUDITED_TABLE = "Employees"
_SALARY_PREFIX = "Salary:"
_DEPARTMENT_PREFIX = "; Department:"

EMPTY_STATE = _SALARY_PREFIX + _DEPARTMENT_PREFIX
_STATE_PATTERN = rf"^{_SALARY_PREFIX}(-?[0-9]{{1,16}}\.[0-9]{{2}})?{_DEPARTMENT_PREFIX}(-?[0-9]{{1,18}})?\z"


def format_state(salary: Column, department_id: Column) -> Column:
    """Format a salary and department id as an audit log state string."""
    parts = (
        lit(_SALARY_PREFIX),
        salary.cast(MONEY),
        lit(_DEPARTMENT_PREFIX),
        department_id,
    )
    return concat_ws("", *(part.cast("string") for part in parts))


def is_well_formed(text: Column) -> Column:
    """Return whether ``text`` fully matches the state format. Manual entries may not."""
    return text.rlike(_STATE_PATTERN)


def extract_salary(text: Column) -> Column:
    """Return the salary from a well-formed state string, or null if the employee has no record."""
    return _extract_last_value(substring_index(text, ";", 1)).try_cast(MONEY)


def extract_department_id(text: Column) -> Column:
    """Return the department id from a well-formed state string, or null if it has none."""
    return _extract_last_value(text).try_cast("bigint")


def _extract_last_value(text: Column) -> Column:
    return nullif(substring_index(text, ":", -1), lit(""))
