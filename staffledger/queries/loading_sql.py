"""DuckDB SQL equivalents of the loading queries."""

from staffledger.functions.money import MONEY
from staffledger.queries.shared_sql import (
    MERGED_EMPLOYEES,
    PAYROLL_LINES,
    RATING_BONUSES,
    parse_amount,
    parse_date,
    normalize_text,
    is_omitted,
    is_numeric,
)
from staffledger.queries.workforce_sql import DUPLICATE_EMPLOYEE_GROUPS
from staffledger.sources.schemas import CORE_TABLES, TEXT

_LAST_PAYROLL_ID = "(SELECT coalesce(max(payroll_id), 0) FROM payroll)"

_EMPLOYEE_LINES = f"""
    names AS (
        SELECT {normalize_text("department_name")} AS name, count(*) AS matched,
               min(department_id) AS least_id
        FROM departments GROUP BY ALL
    ), lines AS (
        SELECT sent.*, coalesce(matched, 0) AS matched,
               CASE WHEN matched = 1 THEN least_id END AS department_id,
               {parse_date("hire_date")} AS hired, {parse_amount("salary")} AS pay,
               coalesce(length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 100
                        OR (hire_date IS NOT NULL AND hired IS NULL)
                        OR (salary IS NOT NULL AND pay IS NULL), false) AS has_bad_value
        FROM (SELECT DISTINCT * FROM employee_intake) AS sent
        LEFT JOIN names ON name = {normalize_text("department_name")}
    )"""


def _select_violations(table: str, column: str, rule: str, condition: str) -> str:
    return f"""
        SELECT DISTINCT '{table}' AS table_name, {rule} AS rule, '{column}' AS column_name,
               line_id AS record_id
        FROM {table} WHERE {condition}"""


def _select_invalid_dates(table: str, column: str) -> str:
    parse_failed = f"{column} IS NOT NULL AND {parse_date(column)} IS NULL"
    return _select_violations(table, column, "'bad_date'", parse_failed)


def _select_invalid_amounts(table: str, column: str) -> str:
    rule = f"if({is_numeric(column)}, 'overflow', 'bad_amount')"
    parse_failed = f"{column} IS NOT NULL AND {parse_amount(column)} IS NULL"
    return _select_violations(table, column, rule, parse_failed)


def _select_duplicate_keys(table: str, key: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, 'primary_key' AS rule, '{key}' AS column_name,
               {key} AS record_id, count(*) AS occurrences
        FROM {table} GROUP BY {key} HAVING count(*) > 1"""


def _select_orphans(table: str, key: str, column: str, parent_table: str) -> str:
    return f"""
        SELECT DISTINCT '{table}' AS table_name, 'foreign_key' AS rule, '{column}' AS column_name,
               {key} AS record_id, {column} AS missing_id
        FROM {table} ANTI JOIN {parent_table} USING ({column}) WHERE {column} IS NOT NULL"""


def _apply_correction(column: str, intake_column: str, value_column: str) -> str:
    from_clause = f"""
        FROM accepted WHERE accepted.employee_id = stored.employee_id AND NOT {is_omitted(intake_column)}"""
    latest_value = (
        f"SELECT accepted.{value_column} {from_clause} ORDER BY line_id DESC LIMIT 1"
    )
    return f"if(EXISTS (SELECT 1 {from_clause}), ({latest_value}), stored.{column}) AS {column}"


TYPED_SCAN = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({field.name} IS NULL) AS null_count,
           CAST({f"sum({field.name})" if field.type == MONEY else "NULL"} AS DECIMAL(38, 2))
               AS total,
           CAST({f"max(length({field.name}))" if field.type == TEXT else "NULL"} AS INTEGER)
               AS max_length
    FROM {table.name}""" for table in CORE_TABLES for field in table.fields)

INSERT_WITH_DEFAULTS = f"""
    WITH {PAYROLL_LINES}
    SELECT * EXCLUDE (batch_id, outcome) FROM lines WHERE outcome NOT IN ('missing', 'bad_value')
"""

INSERT_WITH_LOOKUP = f"""
    WITH {_EMPLOYEE_LINES}
    SELECT line_id, department_name, department_id, matched AS departments_matched FROM lines
"""

ASSIGN_IDENTITY = f"""
    WITH {PAYROLL_LINES}
    SELECT line_id, {_LAST_PAYROLL_ID} + row_number() OVER (ORDER BY line_id) AS payroll_id
    FROM lines WHERE outcome = 'loaded'
"""

CHECK_NOT_NULL = " UNION ALL ".join(
    [
        *(
            _select_violations(
                "employee_intake",
                column,
                "'not_null'",
                f"{column} IS NULL AND (employee_id IS NULL OR NOT {is_omitted(column)})",
            )
            for column in ("first_name", "last_name", "hire_date", "salary")
        ),
        *(
            _select_violations(
                "payroll_intake", column, "'not_null'", f"{column} IS NULL"
            )
            for column in ("pay_date", "base_salary", "tax")
        ),
    ]
)

CHECK_TYPE_BOUNDS = " UNION ALL ".join(
    [
        _select_violations(
            "employee_intake", "first_name", "'too_long'", "length(first_name) > 50"
        ),
        _select_violations(
            "employee_intake", "last_name", "'too_long'", "length(last_name) > 50"
        ),
        _select_violations(
            "employee_intake", "email", "'too_long'", "length(email) > 100"
        ),
        _select_invalid_dates("employee_intake", "hire_date"),
        _select_invalid_amounts("employee_intake", "salary"),
        _select_invalid_dates("payroll_intake", "pay_date"),
        _select_invalid_amounts("payroll_intake", "base_salary"),
        _select_invalid_amounts("payroll_intake", "bonus"),
        _select_invalid_amounts("payroll_intake", "deductions"),
        _select_invalid_amounts("payroll_intake", "tax"),
    ]
)

CHECK_UNIQUE = f"""
    {_select_duplicate_keys("employee_intake", "line_id")}
    UNION ALL {_select_duplicate_keys("payroll_intake", "line_id")}
    UNION ALL {_select_duplicate_keys("employee_changes", "change_id")}
    UNION ALL
    SELECT 'employees', 'unique', 'email', employee_id,
           count(*) OVER (PARTITION BY {normalize_text("email")}) AS sharing
    FROM employees QUALIFY sharing > 1
"""

CHECK_FOREIGN_KEYS = f"""
    {_select_orphans("employees", "employee_id", "department_id", "departments")}
    UNION ALL {_select_orphans("payroll", "payroll_id", "employee_id", "employees")}
    UNION ALL {_select_orphans("payroll_intake", "line_id", "employee_id", "employees")}
"""

_STORED_VALUE_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, if({field.name} IS NULL, 'not_null', 'too_long') AS rule,
           '{field.name}' AS column_name, {table.key} AS record_id
    FROM {table.name}
    WHERE ({field.required} AND {field.name} IS NULL)
       OR length(CAST({field.name} AS VARCHAR)) > {field.max_length or "NULL"}"""
    for table in CORE_TABLES
    for field in table.fields
)

_STORED_DUPLICATE_KEYS = " UNION ALL ".join(
    _select_duplicate_keys(table.name, table.key) for table in CORE_TABLES
)

CHECK_STORED_TABLES = f"""
    {_STORED_VALUE_VIOLATIONS}
    UNION ALL
    SELECT table_name, rule, column_name, record_id
    FROM ({_STORED_DUPLICATE_KEYS} UNION ALL ({CHECK_UNIQUE}) UNION ALL ({CHECK_FOREIGN_KEYS}))
    WHERE table_name IN {tuple(table.name for table in CORE_TABLES)}
"""

LOAD_PAYROLL = f"""
    WITH {PAYROLL_LINES}
    SELECT line_id, outcome,
           {_LAST_PAYROLL_ID} + row_number() OVER (ORDER BY line_id) AS payroll_id,
           employee_id, pay_date, base_salary, bonus, deductions, tax
    FROM lines WHERE outcome = 'loaded'
    UNION ALL BY NAME
    SELECT line_id, outcome FROM lines WHERE outcome <> 'loaded'
"""

LOAD_PAYROLL_BATCHES = f"""
    WITH {PAYROLL_LINES},
    batches AS (
        SELECT batch_id, count(*) AS lines, count(*) FILTER (outcome <> 'loaded') AS bad_lines
        FROM lines GROUP BY batch_id
    ), committed AS (
        SELECT batch_id, base_salary,
               {_LAST_PAYROLL_ID} + row_number() OVER (ORDER BY batch_id, line_id) AS payroll_id
        FROM lines JOIN batches USING (batch_id) WHERE bad_lines = 0
    )
    SELECT batch_id, lines, bad_lines, if(bad_lines = 0, 'committed', 'rolled_back') AS outcome,
           min(payroll_id) AS first_payroll_id, max(payroll_id) AS last_payroll_id,
           sum(base_salary) AS total_base
    FROM batches LEFT JOIN committed USING (batch_id) GROUP BY ALL
"""

LOAD_NEW_HIRES = f"""
    WITH {_EMPLOYEE_LINES},
    checked AS (
        SELECT *, CASE WHEN first_name IS NULL OR last_name IS NULL OR hire_date IS NULL
                         OR salary IS NULL THEN 'missing'
                       WHEN has_bad_value THEN 'bad_value'
                       WHEN matched > 1 THEN 'ambiguous_department' END AS fault
        FROM lines WHERE employee_id IS NULL
    ), decided AS (
        SELECT *, CASE WHEN fault IS NOT NULL THEN fault
                       WHEN line_id > min(line_id) OVER (PARTITION BY fault, {normalize_text("email")})
                         OR EXISTS (
                                SELECT 1 FROM employees
                                WHERE {normalize_text("employees.email")}
                                    IS NOT DISTINCT FROM {normalize_text("checked.email")}
                            ) THEN 'duplicate_email'
                       ELSE 'loaded' END AS outcome
        FROM checked
    )
    SELECT line_id, outcome,
           (SELECT coalesce(max(employee_id), 0) FROM employees)
               + row_number() OVER (ORDER BY line_id) AS employee_id,
           first_name, last_name, email, hired AS hire_date, department_id, pay AS salary,
           if({is_omitted("is_active")}, true, is_active) AS is_active
    FROM decided WHERE outcome = 'loaded'
    UNION ALL BY NAME
    SELECT line_id, outcome FROM decided WHERE outcome <> 'loaded'
"""

POST_BONUSES_TO_PAYROLL = f"""
    WITH {RATING_BONUSES}
    SELECT {_LAST_PAYROLL_ID} + row_number() OVER (ORDER BY employee_id) AS payroll_id, employee_id,
           DATE '2024-06-30' AS pay_date,
           0.00 AS base_salary, bonus, 0.00 AS deductions, 0.00 AS tax
    FROM yearly_bonuses WHERE bonus > 0
"""

MERGE_EMPLOYEE_CHANGES = (
    f"WITH {MERGED_EMPLOYEES} SELECT * EXCLUDE (last_change_id) FROM merged"
)

MERGE_EMPLOYEE_CORRECTIONS = f"""
    WITH {_EMPLOYEE_LINES},
    accepted AS (
        SELECT * FROM lines
        WHERE NOT has_bad_value AND matched <= 1
          AND (first_name IS NOT NULL OR {is_omitted("first_name")})
          AND (last_name IS NOT NULL OR {is_omitted("last_name")})
          AND (hire_date IS NOT NULL OR {is_omitted("hire_date")})
          AND (salary IS NOT NULL OR {is_omitted("salary")})
    )
    SELECT employee_id,
           {_apply_correction("first_name", "first_name", "first_name")},
           {_apply_correction("last_name", "last_name", "last_name")},
           {_apply_correction("email", "email", "email")},
           {_apply_correction("hire_date", "hire_date", "hired")},
           {_apply_correction("department_id", "department_name", "department_id")},
           {_apply_correction("salary", "salary", "pay")},
           {_apply_correction("is_active", "is_active", "is_active")}
    FROM employees AS stored
"""

MIGRATE_STORED_TABLES = f"""
    WITH judged_departments AS (
        SELECT department_id, budget,
               if(department_name IS NULL OR budget IS NULL OR length(department_name) > 100
                  OR length(location) > 100, 'invalid', 'migrated') AS outcome
        FROM departments
    ), placed AS (
        SELECT employee_id, salary, {normalize_text("email")} AS address,
               CASE WHEN first_name IS NULL OR last_name IS NULL OR hire_date IS NULL
                      OR salary IS NULL OR length(first_name) > 50 OR length(last_name) > 50
                      OR length(email) > 100 THEN 'invalid'
                    WHEN department_id IS NOT NULL AND outcome IS NULL THEN 'orphan'
                    WHEN outcome <> 'migrated' THEN 'parent_rejected' END AS fault
        FROM employees LEFT JOIN judged_departments USING (department_id)
    ), judged_employees AS (
        SELECT employee_id, salary,
               coalesce(fault, if(row_number() OVER claims > 1, 'duplicate_email', 'migrated'))
                   AS outcome
        FROM placed WINDOW claims AS (PARTITION BY fault, address ORDER BY employee_id)
    ), judged(table_name, outcome, amount) AS (
        SELECT 'departments', outcome, budget FROM judged_departments
        UNION ALL SELECT 'employees', outcome, salary FROM judged_employees
        UNION ALL
        SELECT 'payroll',
               CASE WHEN pay_date IS NULL OR base_salary IS NULL OR tax IS NULL THEN 'invalid'
                    WHEN employee_id IS NOT NULL AND outcome IS NULL THEN 'orphan'
                    WHEN outcome <> 'migrated' THEN 'parent_rejected' ELSE 'migrated' END,
               base_salary
        FROM payroll LEFT JOIN judged_employees USING (employee_id)
        UNION ALL
        SELECT 'projects',
               if(length(project_name) > 100 OR length(status) > 50, 'invalid', 'migrated'), NULL
        FROM projects
        UNION ALL
        SELECT 'audit_log',
               if(length(table_name) > 128 OR length(operation_type) > 10
                  OR length(modified_by) > 128, 'invalid', 'migrated'), NULL
        FROM audit_log
    )
    SELECT table_name, outcome, count(*) AS row_count, sum(amount) AS total FROM judged GROUP BY ALL
"""

CONSOLIDATE_DUPLICATE_EMPLOYEES = f"""
    WITH fates AS (
        SELECT employee_id AS record_id,
               first_value(employee_id) OVER (
                   PARTITION BY coalesce(group_id, employee_id)
                   ORDER BY is_active IS NOT TRUE, employee_id
               ) AS survivor_id
        FROM employees LEFT JOIN ({DUPLICATE_EMPLOYEE_GROUPS}) USING (employee_id)
    ), holdings AS (
        SELECT survivor_id,
               (SELECT count(*) FROM payroll WHERE employee_id = record_id) AS paid,
               (SELECT count(*) FROM ratings WHERE employee_id = record_id) AS rated,
               (SELECT sum(base_salary) FROM payroll WHERE employee_id = record_id) AS base
        FROM fates
    )
    SELECT survivor_id AS employee_id, count(*) AS records, CAST(sum(paid) AS BIGINT) AS payments,
           CAST(sum(rated) AS BIGINT) AS ratings, coalesce(sum(base), 0) AS total_base
    FROM holdings GROUP BY survivor_id
"""
