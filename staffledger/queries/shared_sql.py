"""DuckDB SQL fragments shared by the reference queries.

The reference queries deliberately use naive algorithms, such as pairwise counts and step-by-step
recursion, so that they share no optimizations with the Spark code they validate.
"""

from __future__ import annotations


def percent(amount: str, pct: object) -> str:
    """Return SQL for ``pct`` percent of an amount, without rounding."""
    return f"(CAST({amount} AS DECIMAL(26, 2)) * ({pct}) * 0.01)"


def cents(amount: str) -> str:
    """Return SQL that rounds an amount to cents, half away from zero."""
    return f"CAST(round({amount}, 2) AS DECIMAL(38, 2))"


def apply_capped_raise(salary: str, pct: object, cap: object) -> str:
    """Return SQL for a salary after a percentage raise, with the increase limited to ``cap``."""
    return cents(f"{salary} + least({percent(salary, pct)}, {cap})")


def normalize_text(text: str) -> str:
    """Return SQL that lowercases a string and trims trailing spaces."""
    return f"lower(rtrim({text}, ' '))"


def budget_status(total_salary: str) -> str:
    """Return SQL that classifies ``total_salary`` against the ``budget`` column."""
    return f"""
        CASE WHEN {total_salary} > {percent("budget", 90)} THEN 'Warning: Exceeds 90% of Budget'
             WHEN {total_salary} > {percent("budget", 80)} THEN 'Caution: Exceeds 80% of Budget'
             ELSE 'Within Safe Limits' END"""


def parse_date(text: str) -> str:
    """Return SQL that parses a ``YYYY-MM-DD`` string as a date, or null if it is invalid."""
    return f"""
        CASE WHEN regexp_full_match(trim({text}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND trim({text}, ' ') NOT LIKE '0000%'
             THEN TRY_CAST(trim({text}, ' ') AS DATE) END"""


def is_numeric(text: str) -> str:
    """Return SQL that checks whether a string is a plain decimal number."""
    return f"regexp_full_match(trim({text}, ' '), '-?[0-9]+([.][0-9]+)?')"


def parse_amount(text: str) -> str:
    """Return SQL that parses a string as a monetary amount, or null if it is invalid."""
    return f"""
        CASE WHEN {is_numeric(text)}
             THEN TRY_CAST(TRY_CAST(trim({text}, ' ') AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) END"""


def is_omitted(column: str) -> str:
    """Return SQL that checks whether a column was omitted from an intake line."""
    return f"({column} IS NULL AND coalesce(list_contains(omitted, '{column}'), false))"


TENURE_YEARS = "(2024 - year(hire_date))"

STAFF = """
    staff AS (
        SELECT * FROM employees JOIN departments USING (department_id) WHERE is_active
    )"""

PAYMENTS_WITH_DEPARTMENT = """
    placed AS (
        SELECT *, CAST(date_trunc('month', pay_date) AS DATE) AS pay_month
        FROM payroll JOIN employees USING (employee_id) JOIN departments USING (department_id)
    )"""

REPORT_FIGURES = """
    count(DISTINCT employee_id) AS employees_paid,
    sum(CAST(base_salary AS DECIMAL(38, 2)) + bonus) AS total_gross,
    sum(CAST(deductions AS DECIMAL(38, 2)) + tax) AS total_deductions,
    sum(CAST(base_salary AS DECIMAL(38, 2)) + bonus - deductions - tax) AS total_net"""

GROSS = "(CAST(base_salary AS DECIMAL(38, 2)) + coalesce(bonus, 0))"
NET = f"({GROSS} - coalesce(deductions, 0) - tax)"

PAYROLL_LINES = f"""
    lines AS (
        SELECT line_id, batch_id, employee_id,
               {parse_date("sent.pay_date")} AS pay_date,
               {parse_amount("sent.base_salary")} AS base_salary,
               CASE WHEN {is_omitted("bonus")} THEN 0 ELSE {parse_amount("sent.bonus")} END AS bonus,
               CASE WHEN {is_omitted("deductions")} THEN 0
                    ELSE {parse_amount("sent.deductions")} END AS deductions,
               {parse_amount("sent.tax")} AS tax,
               CASE WHEN sent.pay_date IS NULL OR sent.base_salary IS NULL OR sent.tax IS NULL
                    THEN 'missing'
                    WHEN {parse_date("sent.pay_date")} IS NULL
                      OR {parse_amount("sent.base_salary")} IS NULL
                      OR {parse_amount("sent.tax")} IS NULL
                      OR (sent.bonus IS NOT NULL AND {parse_amount("sent.bonus")} IS NULL)
                      OR (sent.deductions IS NOT NULL AND {parse_amount("sent.deductions")} IS NULL)
                    THEN 'bad_value'
                    WHEN employee_id IS NOT NULL
                     AND employee_id NOT IN (SELECT employee_id FROM employees)
                    THEN 'unknown_employee'
                    ELSE 'loaded' END AS outcome
        FROM (SELECT DISTINCT * FROM payroll_intake) AS sent
    )"""

MERGED_EMPLOYEES = """
    deciding AS (
        SELECT *, coalesce(new_employee_id, old_employee_id) AS concerned
        FROM employee_changes
        WHERE coalesce(new_employee_id, old_employee_id) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY concerned ORDER BY change_id DESC) = 1
    ), merged AS (
        SELECT *, CAST(NULL AS BIGINT) AS last_change_id
        FROM employees WHERE employee_id NOT IN (SELECT concerned FROM deciding)
        UNION ALL
        SELECT new_employee_id, new_first_name, new_last_name, new_email, new_hire_date,
               new_department_id, new_salary, new_is_active, change_id
        FROM deciding WHERE new_employee_id IS NOT NULL
    )"""

RATING_BONUSES = f"""
    earned AS (
        SELECT *, {TENURE_YEARS} AS years,
               CASE WHEN performance_rating BETWEEN 2 AND 5
                    THEN {cents(percent("salary", "coalesce(base_pct, 5) + points"))}
                    ELSE 0 END AS share
        FROM ratings
        LEFT JOIN employees USING (employee_id)
        LEFT JOIN (VALUES (5, 5), (4, 2.5), (3, 0), (2, -2)) AS scale(performance_rating, points)
            USING (performance_rating)
    ), weighted AS (
        SELECT *, {percent("salary", 20)} AS bonus_limit,
               round(share * CASE WHEN years >= 10 THEN 1.2 WHEN years >= 5 THEN 1.1
                                  WHEN years >= 2 THEN 1.05 ELSE 1.0 END, 2) AS unlimited
        FROM earned
    ), rating_bonuses AS (
        SELECT *, {cents("if(unlimited > bonus_limit, bonus_limit, unlimited)")} AS bonus
        FROM weighted
    ), yearly_bonuses AS (
        SELECT * FROM rating_bonuses WHERE year(rated_on) = 2024 AND salary IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY employee_id ORDER BY rated_on DESC, rating_id DESC
        ) = 1
    )"""
