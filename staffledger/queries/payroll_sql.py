"""DuckDB SQL equivalents of the payroll queries."""

from staffledger.queries.shared_sql import (
    GROSS,
    NET,
    PAYROLL_LINES,
    PAYMENTS_WITH_DEPARTMENT,
    REPORT_FIGURES,
    normalize_text,
)

_PAY_MONTH = "CAST(date_trunc('month', pay_date) AS DATE)"

MONTHLY_PAYROLL_REPORT = f"""
    WITH {PAYMENTS_WITH_DEPARTMENT}
    SELECT department_id, department_name, {REPORT_FIGURES}
    FROM placed WHERE pay_month = DATE '2023-11-01'
    GROUP BY department_id, department_name
    ORDER BY lower(department_name), department_id
"""

MONTHLY_PAYROLL_REPORT_LITERAL = f"""
    WITH company AS (
        SELECT {REPORT_FIGURES}
        FROM payroll JOIN employees USING (employee_id)
        WHERE {_PAY_MONTH} = DATE '2023-11-01' AND department_id IS NOT NULL
    )
    SELECT department_id, department_name, company.*
    FROM departments JOIN company ON employees_paid > 0
    ORDER BY lower(department_name), department_id
"""

REFRESH_PAYROLL_REPORT = f"""
    WITH {PAYROLL_LINES},
    added AS (
        SELECT * FROM lines WHERE outcome = 'loaded'
    ), report AS (
        SELECT {_PAY_MONTH} AS pay_month, department_id, {REPORT_FIGURES}
        FROM (SELECT * FROM payroll UNION ALL BY NAME SELECT * FROM added)
        JOIN employees USING (employee_id) JOIN departments USING (department_id)
        GROUP BY ALL
    )
    SELECT *, pay_month IN (SELECT {_PAY_MONTH} FROM added) AS refreshed FROM report
"""

PAYROLL_ROLLUP = f"""
    WITH {PAYMENTS_WITH_DEPARTMENT},
    located AS (
        SELECT * REPLACE ({normalize_text("location")} AS location), year(pay_date) AS pay_year FROM placed
    )
    SELECT CASE grouping(pay_year, location, department_id)
               WHEN 0 THEN 'department' WHEN 1 THEN 'location' WHEN 3 THEN 'year' ELSE 'all'
           END AS total_level,
           pay_year, location, department_id, {REPORT_FIGURES}
    FROM located
    GROUP BY ROLLUP (pay_year, location, department_id)
    HAVING count(*) > 0
"""

PAYROLL_MONTH_OVER_MONTH = f"""
    WITH {PAYMENTS_WITH_DEPARTMENT},
    this_month AS (
        SELECT department_id, employee_id, pay_month, sum({GROSS}) AS paid_now
        FROM placed GROUP BY ALL
    ), prior_month AS (
        SELECT department_id, employee_id, CAST(pay_month + INTERVAL 1 MONTH AS DATE) AS pay_month,
               paid_now AS paid_before
        FROM this_month
    )
    SELECT department_id, pay_month,
           coalesce(sum(paid_now), 0) AS gross, coalesce(sum(paid_before), 0) AS prior_gross,
           coalesce(sum(paid_now) FILTER (paid_before IS NULL), 0) AS from_starters,
           coalesce(-sum(paid_before) FILTER (paid_now IS NULL), 0) AS from_stoppers,
           coalesce(sum(paid_now - paid_before), 0) AS from_continuing
    FROM this_month FULL JOIN prior_month USING (department_id, employee_id, pay_month)
    WHERE pay_month <= (SELECT max({_PAY_MONTH}) FROM payroll)
    GROUP BY department_id, pay_month
"""

PAYROLL_YEAR_TO_DATE = f"""
    SELECT payroll_id, employee_id, pay_date, sum({GROSS}) OVER so_far AS ytd_gross,
           sum(tax) OVER so_far AS ytd_tax, sum({NET}) OVER so_far AS ytd_net
    FROM payroll WHERE employee_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY employee_id, year(pay_date) ORDER BY pay_date, payroll_id)
"""

ANNUAL_PAY_STATEMENTS = f"""
    SELECT employee_id, year(pay_date) AS pay_year, first_name || ' ' || last_name AS full_name,
           count(*) AS payments, count(DISTINCT month(pay_date)) AS months_paid,
           sum(base_salary) AS total_base, sum(coalesce(bonus, 0)) AS total_bonus,
           sum(coalesce(deductions, 0)) AS total_deductions, sum(tax) AS total_tax,
           sum({NET}) AS total_net,
           CAST(sum(tax) AS DOUBLE) / CAST(nullif(sum({GROSS}), 0) AS DOUBLE) AS tax_rate
    FROM payroll JOIN employees USING (employee_id) GROUP BY ALL
"""

PARTITIONED_LAYOUT = f"""
    SELECT {_PAY_MONTH} AS pay_month, count(*) AS payments,
           count(DISTINCT employee_id) AS employees,
           min(payroll_id) AS first_payroll_id, max(payroll_id) AS last_payroll_id,
           sum(base_salary) AS total_base
    FROM payroll GROUP BY ALL
"""

PAYROLL_REPORT_RECONCILIATION = f"""
    SELECT {_PAY_MONTH} AS pay_month,
           CASE WHEN hire_date IS NULL THEN 'no_employee' WHEN budget IS NULL THEN 'no_department'
                WHEN bonus IS NULL OR deductions IS NULL THEN 'null_amount'
                ELSE 'reported' END AS category,
           count(*) AS payments, sum({NET}) AS net
    FROM payroll LEFT JOIN employees USING (employee_id) LEFT JOIN departments USING (department_id)
    GROUP BY ALL
"""

DUPLICATE_PAYMENTS = f"""
    SELECT payroll_id, min(payroll_id) OVER alike AS original_id, employee_id, pay_date,
           count(*) OVER alike AS copies, {NET} AS net
    FROM payroll WHERE employee_id IS NOT NULL
    WINDOW alike AS (PARTITION BY employee_id, pay_date, base_salary, bonus, deductions, tax)
    QUALIFY payroll_id <> original_id
"""

MISSED_PAYMENTS = f"""
    WITH due AS (
        SELECT employee_id, number, CAST(DATE '2022-01-01' + to_months(number) AS DATE) AS pay_month
        FROM (SELECT *, CAST(unnest(range(30)) AS INTEGER) AS number FROM employees WHERE is_active)
        WHERE pay_month > last_day(hire_date)
    ), paid AS (
        SELECT employee_id, {_PAY_MONTH} AS pay_month FROM payroll WHERE base_salary > 0
    ), missed AS (
        SELECT *, number - row_number() OVER (PARTITION BY employee_id ORDER BY number) AS run
        FROM due ANTI JOIN paid USING (employee_id, pay_month)
    )
    SELECT employee_id, min(pay_month) AS first_month, max(pay_month) AS last_month,
           CAST(count(*) AS INTEGER) AS months
    FROM missed GROUP BY employee_id, run
"""

PAYMENTS_OUTSIDE_EMPLOYMENT = f"""
    SELECT employee_id,
           CASE WHEN hire_date IS NULL THEN 'unknown_employee'
                WHEN pay_date < hire_date THEN 'before_hire'
                WHEN is_active IS NOT TRUE AND pay_date >= DATE '2024-06-01' THEN 'not_active'
           END AS reason,
           count(*) AS payments, min(pay_date) AS first_pay_date, max(pay_date) AS last_pay_date,
           sum({GROSS}) AS gross
    FROM payroll LEFT JOIN employees USING (employee_id)
    WHERE employee_id IS NOT NULL AND reason IS NOT NULL
    GROUP BY ALL
"""
