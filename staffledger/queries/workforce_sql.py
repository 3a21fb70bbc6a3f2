"""DuckDB reference queries that compute the expected results of the workforce queries."""

from staffledger.queries.shared_sql import (
    GROSS,
    STAFF,
    TENURE_YEARS,
    cents,
    normalize_text,
    percent,
)


def _truncated_mean(total: str, count: str) -> str:
    scaled_mean = f"CAST({total} * 100 AS HUGEINT) * 10000 // nullif({count}, 0)"
    return f"CAST({scaled_mean} AS DECIMAL(31, 0)) * 0.000001"


def _salary_percent_rank(salary: str) -> str:
    lower_paid_count = f"rank() OVER (PARTITION BY department_id ORDER BY {salary}) - 1"
    return f"({lower_paid_count}) / greatest(count(*) OVER (PARTITION BY department_id) - 1, 1)"


def _classify_retention_risk(percent_rank: str) -> str:
    return f"""
        CASE WHEN {percent_rank} < 0.3 THEN if(in_transition, 'High Risk', 'Potential Risk')
             WHEN {percent_rank} < 0.5 AND in_transition THEN 'Medium Risk'
             ELSE 'Low Risk' END"""


_RANKED = f"""{STAFF},
    ranked AS (
        SELECT *, {_salary_percent_rank("salary")} AS salary_percentile,
               {TENURE_YEARS} * 12 + 6 - month(hire_date) AS tenure_months,
               tenure_months BETWEEN 12 AND 24 OR tenure_months BETWEEN 36 AND 48 AS in_transition
        FROM staff
    ), rated AS (
        SELECT *, {_classify_retention_risk("salary_percentile")} AS retention_risk FROM ranked
    )"""

ACTIVE_EMPLOYEES = f"""
    WITH {STAFF}
    SELECT employee_id, first_name || ' ' || last_name AS full_name, email, department_name,
           hire_date, salary
    FROM staff
"""

DEPARTMENT_PAYROLL_SUMMARY = f"""
    SELECT department_id, department_name, count(salary) AS employee_count,
           {_truncated_mean("sum(salary)", "count(salary)")} AS average_salary,
           sum(salary) AS total_salary_budget
    FROM departments LEFT JOIN (SELECT * FROM employees WHERE is_active) USING (department_id)
    GROUP BY department_id, department_name
"""

PROMOTION_ELIGIBILITY = f"""
    WITH {STAFF}
    SELECT first_name || ' ' || last_name AS full_name, department_name,
           {TENURE_YEARS} AS years_of_service,
           if({TENURE_YEARS} >= 5, 'Senior', if({TENURE_YEARS} >= 2, 'Mid-Level', 'Junior')) AS seniority,
           if({TENURE_YEARS} >= 5 AND salary < 80000, 'Eligible for Raise', 'No Action Needed')
               AS promotion_status
    FROM staff
"""

DEPARTMENT_SCORECARD = f"""
    WITH people AS (
        SELECT department_id, budget, count(salary) AS headcount,
               count(*) FILTER ({TENURE_YEARS} >= 5) AS seniors,
               count(*) FILTER ({TENURE_YEARS} BETWEEN 2 AND 4) AS mid_levels,
               count(*) FILTER ({TENURE_YEARS} < 2) AS juniors,
               coalesce(sum(salary), 0) AS total_salary
        FROM departments LEFT JOIN (SELECT * FROM employees WHERE is_active) USING (department_id)
        GROUP BY department_id, budget
    ), busy AS (
        SELECT department_id, count(*) AS projects
        FROM projects WHERE {normalize_text("status")} = 'active' GROUP BY department_id
    ), pay AS (
        SELECT department_id, sum({GROSS}) AS gross
        FROM payroll JOIN employees USING (employee_id)
        WHERE year(pay_date) = 2024 GROUP BY department_id
    )
    SELECT department_id, headcount, seniors, mid_levels, juniors, total_salary,
           CAST(total_salary AS DOUBLE) / CAST(nullif(budget, 0) AS DOUBLE) AS budget_used,
           coalesce(projects, 0) AS active_projects,
           coalesce(projects, 0) * 10 // nullif(headcount, 0) AS workload_score,
           coalesce(gross, 0) AS gross_paid
    FROM people LEFT JOIN busy USING (department_id) LEFT JOIN pay USING (department_id)
"""

RETENTION_RISK = f"""
    WITH {_RANKED}
    SELECT employee_id, first_name || ' ' || last_name AS employee_name, department_name,
           hire_date, salary,
           {_truncated_mean("sum(salary) OVER colleagues", "count(*) OVER colleagues")}
               AS dept_avg_salary,
           salary_percentile, tenure_months,
           CAST(in_transition AS INTEGER) AS in_common_transition_period, retention_risk
    FROM rated
    WINDOW colleagues AS (PARTITION BY department_id)
"""

RETENTION_RISK_AFTER_RAISE = f"""
    WITH {_RANKED},
    raised AS (
        SELECT *, if(salary < 70000, {cents(percent("salary", 115))}, salary) AS new_salary
        FROM rated
    ), ranked_again AS (
        SELECT *, {_salary_percent_rank("new_salary")} AS new_percentile FROM raised
    )
    SELECT department_id, retention_risk AS risk_before, {_classify_retention_risk("new_percentile")} AS risk_after,
           count(*) AS employees, sum(new_salary - salary) AS raise_cost
    FROM ranked_again GROUP BY ALL
"""

TOP_PERFORMERS_AT_RISK = f"""
    WITH {_RANKED},
    latest AS (
        SELECT employee_id, performance_rating FROM ratings
        QUALIFY row_number() OVER (
            PARTITION BY employee_id ORDER BY rated_on DESC, rating_id DESC
        ) = 1
    )
    SELECT department_id,
           row_number() OVER (
               PARTITION BY department_id
               ORDER BY salary_percentile >= 0.3, performance_rating DESC, salary, employee_id
           ) AS place,
           employee_id, performance_rating, salary, salary_percentile, retention_risk
    FROM rated JOIN latest USING (employee_id)
    WHERE in_transition AND salary_percentile < 0.5 AND performance_rating IN (4, 5)
    QUALIFY place <= 10
"""

SALARY_INVERSIONS = f"""
    WITH {STAFF}
    SELECT own.employee_id, own.department_id, own.salary,
           count(*) FILTER (later.salary > own.salary) AS overtaken_by,
           count(*) AS later_hires,
           CAST(max(later.salary) AS DECIMAL(38, 2)) - own.salary AS largest_gap
    FROM staff AS own
    JOIN staff AS later
        ON later.department_id = own.department_id AND later.hire_date > own.hire_date
    GROUP BY own.employee_id, own.department_id, own.salary
    HAVING overtaken_by > 0
"""

DUPLICATE_EMPLOYEE_GROUPS = f"""
    WITH RECURSIVE records AS (
        SELECT employee_id, nullif({normalize_text("email")}, '') AS email,
               {normalize_text("first_name")} AS first_name, {normalize_text("last_name")} AS last_name, hire_date
        FROM employees
    ), links AS (
        SELECT a.employee_id AS here, b.employee_id AS there
        FROM records AS a JOIN records AS b USING (email)
        UNION ALL
        SELECT a.employee_id, b.employee_id
        FROM records AS a JOIN records AS b USING (first_name, last_name, hire_date)
    ), reach(employee_id, reached) AS (
        SELECT employee_id, employee_id FROM records
        UNION
        SELECT employee_id, there FROM reach JOIN links ON here = reached
    )
    SELECT reach.employee_id, min(reached) AS group_id, count(*) AS group_size,
           count(*) FILTER (is_active) AS active_records
    FROM reach JOIN employees ON employees.employee_id = reached
    GROUP BY reach.employee_id HAVING count(*) > 1
"""

EMPLOYEE_NAME_SEARCH = f"""
    SELECT line_id,
           count(known.employee_id) OVER line AS matches,
           count(*) FILTER (known.is_active) OVER line AS active_matches,
           known.employee_id, known.department_id
    FROM (SELECT DISTINCT * FROM employee_intake) AS hire
    LEFT JOIN employees AS known
        ON {normalize_text("known.first_name")} = {normalize_text("hire.first_name")}
       AND {normalize_text("known.last_name")} = {normalize_text("hire.last_name")}
    WHERE hire.employee_id IS NULL AND hire.first_name IS NOT NULL AND hire.last_name IS NOT NULL
    WINDOW line AS (PARTITION BY line_id)
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY known.hire_date DESC, known.employee_id DESC
    ) = 1
"""

SQL_OVER_VIEWS = f"""
    WITH {_RANKED}
    SELECT department_name, retention_risk, count(*) AS employees, count(email) AS with_email,
           sum(salary) AS total_salary,
           CAST(sum(count(*)) OVER (PARTITION BY department_name) AS BIGINT) AS name_headcount
    FROM rated GROUP BY department_name, retention_risk
"""
