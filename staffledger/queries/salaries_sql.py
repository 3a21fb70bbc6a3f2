"""DuckDB SQL equivalents of the salary queries."""

from staffledger.queries.shared_sql import (
    PAYROLL_LINES,
    REPORT_FIGURES,
    STAFF,
    TENURE_YEARS,
    budget_status,
    apply_capped_raise,
    cents,
    percent,
)

_RAISED_DEPARTMENT = f"""
    raised AS (
        SELECT *, if(is_active AND department_id = 1, {apply_capped_raise("salary", 10, 10000)}, salary)
                      AS new_salary
        FROM employees
    )"""

_RAISE_PCT = """
    CASE WHEN min_salary IS NOT NULL THEN 15 WHEN max_salary IS NOT NULL THEN 2
         WHEN tenure_years IS NOT NULL THEN pct + 2 ELSE pct END"""

# Salary after applying a raise request. The request's department_id must be aliased as only_in.
_ADJUSTED_SALARY = f"""
    CASE WHEN NOT coalesce(is_active AND (only_in IS NULL OR department_id = only_in), false)
           OR salary >= min_salary OR salary <= max_salary OR {TENURE_YEARS} < tenure_years THEN salary
         WHEN {percent("salary", "pct")} > max_adjustment THEN {cents("salary")} + max_adjustment
         ELSE {cents(percent("salary", f"100 + {_RAISE_PCT}"))} END"""

ADJUST_SALARIES = f"""
    WITH {_RAISED_DEPARTMENT}
    SELECT * EXCLUDE (new_salary) REPLACE (new_salary AS salary) FROM raised
"""

ENHANCED_SALARY_ADJUSTMENT = f"""
    WITH calls AS (
        SELECT *, 5 AS pct,
               unnest(['cap', 'low_pay', 'high_pay', 'tenure']) AS scenario,
               unnest([4500, 3000, 5000, NULL]) AS max_adjustment,
               unnest([NULL, 70000, NULL, NULL]) AS min_salary,
               unnest([NULL, NULL, 90000, NULL]) AS max_salary,
               unnest([NULL, NULL, NULL, 5]) AS tenure_years,
               unnest([NULL, NULL, NULL, 1]) AS only_in
        FROM employees
    )
    SELECT scenario, employee_id, salary AS old_salary, {_ADJUSTED_SALARY} AS new_salary
    FROM calls
"""

VALIDATED_WRITE = f"""
    WITH steps AS (
        SELECT employee_id, salary,
               if(is_active, {apply_capped_raise("salary", 3, 2500)}, salary) AS after_first,
               if(is_active, {cents(percent("after_first", 102))}, salary) AS after_third
        FROM employees
    )
    SELECT employee_id, after_third AS salary,
           CAST(after_first <> steps.salary AS BIGINT) + CAST(after_third <> after_first AS BIGINT)
               AS audit_rows
    FROM steps
"""

BUDGET_GATED_RAISE = f"""
    WITH {STAFF},
    proposals AS (
        SELECT department_id, budget, sum(salary) AS current_total, sum(proposed) AS proposed_total,
               count(*) FILTER (proposed <> salary) AS would_change
        FROM (SELECT *, {apply_capped_raise("salary", 10, 10000)} AS proposed FROM staff)
        GROUP BY department_id, budget
    )
    SELECT department_id, current_total, proposed_total,
           {budget_status("proposed_total")} AS budget_status,
           proposed_total <= budget AS applied,
           if(applied, would_change, 0) AS salaries_changed,
           if(applied, proposed_total, current_total) AS final_total
    FROM proposals
"""

APPLY_RAISE_REQUESTS = f"""
    WITH RECURSIVE requests AS (
        SELECT * RENAME (department_id AS only_in) FROM raise_requests WHERE pct IS NOT NULL
    ), queue AS (
        SELECT * EXCLUDE (salary),
               row_number() OVER (PARTITION BY employee_id ORDER BY request_id) AS place
        FROM employees JOIN requests ON only_in IS NULL OR only_in = department_id
    ), played AS (
        SELECT employee_id, CAST(0 AS BIGINT) AS step, {cents("salary")} AS salary,
               CAST(NULL AS BIGINT) AS changed_by
        FROM employees
        UNION ALL
        SELECT played.employee_id, place, {_ADJUSTED_SALARY},
               CASE WHEN {_ADJUSTED_SALARY} <> salary THEN request_id END
        FROM played JOIN queue ON queue.employee_id = played.employee_id AND place = step + 1
    )
    SELECT employee_id, arg_min(salary, step) AS old_salary, arg_max(salary, step) AS new_salary,
           count(changed_by) AS changes, max(changed_by) AS last_request_id
    FROM played GROUP BY employee_id
"""

MONTH_END_RUN = f"""
    WITH {PAYROLL_LINES}, {_RAISED_DEPARTMENT},
    report AS (
        SELECT department_id, {REPORT_FIGURES}
        FROM (SELECT * FROM payroll UNION ALL BY NAME SELECT * FROM lines WHERE outcome = 'loaded')
        JOIN employees USING (employee_id)
        WHERE pay_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-31'
        GROUP BY department_id
    ), people AS (
        SELECT department_id, count(*) FILTER (new_salary <> salary) AS changed,
               count(*) AS headcount, sum(new_salary) AS total_salary
        FROM raised WHERE is_active GROUP BY department_id
    )
    SELECT department_id, coalesce(employees_paid, 0) AS employees_paid, total_net,
           coalesce(changed, 0) AS salaries_changed, coalesce(headcount, 0) AS employee_count,
           total_salary
    FROM departments LEFT JOIN report USING (department_id) LEFT JOIN people USING (department_id)
"""
