"""DuckDB reference SQL for the audit and access queries."""

from staffledger.queries.shared_sql import (
    MERGED_EMPLOYEES,
    REPORT_FIGURES,
    normalize_text,
)

_STATE_PATTERN = "'Salary:(-?[0-9]{1,16}[.][0-9]{2})?; Department:(-?[0-9]{1,18})?'"


def _extract_salary(column: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({column}, {_STATE_PATTERN}, 1), '') AS DECIMAL(38, 2))"


def _extract_department_id(column: str) -> str:
    return (
        f"TRY_CAST(nullif(regexp_extract({column}, {_STATE_PATTERN}, 2), '') AS BIGINT)"
    )


def _format_state(prefix: str) -> str:
    return f"""
        format('Salary:{{}}; Department:{{}}', coalesce(CAST({prefix}_salary AS VARCHAR), ''),
               coalesce(CAST({prefix}_department_id AS VARCHAR), ''))"""


AUDIT_COLUMNS = f"""
    'Employees' AS table_name, coalesce(new_employee_id, old_employee_id) AS record_id,
    if(new_employee_id IS NULL, 'DELETE', if(old_employee_id IS NULL, 'INSERT', 'UPDATE'))
        AS operation_type,
    {_format_state("old")} AS old_value, {_format_state("new")} AS new_value"""

IS_AUDITED = """
    (coalesce(old_salary, 0), coalesce(old_department_id, 0))
        <> (coalesce(new_salary, 0), coalesce(new_department_id, 0))"""

REVIEWED_REQUESTS = f"""
    grants(role_name, privileges, object_name) AS (
        VALUES ('hr_administrator', ['SELECT', 'INSERT', 'UPDATE'], 'employees'),
               ('hr_administrator', ['EXECUTE'], 'adjust_salaries'),
               ('payroll_manager', ['SELECT', 'INSERT', 'UPDATE'], 'payroll'),
               ('payroll_manager', ['EXECUTE'], 'monthly_payroll_report'),
               ('department_lead', ['SELECT'], 'department_payroll_summary')
    ), held AS (
        SELECT DISTINCT {normalize_text("user_name")} AS holder, unnest(privileges) AS held_privilege,
               object_name AS held_object
        FROM role_members JOIN grants ON grants.role_name = {normalize_text("role_members.role_name")}
    ), reviewed AS (
        SELECT *, holder IS NOT NULL AS granted
        FROM (SELECT DISTINCT * FROM access_log)
        LEFT JOIN held ON holder = {normalize_text("user_name")} AND held_object = {normalize_text("object_name")}
                      AND lower(held_privilege) = {normalize_text("privilege")}
    )"""

HISTORY = f"""
    history AS (
        SELECT audit_id, record_id AS employee_id, modified_date, old_value, new_value,
               {_extract_salary("new_value")} AS salary, {_extract_department_id("new_value")} AS department_id,
               row_number() OVER (PARTITION BY record_id ORDER BY modified_date, audit_id) AS place
        FROM audit_log
        WHERE table_name = 'Employees' AND record_id IS NOT NULL AND modified_date IS NOT NULL
          AND regexp_full_match(new_value, {_STATE_PATTERN})
    )"""

_PAYMENTS_AS_OF = f"""{HISTORY},
    payments_then AS (
        SELECT payroll.*, audit_id, salary, department_id
        FROM payroll
        LEFT JOIN history
            ON history.employee_id = payroll.employee_id AND CAST(modified_date AS DATE) <= pay_date
        QUALIFY row_number() OVER (PARTITION BY payroll_id ORDER BY place DESC) = 1
    )"""

AUDIT_EMPLOYEE_CHANGES = f"""
    WITH {MERGED_EMPLOYEES},
    pairs AS (
        SELECT earlier.employee_id AS old_employee_id, earlier.salary AS old_salary,
               earlier.department_id AS old_department_id, later.employee_id AS new_employee_id,
               later.salary AS new_salary, later.department_id AS new_department_id
        FROM employees AS earlier
        FULL JOIN merged AS later ON earlier.employee_id = later.employee_id
    )
    SELECT {AUDIT_COLUMNS} FROM pairs WHERE {IS_AUDITED}
"""

AUDIT_LOG_APPEND = f"""
    SELECT * FROM audit_log
    UNION ALL
    SELECT (SELECT coalesce(max(audit_id), 0) FROM audit_log)
               + row_number() OVER (ORDER BY change_id),
           {AUDIT_COLUMNS}, coalesce(changed_by, 'audit_job'), changed_at
    FROM (SELECT DISTINCT * FROM employee_changes) WHERE {IS_AUDITED}
"""

COMMIT_EMPLOYEE_CHANGES = f"""
    WITH judged AS (
        SELECT *, coalesce(new_employee_id, old_employee_id) AS employee_id,
               CASE WHEN new_employee_id IS NULL AND old_employee_id IS NULL THEN 'invalid'
                    WHEN new_employee_id IS NULL
                    THEN if(old_employee_id IN (SELECT payroll.employee_id FROM payroll),
                            'has_payroll', 'applied')
                    WHEN new_first_name IS NULL OR new_last_name IS NULL OR new_hire_date IS NULL
                      OR new_salary IS NULL OR length(new_first_name) > 50
                      OR length(new_last_name) > 50 OR length(new_email) > 100 THEN 'invalid'
                    WHEN new_department_id IS NOT NULL
                     AND new_department_id NOT IN (SELECT department_id FROM departments)
                    THEN 'unknown_department'
                    ELSE 'applied' END AS outcome
        FROM (SELECT DISTINCT * FROM employee_changes)
    ), states(employee_id, change_id, new_salary, new_department_id) AS (
        SELECT employee_id, NULL, salary, department_id FROM employees
        UNION ALL
        SELECT employee_id, change_id, if(new_employee_id IS NULL, NULL, new_salary),
               if(new_employee_id IS NULL, NULL, new_department_id)
        FROM judged WHERE outcome = 'applied'
    ), steps AS (
        SELECT *, lag(new_salary) OVER career AS old_salary,
               lag(new_department_id) OVER career AS old_department_id
        FROM states WINDOW career AS (PARTITION BY employee_id ORDER BY change_id NULLS FIRST)
    ), logged AS (
        SELECT change_id, {_format_state("old")} AS old_value, {_format_state("new")} AS new_value,
               (SELECT coalesce(max(audit_id), 0) FROM audit_log)
                   + row_number() OVER (ORDER BY change_id) AS audit_id
        FROM steps WHERE change_id IS NOT NULL AND {IS_AUDITED}
    )
    SELECT change_id, employee_id, outcome, audit_id, old_value, new_value,
           if(audit_id IS NULL, NULL, coalesce(changed_by, 'audit_job')) AS modified_by,
           if(audit_id IS NULL, NULL, changed_at) AS modified_date
    FROM judged LEFT JOIN logged USING (change_id)
"""

SALARY_HISTORY = f"""
    WITH {HISTORY},
    turns AS (
        SELECT * FROM history
        WINDOW timeline AS (PARTITION BY employee_id ORDER BY place)
        QUALIFY place = 1 OR salary IS DISTINCT FROM lag(salary) OVER timeline
             OR department_id IS DISTINCT FROM lag(department_id) OVER timeline
    )
    SELECT audit_id, employee_id, salary, department_id, modified_date AS valid_from,
           lead(modified_date) OVER (PARTITION BY employee_id ORDER BY place) AS valid_to
    FROM turns QUALIFY salary IS NOT NULL
"""

WORKFORCE_AS_OF = f"""
    WITH {HISTORY},
    back_then AS (
        SELECT * FROM history WHERE CAST(modified_date AS DATE) <= DATE '2023-06-30'
        QUALIFY place = max(place) OVER (PARTITION BY employee_id)
    )
    SELECT employee_id, back_then.salary, back_then.department_id, modified_date AS since,
           employees.salary AS current_salary
    FROM back_then LEFT JOIN employees USING (employee_id)
    WHERE back_then.salary IS NOT NULL
"""

HEADCOUNT_BY_MONTH = f"""
    WITH {HISTORY},
    months AS (
        SELECT number, last_day(DATE '2022-01-01' + to_months(CAST(number AS INTEGER))) AS month_end
        FROM range(-1, 30) AS numbers(number)
    ), present AS (
        SELECT employee_id, number, department_id, salary
        FROM history JOIN months ON CAST(modified_date AS DATE) <= month_end
        QUALIFY place = max(place) OVER (PARTITION BY employee_id, number) AND salary IS NOT NULL
    ), present_before AS (
        SELECT employee_id, number + 1 AS number, department_id, true AS was_there FROM present
    ), figures AS (
        SELECT department_id, number, count(salary) AS on_file, sum(salary) AS total_salary,
               count(*) FILTER (was_there IS NULL) AS arrivals,
               count(*) FILTER (salary IS NULL) AS departures
        FROM present FULL JOIN present_before USING (employee_id, number, department_id)
        GROUP BY department_id, number
    )
    SELECT department_id, month_end, coalesce(on_file, 0) AS on_file,
           coalesce(total_salary, 0) AS total_salary, coalesce(arrivals, 0) AS arrivals,
           coalesce(departures, 0) AS departures
    FROM departments JOIN months ON number >= 0 LEFT JOIN figures USING (department_id, number)
"""

DEPARTMENT_TRANSFERS = f"""
    WITH updates AS (
        SELECT DISTINCT record_id, modified_date, old_value, new_value,
               {_extract_department_id("old_value")} AS from_department_id,
               {_extract_department_id("new_value")} AS to_department_id,
               {_extract_salary("new_value")} - {_extract_salary("old_value")} AS difference
        FROM audit_log
        WHERE table_name = 'Employees' AND operation_type = 'UPDATE'
          AND record_id IS NOT NULL AND modified_date IS NOT NULL
          AND regexp_full_match(old_value, {_STATE_PATTERN}) AND regexp_full_match(new_value, {_STATE_PATTERN})
    )
    SELECT year(modified_date) AS move_year, from_department_id, to_department_id,
           count(*) AS moves, count(DISTINCT record_id) AS employees,
           sum(difference) AS salary_change
    FROM updates
    WHERE difference IS NOT NULL
      AND coalesce(from_department_id, 0) <> coalesce(to_department_id, 0)
    GROUP BY ALL
"""

AUDIT_TRAIL_GAPS = f"""
    WITH {HISTORY}
    SELECT entry.audit_id, entry.employee_id, earlier.audit_id AS previous_audit_id,
           CASE WHEN entry.place = 1 THEN 'no_insert'
                WHEN entry.old_value IS NOT DISTINCT FROM earlier.old_value
                 AND entry.new_value = earlier.new_value THEN 'logged_twice'
                ELSE 'missing_change' END AS finding,
           coalesce(earlier.new_value, 'Salary:; Department:') AS expected_value, entry.old_value
    FROM history AS entry
    LEFT JOIN history AS earlier
        ON earlier.employee_id = entry.employee_id AND earlier.place = entry.place - 1
    WHERE entry.old_value IS DISTINCT FROM expected_value
"""

AUDIT_SNAPSHOT_RECONCILIATION = f"""
    WITH {HISTORY},
    logged AS (
        SELECT employee_id, salary AS logged_salary, department_id AS logged_department_id
        FROM history QUALIFY place = max(place) OVER (PARTITION BY employee_id)
    )
    SELECT employee_id,
           CASE WHEN salary IS NOT NULL AND logged_salary IS NULL THEN 'not_logged'
                WHEN salary IS NULL AND logged_salary IS NOT NULL THEN 'not_stored'
                WHEN salary <> logged_salary THEN 'differs'
                WHEN salary = logged_salary
                 AND coalesce(department_id, 0) <> coalesce(logged_department_id, 0) THEN 'differs'
           END AS finding,
           salary, department_id, logged_salary, logged_department_id
    FROM employees FULL JOIN logged USING (employee_id)
    WHERE finding IS NOT NULL
"""

PAYROLL_BY_HISTORIC_DEPARTMENT = f"""
    WITH {_PAYMENTS_AS_OF}
    SELECT CAST(date_trunc('month', pay_date) AS DATE) AS pay_month, department_id, {REPORT_FIGURES}
    FROM payments_then GROUP BY ALL
"""

PAYROLL_SALARY_MISMATCH = f"""
    WITH {_PAYMENTS_AS_OF}
    SELECT payroll_id, employee_id, pay_date, base_salary, audit_id, salary AS salary_in_force,
           base_salary - salary AS difference
    FROM payments_then WHERE base_salary > 0 AND base_salary <> salary
"""

BACK_PAY_OWED = f"""
    WITH {HISTORY},
    months AS (
        SELECT CAST(DATE '2022-01-01' + to_months(CAST(number AS INTEGER)) AS DATE) AS pay_month
        FROM range(30) AS numbers(number)
    ), accounts AS (
        SELECT employees.employee_id, pay_month, coalesce(sum(base_salary), 0) AS base_paid,
               coalesce(max(pay_date) FILTER (base_salary > 0), last_day(pay_month)) AS due_on
        FROM employees JOIN months ON pay_month > last_day(hire_date)
        LEFT JOIN payroll ON payroll.employee_id = employees.employee_id
                         AND date_trunc('month', pay_date) = pay_month
        WHERE is_active GROUP BY employees.employee_id, pay_month
    )
    SELECT employee_id, pay_month, arg_max_null(salary, place) AS salary_due, base_paid,
           salary_due - base_paid AS shortfall
    FROM accounts JOIN history USING (employee_id) WHERE CAST(modified_date AS DATE) <= due_on
    GROUP BY employee_id, pay_month, base_paid HAVING shortfall > 0
"""

OVERDUE_RAISES = f"""
    WITH {HISTORY},
    steps AS (
        SELECT employee_id, CAST(modified_date AS DATE) AS logged_on, place, salary AS logged,
               salary > lag(salary) OVER (PARTITION BY employee_id ORDER BY place) AS is_raise
        FROM history WHERE salary IS NOT NULL AND modified_date < DATE '2024-07-01'
    )
    SELECT employee_id, department_id, salary, max(logged_on) FILTER (is_raise) AS last_raise_on,
           date_diff('month', coalesce(last_raise_on, min(logged_on)), DATE '2024-06-30')
               AS months_waited,
           arg_max(logged, place) AS logged_salary, salary > logged_salary AS unlogged_raise
    FROM employees JOIN steps USING (employee_id) WHERE is_active
    GROUP BY employee_id, department_id, salary HAVING months_waited >= 15
"""

ACCESS_REVIEW = f"""
    WITH {REVIEWED_REQUESTS}
    SELECT request_id, requested_at, user_name, privilege, object_name, granted FROM reviewed
"""

UNUSED_GRANTS = f"""
    WITH {REVIEWED_REQUESTS}
    SELECT holder AS user_name, held_privilege AS privilege, held_object AS object_name,
           count(request_id) AS earlier_uses, max(requested_at) AS last_used
    FROM held LEFT JOIN reviewed USING (holder, held_privilege, held_object)
    GROUP BY holder, held_privilege, held_object
    HAVING count(*) FILTER (requested_at >= TIMESTAMP '2024-08-01 00:00:00') = 0
"""

UNAUTHORIZED_EMPLOYEE_CHANGES = f"""
    WITH administrators AS (
        SELECT {normalize_text("user_name")} FROM role_members
        WHERE {normalize_text("role_name")} = 'hr_administrator'
    )
    SELECT audit_id, record_id, operation_type, modified_by, modified_date,
           CASE WHEN modified_by IS NULL THEN 'unknown_user'
                WHEN {normalize_text("modified_by")} NOT IN (FROM administrators)
                THEN 'not_hr_administrator'
                WHEN operation_type = 'DELETE' THEN 'delete_not_granted' END AS reason
    FROM audit_log
    WHERE table_name = 'Employees' AND operation_type IN ('INSERT', 'UPDATE', 'DELETE')
      AND reason IS NOT NULL
"""
