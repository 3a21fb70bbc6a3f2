"""DuckDB reference queries for the final output tables of the streaming jobs."""

from staffledger.queries.audit_sql import (
    AUDIT_COLUMNS,
    HISTORY,
    IS_AUDITED,
    REVIEWED_REQUESTS,
)
from staffledger.queries.shared_sql import (
    MERGED_EMPLOYEES,
    PAYROLL_LINES,
    REPORT_FIGURES,
    budget_status,
    normalize_text,
)

AUDIT_STREAM = f"""
    SELECT DISTINCT change_id, {AUDIT_COLUMNS} FROM employee_changes WHERE {IS_AUDITED}
"""

STREAM_EMPLOYEE_UPSERT = f"WITH {MERGED_EMPLOYEES} SELECT * FROM merged"

STREAM_BUDGET_STATUS = f"""
    WITH changes AS (
        SELECT DISTINCT * FROM employee_changes
    ), bookings AS (
        SELECT department_id, 1 AS people, salary FROM employees WHERE is_active
        UNION ALL SELECT old_department_id, -1, -old_salary FROM changes WHERE old_is_active
        UNION ALL SELECT new_department_id, 1, new_salary FROM changes WHERE new_is_active
    )
    SELECT department_id, CAST(coalesce(sum(people), 0) AS BIGINT) AS employee_count,
           coalesce(sum(salary), 0) AS total_salary,
           {budget_status("total_salary")} AS budget_status
    FROM departments LEFT JOIN bookings USING (department_id)
    GROUP BY department_id, budget
"""

STREAM_SALARY_HISTORY = f"""
    WITH {HISTORY},
    entries AS (
        SELECT 'audit_log' AS source_table, audit_id AS source_id, employee_id, salary,
               department_id, history.modified_date AS valid_from, modified_by
        FROM history JOIN audit_log USING (audit_id)
        UNION
        SELECT 'employee_changes', change_id, coalesce(new_employee_id, old_employee_id),
               new_salary, new_department_id, changed_at, coalesce(changed_by, 'audit_job')
        FROM employee_changes
        WHERE coalesce(new_employee_id, old_employee_id) IS NOT NULL AND {IS_AUDITED}
    ), turns AS (
        SELECT *, row_number() OVER career AS place FROM entries
        WINDOW career AS (
            PARTITION BY employee_id ORDER BY valid_from, source_table <> 'audit_log', source_id
        )
        QUALIFY place = 1 OR salary IS DISTINCT FROM lag(salary) OVER career
             OR department_id IS DISTINCT FROM lag(department_id) OVER career
    )
    SELECT source_table, source_id, employee_id, salary, department_id, valid_from,
           lead(valid_from) OVER (PARTITION BY employee_id ORDER BY place) AS valid_to, modified_by
    FROM turns QUALIFY salary IS NOT NULL
"""

STREAM_PAYROLL_REPORT = f"""
    WITH {PAYROLL_LINES}
    SELECT CAST(date_trunc('month', pay_date) AS DATE) AS pay_month, department_id, {REPORT_FIGURES}
    FROM lines JOIN employees USING (employee_id) JOIN departments USING (department_id)
    WHERE outcome = 'loaded' GROUP BY ALL
"""

STREAM_DENIED_ACCESS = f"""
    WITH {REVIEWED_REQUESTS}
    SELECT {normalize_text("user_name")} AS user_name,
           time_bucket(INTERVAL 10 MINUTES, requested_at) AS window_start,
           count(*) FILTER (NOT granted) AS denied, count(*) AS requests
    FROM reviewed WHERE user_name IS NOT NULL
    GROUP BY 1, 2 HAVING denied >= 3
"""

STREAM_UNEXPLAINED_CHANGES = f"""
    WITH writes AS (
        SELECT {normalize_text("user_name")} AS writer, requested_at FROM access_log
        WHERE ({normalize_text("privilege")} IN ('insert', 'update', 'delete')
               AND {normalize_text("object_name")} = 'employees')
           OR ({normalize_text("privilege")} = 'execute'
               AND {normalize_text("object_name")} IN ('adjust_salaries', 'enhanced_salary_adjustment'))
    )
    SELECT DISTINCT change_id, changed_at, changed_by,
           coalesce(new_employee_id, old_employee_id) AS employee_id
    FROM employee_changes
    ANTI JOIN writes ON writer = {normalize_text("changed_by")}
                    AND requested_at BETWEEN changed_at - INTERVAL 5 MINUTES AND changed_at
"""
