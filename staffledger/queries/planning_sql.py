"""DuckDB SQL equivalents of the planning queries."""

from staffledger.queries.shared_sql import (
    RATING_BONUSES,
    STAFF,
    TENURE_YEARS,
    budget_status,
    apply_capped_raise,
    cents,
    normalize_text,
    percent,
)

_SALARY_TOTALS = f"""{STAFF},
    bills AS (
        SELECT department_id, budget, count(*) AS headcount, sum(salary) AS bill
        FROM staff GROUP BY department_id, budget
    )"""

# Mean salary and affordable headcount use integer arithmetic because ordinary division is inexact.
_COST_BASIS = f"""{_SALARY_TOTALS},
    means AS (
        SELECT *, sign(bill) * ((CAST(abs(bill) * 200 AS HUGEINT) + headcount) // (2 * headcount))
                      AS mean_cents,
               CAST(CAST(budget AS DECIMAL(38, 2)) * 1000 AS HUGEINT) AS budget_mills
        FROM bills
    ), basis AS (
        SELECT *, CAST(mean_cents AS DECIMAL(30, 0)) * 0.01 AS avg_salary,
               nullif(mean_cents * 11, 0) AS cost_mills,
               budget_mills // cost_mills
                   - CAST(sign(budget_mills % cost_mills) * sign(cost_mills) < 0 AS INTEGER)
                   AS affordable
        FROM means
    ), active_projects AS (
        SELECT * FROM projects WHERE {normalize_text("status")} = 'active'
    )"""

_DEPARTMENT_PROJECT_COUNT = """
    (SELECT count(*) FROM active_projects AS own WHERE own.department_id = basis.department_id)"""
_TOTAL_PROJECT_COUNT = "(SELECT count(*) FROM active_projects)"


def _build_optimal_headcount_query(project_count_sql: str, deepest_cut: int) -> str:
    return f"""
    WITH {_COST_BASIS},
    scored AS (
        SELECT *, {project_count_sql} * 10 // headcount AS score FROM basis
    ), advised AS (
        SELECT *, CAST(
            CASE WHEN score > 120 AND affordable IS NULL THEN NULL
                 WHEN score > 120 THEN least(headcount + if(score > 150, 2, 1), affordable)
                 WHEN score < 80 THEN greatest(headcount - if(score < 50, {deepest_cut}, 1), 1)
                 ELSE headcount END AS BIGINT) AS advice
        FROM scored
    )
    SELECT department_id, headcount AS current_headcount, avg_salary,
           advised.budget AS total_budget,
           score AS workload_score, advice AS recommended_headcount,
           CASE sign(advice - headcount) WHEN 1 THEN 'Recommend Hiring'
                WHEN -1 THEN 'Recommend Reducing Staff'
                ELSE 'HeadCount appears optimal' END AS recommendation
    FROM departments LEFT JOIN advised USING (department_id)
"""


OPTIMAL_HEADCOUNT = _build_optimal_headcount_query(
    _DEPARTMENT_PROJECT_COUNT, deepest_cut=2
)

OPTIMAL_HEADCOUNT_LITERAL = _build_optimal_headcount_query(
    _TOTAL_PROJECT_COUNT, deepest_cut=1
)

_NEXT_HEADCOUNT = """
    CAST(greatest(1, CASE WHEN points // size > 150 THEN least(size + 2, affordable)
                          WHEN points // size > 120 THEN least(size + 1, affordable)
                          WHEN points // size < 50 THEN size - 2
                          WHEN points // size < 80 THEN size - 1
                          ELSE size END) AS BIGINT)"""

HEADCOUNT_PLAN_TO_TARGET = f"""
    WITH RECURSIVE {_COST_BASIS},
    walk AS (
        SELECT department_id, {_DEPARTMENT_PROJECT_COUNT} * 10 AS points, affordable,
               headcount AS size, [headcount] AS held
        FROM basis WHERE avg_salary > 0
        UNION ALL
        SELECT department_id, points, affordable, {_NEXT_HEADCOUNT}, list_append(held, {_NEXT_HEADCOUNT})
        FROM walk WHERE NOT list_contains(held, {_NEXT_HEADCOUNT})
    )
    SELECT department_id, held[1] AS current_headcount, size AS target_headcount,
           len(held) - 1 AS rounds, {_NEXT_HEADCOUNT} = size AS settled
    FROM walk WHERE list_contains(held, {_NEXT_HEADCOUNT})
"""

BUDGET_COMPLIANCE = f"""
    WITH {_SALARY_TOTALS},
    proposals AS (
        SELECT *, {cents(percent("bill", "100 + pct"))} AS proposed
        FROM raise_requests LEFT JOIN bills USING (department_id)
    )
    SELECT request_id, department_id, bill AS current_total_salary,
           proposed AS proposed_total_salary, budget AS department_budget,
           {budget_status("proposed")} AS budget_status,
           if(proposed > budget, 0, 1) AS is_within_budget
    FROM proposals
"""

_RUNNING_SALARY_TOTAL = (
    "if(decided.proposed_total <= budget, decided.proposed_total, decided.total_before)"
)

APPROVE_RAISES_WITHIN_BUDGET = f"""
    WITH RECURSIVE {_SALARY_TOTALS},
    queue AS (
        SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY request_id) AS place
        FROM raise_requests JOIN bills USING (department_id) WHERE pct IS NOT NULL
    ), decided AS (
        SELECT request_id, department_id, place, bill AS total_before,
               {cents(percent("bill", "100 + pct"))} AS proposed_total
        FROM queue WHERE place = 1
        UNION ALL
        SELECT queue.request_id, queue.department_id, queue.place, {_RUNNING_SALARY_TOTAL},
               {cents(percent(_RUNNING_SALARY_TOTAL, "100 + pct"))}
        FROM decided
        JOIN queue ON queue.department_id = decided.department_id
                  AND queue.place = decided.place + 1
    )
    SELECT request_id, department_id, total_before, proposed_total,
           proposed_total <= budget AS approved
    FROM decided JOIN bills USING (department_id)
"""

PROMOTION_RAISE_COST = f"""
    WITH {_SALARY_TOTALS},
    costs AS (
        SELECT department_id, count(*) AS eligible,
               sum({cents(percent("salary", 15))}) AS raise_cost
        FROM staff WHERE {TENURE_YEARS} >= 5 AND salary < 80000 GROUP BY department_id
    )
    SELECT department_id, eligible, raise_cost, bill + raise_cost AS proposed_total,
           {budget_status("bill + raise_cost")} AS budget_status,
           if(bill + raise_cost > budget, 0, 1) AS is_within_budget
    FROM costs JOIN bills USING (department_id)
"""


def _sum_salaries_after_raise(basis_points: str) -> str:
    new_salary = apply_capped_raise(
        "salary", f"CAST({basis_points} AS DECIMAL(6, 0)) * 0.01", 10000
    )
    return f"sum(if(salary > 0, {new_salary}, salary))"


MAX_AFFORDABLE_RAISE = f"""
    WITH RECURSIVE {_SALARY_TOTALS},
    bisection AS (
        SELECT department_id, unnest([80, 90, 100]) AS limit_pct, -1 AS fits, 100000 AS too_much
        FROM bills
        UNION ALL
        SELECT department_id, limit_pct,
               if(is_within, middle, fits), if(is_within, too_much, middle)
        FROM (
            SELECT department_id, limit_pct, fits, too_much, (fits + too_much) // 2 AS middle,
                   {_sum_salaries_after_raise("(fits + too_much) // 2")} <= {percent("budget", "limit_pct")}
                       AS is_within
            FROM bisection JOIN staff USING (department_id)
            WHERE too_much - fits > 1
            GROUP BY department_id, budget, limit_pct, fits, too_much
        )
    )
    SELECT department_id, limit_pct,
           CASE WHEN fits >= 0 THEN CAST(fits * 0.01 AS DECIMAL(5, 2)) END AS max_pct,
           CASE WHEN fits >= 0 THEN {_sum_salaries_after_raise("fits")} END AS proposed_total
    FROM bisection JOIN staff USING (department_id)
    WHERE too_much - fits = 1
    GROUP BY department_id, limit_pct, fits
"""

BUDGET_RUNWAY = f"""
    WITH RECURSIVE {STAFF},
    projected AS (
        SELECT department_id, budget, 0 AS plan_year, {cents("salary")} AS salary FROM staff
        UNION ALL
        SELECT department_id, budget, plan_year + 1, {apply_capped_raise("salary", 3, 3000)}
        FROM projected WHERE plan_year < 10
    ), yearly AS (
        SELECT department_id, budget, plan_year, sum(salary) AS total_salary
        FROM projected WHERE plan_year > 0 GROUP BY ALL
    )
    SELECT department_id, plan_year, total_salary, {budget_status("total_salary")} AS budget_status,
           min(plan_year) FILTER (total_salary > budget) OVER (PARTITION BY department_id)
               AS first_year_over
    FROM yearly
"""

PERFORMANCE_BONUS = f"""
    WITH {RATING_BONUSES}
    SELECT rating_id, employee_id, salary AS current_salary, performance_rating,
           years AS tenure_years, bonus AS calculated_bonus,
           CASE bonus WHEN 0 THEN 'No bonus - Poor Performance'
                WHEN bonus_limit THEN 'Maximum Bonus Reached'
                ELSE 'Standard Bonus Calculation' END AS bonus_status
    FROM rating_bonuses
"""

BONUS_COST_BY_DEPARTMENT = f"""
    WITH {RATING_BONUSES}, {_SALARY_TOTALS},
    costs AS (
        SELECT department_id, departments.budget, count(bonus) AS rated,
               coalesce(sum(bonus), 0) AS total_bonus, coalesce(bill, 0) AS total_salary
        FROM departments
        LEFT JOIN yearly_bonuses USING (department_id)
        LEFT JOIN bills USING (department_id)
        GROUP BY department_id, departments.budget, bill
    )
    SELECT department_id, rated, total_bonus, total_salary,
           {budget_status("total_salary + total_bonus")} AS budget_status
    FROM costs
"""
