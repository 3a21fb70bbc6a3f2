"""Check operators that optimize an iterative process against step-by-step reference results."""

import random
from decimal import Decimal
from itertools import pairwise, product

import pytest

from staffledger.errors import ValidationError
from staffledger.operators.budgets import max_affordable_raise
from staffledger.operators.components import connected_components
from staffledger.operators.headcount import headcount_plan_to_target
from staffledger.operators.raise_queue import approve_raises_within_budget
from staffledger.queries import planning_sql
from staffledger.sources.parquet import read_tables
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES, PROJECTS, RAISE_REQUESTS
from tests.support import assert_matches_sql, collect_by_key, employee, make_dataframe


def simulate_headcount_adjustment(headcount, project_count, max_affordable):
    visited = [headcount]
    while True:
        score = project_count * 10 // headcount
        if score > 120:
            next_headcount = max(
                1, min(headcount + (2 if score > 150 else 1), max_affordable)
            )
        else:
            next_headcount = max(1, headcount - (score < 80) - (score < 50))
        if next_headcount in visited:
            return headcount, len(visited) - 1, next_headcount == headcount
        headcount = next_headcount
        visited.append(headcount)


def test_headcount_plans_match_stepwise_simulation(spark):
    headcounts = [*range(1, 9), 31, 60]
    project_counts = [*range(35), 46, 100, 301]
    cases = dict(
        enumerate(product(headcounts, project_counts, [-1, 1, 2, 3, 4, 7, 20, 999]))
    )
    counts = [
        (key, headcount, project_count)
        for key, (headcount, project_count, _) in cases.items()
    ]
    counts = make_dataframe(spark, "department_id bigint, size int, load int", counts)
    employees = counts.selectExpr(
        "department_id",
        "explode(array_repeat(100.00, size)) AS salary",
        "true AS is_active",
    )
    projects = counts.selectExpr(
        "department_id", "explode(array_repeat('Active', load)) AS status"
    )
    budgets = [
        (key, "", max_affordable * 110) for key, (*_, max_affordable) in cases.items()
    ]
    departments = make_dataframe(spark, DEPARTMENTS, budgets)

    plans = headcount_plan_to_target(employees, departments, projects)
    expected = {
        key: simulate_headcount_adjustment(*case) for key, case in cases.items()
    }
    assert collect_by_key(plans, "department_id", *plans.columns[2:]) == expected
    assert {converged for *_, converged in expected.values()} == {True, False}


def test_headcount_plan_excludes_unpaid_departments(spark):
    employees = make_dataframe(
        spark, EMPLOYEES, [employee(1, "0.01"), employee(2, 0), employee(3, 0)]
    )
    departments = make_dataframe(spark, DEPARTMENTS, [(1, "Volunteers", 100)])
    assert headcount_plan_to_target(
        employees, departments, make_dataframe(spark, PROJECTS, [])
    ).isEmpty()


def test_max_affordable_raise_matches_brute_force(spark):
    cap = 500
    # Salaries and budgets in cents, small enough for rounding to affect the result.
    teams = {
        1: ([1, 3, 7], 40),
        2: ([4999, 5001, 0, -20], 13_400),
        3: ([10**9, 17], 2 * 10**9),
        4: ([50], 55),
    }
    budgets = [(key, "", Decimal(budget) / 100) for key, (_, budget) in teams.items()]

    def find_max_raise(salaries, budget_limit):
        for basis_points in reversed(range(100_000)):
            total = sum(
                pay + min((max(pay, 0) * basis_points + 5000) // 10_000, cap)
                for pay in salaries
            )
            if total <= budget_limit:
                return Decimal(basis_points) / 100, Decimal(total) / 100
        return None, None

    salary_rows = [
        (key, Decimal(pay) / 100)
        for key, (salaries, _) in teams.items()
        for pay in salaries
    ]
    result = max_affordable_raise(
        make_dataframe(
            spark,
            EMPLOYEES,
            [employee(n, pay, key) for n, (key, pay) in enumerate(salary_rows)],
        ),
        make_dataframe(spark, DEPARTMENTS, budgets),
        cap=Decimal(cap) / 100,
        limits=[80],
    )
    expected = {
        key: find_max_raise(pay, budget * Decimal("0.8"))
        for key, (pay, budget) in teams.items()
    }
    assert (
        collect_by_key(result, "department_id", "max_pct", "proposed_total") == expected
    )


def test_negative_cap_is_rejected(spark, awkward_dir):
    with pytest.raises(ValidationError):
        max_affordable_raise(
            *read_tables(spark, awkward_dir, EMPLOYEES, DEPARTMENTS), cap=-1
        )


def test_approvals_carry_salary_total_across_batches(spark, awkward_dir, heavy_keys):
    tables = read_tables(spark, awkward_dir, RAISE_REQUESTS, EMPLOYEES, DEPARTMENTS)
    result = approve_raises_within_budget(*tables, wave_size=4)
    assert_matches_sql(result, awkward_dir, planning_sql.APPROVE_RAISES_WITHIN_BUDGET)


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(chain),
        *((99, leaf) for leaf in range(20, 60)),
        *[(1, 2), (2, 3), (3, 1), (3, 1)],
        *[(7, 7), (8, None)],
    ]
    roots = connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert collect_by_key(roots, "node", "parent") == {
        **dict.fromkeys(range(1001, 1200), 1000),
        **dict.fromkeys([*range(21, 60), 99], 20),
        **dict.fromkeys([2, 3], 1),
    }
