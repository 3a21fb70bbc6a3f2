"""Test sketches and samples against exact results computed in plain Python."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from statistics import fmean

import pytest
from pyspark.sql.functions import count, current_date, hll_sketch_agg, lit, rand

from staffledger.operators import sketches
from staffledger.operators.payroll_controls import payroll_audit_sample
from staffledger.queries import estimates, shared_sql
from staffledger.queries.catalog import STANDARD_QUERIES
from staffledger.sources.parquet import read_tables
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES, PAYROLL
from tests.support import (
    to_multiset,
    employee,
    make_dataframe,
    collect_rows,
    run_sql,
    write_tables,
)

PAYMENTS_SQL_TEMPLATE = (
    f"WITH {shared_sql.PAYMENTS_WITH_DEPARTMENT} SELECT {{}} FROM placed"
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write departments near and far above the sizes at which sketches become approximate."""
    rng = random.Random(11)
    department_ids = [1] * 40_000 + [2] * 1001 + [3] * 1000 + [4]

    def random_salary():
        amount = Decimal(rng.randrange(10**7)) / 100
        return rng.choice([amount, amount, amount, 50_000, amount + 10**15])

    employees = [
        employee(i, random_salary(), key) for i, key in enumerate(department_ids)
    ]
    tables = {
        EMPLOYEES: employees,
        DEPARTMENTS: [(key, "", 0) for key in set(department_ids)],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def staff_dir(request):
    return request.getfixturevalue(request.param)


def load_active_salaries(data_dir):
    """Return each active employee's salary and each department's sorted salaries."""
    columns = "employee_id, department_id, salary"
    query = f"WITH {shared_sql.STAFF} SELECT {columns} FROM staff ORDER BY salary"
    salary_by_employee = {}
    salaries_by_department = defaultdict(list)
    for employee_id, department_id, salary in run_sql(data_dir, query)[1]:
        salary_by_employee[employee_id] = salary
        salaries_by_department[department_id].append(salary)
    return salary_by_employee, salaries_by_department


def test_salary_bands_are_actual_salaries_within_one_percentile(spark, staff_dir):
    salary_by_employee, salaries_by_department = load_active_salaries(staff_dir)
    salaries_by_department[None] = sorted(salary_by_employee.values())
    bands = defaultdict(dict)
    result = estimates.approx_salary_bands(spark, staff_dir)
    for department_id, percentile, headcount, salary in collect_rows(result):
        salaries = salaries_by_department[department_id]
        assert headcount == len(salaries) and salary in salaries
        assert bisect_left(salaries, salary) * 100 <= (percentile + 1) * headcount
        assert bisect_right(salaries, salary) * 100 >= (percentile - 1) * headcount
        bands[department_id][percentile] = salary
    assert set(bands) == set(salaries_by_department)
    for band in bands.values():
        assert [band[percentile] for percentile in (10, 30, 50, 70, 90)] == sorted(
            band.values()
        )


def test_approx_salary_ranks_are_within_tolerance_and_monotonic(spark, staff_dir):
    salary_by_employee, salaries_by_department = load_active_salaries(staff_dir)
    rows = collect_rows(estimates.approx_retention_risk(spark, staff_dir))
    assert sorted(row[0] for row in rows) == sorted(salary_by_employee)
    ranks = defaultdict(dict)
    for employee_id, department_id, rank, in_transition, risk in rows:
        salary, salaries = (
            salary_by_employee[employee_id],
            salaries_by_department[department_id],
        )
        assert (
            abs(rank - bisect_left(salaries, salary) / max(len(salaries) - 1, 1))
            <= 0.01
        )
        assert 0 <= rank <= 1 and ranks[department_id].setdefault(salary, rank) == rank
        levels = (
            ("High", "Medium", "Low") if in_transition else ("Potential", "Low", "Low")
        )
        assert risk == f"{levels[bisect_right([0.3, 0.5], rank)]} Risk"
    for by_salary in ranks.values():
        assert [by_salary[salary] for salary in sorted(by_salary)] == sorted(
            by_salary.values()
        )


def test_ranking_is_consistent_across_department_sizes(spark):
    sizes = [1, 2, 256, 1000, 1001, 40_000]
    rng = random.Random(9)
    salary_groups = {size: sorted(rng.sample(range(10**6), size)) for size in sizes}
    salary_groups |= {
        -size: sorted(rng.choices([0, 7, 7, *range(size // 9)], k=size))
        for size in sizes
    }
    employees = [
        (key, salary) for key, salaries in salary_groups.items() for salary in salaries
    ]
    result = sketches.approx_retention_risk(
        make_dataframe(
            spark,
            EMPLOYEES,
            [employee(i, salary, key) for i, (key, salary) in enumerate(employees)],
        ),
        make_dataframe(spark, DEPARTMENTS, [(key, "", 0) for key in salary_groups]),
    )
    ranks = defaultdict(set)
    for employee_id, rank in collect_rows(result, "employee_id", "salary_percentile"):
        key, salary = employees[employee_id]
        exact_rank = bisect_left(salary_groups[key], salary) / max(abs(key) - 1, 1)
        assert abs(rank - exact_rank) <= (0 if abs(key) <= 256 else 0.01)
        ranks[key].add(rank)
    assert len(ranks[256]) == len(ranks[1000]) == len(ranks[1001]) == len(ranks[40_000])


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_approx_employees_paid_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = f"{shared_sql.normalize_text('location')}, year(pay_date) * 12 + month(pay_date), employee_id"
    paid_ids = defaultdict(list)
    for location, month, employee_id in run_sql(
        data_dir, PAYMENTS_SQL_TEMPLATE.format(columns)
    )[1]:
        paid_ids[location, month].append(employee_id)

    rows = collect_rows(estimates.approx_employees_paid(spark, data_dir))
    assert len(rows) == len(paid_ids)
    for location, pay_month, payment_count, paid_in_month, paid_in_year in rows:
        month = pay_month.year * 12 + pay_month.month
        assert payment_count == len(paid_ids[location, month])
        for estimate, window_months in ((paid_in_month, 1), (paid_in_year, 12)):
            distinct_ids = set().union(
                *(
                    paid_ids.get((location, month - lag), ())
                    for lag in range(window_months)
                )
            )
            assert abs(estimate - len(distinct_ids)) <= max(2, len(distinct_ids) * 0.05)


def test_duplicate_payments_do_not_change_distinct_estimates(spark, large_dir):
    payroll, *dimensions = read_tables(
        spark, large_dir, PAYROLL, EMPLOYEES, DEPARTMENTS
    )

    def estimate_employees_paid(payments):
        result = sketches.approx_employees_paid(
            sketches.people_paid_sketches(payments, *dimensions)
        )
        return to_multiset(collect_rows(result.drop("payments")))

    duplicated_payroll = payroll.union(payroll).repartition(5, "payroll_id")
    assert estimate_employees_paid(duplicated_payroll) == estimate_employees_paid(
        payroll
    )


def test_sketch_estimates_are_independent_of_insertion_order(spark):
    def estimate_employees_paid(employee_ids):
        monthly = employee_ids.groupBy(
            lit("").alias("location"), current_date().alias("pay_month")
        )
        monthly = monthly.agg(
            count("*").alias("payments"), hll_sketch_agg("id").alias("sketch")
        )
        return collect_rows(
            sketches.approx_employees_paid(monthly), "paid_in_month", "paid_in_year"
        )

    assert estimate_employees_paid(
        spark.range(1, 50_001, 1, 1)
    ) == estimate_employees_paid(spark.range(50_000, 0, -1, 1))


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_sample_selects_up_to_five_rows_per_stratum_without_bias(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    strata = defaultdict(list)
    sample_ranks = defaultdict(dict)
    relative_positions = []
    columns = "department_id, year(pay_date), payroll_id"
    for key, year, payroll_id in sorted(
        run_sql(data_dir, PAYMENTS_SQL_TEMPLATE.format(columns))[1]
    ):
        strata[key, year].append(payroll_id)
    for key, year, rank, payroll_id, size in collect_rows(
        estimates.payroll_audit_sample(spark, data_dir)
    ):
        assert size == len(strata[key, year])
        sample_ranks[key, year][payroll_id] = rank
        relative_positions.append((strata[key, year].index(payroll_id) + 0.5) / size)
    for stratum, payroll_ids in strata.items():
        assert sorted(sample_ranks[stratum].values()) == list(
            range(1, min(5, len(payroll_ids)) + 1)
        )
    assert 0.45 < fmean(relative_positions) < 0.55


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    payroll, *dimensions = read_tables(
        spark, awkward_dir, PAYROLL, EMPLOYEES, DEPARTMENTS
    )

    def draw_sample(payments, seed):
        return to_multiset(
            collect_rows(payroll_audit_sample(payments, *dimensions, size=5, seed=seed))
        )

    shuffled = payroll.orderBy(rand(1)).repartition(3)
    assert (
        draw_sample(shuffled, 42)
        == draw_sample(payroll, 42)
        != draw_sample(payroll, 43)
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in STANDARD_QUERIES.items()
        if query.__module__ == estimates.__name__
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert collect_rows(STANDARD_QUERIES[name](spark, empty_dir)) == []
