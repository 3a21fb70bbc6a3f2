"""Department scorecard with one row of staffing, budget, project and pay metrics per department."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from staffledger.functions import policy
from staffledger.functions.dates import tenure_years
from staffledger.functions.money import TOTAL, coalesce_zero, ratio
from staffledger.functions.pay import gross_paid
from staffledger.operators.headcount import count_active_projects
from staffledger.operators.payments import filter_paid_between, with_current_department
from staffledger.operators.staff import aggregate_staffing

_BAND_COLUMNS = {
    "seniors": policy.SENIOR,
    "mid_levels": policy.MID_LEVEL,
    "juniors": policy.JUNIOR,
}


def department_scorecard(
    departments: DataFrame,
    employees: DataFrame,
    projects: DataFrame,
    payroll: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return staffing, seniority mix, budget use, workload and gross pay in the year of ``as_of``.

    Each source is aggregated to one row per department before the sources are joined.
    """
    band = policy.seniority(tenure_years("hire_date", as_of))
    band_counts = [
        count_if(band == label).alias(name) for name, label in _BAND_COLUMNS.items()
    ]
    pay_by_employee = (
        filter_paid_between(payroll, date(as_of.year, 1, 1), date(as_of.year, 12, 1))
        .groupBy("employee_id")
        .agg(F.sum(gross_paid()).alias("gross"))
    )
    pay_by_department = (
        with_current_department(pay_by_employee, employees)
        .groupBy("department_id")
        .agg(F.sum("gross").alias("gross"))
    )
    headcount = coalesce_zero("headcount")
    active_projects = coalesce_zero("active_projects")
    return (
        departments.join(
            aggregate_staffing(employees, *band_counts), "department_id", "left"
        )
        .join(count_active_projects(projects), "department_id", "left")
        .join(pay_by_department, "department_id", "left")
        .select(
            "department_id",
            headcount.alias("headcount"),
            *(coalesce_zero(name).alias(name) for name in _BAND_COLUMNS),
            coalesce_zero("bill").cast(TOTAL).alias("total_salary"),
            ratio(coalesce_zero("bill"), col("budget")).alias("budget_used"),
            active_projects.alias("active_projects"),
            policy.workload_score(active_projects, headcount).alias("workload_score"),
            coalesce_zero("gross").cast(TOTAL).alias("gross_paid"),
        )
    )
