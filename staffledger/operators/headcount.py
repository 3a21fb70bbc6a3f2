"""Headcount planning based on project workload and budget."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from staffledger.functions import policy
from staffledger.functions.conditions import first_match
from staffledger.functions.money import (
    MONEY,
    coalesce_zero,
    truncated_mean,
    integer_divide,
)
from staffledger.functions.text import text_key
from staffledger.operators.skew import join_summary
from staffledger.operators.staff import aggregate_staffing

# A plan crosses each workload band at most once. It may also take one partial step, at the budget
# limit or the minimum headcount of one, and one step back after overshooting.
_MAX_PLAN_PHASES = len(policy.HIRING_THRESHOLDS) + len(policy.REDUCTION_THRESHOLDS) + 2


def count_active_projects(projects: DataFrame) -> DataFrame:
    """Count ``active_projects`` per department, omitting departments with none."""
    return (
        _filter_active_projects(projects)
        .groupBy("department_id")
        .agg(count("*").alias("active_projects"))
    )


def optimal_headcount(
    employees: DataFrame,
    departments: DataFrame,
    projects: DataFrame,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Recommend a headcount for each department, or for each ``department_id`` in ``requests``.

    Unknown or unstaffed departments have null metrics and are reported as optimal.
    """
    workloads = _with_active_project_counts(employees, departments, projects)
    return _build_recommendations(workloads, requests, policy.REDUCTION_THRESHOLDS)


def legacy_optimal_headcount(
    employees: DataFrame,
    departments: DataFrame,
    projects: DataFrame,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Compute the legacy recommendation, for reconciliation with pre-migration reports.

    It uses the company-wide project count for every department and cuts headcount by at most one.
    """
    company_project_count = _filter_active_projects(projects).agg(count("*")).scalar()
    workloads = _compute_cost_basis(employees, departments).withColumn(
        "active_projects", company_project_count
    )
    return _build_recommendations(workloads, requests, policy.REDUCTION_THRESHOLDS[-1:])


def headcount_plan_to_target(
    employees: DataFrame, departments: DataFrame, projects: DataFrame
) -> DataFrame:
    """Iterate the recommendation until a headcount would repeat, keeping at least one employee.

    A large department can be millions of steps from its target, so equal steps are batched into one
    phase. ``settled`` is false if the recommendation oscillates between two headcounts.
    """
    zero = lit(0).cast("bigint")
    initial_state = _plan_state(col("headcount"), zero, zero)
    plan = aggregate(
        sequence(lit(1), lit(_MAX_PLAN_PHASES)),
        initial_state,
        lambda state, _: _advance_plan_phase(state),
    )
    target = col("plan.size")
    return (
        _with_active_project_counts(employees, departments, projects)
        .filter(col("avg_salary") > 0)
        .withColumn("affordable", greatest("affordable", lit(1)))
        .withColumn("plan", plan)
        .select(
            "department_id",
            col("headcount").alias("current_headcount"),
            target.alias("target_headcount"),
            col("plan.moves").alias("rounds"),
            (_next_headcount(target) == target).alias("settled"),
        )
    )


def _filter_active_projects(projects: DataFrame) -> DataFrame:
    return projects.filter(text_key("status") == "active")


def _compute_cost_basis(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Add ``headcount``, ``avg_salary`` and the ``affordable`` headcount to every department."""
    return (
        departments.join(aggregate_staffing(employees), "department_id", "left")
        .withColumn(
            "avg_salary", truncated_mean(col("bill"), col("headcount")).cast(MONEY)
        )
        .withColumn(
            "affordable", policy.affordable_headcount(col("budget"), col("avg_salary"))
        )
    )


def _with_active_project_counts(
    employees: DataFrame, departments: DataFrame, projects: DataFrame
) -> DataFrame:
    return (
        _compute_cost_basis(employees, departments)
        .join(count_active_projects(projects), "department_id", "left")
        .withColumn("active_projects", coalesce_zero("active_projects"))
    )


def _build_recommendations(
    workloads: DataFrame,
    requests: DataFrame | None,
    reduction_thresholds: Iterable[tuple[int, int]],
) -> DataFrame:
    if requests is not None:
        workloads = join_summary(
            requests.select("department_id"), workloads, ["department_id"]
        )
    headcount = col("headcount")
    score = policy.workload_score(col("active_projects"), headcount)
    recommended = policy.recommended_headcount(
        headcount, score, col("affordable"), reduction_thresholds
    )
    return workloads.withColumn("recommended_headcount", recommended).select(
        "department_id",
        headcount.alias("current_headcount"),
        "avg_salary",
        when(headcount > 0, col("budget")).alias("total_budget"),
        score.alias("workload_score"),
        "recommended_headcount",
        policy.headcount_advice(col("recommended_headcount"), headcount).alias(
            "recommendation"
        ),
    )


def _plan_state(
    headcount: Column, previous_headcount: Column, step_count: Column
) -> Column:
    return struct(
        headcount.alias("size"),
        previous_headcount.alias("size_before"),
        step_count.alias("moves"),
    )


def _next_headcount(headcount: Column) -> Column:
    score = policy.workload_score(col("active_projects"), headcount)
    return policy.recommended_headcount(headcount, score, col("affordable"))


def _advance_plan_phase(state: Column) -> Column:
    """Apply the next recommended step and all consecutive steps of the same size.

    No step skips over the stable headcount band unless that band is empty, so cycle detection only
    needs the last two headcounts.
    """
    headcount = state["size"]
    recommended = _next_headcount(headcount)
    step = recommended - headcount
    step_count = greatest(_count_remaining_equal_steps(headcount), lit(0)) + 1
    new_headcount = headcount + step * step_count
    is_repeated = (recommended == headcount) | (recommended == state["size_before"])
    next_state = _plan_state(
        new_headcount, new_headcount - step, state["moves"] + step_count
    )
    return when(is_repeated, state).otherwise(next_state)


def _count_remaining_equal_steps(headcount: Column) -> Column:
    """Count full steps after the next one, bounded by workload band, budget and minimum staff."""
    workload_points = col("active_projects") * policy.POINTS_PER_PROJECT
    score = policy.workload_score(col("active_projects"), headcount)
    cases = []
    for threshold, step in policy.HIRING_THRESHOLDS:
        max_headcount = least(
            integer_divide(workload_points, threshold + 1), col("affordable") - step
        )
        cases.append(
            (score > threshold, integer_divide(max_headcount - headcount, step))
        )
    for reduction_threshold, step in policy.REDUCTION_THRESHOLDS:
        min_headcount = (
            greatest(integer_divide(workload_points, reduction_threshold), lit(step))
            + 1
        )
        cases.append(
            (
                score < reduction_threshold,
                integer_divide(headcount - min_headcount, step),
            )
        )
    return first_match(cases)
