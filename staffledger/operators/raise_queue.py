"""Raise request queues, in which each request applies to the result of the previous ones.

Rounding and thresholds make each queue strictly sequential. Departments and employees are processed
in parallel, and a long queue is split into bounded batches (waves) so no task holds all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from staffledger.functions import policy
from staffledger.functions.arrays import scan_left
from staffledger.functions.dates import tenure_years
from staffledger.functions.money import TOTAL, percent_of, integer_divide
from staffledger.operators.ordering import with_running_totals
from staffledger.operators.raises import TERM_FIELDS
from staffledger.operators.skew import transform_by_key_class, join_summary, union_all
from staffledger.operators.staff import (
    filter_active_employees,
    aggregate_staffing_with_budgets,
)
from staffledger.session import checkpoint, stash

# Requests per queue in each wave. Raise waves are small because they are joined to every employee
# row, whereas approval waves are stored once per department.
RAISE_WAVE_SIZE = 500
APPROVAL_WAVE_SIZE = 50_000


def filter_applicable_requests(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Return requests that are company-wide or target a department with active employees."""
    staffed_ids = filter_active_employees(employees).select("department_id").distinct()
    null_id = requests.sparkSession.range(1).select(lit(None).cast("bigint"))
    return join_summary(
        requests, staffed_ids.union(null_id), ["department_id"], "left_semi"
    )


def split_into_waves(
    requests: DataFrame, wave_size: int = RAISE_WAVE_SIZE
) -> Iterator[DataFrame]:
    """Split requests, in id order, into waves with fewer than ``2 * wave_size`` requests per queue.

    There is one queue per department and one for company-wide requests. The queues are divided into
    chunks of ``wave_size`` up front, and each wave ends as soon as it contains a full chunk.
    """
    if _max_queue_length(requests) < 2 * wave_size:
        yield requests
        return
    request_id = col("request_id")
    chunks = stash(
        _with_wave_numbers(requests, wave_size)
        .groupBy("department_id", "wave")
        .agg(
            F.min(request_id).alias("first"),
            F.max(request_id).alias("last"),
            count("*").alias("size"),
        )
        .filter(col("size") == wave_size)
    )
    # Sort before writing so each wave's id range filter benefits from data skipping.
    requests = stash(requests.orderBy(request_id))
    pending, pending_chunks = requests, chunks
    while (end_id := pending_chunks.agg(F.min("last")).first()[0]) is not None:
        yield pending.filter(request_id <= end_id)
        pending = requests.filter(request_id > end_id)
        pending_chunks = chunks.filter(col("first") > end_id)
    yield pending


def propose_wave(
    employees: DataFrame, wave: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Apply one wave from :func:`split_into_waves`, returning only the employees it targets.

    Adds ``new_salary``, which is null after an overflow, and ``raises``: the ``request_id``,
    ``old_salary`` and ``new_salary`` of each request that changed the salary, in order.
    """
    queue = collect_list(struct("request_id", *(field.name for field in TERM_FIELDS)))
    is_company_wide = col("department_id").isNull()
    company_queue = wave.filter(is_company_wide).agg(sort_array(queue)).scalar()
    department_queues = (
        wave.filter(~is_company_wide)
        .groupBy("department_id")
        .agg(queue.alias("queue"))
        .withColumn("queue", sort_array(concat("queue", company_queue)))
    )

    employee_queue = when(col("is_active"), coalesce("queue", company_queue)).otherwise(
        array()
    )
    salaries = scan_left(
        col("queue"),
        col("salary"),
        lambda salary, terms: policy.raised_salary(salary, col("years"), terms),
    )
    steps = transform(
        "queue",
        lambda terms, index: struct(
            terms["request_id"].alias("request_id"),
            get("salaries", index).alias("old_salary"),
            get("salaries", index + 1).alias("new_salary"),
        ),
    )
    return (
        join_summary(employees, department_queues, ["department_id"])
        .withColumn("queue", employee_queue)
        .filter(array_size("queue") > 0)
        .withColumn("years", tenure_years("hire_date", as_of))
        .withColumn("salaries", salaries)
        .select(
            *employees.columns,
            element_at("salaries", -1).alias("new_salary"),
            F.filter(
                steps, lambda step: step["old_salary"] != step["new_salary"]
            ).alias("raises"),
        )
    )


def approve_raises_within_budget(
    requests: DataFrame,
    employees: DataFrame,
    departments: DataFrame,
    wave_size: int = APPROVAL_WAVE_SIZE,
) -> DataFrame:
    """Process each department's requests in order, approving those that stay within its budget.

    Only the percentage is considered. An approved request updates the salary total that later
    requests start from, and a rejected request does not block later ones.
    """

    def apply_raise(salary_total: Column, pct: Column) -> Column:
        return (salary_total + percent_of(salary_total, pct)).cast(TOTAL)

    def apply_if_within_budget(salary_total: Column, request: Column) -> Column:
        new_total = apply_raise(salary_total, request["pct"])
        return when(new_total <= col("budget"), new_total).otherwise(salary_total)

    valid_requests = requests.select("request_id", "department_id", "pct").dropna()
    waves = _build_wave_queues(valid_requests, wave_size)
    running_totals = scan_left(
        col("queue"), col("bill").cast(TOTAL), apply_if_within_budget
    ).alias("bills")
    budget_state = aggregate_staffing_with_budgets(employees, departments)
    processed_waves = []
    for queues in waves:
        queues_with_budget = queues.join(budget_state, "department_id")
        wave = queues_with_budget.select(
            "department_id", "budget", "queue", running_totals
        )
        if len(waves) > 1:
            wave = checkpoint(wave)
        processed_waves.append(wave)
        budget_state = wave.select(
            "department_id", "budget", element_at("bills", -1).alias("bill")
        )

    totals_before = F.slice("bills", 1, array_size("queue")).alias("total_before")
    proposed_total = apply_raise(col("total_before"), col("queue.pct"))
    return (
        union_all(processed_waves)
        .select("department_id", "budget", inline(arrays_zip("queue", totals_before)))
        .select(
            "queue.request_id",
            "department_id",
            "total_before",
            proposed_total.alias("proposed_total"),
            (proposed_total <= col("budget")).alias("approved"),
        )
    )


def _build_wave_queues(requests: DataFrame, wave_size: int) -> list[DataFrame]:
    """Return, per wave, each department's next ``wave_size`` requests as a sorted ``queue``."""
    queue = sort_array(collect_list(struct("request_id", "pct"))).alias("queue")
    max_length = _max_queue_length(requests)
    if max_length <= wave_size:
        return [requests.groupBy("department_id").agg(queue)]
    grouped_requests = _with_wave_numbers(requests, wave_size).groupBy(
        "department_id", "wave"
    )
    queues = stash(grouped_requests.agg(queue), partition_by="wave")
    return [
        queues.filter(col("wave") == wave)
        for wave in range((max_length - 1) // wave_size + 1)
    ]


def _max_queue_length(requests: DataFrame) -> int:
    return requests.groupBy("department_id").count().agg(F.max("count")).first()[0] or 0


def _with_wave_numbers(requests: DataFrame, wave_size: int) -> DataFrame:
    """Add a zero-based ``wave`` number that increments every ``wave_size`` requests in a queue."""

    def add_row_numbers(rows: DataFrame, heavy: bool) -> DataFrame:
        rows = rows.withColumn("place", lit(1))
        return with_running_totals(
            rows, ["department_id"], ["request_id"], ["place"], heavy
        )

    numbered = transform_by_key_class(requests, "department_id", add_row_numbers)
    return numbered.withColumn(
        "wave", integer_divide(col("place") - 1, wave_size)
    ).drop("place")
