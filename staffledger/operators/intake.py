"""Validation of incoming lines: cast values, fill defaults and assign rejection reasons.

Each validator returns one row per distinct line with the typed values, the raw line in ``sent``
and the first rejection ``reason``, which is null for a valid line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from staffledger.functions.conditions import any_of
from staffledger.functions.fields import (
    get_input_fields,
    is_missing,
    type_error_reason,
    value_or_default,
    was_omitted,
)
from staffledger.functions.money import total
from staffledger.functions.text import text_key
from staffledger.operators.skew import join_summary, salted_join
from staffledger.sources.schemas import EMPLOYEES, PAYROLL, Table

LOADED = "loaded"
_ROLLED_BACK = "batch_rolled_back"

# Maps each correctable employee column to its source column in the input line.
_CORRECTABLE_COLUMNS = {
    name: "department_name" if name == "department_id" else name
    for name in EMPLOYEES.columns[1:]
}


def cast_lines(lines: DataFrame, target: Table, **derived: Column) -> DataFrame:
    """Cast lines to the ``target`` schema, rejecting failures as ``missing`` or ``bad_value``.

    ``derived`` specifies additional columns to compute from the raw values.
    """
    fields = get_input_fields(target, lines.columns)
    typed_values = {f"_{field.name}": value_or_default(field) for field in fields}
    has_missing = any_of(
        is_missing(field, target, lines.columns) for field in fields if field.required
    )
    has_bad_value = any_of(
        type_error_reason(field, col(f"_{field.name}")).isNotNull() for field in fields
    )
    output_cols = {
        "sent": struct(*lines.columns),
        "reason": when(has_missing, "missing").when(has_bad_value, "bad_value"),
        **derived,
        **{field.name: col(f"_{field.name}") for field in fields},
    }
    return (
        lines.distinct()
        .withColumns(typed_values)
        .withColumns(output_cols)
        .drop("omitted", *typed_values)
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw values and rejection reason."""
    return validated.filter(col("reason").isNotNull()).select("sent.*", "reason")


def get_accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that have no rejection reason."""
    return validated.filter(col("reason").isNull())


def reject_if(validated: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on lines that meet ``condition`` and are not already rejected."""
    return validated.withColumn("reason", coalesce("reason", when(condition, reason)))


def reject_batches(
    validated: DataFrame, batch_lines: DataFrame, reason: str
) -> DataFrame:
    """Reject the lines whose ``batch_id`` appears in ``batch_lines``."""
    batches = batch_lines.select("batch_id", lit(True).alias("_listed")).distinct()
    flagged = join_summary(validated, batches, ["batch_id"])
    return reject_if(flagged, col("_listed"), reason).drop("_listed")


def with_department_by_name(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Look up departments by name, adding ``departments_matched`` and, if unique, ``department_id``."""
    name_key = text_key("department_name").alias("_name")
    match_count = count("*")
    by_name = departments.groupBy(name_key).agg(
        when(match_count == 1, F.min("department_id")).alias("department_id"),
        match_count.alias("departments_matched"),
    )
    matched = join_summary(lines.select("*", name_key), by_name, ["_name"])
    return matched.drop("_name").fillna({"departments_matched": 0})


def validate_payroll_lines(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Validate payroll lines. A null employee id is allowed, but an unknown one is rejected."""
    return _reject_unknown_employees(cast_lines(lines, PAYROLL), lines, employees)


def roll_back_bad_batches(validated: DataFrame) -> DataFrame:
    """Reject the remaining lines of every batch that contains a rejected line."""
    return reject_batches(validated, get_rejected_lines(validated), _ROLLED_BACK)


def summarize_batches(receipts: DataFrame) -> DataFrame:
    """Summarize payroll receipts per batch: line counts, outcome, and the ids and base pay loaded."""
    outcome = col("outcome")
    is_loaded = outcome == LOADED
    return receipts.groupBy("batch_id").agg(
        count("*").alias("lines"),
        count_if(~is_loaded & (outcome != _ROLLED_BACK)).alias("bad_lines"),
        when(bool_or(is_loaded), "committed").otherwise("rolled_back").alias("outcome"),
        F.min("payroll_id").alias("first_payroll_id"),
        F.max("payroll_id").alias("last_payroll_id"),
        total("base_salary").alias("total_base"),
    )


def validate_new_hires(
    lines: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Validate new hires, which are the lines with no employee id.

    Emails must be unique. An existing employee takes precedence, followed by the first otherwise
    valid line with that email. Null emails are treated as equal.
    """
    hires = cast_lines(lines.filter(col("employee_id").isNull()), EMPLOYEES)
    hires = _resolve_department(hires, departments).withColumn(
        "_email", text_key("email")
    )
    existing_emails = employees.select(
        text_key("email").alias("_email"), lit(None).alias("line_id")
    )
    all_emails = (
        get_accepted_lines(hires).select("_email", "line_id").union(existing_emails)
    )
    is_available = bool_and(col("line_id").isNotNull())
    owners = all_emails.groupBy("_email").agg(
        when(is_available, F.min("line_id")).alias("_owner")
    )
    hires_with_owner = join_summary(
        hires, owners.filter(col("_owner").isNotNull()), ["_email"]
    )
    is_duplicate = ~col("_owner").eqNullSafe(col("line_id"))
    return reject_if(hires_with_owner, is_duplicate, "duplicate_email").drop(
        "_email", "_owner"
    )


def validate_corrections(
    lines: DataFrame, employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Validate the lines that have an employee id. ``sets`` lists the columns each one updates."""
    updated_cols = array(
        *(
            when(~was_omitted(source), name)
            for name, source in _CORRECTABLE_COLUMNS.items()
        )
    )
    corrections = lines.filter(col("employee_id").isNotNull())
    typed = cast_lines(corrections, EMPLOYEES, sets=array_compact(updated_cols))
    validated = _reject_unknown_employees(typed, corrections, employees)
    return _resolve_department(validated, departments)


def apply_corrections(
    employees: DataFrame,
    corrections: DataFrame,
    already_applied: DataFrame | None = None,
) -> DataFrame:
    """Apply corrections to employees, adding ``old_salary`` and ``old_department_id``.

    Each column takes its value from the accepted line with the highest id that sets it, even if
    that value is null. Lines in ``already_applied`` (``line_id``, ``employee_id``, ``sets``) still
    take precedence over older, late-arriving lines, but are not reapplied.
    """
    lines = corrections.withColumn("_is_new", lit(True))
    if already_applied is not None:
        lines = lines.unionByName(already_applied, allowMissingColumns=True)

    def get_latest_update(name: str) -> Column:
        # The struct distinguishes an explicit null from no update.
        value = when(col("_is_new"), struct(col(name).alias("value")))
        priority = when(array_contains("sets", name), col("line_id"))
        return max_by(value, priority).alias(f"_{name}")

    def apply_update(name: str) -> Column:
        update = col(f"_{name}")
        return (
            when(update.isNotNull(), update["value"]).otherwise(col(name)).alias(name)
        )

    latest_updates = lines.groupBy("employee_id").agg(
        *map(get_latest_update, _CORRECTABLE_COLUMNS)
    )
    return employees.join(latest_updates, "employee_id", "left").select(
        "employee_id",
        *map(apply_update, _CORRECTABLE_COLUMNS),
        col("salary").alias("old_salary"),
        col("department_id").alias("old_department_id"),
    )


def _reject_unknown_employees(
    validated: DataFrame, lines: DataFrame, employees: DataFrame
) -> DataFrame:
    known_ids = employees.select("employee_id", lit(True).alias("_known"))
    is_unknown = col("employee_id").isNotNull() & col("_known").isNull()
    flagged = salted_join(
        validated, known_ids, "employee_id", "line_id", "left", weigh=lines
    )
    return reject_if(flagged, is_unknown, "unknown_employee").drop("_known")


def _resolve_department(validated: DataFrame, departments: DataFrame) -> DataFrame:
    resolved = with_department_by_name(validated, departments)
    resolved = reject_if(
        resolved, col("departments_matched") > 1, "ambiguous_department"
    )
    return resolved.drop("department_name", "departments_matched")
