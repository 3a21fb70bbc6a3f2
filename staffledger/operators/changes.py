"""Employee change data capture (CDC) records and the audit entries derived from them.

Each change holds a before and an after row image, with columns prefixed ``old_`` and ``new_``. An
insert has a null old image and a delete has a null new image.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_user, lit, max_by, struct, when

from staffledger.functions.audit_text import AUDITED_TABLE, format_state
from staffledger.functions.conditions import any_of
from staffledger.functions.money import coalesce_zero
from staffledger.operators.ordering import with_previous
from staffledger.operators.quality import violates_value_rules
from staffledger.operators.skew import transform_by_key_class, salted_join
from staffledger.sources.schemas import EMPLOYEES

_AUDITED_COLUMNS = ("salary", "department_id")
_IMAGE_COLUMNS = ("employee_id", *_AUDITED_COLUMNS)


def changed_employee_id() -> Column:
    """Return the id of the employee affected by a change."""
    return coalesce("new_employee_id", "old_employee_id")


def audit_metadata_columns(user: str | None) -> list[Column]:
    """Return a change's author and timestamp as audit columns.

    A null author defaults to ``user``, or to the user running the job if ``user`` is None.
    """
    default_user = current_user() if user is None else lit(user)
    author = coalesce("changed_by", default_user)
    return [author.alias("modified_by"), col("changed_at").alias("modified_date")]


def row_image_columns(side: str, **overrides: Column) -> list[Column]:
    """Alias the employee id and audited columns as the ``old`` or ``new`` row image."""
    return [
        overrides.get(name, col(name)).alias(f"{side}_{name}")
        for name in _IMAGE_COLUMNS
    ]


def build_insert_changes(employees: DataFrame) -> DataFrame:
    """Build an insert change record for each employee."""
    return employees.select(
        *row_image_columns("old", **dict.fromkeys(_IMAGE_COLUMNS, lit(None))),
        *row_image_columns("new"),
    )


def build_delete_changes(employees: DataFrame) -> DataFrame:
    """Build a delete change record for each employee."""
    return employees.select(
        *row_image_columns("old"),
        *row_image_columns("new", **dict.fromkeys(_IMAGE_COLUMNS, lit(None))),
    )


def compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two employee snapshots on id, including unchanged employees."""
    join_condition = col("old_employee_id") == col("new_employee_id")
    return before.select(*row_image_columns("old")).join(
        after.select(*row_image_columns("new")), join_condition, "full"
    )


def build_audit_entries(changes: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Build an audit entry for each salary or department change, with ``extra_columns`` first.

    Nulls compare as 0, so inserting an employee with zero salary and no department isn't logged.
    """
    is_audited = any_of(
        coalesce_zero(f"old_{name}") != coalesce_zero(f"new_{name}")
        for name in _AUDITED_COLUMNS
    )
    operation = (
        when(col("new_employee_id").isNull(), "DELETE")
        .when(col("old_employee_id").isNull(), "INSERT")
        .otherwise("UPDATE")
    )
    return changes.filter(is_audited).select(
        *extra_columns,
        lit(AUDITED_TABLE).alias("table_name"),
        changed_employee_id().alias("record_id"),
        operation.alias("operation_type"),
        format_state(col("old_salary"), col("old_department_id")).alias("old_value"),
        format_state(col("new_salary"), col("new_department_id")).alias("new_value"),
    )


def audit_employee_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build audit entries for the net changes between two employee snapshots."""
    return build_audit_entries(compare_snapshots(before, after))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each employee's latest new image, with its change id and a ``removed`` flag.

    Row order and duplicates do not affect the result, so this works for both batch and streaming.
    """
    new_state = struct(
        *(col(f"new_{name}").alias(name) for name in EMPLOYEES.columns[1:]),
        col("change_id").alias("last_change_id"),
        col("new_employee_id").isNull().alias("removed"),
    )
    return (
        changes.filter(changed_employee_id().isNotNull())
        .groupBy(changed_employee_id().alias("employee_id"))
        .agg(max_by(new_state, "change_id").alias("outcome"))
        .select("employee_id", "outcome.*")
    )


def apply_latest_changes(employees: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`get_latest_changes` to ``employees``."""
    unchanged = employees.join(latest_changes, "employee_id", "left_anti").select(
        *EMPLOYEES.columns
    )
    return unchanged.union(
        latest_changes.filter(~col("removed")).select(*EMPLOYEES.columns)
    )


def validate_changes(
    changes: DataFrame, departments: DataFrame, payroll: DataFrame
) -> DataFrame:
    """Deduplicate changes and add ``employee_id`` and the first rejection ``reason``, if any.

    A new image must satisfy the employee value rules, and its department, if not null, must exist.
    Employees with payroll records cannot be deleted.
    """
    is_delete = col("new_employee_id").isNull()
    known_departments = departments.select(
        col("department_id").alias("new_department_id"), _flag("_known")
    )
    paid_employees = payroll.select("employee_id", _flag("_paid")).distinct()
    is_invalid = col("employee_id").isNull() | (
        ~is_delete & violates_value_rules(EMPLOYEES, "new_")
    )
    has_unknown_department = (
        ~is_delete & col("new_department_id").isNotNull() & col("_known").isNull()
    )
    reason = (
        when(is_invalid, "invalid")
        .when(has_unknown_department, "unknown_department")
        .when(is_delete & col("_paid"), "has_payroll")
    )
    keyed_changes = changes.withColumn("employee_id", changed_employee_id())
    enriched = keyed_changes.distinct()
    for lookup, join_key in (
        (known_departments, "new_department_id"),
        (paid_employees, "employee_id"),
    ):
        enriched = salted_join(
            enriched, lookup, join_key, "change_id", "left", weigh=keyed_changes
        )
    return enriched.select(*keyed_changes.columns, reason.alias("reason"))


def replay_changes(changes: DataFrame, employees: DataFrame) -> DataFrame:
    """Recompute the old image of each validated change by replaying the changes in order.

    The old image is the new image of the employee's previous change, or the stored row for their
    first change. Deletes get a null new image regardless of the values supplied.
    """

    def with_previous_image(df: DataFrame, is_skewed: bool) -> DataFrame:
        new_image = struct(*(col(f"new_{name}").alias(name) for name in _IMAGE_COLUMNS))
        return with_previous(
            df, ["employee_id"], ["change_id"], "before", new_image, is_skewed
        )

    change_columns = [
        "change_id",
        "changed_at",
        "changed_by",
        *(f"new_{name}" for name in _IMAGE_COLUMNS),
    ]
    is_upsert = col("new_employee_id").isNotNull()
    normalized = changes.withColumns(
        {
            f"new_{name}": when(is_upsert, col(f"new_{name}"))
            for name in _AUDITED_COLUMNS
        }
    )
    lagged = transform_by_key_class(
        normalized.select("employee_id", *change_columns),
        "employee_id",
        with_previous_image,
    )
    stored_images = employees.select(
        "employee_id", struct(*_IMAGE_COLUMNS).alias("stored")
    )
    previous_state = coalesce("before", "stored")
    old_image = row_image_columns(
        "old", **{name: previous_state[name] for name in _IMAGE_COLUMNS}
    )
    joined = salted_join(
        lagged, stored_images, "employee_id", "change_id", "left", weigh=changes
    )
    return joined.select(*change_columns, *old_image)


def _flag(name: str) -> Column:
    return lit(True).alias(name)
