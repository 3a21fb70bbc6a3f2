"""Audit logged requests and changes against each user's role grants.

These operators only report; the platform enforces access control. Users, roles, privileges and
objects are matched ignoring case and trailing spaces, and nulls never match.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    get,
    lit,
    when,
)

from staffledger.functions.audit_text import AUDITED_TABLE
from staffledger.functions.conditions import first_match, is_true
from staffledger.functions.money import coalesce_zero
from staffledger.functions.text import text_key
from staffledger.operators.skew import join_summary, salted_join

HR_ADMINISTRATOR = "HR_Administrator"

# The (privilege, object) pairs granted to each role. Nothing else is granted.
GRANTS = {
    HR_ADMINISTRATOR: (
        ("SELECT", "employees"),
        ("INSERT", "employees"),
        ("UPDATE", "employees"),
        ("EXECUTE", "adjust_salaries"),
    ),
    "Payroll_Manager": (
        ("SELECT", "payroll"),
        ("INSERT", "payroll"),
        ("UPDATE", "payroll"),
        ("EXECUTE", "monthly_payroll_report"),
    ),
    "Department_Lead": (("SELECT", "department_payroll_summary"),),
}

# Rights are encoded as indexes into this list for joins and shuffles.
RIGHTS = sorted({right for rights in GRANTS.values() for right in rights})


def get_right_index(rights: list[tuple[str, str]]) -> Column:
    """Return the zero-based index of a request's (privilege, object) in ``rights``, or null."""
    requested_key = concat(text_key("privilege"), lit(" "), text_key("object_name"))
    known_keys = lit([" ".join(right).lower() for right in rights])
    return get(
        lit([None, *range(len(rights))]),
        array_position(known_keys, requested_key).cast("int"),
    )


def with_requested_right(access_log: DataFrame) -> DataFrame:
    """Add the normalized ``user`` and the requested ``right`` (null if no role grants it)."""
    return access_log.withColumns(
        {"user": text_key("user_name"), "right": get_right_index(RIGHTS)}
    )


def get_user_rights(role_members: DataFrame) -> DataFrame:
    """Return the distinct (``user``, ``right``) pairs granted through role membership."""
    rights = first_match(
        (
            text_key("role_name") == role.lower(),
            lit([RIGHTS.index(right) for right in role_rights]),
        )
        for role, role_rights in GRANTS.items()
    )
    user = text_key("user_name").alias("user")
    return role_members.select(user, explode(rights).alias("right")).distinct()


def collect_rights_by_user(role_members: DataFrame) -> DataFrame:
    """Collect rights into a ``held`` array per ``user``, omitting users with no rights."""
    return (
        get_user_rights(role_members)
        .groupBy("user")
        .agg(collect_set("right").alias("held"))
    )


def access_review(access_log: DataFrame, role_members: DataFrame) -> DataFrame:
    """Deduplicate requests and flag whether the user's roles authorize each one."""
    requests = with_requested_right(access_log.distinct())
    user_rights = collect_rights_by_user(role_members)
    raw_requests = with_requested_right(access_log)
    is_granted = is_true(array_contains("held", col("right"))).alias("granted")
    joined = salted_join(
        requests, user_rights, "user", "request_id", "left", weigh=raw_requests
    )
    return joined.select(*access_log.columns, is_granted)


def unused_grants(
    role_members: DataFrame, access_log: DataFrame, since: datetime
) -> DataFrame:
    """Return user grants with no requests at or after ``since``, along with any earlier usage."""
    usage = (
        with_requested_right(access_log)
        .filter(col("right").isNotNull())
        .groupBy("user", "right")
        .agg(
            count_distinct("request_id").alias("uses"),
            F.max("requested_at").alias("last_used"),
        )
    )
    privileges, objects = (lit(list(names)) for names in zip(*RIGHTS))
    cutoff = lit(since.isoformat()).cast("timestamp_ntz")
    return (
        get_user_rights(role_members)
        .join(usage, ["user", "right"], "left")
        .filter(col("last_used").isNull() | (col("last_used") < cutoff))
        .select(
            col("user").alias("user_name"),
            get(privileges, "right").alias("privilege"),
            get(objects, "right").alias("object_name"),
            coalesce_zero("uses").alias("earlier_uses"),
            "last_used",
        )
    )


def unauthorized_employee_changes(
    audit_log: DataFrame, role_members: DataFrame
) -> DataFrame:
    """Return logged employee changes not allowed by the author's current roles, with the reason."""
    administrators = (
        role_members.filter(text_key("role_name") == HR_ADMINISTRATOR.lower())
        .select(
            text_key("user_name").alias("user"), lit(True).alias("is_administrator")
        )
        .distinct()
    )
    operation = col("operation_type")
    changes = audit_log.filter(
        (col("table_name") == AUDITED_TABLE)
        & operation.isin("INSERT", "UPDATE", "DELETE")
    )
    reason = (
        when(col("modified_by").isNull(), "unknown_user")
        .when(col("is_administrator").isNull(), "not_hr_administrator")
        .when(operation == "DELETE", "delete_not_granted")
    )
    return (
        join_summary(
            changes.withColumn("user", text_key("modified_by")),
            administrators,
            ["user"],
        )
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .select(
            "audit_id", "record_id", operation, "modified_by", "modified_date", "reason"
        )
    )
