"""Entity resolution: find the employee records that belong to the same person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    nullif,
    struct,
    when,
)

from staffledger.functions.money import coalesce_zero
from staffledger.functions.text import text_key
from staffledger.operators.components import connected_components
from staffledger.operators.skew import join_summary
from staffledger.session import checkpoint

NAME_KEYS = ("last_name_key", "first_name_key")


def with_name_keys(df: DataFrame) -> DataFrame:
    """Add normalized last and first name keys for matching."""
    return df.withColumns(
        {key: text_key(key.removesuffix("_key")) for key in NAME_KEYS}
    )


def search_by_name(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """For each incoming hire, count employees with the same name and return the latest hired.

    ``employees`` must already have the name key columns.
    """
    latest = F.max(struct("hire_date", "employee_id", "department_id"))
    matches_by_name = employees.groupBy(*NAME_KEYS).agg(
        count("*").alias("matches"),
        count_if("is_active").alias("active_matches"),
        latest.alias("latest"),
    )
    hires = with_name_keys(lines.filter(col("employee_id").isNull()))
    search_keys = hires.select("line_id", *NAME_KEYS).dropna().distinct()
    return join_summary(search_keys, matches_by_name, NAME_KEYS).select(
        "line_id",
        coalesce_zero("matches").alias("matches"),
        coalesce_zero("active_matches").alias("active_matches"),
        "latest.employee_id",
        "latest.department_id",
    )


def duplicate_employee_groups(employees: DataFrame) -> DataFrame:
    """Group records that match, directly or transitively, on email or on name and hire date."""
    members = _find_duplicate_groups(employees)
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_size"), count_if("is_active").alias("active_records")
    )
    return join_summary(
        members.select("employee_id", "group_id"), group_sizes, ["group_id"]
    )


def map_duplicates_to_survivors(employees: DataFrame) -> DataFrame:
    """Map each non-surviving record in a duplicate group to the group's ``survivor_id``.

    The survivor is the active record with the lowest id, or the lowest id if none is active.
    """
    members = _find_duplicate_groups(employees)
    min_active_id = F.min(when(col("is_active"), col("employee_id")))
    survivors = members.groupBy("group_id").agg(
        coalesce(min_active_id, F.min("employee_id")).alias("survivor_id")
    )
    mapping = join_summary(members, survivors, ["group_id"]).select(
        "employee_id", "survivor_id"
    )
    return mapping.filter(col("employee_id") != col("survivor_id"))


def _find_duplicate_groups(employees: DataFrame) -> DataFrame:
    """Return records that share a match key with another, with ``group_id`` and ``is_active``.

    Records with the same match key are represented by their lowest id, which avoids a self-join.
    Only records that have matches on both keys add an edge between two representatives.
    """
    records = with_name_keys(employees).withColumn(
        "email", nullif(text_key("email"), lit(""))
    )
    labeled = records
    for output_col, match_keys in (
        ("by_email", ["email"]),
        ("by_name", [*NAME_KEYS, "hire_date"]),
    ):
        labeled = join_summary(
            labeled,
            _get_representative_ids(records, match_keys, output_col),
            match_keys,
        )
    duplicates = checkpoint(
        labeled.select("employee_id", "is_active", "by_email", "by_name")
        .withColumn("node", least("by_email", "by_name"))
        .filter(col("node").isNotNull())
    )
    roots = connected_components(duplicates, "by_email", "by_name")
    return join_summary(duplicates, roots, ["node"]).withColumn(
        "group_id", coalesce("parent", "node")
    )


def _get_representative_ids(
    records: DataFrame, match_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return the lowest id for each ``match_keys`` value that occurs in more than one record."""
    groups = (
        records.dropna(subset=list(match_keys))
        .groupBy(*match_keys)
        .agg(when(count("*") > 1, F.min("employee_id")).alias(output_col))
    )
    return groups.filter(col(output_col).isNotNull())
