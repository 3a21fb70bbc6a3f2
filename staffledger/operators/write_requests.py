"""Match employee changes to the logged write requests that could have caused them.

A write request explains changes made by the same user in the next five minutes. Time is bucketed
into slots of that length, so a request covers the rest of its own slot and the start of the next.
Requests then aggregate to two timestamps per user and slot, which avoids joining changes to
individual requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    hour,
    lit,
    minute,
    to_date,
    unix_date,
    when,
)

from staffledger.functions.conditions import is_true
from staffledger.functions.text import text_key
from staffledger.operators.access import get_right_index
from staffledger.operators.skew import join_summary

MATCH_WINDOW_MINUTES = 5
SLOTS_PER_DAY = 24 * 60 // MATCH_WINDOW_MINUTES

# Requests that can modify an employee, as (privilege, object) pairs.
WRITE_REQUESTS = [
    ("INSERT", "employees"),
    ("UPDATE", "employees"),
    ("DELETE", "employees"),
    ("EXECUTE", "adjust_salaries"),
    ("EXECUTE", "enhanced_salary_adjustment"),
]


def to_time_slot(timestamp: Column | str) -> Column:
    """Return the slot index of a timezone-naive timestamp, independent of the session time zone."""
    hours = unix_date(to_date(timestamp)).cast("bigint") * 24 + hour(timestamp)
    return floor((hours * 60 + minute(timestamp)) / MATCH_WINDOW_MINUTES)


def build_write_coverage(access_log: DataFrame) -> DataFrame:
    """Return the bounds of the time ranges covered by write requests, per ``user`` and ``slot``."""
    requested_at = col("requested_at")
    expires_at = requested_at + expr(f"INTERVAL {MATCH_WINDOW_MINUTES} MINUTES")
    in_next_slot = col("shift") == 1
    is_write = get_right_index(WRITE_REQUESTS).isNotNull()
    requests = access_log.filter(col("user_name").isNotNull() & is_write)
    return merge_coverage(
        requests.withColumn("shift", explode(lit([0, 1]))).select(
            text_key("user_name").alias("user"),
            (to_time_slot(requested_at) + col("shift")).alias("slot"),
            when(in_next_slot, expires_at).alias("covered_until"),
            when(~in_next_slot, requested_at).alias("covered_from"),
        )
    )


def merge_coverage(coverage: DataFrame) -> DataFrame:
    """Aggregate coverage to one row per user and slot. Duplicates do not affect the result."""
    return coverage.groupBy("user", "slot").agg(
        F.max("covered_until").alias("covered_until"),
        F.min("covered_from").alias("covered_from"),
    )


def flag_explained_changes(changes: DataFrame, coverage: DataFrame) -> DataFrame:
    """Add an ``explained`` flag: whether a request by ``changed_by`` covers ``changed_at``."""
    changed_at = col("changed_at")
    keyed = changes.withColumns(
        {"user": text_key("changed_by"), "slot": to_time_slot(changed_at)}
    )
    is_covered = (changed_at <= col("covered_until")) | (
        changed_at >= col("covered_from")
    )
    joined = join_summary(keyed, coverage, ["user", "slot"])
    return joined.select(*changes.columns, is_true(is_covered).alias("explained"))
