"""Streaming access alerts for repeated denials and changes with no matching write request."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    get,
    lit,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staffledger.functions.money import coalesce_zero
from staffledger.operators import access, write_requests
from staffledger.operators.changes import changed_employee_id
from staffledger.session import checkpoint, run_concurrently
from staffledger.sources.warehouse import Transaction, Warehouse
from staffledger.streaming.journals import Journal, latest_per_key
from staffledger.streaming.pruning import in_ranges, compute_key_ranges
from staffledger.streaming.runner import deduplicate_stream, start_stream

# Tables that micro-batches read back are partitioned by month and sorted by slot within each month.
_MONTH = "month"

DENIED_ACCESS_ALERTS = Journal(
    "denied_access_alerts", lambda df: latest_per_key(df, "user_name", "window_start")
)
UNEXPLAINED_CHANGES = Journal(
    "unexplained_changes",
    lambda df: latest_per_key(df, "change_id").filter(~col("explained")),
    ("explained", "slot", _MONTH),
)
WRITE_COVERAGE = "write_request_cover"

_TABLE_SCHEMAS = {
    DENIED_ACCESS_ALERTS.table: """
        user_name string, window_start timestamp_ntz, denied bigint, requests bigint, batch bigint
    """,
    UNEXPLAINED_CHANGES.table: """
        change_id bigint, changed_at timestamp_ntz, changed_by string, employee_id bigint,
        explained boolean, slot bigint, batch bigint, month date
    """,
    WRITE_COVERAGE: """
        user string, slot bigint, covered_until timestamp_ntz, covered_from timestamp_ntz,
        month date
    """,
}
_CHANGE_COLUMNS = ["change_id", "changed_at", "changed_by", "employee_id"]


def alert_on_denied_access(
    warehouse: Warehouse,
    access_log: DataFrame,
    role_members: DataFrame,
    window: str = "10 minutes",
    threshold: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each user and window with at least ``threshold`` unauthorized requests.

    The streaming state counts requests per user, window and right. Roles are joined after this
    aggregation, so a high-volume service account contributes only one row per window to the join.
    """
    right_indices = range(len(access.RIGHTS))
    requests = access.with_requested_right(
        access_log.filter(col("user_name").isNotNull())
    )
    request_counts = (
        deduplicate_stream(
            requests.select("request_id", "requested_at", "user", "right"), "request_id"
        )
        .groupBy(
            "user", F.window("requested_at", window)["start"].alias("window_start")
        )
        .agg(
            count("*").alias("requests"),
            array(*(count_if(col("right") == i) for i in right_indices)).alias(
                "by_right"
            ),
        )
    )
    user_rights = access.collect_rights_by_user(role_members)
    granted_count = aggregate(
        "held", lit(0).cast("bigint"), lambda acc, right: acc + get("by_right", right)
    )

    def update_alerts(
        transaction: Transaction, updated_counts: DataFrame, number: int
    ) -> None:
        alerts = (
            updated_counts.filter(col("requests") >= threshold)
            .join(user_rights, "user", "left")
            .withColumn("denied", col("requests") - coalesce_zero(granted_count))
            .filter(col("denied") >= threshold)
            .withColumnRenamed("user", "user_name")
        )
        DENIED_ACCESS_ALERTS.append(transaction, alerts, number)

    _declare_tables(warehouse, DENIED_ACCESS_ALERTS.table)
    return start_stream(
        request_counts, warehouse, DENIED_ACCESS_ALERTS.name, update_alerts, every
    )


def find_unexplained_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    access_log: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Track changes that have no matching write request from the same user.

    A stream-stream join would need a watermark, dropping late requests, before it could emit
    unmatched changes. Instead, a change is reported immediately and retracted if its request
    arrives later.
    """
    events = changes.withColumn("employee_id", changed_employee_id()).select(
        *_CHANGE_COLUMNS
    )
    _declare_tables(warehouse, UNEXPLAINED_CHANGES.table, WRITE_COVERAGE)
    combined_stream = events.unionByName(access_log, allowMissingColumns=True)
    return start_stream(
        combined_stream, warehouse, UNEXPLAINED_CHANGES.name, _match_batch, every
    )


def filter_to_batch_slots(stored_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter stored rows to ranges covering the batch's slots, which may include nearby slots."""
    if not stored_df.inputFiles():
        return stored_df
    slot_ranges = compute_key_ranges(batch, "slot")
    month_ranges = sorted(
        {(_slot_to_month(lo), _slot_to_month(hi)) for lo, hi in slot_ranges}
    )
    return stored_df.filter(
        in_ranges(_MONTH, month_ranges) & in_ranges("slot", slot_ranges)
    )


def _match_batch(transaction: Transaction, batch: DataFrame, number: int) -> None:
    """Match new changes to all requests so far, and earlier unexplained changes to new requests."""
    is_change = col("change_id").isNotNull()
    is_explained = col("explained")
    slot = write_requests.to_time_slot("changed_at").alias("slot")
    new_changes, new_coverage = run_concurrently(
        transaction.spark,
        partial(
            checkpoint,
            batch.filter(is_change).select(*_CHANGE_COLUMNS, slot).distinct(),
        ),
        partial(
            checkpoint, write_requests.build_write_coverage(batch.filter(~is_change))
        ),
    )
    coverage = filter_to_batch_slots(
        transaction.read(WRITE_COVERAGE), new_changes
    ).drop(_MONTH)
    coverage = write_requests.merge_coverage(coverage.unionByName(new_coverage))
    flagged_changes = write_requests.flag_explained_changes(new_changes, coverage)
    reported = filter_to_batch_slots(
        transaction.read(UNEXPLAINED_CHANGES.table), new_coverage
    )
    unexplained = UNEXPLAINED_CHANGES.settle(reported).select(*new_changes.columns)
    retracted = write_requests.flag_explained_changes(unexplained, new_coverage).filter(
        is_explained
    )
    updates = retracted.unionByName(flagged_changes.filter(~is_explained))
    run_concurrently(
        transaction.spark,
        partial(transaction.append, WRITE_COVERAGE, _sort_by_slot(new_coverage)),
        partial(
            UNEXPLAINED_CHANGES.append, transaction, _sort_by_slot(updates), number
        ),
    )


def _slot_to_month(slot: int) -> date:
    return (date(1970, 1, 1) + timedelta(slot // write_requests.SLOTS_PER_DAY)).replace(
        day=1
    )


def _sort_by_slot(df: DataFrame) -> DataFrame:
    day = date_from_unix_date(
        floor(col("slot") / write_requests.SLOTS_PER_DAY).cast("int")
    )
    with_month = df.withColumn(_MONTH, trunc(day, "month"))
    return with_month.hint("rebalance", _MONTH).sortWithinPartitions(_MONTH, "slot")


def _declare_tables(warehouse: Warehouse, *names: str) -> None:
    with warehouse.transaction() as transaction:
        for name in names:
            schema = StructType.fromDDL(_TABLE_SCHEMAS[name])
            partition_column = _MONTH if _MONTH in schema.names else None
            transaction.declare(name, schema, partition_by=partition_column)
