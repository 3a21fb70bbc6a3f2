"""Check that streaming output is independent of row order, batching and restarts."""

import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staffledger.errors import UnknownTableError
from staffledger.queries import streams_sql
from staffledger.queries.standard import AUDIT_JOB
from staffledger.sources.parquet import read_feed, read_table
from staffledger.sources.schemas import (
    ACCESS_LOG,
    AUDIT_LOG,
    CORE_TABLES,
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    FEEDS,
    PAYROLL_INTAKE,
    ROLE_MEMBERS,
)
from staffledger.streaming import access, employees, history, payroll
from staffledger.streaming.journals import Journal
from staffledger.streaming.pruning import in_ranges, compute_key_ranges
from staffledger.streaming.runner import STATE_SETTINGS
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_by_key,
    make_dataframe,
    collect_rows,
    session_settings,
    stop_at_commit,
)

DELIVERY_COUNT = 4

# Each entry is (job, inputs, output table, name of the reference SQL statement).
STREAMS = [
    (
        employees.audit_changes,
        [EMPLOYEE_CHANGES],
        employees.CHANGE_AUDIT,
        "AUDIT_STREAM",
    ),
    (
        employees.mirror_employees,
        [EMPLOYEE_CHANGES],
        employees.LIVE_EMPLOYEES,
        "STREAM_EMPLOYEE_UPSERT",
    ),
    (
        employees.track_budget_status,
        [EMPLOYEE_CHANGES],
        employees.BUDGET_STATUS,
        "STREAM_BUDGET_STATUS",
    ),
    (
        partial(history.track_salary_history, user=AUDIT_JOB),
        [EMPLOYEE_CHANGES],
        history.LIVE_SALARY_HISTORY,
        "STREAM_SALARY_HISTORY",
    ),
    (
        payroll.report_payroll,
        [PAYROLL_INTAKE],
        payroll.LIVE_PAYROLL_REPORT,
        "STREAM_PAYROLL_REPORT",
    ),
    (
        access.alert_on_denied_access,
        [ACCESS_LOG, ROLE_MEMBERS],
        access.DENIED_ACCESS_ALERTS,
        "STREAM_DENIED_ACCESS",
    ),
    (
        access.find_unexplained_changes,
        [EMPLOYEE_CHANGES, ACCESS_LOG],
        access.UNEXPLAINED_CHANGES,
        "STREAM_UNEXPLAINED_CHANGES",
    ),
]


class StreamingInputDir:
    """A streaming source directory that receives feed files one at a time."""

    def __init__(self, spark, input_dir):
        self.spark, self.folder = spark, input_dir
        for feed in FEEDS:
            (input_dir / f"{feed.name}.parquet").mkdir(parents=True)

    def deliver(self, feed, rows):
        feed_dir = self.folder / f"{feed.name}.parquet"
        filename = f"{len(list(feed_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(feed.schema, rows), feed_dir / f"_{filename}")
        (feed_dir / f"_{filename}").rename(feed_dir / filename)

    def stream(self, feed):
        return read_feed(self.spark, str(self.folder), feed)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingInputDir(spark, tmp_path / "inbox")


@pytest.mark.parametrize(("job", "inputs", "table", "statement"), STREAMS)
def test_out_of_order_input_with_restarts_matches_sql(
    spark, stocked, inbox, awkward_dir, job, inputs, table, statement
):
    rows_by_feed = {}
    for feed in set(inputs).intersection(FEEDS):
        rows_by_feed[feed] = pq.read_table(
            f"{awkward_dir}/{feed.name}.parquet"
        ).to_pylist()
        random.Random(7).shuffle(rows_by_feed[feed])

    def deliver_and_run(delivery_index):
        for feed, rows in rows_by_feed.items():
            inbox.deliver(feed, rows[delivery_index::DELIVERY_COUNT])
        sources = [
            (
                inbox.stream(source)
                if source in FEEDS
                else read_table(spark, awkward_dir, source)
            )
            for source in inputs
        ]
        job(stocked, *sources).awaitTermination()

    deliver_and_run(0)
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_commit(1):
        deliver_and_run(1)
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_commit(
        2, published=True
    ):
        deliver_and_run(2)
    if isinstance(table, Journal):
        with stocked.transaction() as transaction:
            table.compact(transaction)
    deliver_and_run(3)
    if isinstance(table, Journal):
        result = table.current(stocked)
    else:
        result = stocked.read(table).drop("modified_by", "modified_date")
    assert_matches_sql(result, awkward_dir, getattr(streams_sql, statement))


def test_micro_batches_write_only_changed_rows(spark, stocked, inbox):
    for key in range(40):
        inbox.deliver(
            EMPLOYEE_CHANGES,
            [{"change_id": key, "new_employee_id": 1, "new_salary": key}],
        )
    changes = read_feed(spark, str(inbox.folder), EMPLOYEE_CHANGES, files_per_batch=1)
    before = stocked.snapshot()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        employees.mirror_employees(stocked, changes).awaitTermination()

    data_files = Path(urlparse(stocked.path).path, "tables").rglob("*.parquet")
    initial_count = before.read(EMPLOYEES.name).count()
    assert stocked.snapshot().version == before.version + 1 + 40
    assert (
        sum(pq.read_metadata(file).num_rows for file in data_files)
        == initial_count + 40
    )
    assert (
        collect_by_key(
            employees.LIVE_EMPLOYEES.current(stocked), "employee_id", "salary"
        )[1]
        == 39
    )


def test_batch_reads_only_affected_partitions_and_slots(spark, warehouse, inbox):
    # The user and the requests are synthetic test data.
    base_times = [datetime(2024, month, 30, 12) for month in (7, 8, 9)]

    def run_stream():
        feeds = inbox.stream(EMPLOYEE_CHANGES), inbox.stream(ACCESS_LOG)
        access.find_unexplained_changes(warehouse, *feeds).awaitTermination()

    change_times = [*base_times, base_times[0] + timedelta(hours=1)]
    inbox.deliver(
        EMPLOYEE_CHANGES, [(key, time, "ann") for key, time in enumerate(change_times)]
    )
    inbox.deliver(ACCESS_LOG, [(1, base_times[1], "bob", "UPDATE", "employees")])
    run_stream()
    journal_df = warehouse.read(access.UNEXPLAINED_CHANGES.table)
    batch_df = journal_df.filter("change_id IN (0, 2)")
    assert sorted(
        collect_rows(access.filter_to_batch_slots(journal_df, batch_df), "change_id")
    ) == [(0,), (2,)]

    # Deliberately corrupt the August partition so that the query fails unless it is pruned.
    files = inbox.folder.parent.rglob("month=2024-08-01/*.parquet")
    original_contents = {file: file.read_bytes() for file in files}
    assert len(original_contents) == 2
    for file in original_contents:
        file.write_bytes(b"unreadable")
    inbox.deliver(
        EMPLOYEE_CHANGES, [(4, base_times[0], "cy"), (5, base_times[2], "ann")]
    )
    inbox.deliver(
        ACCESS_LOG,
        [(key, base_times[key], "ann", "UPDATE", "employees") for key in (0, 2)],
    )
    run_stream()
    for file, content in original_contents.items():
        file.write_bytes(content)
    unexplained_df = access.UNEXPLAINED_CHANGES.current(warehouse)
    assert sorted(collect_rows(unexplained_df, "change_id")) == [(1,), (3,), (4,)]


def count_scanned_rows(spark, query):
    """Wait for a streaming query to finish and return the total rows its stages read from files."""
    query.awaitTermination()
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    store = context.statusStore()
    job_ids = tracker.getJobIdsForGroup(str(query.runId))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long sessions evict skipped stages first. Those read no rows, but check that no task is missing.
    executed_stages = [
        info
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]
    task_count = sum(store.job(job_id).numCompletedTasks() for job_id in job_ids)
    assert sum(info.numCompletedTasks for info in executed_stages) == task_count
    return sum(
        store.lastStageAttempt(info.stageId).inputRecords() for info in executed_stages
    )


def test_small_batch_scans_fraction_of_history(spark, warehouse, inbox):
    audit_count, employee_count = 600_000, 200_000
    audit_log = spark.range(audit_count).selectExpr(
        "id AS audit_id",
        "'Employees' AS table_name",
        f"id * 7919 % {employee_count} AS record_id",
        "'UPDATE' AS operation_type",
        "'Salary:1.00; Department:1' AS old_value",
        "concat('Salary:', id, '.00; Department:1') AS new_value",
        "'clerk' AS modified_by",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 SECOND AS modified_date",
    )
    with warehouse.transaction() as transaction:
        transaction.replace(AUDIT_LOG.name, audit_log)

    def run_and_count_scanned_rows(*employee_ids):
        change = {"changed_at": datetime(2024, 7, 1), "new_salary": 5}
        changes = [
            change | {"change_id": key, "new_employee_id": key} for key in employee_ids
        ]
        inbox.deliver(EMPLOYEE_CHANGES, changes)
        feed = inbox.stream(EMPLOYEE_CHANGES)
        return count_scanned_rows(spark, history.track_salary_history(warehouse, feed))

    assert run_and_count_scanned_rows(1) > audit_count
    # Parquet skips in 20,000-row pages. Expect one page per employee and one for the last audit ID.
    assert 0 < run_and_count_scanned_rows(77_777) < 41_000
    assert run_and_count_scanned_rows(5, employee_count - 5) < 61_000
    periods = history.LIVE_SALARY_HISTORY.current(warehouse)
    assert periods.filter("employee_id IN (5, 77777)").count() == 2 * (
        audit_count // employee_count + 1
    )


@pytest.mark.parametrize(
    "keys", [[], [None], [7, 7], [-(2**63), 0, 2**63 - 1], range(0, 9000, 7)]
)
def test_bounded_number_of_ranges_covers_all_batch_keys(spark, keys):
    batch_df = make_dataframe(spark, "key bigint", [(key,) for key in keys])
    ranges = compute_key_ranges(batch_df, "key")
    assert len(ranges) <= 65
    assert (
        batch_df.filter(in_ranges("key", ranges)).count() == batch_df.dropna().count()
    )


def test_streamed_audit_entries_record_user_and_timestamp(warehouse, inbox):
    changed_at = datetime(2024, 7, 1, 9)
    hire = {"changed_at": changed_at, "new_employee_id": 1, "new_salary": 5}
    inbox.deliver(
        EMPLOYEE_CHANGES,
        [hire | {"change_id": 1, "changed_by": "ann"}, hire | {"change_id": 2}],
    )
    employees.audit_changes(
        warehouse, inbox.stream(EMPLOYEE_CHANGES), "job"
    ).awaitTermination()
    audit_metadata = collect_by_key(
        warehouse.read(employees.CHANGE_AUDIT),
        "change_id",
        "modified_by",
        "modified_date",
    )
    assert audit_metadata == {1: ("ann", changed_at), 2: ("job", changed_at)}


def test_late_changes_close_and_restore_history_periods(warehouse, inbox, empty_dir):
    def apply_change_and_get_periods(day, salary):
        change = {
            "change_id": day,
            "changed_at": datetime(2024, 7, day),
            "new_salary": salary,
        }
        inbox.deliver(EMPLOYEE_CHANGES, [change | {"new_employee_id": 1}] * 2)
        history.track_salary_history(
            warehouse, inbox.stream(EMPLOYEE_CHANGES)
        ).awaitTermination()
        periods = history.LIVE_SALARY_HISTORY.current(warehouse)
        return sorted(
            collect_rows(
                periods.selectExpr("day(valid_from)", "day(valid_to)", "salary")
            )
        )

    warehouse.adopt(empty_dir, AUDIT_LOG)
    assert apply_change_and_get_periods(20, salary=100) == [(20, None, 100)]
    assert apply_change_and_get_periods(10, salary=100) == [(10, None, 100)]
    assert apply_change_and_get_periods(15, salary=70) == [
        (10, 15, 100),
        (15, 20, 70),
        (20, None, 100),
    ]
    audit_log = warehouse.read(AUDIT_LOG.name).selectExpr(
        "audit_id", "day(modified_date)"
    )
    assert sorted(collect_rows(audit_log)) == [(1, 20), (2, 10), (3, 15)]


def test_late_request_retracts_matching_unexplained_changes(warehouse, inbox):
    # The user and the requests are synthetic test data.
    requested_at = datetime(2024, 7, 1, 23, 58, 30)
    epsilon = timedelta(microseconds=1)
    window = timedelta(minutes=5)
    times = {
        1: requested_at - epsilon,
        2: requested_at,
        3: requested_at + window,
        4: requested_at + window + epsilon,
    }
    changes = [(key, time, "Ann ") for key, time in times.items()]

    def run_and_get_unexplained_ids():
        feeds = inbox.stream(EMPLOYEE_CHANGES), inbox.stream(ACCESS_LOG)
        access.find_unexplained_changes(warehouse, *feeds).awaitTermination()
        return sorted(
            row[0]
            for row in collect_rows(access.UNEXPLAINED_CHANGES.current(warehouse))
        )

    assert run_and_get_unexplained_ids() == []
    inbox.deliver(EMPLOYEE_CHANGES, changes)
    inbox.deliver(ACCESS_LOG, [(1, requested_at, "ann", "SELECT", "employees")])
    assert run_and_get_unexplained_ids() == [1, 2, 3, 4]
    inbox.deliver(ACCESS_LOG, [(2, requested_at, "ANN", "update", "Employees ")])
    assert run_and_get_unexplained_ids() == [1, 4]
    inbox.deliver(EMPLOYEE_CHANGES, changes)
    assert run_and_get_unexplained_ids() == [1, 4]


def test_stream_resumes_after_batch_with_no_matches(warehouse, inbox, empty_dir):
    warehouse.adopt(empty_dir, *CORE_TABLES)
    for key in (1, 2):
        hire = {"change_id": key, "new_department_id": key, "new_is_active": True}
        inbox.deliver(EMPLOYEE_CHANGES, [hire])
        employees.track_budget_status(
            warehouse, inbox.stream(EMPLOYEE_CHANGES)
        ).awaitTermination()
    assert employees.BUDGET_STATUS.current(warehouse).isEmpty()


def test_invalid_payroll_lines_are_quarantined_once(stocked, inbox):
    # The unparseable date is synthetic test data.
    lines = [
        (1, 1, 1, "soon", "1", "0", "0", "0"),
        (2, 1, 404, "2024-07-01", "1", "0", "0", "0"),
    ]
    for _ in range(2):
        inbox.deliver(PAYROLL_INTAKE, lines)
        payroll.report_payroll(stocked, inbox.stream(PAYROLL_INTAKE)).awaitTermination()
    quarantined = collect_rows(
        stocked.read(payroll.LINES_QUARANTINE), "line_id", "reason"
    )
    assert sorted(quarantined) == [(1, "bad_value"), (2, "unknown_employee")]


def test_rows_are_partially_deduplicated_before_shuffle(warehouse, inbox):
    hire = {"change_id": 1, "new_employee_id": 1, "new_salary": 5}
    inbox.deliver(EMPLOYEE_CHANGES, [hire] * 30_000)
    query = employees.audit_changes(warehouse, inbox.stream(EMPLOYEE_CHANGES))
    query.awaitTermination()
    assert warehouse.read(employees.CHANGE_AUDIT).count() == 1
    (state,) = query.lastProgress["stateOperators"]
    assert state["customMetrics"]["numDroppedDuplicateRows"] < 30


def test_missing_feed_raises_instead_of_idling(spark, tmp_path):
    with pytest.raises(UnknownTableError, match="access_log"):
        read_feed(spark, str(tmp_path), ACCESS_LOG)


def test_running_stream_processes_new_files(spark, warehouse, inbox):
    query = employees.audit_changes(
        warehouse, inbox.stream(EMPLOYEE_CHANGES), every="0 seconds"
    )
    try:
        for key in (1, 2):
            hire = {"change_id": key, "new_employee_id": key, "new_salary": 5}
            inbox.deliver(EMPLOYEE_CHANGES, [hire])
            query.processAllAvailable()
            assert warehouse.read(employees.CHANGE_AUDIT).count() == key
    finally:
        query.stop()
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
