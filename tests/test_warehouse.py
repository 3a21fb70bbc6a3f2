"""Tests for atomic warehouse commits and table write/read round trips."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from staffledger.errors import CommitConflictError, UnknownTableError
from staffledger.sources.schemas import DEPARTMENTS
from staffledger.streaming.journals import Journal, latest_per_key
from tests.support import (
    collect_by_key,
    snapshot_tables,
    make_dataframe,
    collect_rows,
    write_tables,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_dataframe(spark, "key bigint, value string", rows)


def test_multi_table_commit_is_atomic(warehouse, pairs):
    with warehouse.transaction() as transaction:
        transaction.replace("left", pairs((1, "a")))
        transaction.append("right", pairs((2, "b")))
        assert collect_rows(transaction.read("left")) == [(1, "a")]
        assert warehouse.snapshot().table_names == []
    assert warehouse.snapshot().table_names == ["left", "right"]


def test_failed_write_rolls_back_transaction(spark, warehouse, pairs):
    with warehouse.transaction() as transaction:
        transaction.replace("left", pairs((1, "a")))
    before = snapshot_tables(warehouse)
    failing_df = spark.range(100).select(
        when(col("id") == 99, raise_error("lost")).otherwise(1)
    )
    with pytest.raises(PySparkException), warehouse.transaction() as transaction:
        transaction.replace("left", pairs((1, "changed")))
        transaction.mark_done("step")
        transaction.replace("right", failing_df.toDF("key"))
    assert snapshot_tables(warehouse) == before
    assert not warehouse.snapshot().is_done("step")


def test_earlier_versions_stay_readable(warehouse, pairs):
    for value in "abc":
        with warehouse.transaction() as transaction:
            transaction.replace("table", pairs((1, value)))
    versions = [
        collect_rows(warehouse.snapshot(version).read("table"))
        for version in (1, 2, None)
    ]
    assert versions == [[(1, "a")], [(1, "b")], [(1, "c")]]


def test_snapshot_resolves_latest_version(warehouse):
    for version in range(1, 21):
        with warehouse.transaction() as transaction:
            transaction.mark_done("step", version)
        assert (
            warehouse.snapshot().version
            == warehouse.snapshot().progress("step")
            == version
        )


def test_empty_transaction_commits_nothing(warehouse):
    with warehouse.transaction():
        pass
    assert warehouse.snapshot().version == 0
    with pytest.raises(UnknownTableError):
        warehouse.read("table")


def test_concurrent_write_raises_commit_conflict(warehouse, pairs):
    with pytest.raises(CommitConflictError), warehouse.transaction() as slow_writer:
        slow_writer.replace("table", pairs((1, "slow")))
        with warehouse.transaction() as fast_writer:
            fast_writer.replace("table", pairs((1, "fast")))
    assert collect_rows(warehouse.read("table")) == [(1, "fast")]


def test_only_specified_partitions_are_replaced(warehouse, pairs):
    with warehouse.transaction() as transaction:
        transaction.replace(
            "table", pairs((1, "a"), (11, "b"), (2, "c")), partition_by="key"
        )
        transaction.append("table", pairs((1, "d")))
        transaction.replace_partitions("table", pairs((1, "e"), (3, "f")), [1, 2, 3])
    assert collect_by_key(warehouse.read("table"), "key", "value") == {
        1: "e",
        11: "b",
        3: "f",
    }


def test_compaction_preserves_rows_and_partitioning(warehouse, pairs):
    with warehouse.transaction() as transaction:
        transaction.replace("table", pairs((1, "a"), (2, "b")), partition_by="key")
        transaction.append("table", pairs((1, "c")))
    before = snapshot_tables(warehouse)
    with warehouse.transaction() as transaction:
        transaction.compact("table")
    assert snapshot_tables(warehouse) == before
    assert warehouse.snapshot().partition_column("table") == "key"
    assert (
        len({path.split("/key=")[0] for path in warehouse.read("table").inputFiles()})
        == 1
    )


def test_journal_compaction_preserves_current_state(warehouse, pairs):
    is_tombstone = col("value").eqNullSafe("gone")
    journal = Journal(
        "pairs", lambda df: latest_per_key(df, "key").filter(~is_tombstone)
    )
    changes = [
        {1: "a", 2: "b", 3: None},
        {1: "gone", 4: "c"},
        {1: "back", 4: "gone"},
        {2: None, 9: "gone"},
        {3: "gone"},
    ]
    expected = {}
    for batch_id, change in enumerate(changes):
        expected = {
            key: value for key, value in (expected | change).items() if value != "gone"
        }
        with warehouse.transaction() as transaction:
            journal.append(transaction, pairs(*change.items()), batch_id)
            if batch_id % 2:
                journal.compact(transaction)
                assert transaction.read(journal.table).count() == len(expected)
        assert collect_by_key(journal.current(warehouse), "key", "value") == expected


def test_append_to_adopted_table_does_not_modify_source_file(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(tmp_path / "input", {DEPARTMENTS: [(1, "Depot", 5)]})
    source_file = tmp_path / "input" / "departments.parquet"
    before = source_file.read_bytes()
    with warehouse.adopt(data_dir, DEPARTMENTS).transaction() as transaction:
        transaction.append(
            DEPARTMENTS.name, make_dataframe(spark, DEPARTMENTS, [(2, "Yard", 6)])
        )
    assert warehouse.adopt(data_dir, DEPARTMENTS).read(DEPARTMENTS.name).count() == 2
    assert source_file.read_bytes() == before


def test_adopt_rejects_missing_input_dir(warehouse, small_dir, tmp_path):
    with pytest.raises(UnknownTableError, match="departments"):
        warehouse.adopt(str(tmp_path / "mistyped"), DEPARTMENTS)
    assert not warehouse.adopt(small_dir, DEPARTMENTS).read(DEPARTMENTS.name).isEmpty()
