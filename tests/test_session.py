"""Tests for Spark session defaults and the storage of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from staffledger import session
from staffledger.errors import StaffLedgerError
from tests.support import collect_rows, session_settings


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={session.CHECKPOINT_DIR: checkpoint_dir}
    )


def test_scratch_path_is_under_cluster_shared_dir():
    cluster_session = make_stub_session("yarn", "hdfs:///shared/")
    assert session.new_scratch_path(cluster_session, "run").startswith(
        "hdfs:///shared/run-"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(StaffLedgerError, match=session.CHECKPOINT_DIR):
        session.get_shared_dir(make_stub_session("yarn", None))


def test_stash_round_trips_through_shared_dir(spark):
    stashed_df = session.stash(spark.range(3))
    assert sorted(collect_rows(stashed_df)) == [(0,), (1,), (2,)]
    shared_dir = session.get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in stashed_df.inputFiles())


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_stash_is_deleted_on_scope_exit_unless_retained(spark):
    existing_df = session.stash(spark.range(1))
    with session.stash_lifetime():
        with session.stash_lifetime() as retain:
            temp_df = session.stash(spark.range(4))
            result = retain(session.stash(temp_df.union(retain(existing_df))))
        assert not get_table_dir(temp_df).exists() and result.count() == 5
    assert not get_table_dir(result).exists() and existing_df.count() == 1


@pytest.mark.parametrize(("count", "flagged_count"), [(0, 0), (3, 0), (3, 1), (3, 3)])
def test_flagged_stash_partition_is_released_independently(spark, count, flagged_count):
    shared_dir = Path(urlparse(session.get_shared_dir(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    df = spark.range(count).selectExpr(
        "id", f"id < {flagged_count} AS {session.SPLIT_FLAG}"
    )
    with session.stash_lifetime():
        with session.stash_lifetime() as retain:
            flagged_df, unflagged_df = session.split_stash(
                session.stash(df, session.SPLIT_FLAG)
            )
            assert flagged_df.count() == flagged_count
            retain(unflagged_df)
        (stash_dir,) = set(shared_dir.iterdir()) - existing_paths
        assert not list(stash_dir.glob("*=true"))
        assert sorted(collect_rows(unflagged_df)) == [
            (key,) for key in range(flagged_count, count)
        ]
    assert not stash_dir.exists()


def test_failed_job_releases_stashes(spark):
    with pytest.raises(ZeroDivisionError), session.stash_lifetime():
        stashed_df = session.stash(spark.range(4))
        raise ZeroDivisionError
    assert not get_table_dir(stashed_df).exists()


def test_release_only_deletes_stashes(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    stashed_df = session.stash(spark.range(3))
    session.release(
        input_df,
        stashed_df.select("id"),
        spark.read.parquet(str(get_table_dir(stashed_df))),
    )
    assert input_df.count() == 2 and stashed_df.count() == 3
    session.release(stashed_df, stashed_df)
    assert (
        not get_table_dir(stashed_df).exists()
        and get_table_dir(stashed_df).parent.exists()
    )


def test_defaults_do_not_override_cluster_config(spark):
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with session_settings(spark, {skew_factor_key: "7"}):
        assert session.apply_defaults(spark, session.TUNING_DEFAULTS) == []
        assert spark.conf.get(skew_factor_key) == "7"


def test_concurrent_job_failure_propagates_to_caller(spark):
    assert session.run_concurrently(
        spark, spark.range(2).count, spark.range(5).count
    ) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
