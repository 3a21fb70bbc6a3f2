"""Spark session setup and scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from staffledger.errors import StaffLedgerError

Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Boolean partition column that :func:`split_stash` splits on.
SPLIT_FLAG = "is_set_apart"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # No job ships its own classes, and artifact isolation slows down every codegen stage.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TUNING_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A hot key's rows compress well, so its partition size understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Listing a few months of daily partitions is faster on the driver than in a separate job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}

# Stash directories created by this process. No other path is ever deleted.
_STASH_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Stashes to release when the innermost :func:`stash_lifetime` scope exits.
_SCOPED_STASHES: ContextVar[set[DataFrame] | None] = ContextVar(
    "short_lived", default=None
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` adds to or overrides them."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("staffledger").config(map=options).getOrCreate()
    )
    apply_defaults(spark, TUNING_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply ``defaults`` to config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which survives executor loss.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise StaffLedgerError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staffledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that executor loss can't change the result."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if urlparse(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def stash(
    rows: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and read them back.

    ``options`` are passed to the Parquet writer. Unlike a checkpoint, this gives Spark accurate
    size statistics, so it broadcasts the result if and only if it is small. The files remain until
    :func:`release` or a :func:`stash_lifetime` scope deletes them.
    """
    stash_dir = new_scratch_path(rows.sparkSession, "stash")
    rows.write.options(**options).parquet(stash_dir, partitionBy=partition_by)
    stashed = rows.sparkSession.read.schema(rows.schema).parquet(stash_dir)
    _STASH_PATHS[stashed] = stash_dir
    _register_in_scope({stashed})
    return stashed


def split_stash(stashed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stash partitioned by ``SPLIT_FLAG`` into flagged and unflagged stashes.

    The flagged stash can be released on its own. Releasing the unflagged stash deletes both.
    """
    stash_dir = _STASH_PATHS.pop(stashed)
    flag = stashed[SPLIT_FLAG]
    flagged, unflagged = (
        stashed.filter(predicate).drop(SPLIT_FLAG) for predicate in (flag, ~flag)
    )
    _STASH_PATHS.update(
        {flagged: f"{stash_dir}/{SPLIT_FLAG}=true", unflagged: stash_dir}
    )
    _register_in_scope({flagged, unflagged})
    return flagged, unflagged


def release(*stashes: DataFrame) -> None:
    """Delete the files backing ``stashes``. Call this after the last action that reads them.

    Only the exact DataFrame objects returned by :func:`stash` or :func:`split_stash` are released.
    Other DataFrames and repeated calls are ignored.
    """
    for stashed in stashes:
        if stash_dir := _STASH_PATHS.pop(stashed, None):
            spark = stashed.sparkSession
            path = spark._jvm.org.apache.hadoop.fs.Path(stash_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def stash_lifetime() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release the stashes this thread creates in the block when it exits, even on error.

    Yields a ``keep`` function that exempts a stash from cleanup and returns it. Retained stashes
    move to the enclosing scope, if there is one.
    """
    scoped_stashes, retained_stashes = set(), set()

    def keep(stashed: DataFrame) -> DataFrame:
        retained_stashes.add(stashed)
        return stashed

    token = _SCOPED_STASHES.set(scoped_stashes)
    try:
        yield keep
    finally:
        _SCOPED_STASHES.reset(token)
        _register_in_scope(scoped_stashes & retained_stashes)
        release(*scoped_stashes - retained_stashes)


def _register_in_scope(stashes: set[DataFrame]) -> None:
    if (scoped_stashes := _SCOPED_STASHES.get()) is not None:
        scoped_stashes |= stashes


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run a few independent jobs concurrently so that straggler tasks don't idle the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
