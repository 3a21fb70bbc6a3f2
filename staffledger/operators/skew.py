"""Skew handling for hot keys, such as a large department, pooled account or service user.

Aggregations need no special handling, because Spark partially aggregates before the shuffle. Spark
never splits a window partition, so :func:`transform_by_key_class` routes hot keys to a code path
that avoids per-key windows. Skewed joins are split by adaptive query execution (AQE), given the
plan shape that :func:`join_summary` ensures, or else by :func:`salted_join`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, when

from staffledger.functions.conditions import all_of

# Session config: approximate row count at which a key is hot and is spread across multiple tasks.
HOT_KEY_ROWS_CONF = "spark.staffledger.heavyKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
# Session config: target number of rows per task for :func:`repartition_by_row_count`.
ROWS_PER_TASK_CONF = "spark.staffledger.taskRows"
_DEFAULT_ROWS_PER_TASK = 500_000
_SAMPLE_ROWS_PER_HOT_KEY = 100
_MIN_SALT_BUCKETS = 64


class KeyClass(NamedTuple):
    """A group of keys: the predicate that selects its rows, and whether the keys are hot."""

    matches: Column
    heavy: bool


def classify_keys(df: DataFrame, key: str) -> list[KeyClass]:
    """Classify the values of ``key`` into regular keys and, if there are any, hot keys.

    Triggers one small job that estimates counts from a sample of the key column. The estimate only
    selects a code path for each key; every row is processed, and both paths give the same result.
    The number of hot keys is capped at the number of shuffle partitions, since any further key has
    fewer rows than an average task anyway.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS))
    )
    sample_threshold = min(threshold, _SAMPLE_ROWS_PER_HOT_KEY)
    hot_key_counts = (
        df.select(key)
        .sample(sample_threshold / threshold, seed=0)
        .groupBy(key)
        .count()
        .filter(col("count") >= sample_threshold)
        .orderBy(desc("count"), key)
        .take(_get_shuffle_partitions(df))
    )
    if not hot_key_counts:
        return [KeyClass(lit(True), heavy=False)]
    hot_keys = [row[key] for row in hot_key_counts]
    in_hot_keys = col(key).isin([value for value in hot_keys if value is not None])
    is_hot = when(col(key).isNull(), None in hot_keys).otherwise(in_hot_keys)
    return [KeyClass(~is_hot, heavy=False), KeyClass(is_hot, heavy=True)]


def transform_by_key_class(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, bool], DataFrame],
    weigh: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform(subset, is_hot)`` to regular and hot keys separately and union the results.

    If given, ``weigh`` is sampled instead of ``df`` to detect hot keys. It should have the same
    keys and be cheaper to compute, for example the input before parsing.
    """
    key_classes = classify_keys(df if weigh is None else weigh, key)
    return union_all(
        transform(df.filter(predicate), is_hot) for predicate, is_hot in key_classes
    )


def repartition_by_row_count(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the estimated ``row_count``.

    AQE sizes partitions by compressed bytes. That can put millions of narrow rows in one task,
    where they need many times as much memory once sorted and grouped.
    """
    spark = df.sparkSession
    num_tasks = ceil(
        row_count / int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))
    )
    if num_tasks <= 1:
        return df
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), key)


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a per-key summary using a plan that lets AQE split skewed partitions.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A plain join to a summary that was just grouped
    by the same key meets neither condition. Null-safe join keys meet both, because they force a
    new shuffle. As a result, a null key matches the summary's null group, if any.
    """
    summary_keys = {name: f"_summary_{name}" for name in on}
    condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in summary_keys.items()
    )
    joined = df.join(summary.withColumnsRenamed(summary_keys), condition, how)
    return joined.drop(*summary_keys.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    id_column: str,
    how: str,
    weigh: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left or anti join, salting the hot keys of ``left`` by ``id_column``.

    AQE detects skew by compressed partition size. Narrow rows with the same key compress so well
    that it can miss the skew, as happens when joining payroll to employees.
    Only the hot-key rows of ``right`` are replicated, once per salt value. For ``weigh``, see
    :func:`transform_by_key_class`.
    """
    is_hot, has_hot_keys = classify_keys(left if weigh is None else weigh, key)[-1]
    if not has_hot_keys:
        return left.join(right, key, how)
    num_salts = when(
        is_hot, max(_get_shuffle_partitions(left), _MIN_SALT_BUCKETS)
    ).otherwise(1)
    salted = left.withColumn("_salt", pmod(F.hash(id_column), num_salts))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
