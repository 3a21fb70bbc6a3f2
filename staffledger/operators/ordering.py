"""Order-dependent columns (ids, running totals, ranks, lagged values) for groups of any size.

Non-skewed groups use a single window. With ``heavy=True``, a group is range-partitioned across
many tasks, and each partition is seeded with a one-row summary of the preceding partitions.
:func:`staffledger.operators.skew.transform_by_key_class` separates skewed from non-skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    get,
    greatest,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from staffledger.operators.skew import repartition_by_row_count, join_summary
from staffledger.session import checkpoint, stash

SortOrder = Sequence[Column | str]


def with_consecutive_ids(
    rows: DataFrame, output_col: str, order: SortOrder, after: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``, sorted by a unique ``order``.

    The rows are checkpointed, so the result is cheap to reuse and its ids are stable.
    """
    partitioned = _range_partition_and_sort(rows, order)
    partition_stats = partitioned.groupBy("_slice").agg(F.min("_position"), count("*"))
    # Only one row per partition is collected to the driver, regardless of input size.
    offsets, next_id = {}, after + 1
    for partition_id, first_position, size in sorted(partition_stats.collect()):
        offsets[partition_id] = next_id - first_position
        next_id += size
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    new_id = col("_position") + get(F.expr(f"array({offsets_sql})"), "_slice")
    return partitioned.withColumn(output_col, new_id).drop("_slice", "_position")


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    sum_cols: Sequence[str],
    heavy: bool,
) -> DataFrame:
    """Replace each of ``sum_cols`` with its running total per group, including the current row."""

    def apply_running_sum(df: DataFrame, window: WindowSpec) -> DataFrame:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {name: F.sum(name).over(running_window) for name in sum_cols}
        )

    if not heavy:
        return apply_running_sum(rows, Window.partitionBy(*keys).orderBy(*order))
    preceding_window = _cross_partition_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_aggs = [
        F.sum(F.sum(name)).over(preceding_window).alias(name) for name in sum_cols
    ]
    return _apply_per_partition(rows, keys, order, seed_aggs, apply_running_sum)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    value: Column,
    heavy: bool,
) -> DataFrame:
    """Add ``value`` from the previous row in the group, or null for the first row."""

    def apply_lag(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(output_col, lag(output_col).over(window))

    rows = rows.withColumn(output_col, value)
    if not heavy:
        return apply_lag(rows, Window.partitionBy(*keys).orderBy(*order))
    seed_aggs = [
        lag(max_by(output_col, "_position"))
        .over(_cross_partition_window(keys))
        .alias(output_col)
    ]
    return _apply_per_partition(rows, keys, order, seed_aggs, apply_lag)


def with_group_totals(
    rows: DataFrame, key: str, aggregates: Mapping[str, Column], heavy: bool
) -> DataFrame:
    """Add each named aggregate, computed over all rows with the same ``key``."""
    if not heavy:
        window = Window.partitionBy(key)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    totals = rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    # Safe to broadcast: one row per skewed key, and no more skewed keys than shuffle partitions.
    return join_summary(rows, broadcast(totals), [key])


def with_percent_ranks(
    rows: DataFrame, key: str, heavy: bool, **rank_cols: str
) -> DataFrame:
    """For each ``name=column``, add the fraction of the group's other rows with a lower value.

    A single-row group ranks 0. Skewed groups are ranked on distinct values, so ties add no cost.
    """
    if not heavy:
        window = Window.partitionBy(key)
        return rows.withColumns(
            {
                name: F.percent_rank().over(window.orderBy(column))
                for name, column in rank_cols.items()
            }
        )
    result = rows
    for name, column in rank_cols.items():
        result = join_summary(
            result, _rank_distinct_values(rows, key, column, name), [key, column]
        )
    return result


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    heavy: bool,
    row_count: int = 0,
) -> DataFrame:
    """Left-join each row to its key's latest version dated on or before ``date_col``.

    ``versions`` must be unique by key and date. To avoid a range join, both sides are unioned and
    each version is forward-filled in date order. Skewed keys are first reduced to their distinct
    dates, so their size is bounded by the date range. If ``row_count`` gives the approximate total
    for both sides, non-skewed keys are repartitioned into tasks of bounded size.
    """
    if heavy:
        versions_by_date = as_of_join(
            rows.select(key, date_col).distinct(), versions, key, date_col, heavy=False
        )
        return join_summary(rows, stash(versions_by_date), [key, date_col])
    value_cols = [name for name in versions.columns if name not in (key, date_col)]
    versions = versions.select(key, date_col, struct(*value_cols).alias("_version"))
    is_left_row = col("_version").isNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        repartition_by_row_count(
            rows.unionByName(versions, allowMissingColumns=True), key, row_count
        )
        .withColumn(
            "_in_force", last("_version", ignorenulls=True).over(running_window)
        )
        .filter(is_left_row)
        .select(*rows.columns, "_in_force.*")
    )


def _rank_distinct_values(
    rows: DataFrame, key: str, column: str, output_col: str
) -> DataFrame:
    tie_count = col("count")
    value_counts = rows.groupBy(key, column).count().withColumn("up_to", tie_count)
    value_counts = with_group_totals(
        value_counts, key, {"size": F.sum(tie_count)}, heavy=True
    )
    value_counts = with_running_totals(
        value_counts, [key], [column], ["up_to"], heavy=True
    )
    percent_rank = (col("up_to") - tie_count) / greatest(col("size") - 1, lit(1))
    return value_counts.select(key, column, percent_rank.alias(output_col))


def _range_partition_and_sort(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Sort into range partitions, adding each row's partition id and position.

    Range boundaries are resampled by every job, so the result is checkpointed to keep it stable.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return checkpoint(rows.orderBy(*order).withColumns(position_cols))


def _cross_partition_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_slice")


def _apply_per_partition(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    seed_aggs: Sequence[Column],
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``transform`` per group and partition, prepending a row computed by ``seed_aggs``."""
    partitioned = _range_partition_and_sort(rows, [*keys, *order])
    seed_rows = partitioned.groupBy(*keys, "_slice").agg(*seed_aggs)
    window = Window.partitionBy(*keys, "_slice").orderBy(asc_nulls_first("_position"))
    transformed = transform(
        partitioned.unionByName(seed_rows, allowMissingColumns=True), window
    )
    return transformed.filter(col("_position").isNotNull()).drop("_slice", "_position")
