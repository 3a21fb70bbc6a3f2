"""Range predicates that prune scans of a growing table to the data a micro-batch needs.

Parquet stores min/max statistics for every row group and page. If a table's files are sorted by a
key, range predicates on that key skip nearly all of them. A join with the batch would scan every
row, and a long IN list is pushed down only as its overall minimum and maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

_MAX_RANGES = 64


def compute_key_ranges(batch: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a bounded number of inclusive ranges covering all values of an integer ``key``."""
    keys = batch.select(key).dropna()
    low, high = keys.agg(F.min(key), F.max(key)).first()
    if low == high:
        return [] if low is None else [(low, high)]
    bucket = shiftright(key, ((high - low) // _MAX_RANGES).bit_length())
    return sorted(
        row[1:] for row in keys.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )


def in_ranges(column: str, ranges: Sequence[tuple[object, object]]) -> Column:
    """Build a filter for ``column`` in any of the ranges that supports predicate pushdown."""
    if len(ranges) < 2:
        return col(column).between(*ranges[0]) if ranges else lit(False)
    mid = len(ranges) // 2
    return in_ranges(column, ranges[:mid]) | in_ranges(column, ranges[mid:])
