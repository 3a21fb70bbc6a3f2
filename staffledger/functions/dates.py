"""Date arithmetic. Tenure counts the year or month boundaries crossed, not full periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import current_date, lit, month, trunc


def date_literal(value: date) -> Column:
    """Build a date literal. Casting from a string supports years before 1000, unlike ``lit``."""
    return lit(value.isoformat()).cast("date")


def date_or_today(value: date | None) -> Column:
    """Return ``value`` as a literal, or the current date if it is None."""
    return current_date() if value is None else date_literal(value)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates, negative if ``end`` is in an earlier month."""
    return (F.year(end) - F.year(start)) * 12 + month(end) - month(start)


def tenure_years(hire_date: Column | str, as_of: date | None) -> Column:
    """Count the year boundaries since the hire date: 31 December to 1 January is one year."""
    return F.year(date_or_today(as_of)) - F.year(hire_date)


def tenure_months(hire_date: Column | str, as_of: date | None) -> Column:
    """Count the month boundaries since the hire date."""
    return month_diff(hire_date, date_or_today(as_of))


def month_count(start: date, end: date) -> int:
    """Count the calendar months from ``start`` to ``end``, inclusive."""
    count = (end.year - start.year) * 12 + end.month - start.month + 1
    if count < 1:
        raise ValueError(f"the month of {end} lies before the month of {start}")
    return count


def is_in_year(date_col: Column, year: int) -> Column:
    """Return whether a date is in ``year``, using a range to allow Parquet predicate pushdown."""
    return date_col.between(date(year, 1, 1), date(year, 12, 31))
