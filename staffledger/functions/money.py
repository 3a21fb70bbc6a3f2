"""Exact decimal arithmetic. Amounts round to cents, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)
PERCENT = DecimalType(5, 2)
MEAN = DecimalType(38, 6)

Number = int | Decimal


def percent_of(amount: Column, pct: Column | Number) -> Column:
    """Return ``pct`` percent of ``amount``, unrounded. Avoids division, which can lose precision."""
    return amount * (lit(pct) * Decimal("0.01"))


def round_to_cents(amount: Column) -> Column:
    """Round to cents without narrowing the type, for intermediate results."""
    return F.round(amount, 2)


def to_cents(amount: Column) -> Column:
    """Convert a ``MONEY`` amount to integer cents. The result always fits in 64 bits."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return cents * Decimal("0.01")


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(TOTAL)


def truncated_mean(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` truncated toward zero at six decimals, whereas ``avg`` rounds.

    Truncation never crosses a half-cent boundary, so the result still rounds to the correct cent.
    """
    divisor = count.cast(DecimalType(19, 0))
    remainder = amount % (divisor * Decimal("0.000001"))
    return ((amount - remainder) / divisor).cast(MEAN)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
