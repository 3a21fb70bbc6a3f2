"""Normalize names for comparison, and parse dates and amounts from strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, rtrim, trim, when

from staffledger.functions.money import MONEY

# The patterns end in \z, because $ would also accept a trailing newline.
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def text_key(text: Column | str) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def full_name() -> Column:
    """Concatenate an employee's first and last name, separated by a space."""
    return concat("first_name", lit(" "), "last_name")


def read_date(text: Column | str) -> Column:
    """Parse a YYYY-MM-DD date, returning null if it is invalid. Surrounding spaces are allowed."""
    trimmed = trim(text)
    return when(trimmed.rlike(_DATE_PATTERN), trimmed.try_cast("date"))


def is_number(text: Column | str) -> Column:
    """Return whether ``text`` is a plain decimal of any size. Surrounding spaces are allowed."""
    return trim(text).rlike(_NUMBER_PATTERN)


def read_amount(text: Column | str) -> Column:
    """Parse an amount rounded to cents, returning null if it is invalid or overflows ``MONEY``."""
    return when(is_number(text), trim(text).try_cast(MONEY))
