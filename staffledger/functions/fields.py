"""Field-level casting, defaults and validation for input records.

A record holds raw source values, and its ``omitted`` array lists the columns that the source did
not provide. Any other null is an explicit null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, col, expr, length, lit, when

from staffledger.functions.conditions import is_true
from staffledger.functions.money import MONEY
from staffledger.functions.text import is_number, read_amount, read_date
from staffledger.sources.schemas import DATE, TEXT, Field, Table


def get_input_fields(table: Table, input_columns: Sequence[str]) -> list[Field]:
    """Return the non-key fields of ``table`` that are present in ``input_columns``."""
    return [field for field in table.fields[1:] if field.name in input_columns]


def was_omitted(col_name: str) -> Column:
    """Return whether the source omitted the column. A non-null value always counts as provided."""
    return col(col_name).isNull() & is_true(array_contains("omitted", col_name))


def is_missing(field: Field, table: Table, input_columns: Sequence[str]) -> Column:
    """Return whether a record is missing a required value.

    A record with the key of an existing row is a partial update and may omit columns.
    """
    is_null = col(field.name).isNull()
    if table.key in input_columns:
        return is_null & ~(col(table.key).isNotNull() & was_omitted(field.name))
    return is_null


def cast_field(field: Field) -> Column:
    """Cast the raw value to the field's type, returning null if it can't be parsed."""
    if field.type == DATE:
        return read_date(field.name)
    if field.type == MONEY:
        return read_amount(field.name)
    return col(field.name).try_cast(field.type)


def default_value(field: Field) -> Column:
    """Return the field's default, or null if none is declared."""
    return expr(field.default or "null").cast(field.type)


def value_or_default(field: Field) -> Column:
    """Return the typed value, or the default if the column was omitted. Explicit nulls are kept."""
    if field.default is None:
        return cast_field(field)
    return when(was_omitted(field.name), default_value(field)).otherwise(
        cast_field(field)
    )


def type_error_reason(field: Field, typed_value: Column) -> Column:
    """Return an error code if the raw value is too long or failed to cast, otherwise null."""
    raw_value = col(field.name)
    if field.type == TEXT:
        return when(length(raw_value) > lit(field.max_length), "too_long")
    if field.type == MONEY:
        error_code = when(is_number(raw_value), "overflow").otherwise("bad_amount")
    else:
        error_code = lit("bad_date" if field.type == DATE else "bad_value")
    return when(raw_value.isNotNull() & typed_value.isNull(), error_code)
