"""Data quality checks that validate tables and feed records against their declared schemas.

Each check returns one row per violation, starting with ``table_name``, ``rule``, ``column_name``
and ``record_id``. Valid data produces no rows, and invalid values never raise an error.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from staffledger.functions.conditions import any_of, is_true
from staffledger.functions.fields import (
    get_input_fields,
    is_missing,
    type_error_reason,
    cast_field,
)
from staffledger.functions.money import MONEY, TOTAL, total
from staffledger.functions.text import text_key
from staffledger.operators.skew import join_summary, salted_join, union_all
from staffledger.sources.schemas import CORE_TABLES, TEXT, Field, Table


def find_missing_values(rows: DataFrame, feed: Table, target: Table) -> DataFrame:
    """Find ``feed`` rows missing a value that ``target`` requires. Blank text is not missing."""
    rules = {
        field.name: when(is_missing(field, target, rows.columns), "not_null")
        for field in get_input_fields(target, rows.columns)
        if field.required
    }
    return _find_rule_violations(rows, feed, rules)


def find_invalid_values(rows: DataFrame, feed: Table, target: Table) -> DataFrame:
    """Find ``feed`` values that are too long, unparseable or out of range for ``target``."""
    fields = get_input_fields(target, rows.columns)
    rules = {
        field.name: type_error_reason(field, cast_field(field)) for field in fields
    }
    return _find_rule_violations(rows, feed, rules)


def find_duplicate_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Find duplicate primary keys and count their ``occurrences``."""
    counts = rows.groupBy(table.key).agg(count("*").alias("occurrences"))
    duplicates = counts.filter(col("occurrences") > 1)
    return duplicates.select(
        *_violation_columns(table, "primary_key", table.key), "occurrences"
    )


def find_duplicate_values(rows: DataFrame, table: Table, column: str) -> DataFrame:
    """Find every row with duplicate text in ``column``, along with that value's ``occurrences``.

    Case and trailing spaces are ignored, and multiple nulls count as duplicates.
    """
    normalized = rows.select(table.key, text_key(column).alias("value"))
    counts = normalized.groupBy("value").agg(count("*").alias("occurrences"))
    duplicates = join_summary(
        normalized, counts.filter(col("occurrences") > 1), ["value"], "inner"
    )
    return duplicates.select(
        *_violation_columns(table, "unique", column), "occurrences"
    )


def find_foreign_key_violations(
    rows: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Find rows that reference a ``missing_id``. ``parents`` holds the parent tables by name."""

    def find_orphan_rows(field: Field) -> DataFrame:
        parent = field.references
        parent_keys = parents[parent.name].select(col(parent.key).alias("missing_id"))
        child_rows = rows.select(table.key, col(field.name).alias("missing_id"))
        child_rows = child_rows.filter(col("missing_id").isNotNull())
        return (
            salted_join(child_rows, parent_keys, "missing_id", table.key, "left_anti")
            .groupBy(table.key)
            .agg(F.min("missing_id").alias("missing_id"))
            .select(*_violation_columns(table, "foreign_key", field.name), "missing_id")
        )

    return union_all(
        find_orphan_rows(field) for field in table.fields if field.references
    )


def find_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find all constraint violations in the stored core tables. ``tables`` is keyed by name."""
    violations = []
    for table in CORE_TABLES:
        rows = tables[table.name]
        rules = {
            field.name: _stored_value_violation(field)
            for field in table.fields
            if field.required or field.max_length
        }
        violations += [
            _find_rule_violations(rows, table, rules),
            find_duplicate_keys(rows, table),
        ]
        violations += [
            find_duplicate_values(rows, table, field.name)
            for field in table.fields
            if field.unique
        ]
        if any(field.references for field in table.fields):
            violations.append(find_foreign_key_violations(rows, table, tables))
    return union_all(df.drop("occurrences", "missing_id") for df in violations)


def violates_value_rules(table: Table, prefix: str = "") -> Column:
    """Return whether any column, named with ``prefix``, violates a not-null or length rule."""
    missing = [
        col(prefix + field.name).isNull() for field in table.fields if field.required
    ]
    too_long = [
        length(prefix + field.name) > field.max_length
        for field in table.fields
        if field.max_length
    ]
    return is_true(any_of([*missing, *too_long]))


def control_totals(rows: DataFrame, table: Table) -> DataFrame:
    """Compute each column's row count, null count, monetary sum and max text length in one pass."""

    def build_column_stats(field: Field) -> Column:
        total_amount = (
            total(field.name) if field.type == MONEY else lit(None).cast(TOTAL)
        )
        max_length = (
            F.max(length(field.name)) if field.type == TEXT else lit(None).cast("int")
        )
        return struct(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
            total_amount.alias("total"),
            max_length.alias("max_length"),
        )

    column_stats = array(*map(build_column_stats, table.fields))
    return rows.agg(column_stats.alias("columns")).select(inline("columns"))


def _violation_columns(
    table: Table, rule: Column | str, column: Column | str
) -> list[Column]:
    return [
        lit(table.name).alias("table_name"),
        lit(rule).alias("rule"),
        lit(column).alias("column_name"),
        col(table.key).alias("record_id"),
    ]


def _stored_value_violation(field: Field) -> Column:
    value = col(field.name)
    missing = when(value.isNull() & lit(field.required), "not_null")
    return (
        missing.otherwise(type_error_reason(field, value))
        if field.max_length
        else missing
    )


def _find_rule_violations(
    rows: DataFrame, table: Table, rules: Mapping[str, Column]
) -> DataFrame:
    """Return one row per violation. ``rules`` maps each column to its violated rule's name or null.

    Deduplication runs after the check, so only the violations are shuffled.
    """
    column = get(lit(list(rules)), "position")
    return (
        rows.select(
            table.key, posexplode(array(*rules.values())).alias("position", "rule")
        )
        .filter(col("rule").isNotNull())
        .distinct()
        .select(*_violation_columns(table, col("rule"), column))
    )
