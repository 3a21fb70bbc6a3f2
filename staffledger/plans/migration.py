"""Migrate the core tables to a new warehouse, enforcing all declared constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from staffledger.errors import ValidationError
from staffledger.functions.money import total
from staffledger.functions.text import text_key
from staffledger.operators.quality import violates_value_rules
from staffledger.operators.skew import join_summary, salted_join, union_all
from staffledger.session import run_concurrently, stash
from staffledger.sources.parquet import read_table, verify_schemas
from staffledger.sources.schemas import (
    AUDIT_LOG,
    CORE_TABLES,
    DEPARTMENTS,
    EMPLOYEES,
    PAYROLL,
    PROJECTS,
    Field,
    Table,
)
from staffledger.sources.warehouse import Snapshot, Transaction, Warehouse

MIGRATED = "migrated"

_STEP = "migration"
# Within a chain, each table has a foreign key to the previous one.
_DEPENDENCY_CHAINS = ([DEPARTMENTS, EMPLOYEES, PAYROLL], [PROJECTS], [AUDIT_LOG])
_CONTROL_TOTAL_COLUMNS = {
    DEPARTMENTS: "budget",
    EMPLOYEES: "salary",
    PAYROLL: "base_salary",
}


def migrate_stored_tables(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Copy the core tables' valid rows to a new warehouse and return control totals for all rows.

    Other rows are written in full to their table's quarantine, with the first failed check as the
    ``outcome``: ``invalid``, ``orphan``, ``parent_rejected`` or ``duplicate_email``. All ten tables
    are committed atomically, so readers never see a row without its parent. A rerun writes nothing.
    """
    warehouse = Warehouse(spark, output_dir)
    with warehouse.transaction() as transaction:
        if not transaction.is_done(_STEP):
            if any(transaction.has(table.name) for table in CORE_TABLES):
                raise ValidationError(f"{output_dir} holds core tables already")
            verify_schemas(spark, data_dir, *CORE_TABLES)
            migrate = partial(_migrate_chain, transaction, data_dir)
            run_concurrently(
                spark, *(partial(migrate, chain) for chain in _DEPENDENCY_CHAINS)
            )
            transaction.mark_done(_STEP)
    snapshot = warehouse.snapshot()
    return union_all(_compute_control_totals(snapshot, table) for table in CORE_TABLES)


def get_quarantine_table_name(table: Table) -> str:
    """Return the name of the quarantine table for rows rejected during migration."""
    return f"{table.name}_migration_quarantine"


def _migrate_chain(transaction: Transaction, data_dir: str, chain: list[Table]) -> None:
    outcome = col("outcome")
    for table in chain:
        source = read_table(transaction.spark, data_dir, table)
        validated = source.withColumn(
            "outcome", when(violates_value_rules(table), "invalid")
        )
        for field in (field for field in table.fields if field.references):
            validated = stash(_check_foreign_key(transaction, validated, table, field))
        for field in (field for field in table.fields if field.unique):
            validated = _check_uniqueness(validated, table, field)
        run_concurrently(
            transaction.spark,
            partial(
                transaction.replace,
                table.name,
                validated.filter(outcome.isNull()).drop("outcome"),
            ),
            partial(
                transaction.replace,
                get_quarantine_table_name(table),
                validated.filter(outcome.isNotNull()),
            ),
        )


def _check_foreign_key(
    snapshot: Snapshot, df: DataFrame, table: Table, field: Field
) -> DataFrame:
    parents = _read_with_outcomes(snapshot, field.references).select(
        col(field.references.key).alias(field.name),
        col("outcome").alias("parent_outcome"),
    )
    parent_outcome = col("parent_outcome")
    is_orphan = col(field.name).isNotNull() & parent_outcome.isNull()
    violation = when(is_orphan, "orphan").when(
        parent_outcome != MIGRATED, "parent_rejected"
    )
    joined = salted_join(df, parents, field.name, table.key, "left")
    return joined.select(
        *table.columns, coalesce("outcome", violation).alias("outcome")
    )


def _check_uniqueness(df: DataFrame, table: Table, field: Field) -> DataFrame:
    """Flag duplicate values, keeping the otherwise valid row with the lowest primary key.

    Nulls are treated as equal.
    """
    keyed = df.withColumn("value", text_key(field.name))
    valid_rows = keyed.filter(col("outcome").isNull())
    min_ids = valid_rows.groupBy("value").agg(F.min(table.key).alias("owner"))
    violation = when(col("owner") < col(table.key), f"duplicate_{field.name}")
    joined = join_summary(keyed, min_ids, ["value"])
    return joined.select(
        *table.columns, coalesce("outcome", violation).alias("outcome")
    )


def _read_with_outcomes(snapshot: Snapshot, table: Table) -> DataFrame:
    migrated = snapshot.read(table.name).withColumn("outcome", lit(MIGRATED))
    return migrated.unionByName(
        snapshot.read(get_quarantine_table_name(table)), allowMissingColumns=True
    )


def _compute_control_totals(snapshot: Snapshot, table: Table) -> DataFrame:
    control_total = total(_CONTROL_TOTAL_COLUMNS.get(table, lit(None)))
    return (
        _read_with_outcomes(snapshot, table)
        .groupBy(lit(table.name).alias("table_name"), "outcome")
        .agg(count("*").alias("row_count"), control_total.alias("total"))
    )
