"""Initialize the core tables and insert literal rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staffledger.errors import ValidationError
from staffledger.operators import quality
from staffledger.operators.changes import build_insert_changes
from staffledger.operators.intake import cast_lines, get_rejected_lines
from staffledger.plans.inserts import insert, get_max_stored_id, log_changes
from staffledger.session import run_concurrently
from staffledger.sources.parquet import read_table, verify_schemas
from staffledger.sources.schemas import CORE_TABLES, EMPLOYEES, Table
from staffledger.sources.warehouse import Snapshot, Warehouse

Rows = Sequence[Mapping[str, object]]


def set_up_tables(warehouse: Warehouse, data_dir: str) -> None:
    """Validate the schemas of the core tables in ``data_dir`` and copy the tables to the warehouse.

    Existing tables are skipped, so a rerun doesn't overwrite later changes.
    """
    spark = warehouse.spark
    verify_schemas(spark, data_dir, *CORE_TABLES)
    with warehouse.transaction() as transaction:
        copy_tasks = [
            partial(transaction.replace, table.name, read_table(spark, data_dir, table))
            for table in CORE_TABLES
            if not transaction.has(table.name)
        ]
        run_concurrently(spark, *copy_tasks)


def insert_values(
    warehouse: Warehouse, table: Table, rows: Rows, user: str | None = None
) -> None:
    """Atomically append a small batch of literal rows to a core table, assigning the next ids.

    Values may be passed as strings. Omitted columns get their defaults, whereas an explicit None
    is null. Employee inserts are recorded in the audit log.
    """
    lines = cast_lines(_to_intake_lines(warehouse.spark, table, rows), table)
    first_rejected = get_rejected_lines(lines).orderBy("line_id").first()
    if first_rejected:
        raise ValidationError(
            f"row {first_rejected.line_id} can't go into {table.name}: {first_rejected.reason}"
        )
    with warehouse.transaction() as transaction:
        last_id = get_max_stored_id(transaction, table)
        inserted_rows = insert(
            transaction, table, lines.withColumn(table.key, col("line_id") + last_id)
        )
        _check_constraints(transaction, table, inserted_rows, last_id)
        if table == EMPLOYEES:
            log_changes(transaction, build_insert_changes(inserted_rows), user)


def _to_intake_lines(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    """Convert literal rows to intake lines so that the same validation rules apply."""
    columns = table.columns[1:]
    unknown_columns = {name for row in rows for name in row}.difference(columns)
    if unknown_columns:
        raise ValidationError(
            f"{table.name} takes no value for {', '.join(sorted(unknown_columns))}"
        )
    omitted_columns = [[name for name in columns if name not in row] for row in rows]
    arrays = {
        "line_id": pa.array(range(1, len(rows) + 1), pa.int64()),
        "omitted": pa.array(omitted_columns, pa.list_(pa.string())),
    }
    for name in columns:
        string_values = [
            None if row.get(name) is None else str(row[name]) for row in rows
        ]
        arrays[name] = pa.array(string_values, pa.string())
    return spark.createDataFrame(pa.table(arrays))


def _check_constraints(
    snapshot: Snapshot, table: Table, inserted_rows: DataFrame, last_id: int
) -> None:
    """Raise if a row inserted after ``last_id`` violates a unique or foreign key constraint."""
    checks = [
        quality.find_duplicate_values(snapshot.read(table.name), table, field.name)
        for field in table.fields
        if field.unique
    ]
    parent_names = [field.references.name for field in table.fields if field.references]
    if parent_names:
        parent_tables = {name: snapshot.read(name) for name in parent_names}
        checks.append(
            quality.find_foreign_key_violations(inserted_rows, table, parent_tables)
        )
    for violations in checks:
        violation = violations.filter(col("record_id") > last_id).first()
        if violation:
            row_number = violation.record_id - last_id
            raise ValidationError(
                f"row {row_number} breaks the {violation.rule} rule of {violation.column_name}"
            )
