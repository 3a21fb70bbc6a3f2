"""Test helpers for building small tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from staffledger.sources.files import Folder
from staffledger.sources.schemas import ALL_TABLES, AUDIT_LOG


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. Missing columns are null; decimals may be strings."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    typed_records = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(schema))


def make_dataframe(spark, table_or_ddl, rows):
    """Create a DataFrame from ``rows``, taking the schema from a table definition or DDL string."""
    schema = (
        StructType.fromDDL(table_or_ddl)
        if isinstance(table_or_ddl, str)
        else table_or_ddl.schema
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir, tables):
    """Write one Parquet file per table to ``data_dir`` and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table.schema, rows),
            Path(data_dir) / f"{table.name}.parquet",
        )
    return str(data_dir)


def employee(employee_id, salary=50_000, department_id=1, **others):
    """Build a test record for an active employee; ``others`` overrides any column."""
    return {
        "employee_id": employee_id,
        "first_name": "Pat",
        "last_name": f"Number {employee_id}",
        "email": f"pat{employee_id}@staff.example",
        "hire_date": date(2020, 1, 15),
        "department_id": department_id,
        "salary": salary,
        "is_active": True,
        **others,
    }


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_key(df, key, *columns):
    """Collect a dict mapping each unique ``key`` to a column value, or a tuple for multiple columns."""
    rows = collect_rows(df, key, *columns)
    assert len({row[0] for row in rows}) == len(rows), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def to_multiset(rows):
    """Count rows for order-insensitive comparison, rounding floats to 12 significant digits."""
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows(df, expected):
    """Assert that a DataFrame contains exactly the expected rows, ignoring order."""
    assert to_multiset(collect_rows(df)) == to_multiset(expected)


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in ALL_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            if path.exists():
                conn.read_parquet(str(path)).create_view(table.name)
        result = conn.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame's columns and rows match a SQL query's, and return the row count."""
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert to_multiset(collect_rows(df)) == to_multiset(expected)
    return len(expected)


def snapshot_tables(warehouse, *names):
    """Return a multiset of rows for each named warehouse table (all tables by default)."""
    snapshot = warehouse.snapshot()
    return {
        name: Counter(map(repr, collect_rows(snapshot.read(name))))
        for name in names or snapshot.table_names
    }


def new_audit_entries(snapshot, warehouse):
    """Return audit entries added since ``snapshot`` in id order, asserting the ids are consecutive."""
    existing_ids = [
        audit_id
        for (audit_id,) in collect_rows(snapshot.read(AUDIT_LOG.name), "audit_id")
    ]
    audit_df = warehouse.read(AUDIT_LOG.name)
    new_entries_df = audit_df.where(audit_df.audit_id > max(existing_ids)).orderBy(
        "audit_id"
    )
    new_ids = [audit_id for (audit_id,) in collect_rows(new_entries_df, "audit_id")]
    assert new_ids == list(
        range(
            max(existing_ids) + 1,
            max(existing_ids) + 1 + audit_df.count() - len(existing_ids),
        )
    )
    return new_entries_df


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number, published=False):
    """Simulate a crash just before the ``number``-th commit is published, or after if ``published``."""
    original_publish = Folder.publish_text
    commit_counter = count(1)

    def publish_or_stop(folder, name, text):
        if next(commit_counter) != number:
            return original_publish(folder, name, text)
        if published:
            original_publish(folder, name, text)
        raise Stopped

    with patch.object(Folder, "publish_text", publish_or_stop):
        yield


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("== Initial Plan ==")[0] or plan


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
