"""Readers for input tables, each stored as a Parquet file or directory ``<table>.parquet``."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staffledger.errors import SchemaMismatchError, UnknownTableError
from staffledger.session import run_concurrently
from staffledger.sources.files import Folder
from staffledger.sources.schemas import Table


def get_table_path(data_dir: str, table: Table) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def list_existing_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> list[Table]:
    """Return the subset of ``tables`` that exist in ``data_dir``."""
    folder = Folder(spark, data_dir)
    return [table for table in tables if folder.has(f"{table.name}.parquet")]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(table.schema).parquet(get_table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def verify_schemas(spark: SparkSession, data_dir: str, *tables: Table) -> None:
    """Raise if a table is missing, or if a declared column is missing or has the wrong type.

    Without this check, a read would silently fill a missing column with nulls.
    """
    run_concurrently(
        spark, *(partial(_verify_schema, spark, data_dir, table) for table in tables)
    )


def read_feed(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a stream using its declared schema, ingesting new files as they arrive."""
    _require_table(spark, data_dir, table)
    reader = spark.readStream.schema(table.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob: a literal path must be a directory, but a glob can also match a single file.
    escaped_dir = re.sub(r"([\\{}\[\]*?])", r"\\\1", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{table.name}.parquet}}")


def _require_table(spark: SparkSession, data_dir: str, table: Table) -> None:
    if not list_existing_tables(spark, data_dir, [table]):
        raise UnknownTableError(f"{data_dir} has no table {table.name}")


def _verify_schema(spark: SparkSession, data_dir: str, table: Table) -> None:
    _require_table(spark, data_dir, table)
    actual_types = dict(spark.read.parquet(get_table_path(data_dir, table)).dtypes)
    mismatches = [
        f"{field.name} should be {field.type.simpleString()} but is {actual_type}"
        for field in table.fields
        if (actual_type := actual_types.get(field.name, "missing"))
        != field.type.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
