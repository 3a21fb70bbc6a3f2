"""A Parquet warehouse with atomic commits across multiple tables.

Jobs only write new directories under ``tables/``. A versioned manifest under ``commits/`` lists
each table's directories and the completed steps, and publishing that manifest is the commit. Data
from a job that fails before committing is invisible to readers. Files are never deleted or modified
in place, so readers get snapshot isolation and earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from staffledger.errors import CommitConflictError, UnknownTableError
from staffledger.sources.files import Folder
from staffledger.sources.parquet import get_table_path, verify_schemas
from staffledger.sources.schemas import Table


@dataclass
class StoredTable:
    """A table's schema and data paths. Partitioned tables have one path per write and partition."""

    schema: dict
    folders: list[str]
    partition_by: str | None = None


class Snapshot:
    """A read-only view of the warehouse at one version. Version 0 is the empty warehouse."""

    def __init__(self, spark: SparkSession, root: Folder, version: int) -> None:
        self.spark = spark
        self.version = version
        self._root = root
        manifest = (
            json.loads(root.read_text(_get_commit_path(version))) if version else {}
        )
        self._tables = {
            name: StoredTable(**t) for name, t in manifest.get("tables", {}).items()
        }
        self._steps: dict[str, int] = manifest.get("steps", {})

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def partition_column(self, name: str) -> str | None:
        """Return the table's partition column, if any."""
        return self._tables[name].partition_by if name in self._tables else None

    def progress(self, step: str) -> int | None:
        """Return a step's last sequence number (e.g. a micro-batch ID), or None if it never ran."""
        return self._steps.get(step)

    def is_done(self, step: str, sequence_number: int = 0) -> bool:
        """Return whether a step was committed at or beyond ``sequence_number``."""
        return step in self._steps and self._steps[step] >= sequence_number

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        if name not in self._tables:
            raise UnknownTableError(f"{self._root.path} has no table {name}")
        table = self._tables[name]
        return self._scan(name, table, table.folders)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read several declared tables, in the order given."""
        return [self.read(table.name) for table in tables]

    def _scan(self, name: str, table: StoredTable, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns)
        reader = self.spark.read.schema(schema)
        if table.partition_by:
            reader = reader.option("basePath", f"{self._root.path}/tables/{name}")
        return reader.parquet(*folders).select(*schema.names)


class Transaction(Snapshot):
    """A set of writes that commit atomically, with read-your-writes semantics.

    Multiple threads may share a transaction, as long as they write to different tables.
    """

    def __init__(self, spark: SparkSession, root: Folder, version: int) -> None:
        super().__init__(spark, root, version)
        self._at_start = self._describe()

    def mark_done(self, step: str, sequence_number: int = 0) -> None:
        """Mark a step as complete in this commit, so that a restarted job can skip it."""
        self._steps[step] = sequence_number

    def declare(
        self,
        name: str,
        schema: StructType,
        *paths: str,
        partition_by: str | None = None,
    ) -> None:
        """Create a table if it does not exist, empty or backed by Parquet data at ``paths``."""
        self._tables.setdefault(
            name, StoredTable(schema.jsonValue(), list(paths), partition_by)
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows."""
        folders = self._write(name, df, partition_by)
        self._tables[name] = StoredTable(df.schema.jsonValue(), folders, partition_by)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the written rows."""
        if name not in self._tables:
            return self.replace(name, df)
        table = self._tables[name]
        columns = StructType.fromJson(table.schema).names
        folders = self._write(name, df.select(*columns), table.partition_by)
        table.folders += folders
        return self._scan(name, table, folders)

    def replace_partitions(
        self, name: str, df: DataFrame, values: Iterable[object]
    ) -> None:
        """Overwrite the partitions matching ``values`` with ``df``, keeping the others."""
        table = self._tables[name]
        suffixes = tuple(f"/{table.partition_by}={value}" for value in values)
        table.folders = [
            folder for folder in table.folders if not folder.endswith(suffixes)
        ]
        self.append(name, df)

    def compact(self, name: str) -> None:
        """Compact a table and all of its appends into a single write."""
        self.replace(name, self.read(name), self._tables[name].partition_by)

    def commit(self) -> None:
        """Publish a new manifest if anything changed."""
        manifest = self._describe()
        if manifest == self._at_start:
            return
        if not self._root.publish_text(_get_commit_path(self.version + 1), manifest):
            raise CommitConflictError(
                f"{self._root.path} has moved on from version {self.version}"
            )

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> list[str]:
        folder = f"tables/{name}/write=w{uuid.uuid4().hex}"
        path = f"{self._root.path}/{folder}"
        df.write.parquet(path, partitionBy=partition_by)
        if partition_by is None:
            return [path]
        entries = self._root.names_in(folder)
        return [
            f"{path}/{entry}"
            for entry in entries
            if entry.startswith(f"{partition_by}=")
        ]

    def _describe(self) -> str:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return json.dumps({"steps": self._steps, "tables": tables}, sort_keys=True)


class Warehouse:
    """A directory of tables that jobs read from and commit to. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables at ``version``, which defaults to the latest."""
        return Snapshot(
            self.spark, self._root, self._latest() if version is None else version
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or is discarded if the block raises."""
        transaction = Transaction(self.spark, self._root, self._latest())
        yield transaction
        transaction.commit()

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist, so it can be read before the first write."""
        with self.transaction() as transaction:
            transaction.declare(name, schema)

    def adopt(self, data_dir: str, *tables: Table) -> Warehouse:
        """Register missing tables from an input directory without copying their data.

        The input files become each table's initial data. They are never modified, and must stay
        in place until the table is rewritten.
        """
        source_path = Folder(self.spark, data_dir).path
        with self.transaction() as transaction:
            missing_tables = [
                table for table in tables if not transaction.has(table.name)
            ]
            verify_schemas(self.spark, source_path, *missing_tables)
            for table in missing_tables:
                transaction.declare(
                    table.name, table.schema, get_table_path(source_path, table)
                )
        return self

    def _latest(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        version, stride = 0, 1
        while stride:
            if self._root.has(_get_commit_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


def _get_commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"
