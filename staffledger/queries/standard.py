"""Dates, raise parameters and scratch warehouse setup shared by the standard queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from staffledger.operators.raises import RaiseTerms
from staffledger.session import new_scratch_path
from staffledger.sources.schemas import Table
from staffledger.sources.warehouse import Warehouse

AS_OF = date(2024, 6, 30)
FIRST_MONTH = date(2022, 1, 1)
LAST_MONTH = date(2024, 6, 1)

RAISE_CAP = 10_000
DEPARTMENT_RAISE = RaiseTerms(pct=10, department_id=1, max_adjustment=RAISE_CAP)
LOW_PAY_THRESHOLD = 70_000

# Default user recorded for changes that have no author.
AUDIT_JOB = "audit_job"


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a warehouse in the shared directory, seeded with ``tables`` from ``data_dir``."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse")).adopt(
        data_dir, *tables
    )
