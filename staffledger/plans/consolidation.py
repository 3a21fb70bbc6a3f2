"""Deduplicate employees by merging each person's records into one surviving record."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from staffledger.functions.money import TOTAL, coalesce_zero
from staffledger.operators.changes import build_delete_changes
from staffledger.operators.identity import map_duplicates_to_survivors
from staffledger.operators.payments import PAY_MONTH
from staffledger.operators.skew import join_summary, salted_join
from staffledger.plans.inserts import log_changes
from staffledger.plans.layouts import sort_by_pay_month
from staffledger.session import run_concurrently, stash
from staffledger.sources.schemas import EMPLOYEES, PAYROLL, RATINGS, Table
from staffledger.sources.warehouse import Snapshot, Transaction, Warehouse

CONSOLIDATED_RECORDS = "consolidated_records"


def consolidate_duplicate_employees(
    warehouse: Warehouse, user: str | None = None
) -> None:
    """Delete duplicate employees and reassign their payments and ratings to the surviving record.

    The three tables, the audit entries for the deletions and the mapping from deleted ids to
    ``survivor_id`` are committed atomically. If there are no duplicates, as on a rerun, no table
    is written.
    """
    with warehouse.transaction() as transaction:
        employees = transaction.read(EMPLOYEES.name)
        merges = stash(map_duplicates_to_survivors(employees))
        transaction.declare(CONSOLIDATED_RECORDS, merges.schema)
        if merges.isEmpty():
            return
        remaining, deleted = (
            employees.join(merges, "employee_id", how)
            for how in ("left_anti", "left_semi")
        )
        run_concurrently(
            transaction.spark,
            partial(transaction.replace, EMPLOYEES.name, remaining),
            partial(log_changes, transaction, build_delete_changes(deleted), user),
            partial(_record_merges, transaction, merges),
            *(
                partial(_reassign_rows, transaction, table, merges)
                for table in (PAYROLL, RATINGS)
            ),
        )


def summarize_employee_records(snapshot: Snapshot) -> DataFrame:
    """Return each employee's source record, payment and rating counts, and total base pay."""
    count = F.count("*")
    merged = snapshot.read(CONSOLIDATED_RECORDS).groupBy(
        col("survivor_id").alias("employee_id")
    )
    payments = snapshot.read(PAYROLL.name).groupBy("employee_id")
    total_base = F.sum("base_salary")
    ratings = snapshot.read(RATINGS.name).groupBy("employee_id")
    return (
        snapshot.read(EMPLOYEES.name)
        .join(merged.agg(count.alias("absorbed")), "employee_id", "left")
        .join(
            payments.agg(count.alias("payments"), total_base.alias("base")),
            "employee_id",
            "left",
        )
        .join(ratings.agg(count.alias("ratings")), "employee_id", "left")
        .select(
            "employee_id",
            (coalesce_zero("absorbed") + 1).alias("records"),
            coalesce_zero("payments").alias("payments"),
            coalesce_zero("ratings").alias("ratings"),
            coalesce_zero("base").cast(TOTAL).alias("total_base"),
        )
    )


def _record_merges(transaction: Transaction, merges: DataFrame) -> None:
    """Record each deleted id's survivor, remapping earlier rows whose survivor is now deleted."""
    remapping = merges.toDF("survivor_id", "next_survivor_id")
    existing = join_summary(
        transaction.read(CONSOLIDATED_RECORDS), remapping, ["survivor_id"]
    )
    remapped = existing.select(
        "employee_id", coalesce("next_survivor_id", "survivor_id")
    )
    transaction.replace(CONSOLIDATED_RECORDS, merges.union(remapped))


def _reassign_rows(transaction: Transaction, table: Table, merges: DataFrame) -> None:
    reassigned = (
        salted_join(
            transaction.read(table.name), merges, "employee_id", table.key, "left"
        )
        .withColumn("employee_id", coalesce("survivor_id", "employee_id"))
        .select(*table.columns)
    )
    partition_by = transaction.partition_column(table.name)
    transaction.replace(
        table.name,
        sort_by_pay_month(reassigned) if partition_by == PAY_MONTH else reassigned,
        partition_by,
    )
