"""Register the tables and standard views as Spark SQL temporary views."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from staffledger.operators.retention import retention_risk
from staffledger.operators.staff import active_employees, department_payroll_summary
from staffledger.sources.schemas import DEPARTMENTS, EMPLOYEES

STANDARD_VIEWS = ("active_employees", "department_payroll_summary", "retention_risk")


def register_views(
    tables: Mapping[str, DataFrame],
    as_of: date | None = None,
    view_names: Iterable[str] = STANDARD_VIEWS,
) -> None:
    """Register ``tables`` (which must include employees and departments) and the named views."""
    builders = (
        active_employees,
        department_payroll_summary,
        partial(retention_risk, as_of=as_of),
    )
    builders_by_name = dict(zip(STANDARD_VIEWS, builders))
    views = {
        name: builders_by_name[name](tables[EMPLOYEES.name], tables[DEPARTMENTS.name])
        for name in view_names
    }
    for name, df in {**tables, **views}.items():
        df.createOrReplaceTempView(name)


def run_sql(
    tables: Mapping[str, DataFrame], query: str, as_of: date | None = None
) -> DataFrame:
    """Run a SQL query against the tables and standard views.

    Building the retention view triggers Spark jobs, so only views named in the query are built.
    """
    register_views(
        tables, as_of, [name for name in STANDARD_VIEWS if name in query.lower()]
    )
    return tables[EMPLOYEES.name].sparkSession.sql(query)
