"""Table schemas, including column types, constraints, defaults and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from staffledger.functions.money import MONEY, PERCENT

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
FLAG = BooleanType()


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``default`` is the SQL expression used for omitted values."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    default: str | None = None
    unique: bool = False
    references: Table | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the key column."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _define_table(name: str, *fields: Field) -> Table:
    return Table(name, fields)


DEPARTMENTS = _define_table(
    "departments",
    Field("department_id", ID, required=True),
    Field("department_name", TEXT, required=True, max_length=100),
    Field("budget", MONEY, required=True),
    Field("location", TEXT, max_length=100),
)

EMPLOYEES = _define_table(
    "employees",
    Field("employee_id", ID, required=True),
    Field("first_name", TEXT, required=True, max_length=50),
    Field("last_name", TEXT, required=True, max_length=50),
    Field("email", TEXT, max_length=100, unique=True),
    Field("hire_date", DATE, required=True),
    Field("department_id", ID, references=DEPARTMENTS),
    Field("salary", MONEY, required=True),
    Field("is_active", FLAG, default="true"),
)

PAYROLL = _define_table(
    "payroll",
    Field("payroll_id", ID, required=True),
    Field("employee_id", ID, references=EMPLOYEES),
    Field("pay_date", DATE, required=True),
    Field("base_salary", MONEY, required=True),
    Field("bonus", MONEY, default="0"),
    Field("deductions", MONEY, default="0"),
    Field("tax", MONEY, required=True),
)

PROJECTS = _define_table(
    "projects",
    Field("project_id", ID, required=True),
    Field("department_id", ID),
    Field("project_name", TEXT, max_length=100),
    Field("status", TEXT, max_length=50),
)

AUDIT_LOG = _define_table(
    "audit_log",
    Field("audit_id", ID, required=True),
    Field("table_name", TEXT, max_length=128),
    Field("record_id", ID),
    Field("operation_type", TEXT, max_length=10),
    Field("old_value", TEXT),
    Field("new_value", TEXT),
    Field("modified_by", TEXT, max_length=128, default="current_user()"),
    Field("modified_date", TIME, default="localtimestamp()"),
)

# Feeds have at-least-once delivery and may be late; rows that share a key are exact duplicates.

EMPLOYEE_CHANGES = _define_table(
    "employee_changes",
    Field("change_id", ID, required=True),
    Field("changed_at", TIME, required=True),
    Field("changed_by", TEXT),
    *(Field(f"old_{field.name}", field.type) for field in EMPLOYEES.fields),
    *(Field(f"new_{field.name}", field.type) for field in EMPLOYEES.fields),
)

EMPLOYEE_INTAKE = _define_table(
    "employee_intake",
    Field("line_id", ID, required=True),
    Field("batch_id", ID, required=True),
    Field("employee_id", ID, references=EMPLOYEES),
    Field("first_name", TEXT),
    Field("last_name", TEXT),
    Field("email", TEXT),
    Field("hire_date", TEXT),
    Field("department_name", TEXT),
    Field("salary", TEXT),
    Field("is_active", FLAG),
    Field("omitted", ArrayType(TEXT)),
)

PAYROLL_INTAKE = _define_table(
    "payroll_intake",
    Field("line_id", ID, required=True),
    Field("batch_id", ID, required=True),
    Field("employee_id", ID, references=EMPLOYEES),
    Field("pay_date", TEXT),
    Field("base_salary", TEXT),
    Field("bonus", TEXT),
    Field("deductions", TEXT),
    Field("tax", TEXT),
    Field("omitted", ArrayType(TEXT)),
)

ACCESS_LOG = _define_table(
    "access_log",
    Field("request_id", ID, required=True),
    Field("requested_at", TIME, required=True),
    Field("user_name", TEXT),
    Field("privilege", TEXT),
    Field("object_name", TEXT),
)

# Job requests and role memberships.

RATINGS = _define_table(
    "ratings",
    Field("rating_id", ID, required=True),
    Field("employee_id", ID),
    Field("performance_rating", IntegerType()),
    Field("base_pct", PERCENT),
    Field("rated_on", DATE, required=True),
)

RAISE_REQUESTS = _define_table(
    "raise_requests",
    Field("request_id", ID, required=True),
    Field("department_id", ID),
    Field("pct", PERCENT),
    Field("max_adjustment", MONEY),
    Field("min_salary", MONEY),
    Field("max_salary", MONEY),
    Field("tenure_years", IntegerType()),
)

ROLE_MEMBERS = _define_table(
    "role_members",
    Field("user_name", TEXT, required=True),
    Field("role_name", TEXT, required=True),
)

CORE_TABLES = (DEPARTMENTS, EMPLOYEES, PAYROLL, PROJECTS, AUDIT_LOG)
FEEDS = (EMPLOYEE_CHANGES, EMPLOYEE_INTAKE, PAYROLL_INTAKE, ACCESS_LOG)
ALL_TABLES = (*CORE_TABLES, *FEEDS, RATINGS, RAISE_REQUESTS, ROLE_MEMBERS)
