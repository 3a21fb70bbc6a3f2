"""Generate small random edge-case tables that satisfy only the declared constraints.

All names, users and malformed strings are synthetic. Values are drawn from short lists of boundary
cases, so ties and near matches are common, and one hot key holds about a third of each table.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from staffledger.sources import schemas

SALARIES = (
    "0",
    "0.01",
    "0.05",
    "100.10",
    "-1200.55",
    "45000",
    "60000",
    "68000.01",
    "69999.99",
    "70000",
    "79999.99",
    "80000",
    "90000",
    "90000.01",
    "100000",
    "100000.10",
    "912345678901.23",
)
HIRE_DATES = (
    date(1500, 3, 1),
    date(2014, 12, 31),
    date(2015, 1, 1),
    date(2019, 12, 31),
    date(2020, 5, 31),
    date(2020, 6, 1),
    date(2021, 6, 30),
    date(2021, 7, 1),
    date(2022, 5, 31),
    date(2022, 6, 30),
    date(2023, 6, 1),
    date(2023, 7, 1),
    date(2024, 5, 31),
    date(2024, 6, 30),
    date(2026, 1, 1),
)
NAMES = ("Ana", "ana ", " Ana", "Aná", "ANÁ", "Борис", "борис  ", "Li", "", "😀" * 50)
DEPARTMENT_NAMES = (
    "Sales",
    "sales ",
    "Legal",
    "Café",
    "Cafe",
    " Legal",
    "Depot",
    "Zoo",
    "apex",
)
USERS = ("svc_payrun",) * 4 + (
    "ann",
    "ANN ",
    " ann",
    "bob",
    "Émile",
    "émile",
    "eve",
    "",
    None,
)
PRIVILEGES = (
    "SELECT",
    "select ",
    "INSERT",
    "UPDATE",
    "Update",
    "DELETE",
    "EXECUTE",
    "",
    None,
)
OBJECTS = (
    "employees",
    "Employees ",
    " employees",
    "payroll",
    "adjust_salaries",
    "enhanced_salary_adjustment",
    "monthly_payroll_report",
    "department_payroll_summary",
    None,
)
EDGE_CASE_AMOUNTS = (
    "",
    " ",
    " 12.345 ",
    "-0.005",
    "0.004",
    "1e3",
    "+5",
    "1,000",
    ".5",
    "5.",
    "12\n",
    "\t7",
    "١٢",
    "0000000000000000000000000000000000000000007.5",
    "9999999999999999.995",
    "9" * 45,
    "NaN",
    None,
)
EDGE_CASE_DATES = (
    "",
    " 2024-07-31 ",
    "2023-02-29",
    "2024-02-29",
    "2024-7-1",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2024-07-01\n",
    "2024-07-01T00:00",
    "2024-13-01",
    "soon",
    None,
)
EDGE_CASE_STATES = (
    None,
    "",
    "Salary:; Department:",
    "Salary:; Department:3",
    "Salary:10.00; Department:1\n",
    "Salary:10.0; Department:1",
    "salary:10.00; Department:1",
    "Salary:0010.00; Department:001",
    "Salary:-0.00; Department:-0",
    "Salary:10.00; Department:0",
    "note\nSalary:1.00; Department:",
    "Salary:9999999999999999.99; Department:999999999999999999",
)


def generate_edge_case_tables(seed):
    """Return a mapping of each table to its generated rows, deterministic for a given seed."""
    generator = _TableGenerator(seed)
    return {table: getattr(generator, table.name)() for table in schemas.ALL_TABLES}


class _TableGenerator:
    """Seeded row generator with one method per table, named after that table."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.department_ids = [-4, 0, 1, 2, 3, 5, 8, 13, 21, 34, 2**40]
        self.employee_ids = [-3, 0, *range(1, 100), 2**41]

    def chance(self, probability):
        return self.random.random() < probability

    def sparse_ids(self, count):
        return self.random.sample(range(-50, 10**6), count - 1) + [2**50]

    def with_repeats(self, rows):
        all_rows = (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [rows[0]] * (len(rows) // 3)
        )
        return self.random.sample(all_rows, len(all_rows))

    def department(self):
        return (
            1
            if self.chance(0.33)
            else self.pick([*self.department_ids[:-2], 2**40, 77, None])
        )

    def person(self):
        return (
            1
            if self.chance(0.33)
            else self.pick([*self.employee_ids, 500, 501, None, None])
        )

    def salary(self):
        if self.chance(0.6):
            return Decimal(self.pick(SALARIES if self.chance(0.2) else SALARIES[:-1]))
        return Decimal(self.random.randrange(3_000_000, 12_000_000)) / 100

    def day(self):
        month_start = date(
            self.pick([2021, 2022, 2023, 2023, 2024]), self.random.randint(1, 12), 1
        )
        if self.chance(0.3):
            month_start = self.pick(
                [date(2023, 7, 1), date(2023, 11, 1), date(2023, 12, 1)]
            )
        return month_start + timedelta(days=self.pick([-1, 0, 14]))

    def moment(self):
        """Return a timestamp around the July/August boundary or the daylight saving time gap."""
        start = self.pick([datetime(2024, 7, 31, 23, 30), datetime(2024, 3, 10, 1, 45)])
        minutes = self.random.randrange(45)
        micros = self.pick([0, 0, 0, 1, -1])
        return start + timedelta(minutes=minutes, microseconds=micros)

    def email(self):
        shared_email = self.pick(
            [None, "", "  ", "a@x.example", "A@X.example ", " a@x.example"]
        )
        return (
            shared_email
            if self.chance(0.2)
            else f"p{self.random.randrange(220)}@x.example"
        )

    def details(self):
        names = self.pick(NAMES), self.pick(NAMES)
        hire_date = self.pick(HIRE_DATES) if self.chance(0.7) else self.day()
        is_active = self.pick([True] * 6 + [False, None])
        return (
            *names,
            self.email(),
            hire_date,
            self.department(),
            self.salary(),
            is_active,
        )

    def amount_text(self):
        return self.pick(EDGE_CASE_AMOUNTS) if self.chance(0.07) else str(self.salary())

    def date_text(self):
        if self.chance(0.15):
            return self.pick(EDGE_CASE_DATES)
        return "2024-07-15" if self.chance(0.5) else self.day().isoformat()

    def line(self, values, omit):
        """Return the values, randomly nulled, plus a possibly inaccurate list of omitted fields."""
        omitted = [name for name in values if self.chance(omit)]
        is_null = {
            name: self.chance(0.9 if name in omitted else 0.03) for name in values
        }
        fields = [None if is_null[name] else value for name, value in values.items()]
        return (*fields, self.pick([omitted] * 8 + [[*omitted, None, "Bonus"], None]))

    def departments(self):
        budgets = (
            "0",
            "-50",
            "300000",
            "450000.55",
            "600000",
            "750000",
            "2500000",
            "9" * 16,
        )
        locations = ("North", "north ", " North", "Süd", "", None)
        return [
            (key, self.pick(DEPARTMENT_NAMES), self.pick(budgets), self.pick(locations))
            for key in self.department_ids
        ]

    def employees(self):
        return [(key, *self.details()) for key in self.employee_ids]

    def payroll(self):
        amounts = ("0", "0", "250.75", "-10", None)
        payments = [
            (
                self.person(),
                self.day(),
                self.salary(),
                self.pick(amounts),
                self.pick(amounts),
                "9.99",
            )
            for _ in range(500)
        ]
        payments += [(1, date(2023, 11, 30), *["9999999999999999.99"] * 4)] * 12
        payments += [
            (2, date.min, "5", "0", "0", "1"),
            (2, date(2031, 1, 1), "0", "0", "0", "1"),
        ]
        payments = self.with_repeats(payments)
        return [
            (key, *payment)
            for key, payment in zip(self.sparse_ids(len(payments)), payments)
        ]

    def projects(self):
        statuses = ("Active",) * 6 + (
            "active ",
            "ACTIVE",
            " Active",
            "Inactive",
            "",
            None,
        )
        counts = {
            key: self.pick([0, 20, 60, 100, 130, 200])
            for key in [*self.department_ids, None]
        }
        dept_ids = [key for key, count in counts.items() for _ in range(count)]
        return [
            (index, key, None, self.pick(statuses))
            for index, key in enumerate(dept_ids)
        ]

    def audit_log(self):
        def generate_state():
            if self.chance(0.2):
                return self.pick(EDGE_CASE_STATES)
            department = self.department()
            salary = self.pick([Decimal(60000), self.salary()])
            return f"Salary:{salary:.2f}; Department:{'' if department is None else department}"

        entries, latest = [], {}
        for day in sorted(self.day() for _ in range(400)):
            emp_id, new = self.person(), generate_state()
            old = (
                latest.get(emp_id, "Salary:; Department:")
                if self.chance(0.8)
                else generate_state()
            )
            timestamp = datetime.combine(
                day, self.pick([datetime.min, datetime.max]).time()
            )
            table = self.pick(["Employees"] * 20 + ["employees", "Departments", None])
            operation = self.pick(["UPDATE"] * 6 + ["INSERT", "DELETE", "update", None])
            entry = (table, emp_id, operation, old, new, self.pick(USERS))
            entries += [(*entry, None if self.chance(0.03) else timestamp)] * self.pick(
                [1] * 9 + [2]
            )
            latest[emp_id] = new
        return [
            (key, *entry) for key, entry in zip(self.sparse_ids(len(entries)), entries)
        ]

    def employee_changes(self):
        def make_row_image(emp_id):
            values = [
                None if self.chance(0.05) else value
                for value in (emp_id, *self.details())
            ]
            return [None] * len(values) if self.chance(0.15) else values

        changes = []
        for key in self.sparse_ids(150):
            emp_id = self.person()
            old = make_row_image(emp_id)
            new = (
                old
                if self.chance(0.1)
                else make_row_image(self.person() if self.chance(0.05) else emp_id)
            )
            changes.append((key, self.moment(), self.pick(USERS), *old, *new))
        return self.with_repeats(changes)

    def employee_intake(self):
        rows = []
        for key in self.sparse_ids(240):
            emp_id = self.person() if self.chance(0.5) else None
            values = {
                "first_name": self.pick(NAMES * 3 + ("x" * 50 + " ",)),
                "last_name": self.pick(NAMES * 3 + ("😀" * 51,)),
                "email": (
                    self.pick(["e" * 100, "e" * 101])
                    if self.chance(0.05)
                    else self.email()
                ),
                "hire_date": self.date_text(),
                "department_name": self.pick(
                    [*DEPARTMENT_NAMES, "CAFÉ ", "Nowhere", ""]
                ),
                "salary": self.amount_text(),
                "is_active": self.pick([True, False, None]),
            }
            omit_rate = 0.05 if emp_id is None else 0.6
            rows.append(
                (key, self.random.randrange(20), emp_id, *self.line(values, omit_rate))
            )
        unknown_employee_row = (
            -99,
            0,
            500,
            "Li",
            "Li",
            None,
            "2024-07-01",
            None,
            "1",
            True,
            [],
        )
        return self.with_repeats([*rows, unknown_employee_row])

    def payroll_intake(self):
        rows = []
        for key in self.sparse_ids(260):
            amounts = {name: self.amount_text() for name in schemas.PAYROLL.columns[3:]}
            values = self.line({"pay_date": self.date_text(), **amounts}, omit=0.06)
            rows.append((key, self.random.randrange(-5, 130), self.person(), *values))
        for emp_id in range(2, 12):
            pay_date = ("0001-01-01", "9999-12-31")[emp_id % 2]
            rows.append((-100 - emp_id, 999, emp_id, pay_date, "10", "0", "0", "1", []))
        return self.with_repeats(rows)

    def access_log(self):
        requests = [
            (
                key,
                self.moment(),
                self.pick(USERS),
                self.pick(PRIVILEGES),
                self.pick(OBJECTS),
            )
            for key in self.sparse_ids(400)
        ]
        return self.with_repeats(requests)

    def ratings(self):
        scores = (5, 5, 5, 4, 4, 4, 3, 2, 1, 0, 6, None)
        percentages = (None, None, "1", "2", "11.67", "15", "999.99", "-3")
        dates = (
            date(2023, 12, 31),
            date(2024, 1, 1),
            date(2024, 6, 1),
            date(2024, 12, 31),
        )
        return [
            (
                key,
                self.person(),
                self.pick(scores),
                self.pick(percentages),
                self.pick(dates),
            )
            for key in self.sparse_ids(300)
        ]

    def raise_requests(self):
        return [
            (
                key,
                self.department(),
                self.pick([None, "0", "0.01", "2.5", "5", "10", "-7.77", "-50", "40"]),
                self.pick([None, None, "0", "3000", "-5"]),
                self.pick([None, None, None, "70000"]),
                self.pick([None, None, None, "60000", "90000"]),
                self.pick([None, None, None, 0, 5]),
            )
            for key in self.sparse_ids(60)
        ]

    def role_members(self):
        privileged_roles = (
            "HR_Administrator",
            "hr_administrator ",
            "Payroll_Manager",
            "Department_Lead",
        )
        roles = (*privileged_roles, "Guest")
        members = [user for user in USERS if user not in (None, "eve")]
        return [(self.pick(members), self.pick(roles)) for _ in range(16)]
