"""Edge-case tests for column expressions. The malformed strings are synthetic test data."""

from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, substring_index

from staffledger.functions import audit_text, dates, money, policy, text
from staffledger.functions.arrays import scan_left
from staffledger.operators.raises import RaiseTerms
from tests.support import make_dataframe, collect_rows

MONEY = "decimal(18,2)"


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``(*args, expected)`` cases."""

    def assert_cases(function, types, cases):
        schema = ", ".join(f"c{i} {data_type}" for i, data_type in enumerate(types))
        input_df = make_dataframe(spark, schema, [case[:-1] for case in cases])
        result = input_df.select(function(*map(col, input_df.columns)))
        assert [
            (*case[:-1], *row) for case, row in zip(cases, collect_rows(result))
        ] == cases

    return assert_cases


def test_amount_parsing(check):
    valid_cases = [
        (" 12.345 ", Decimal("12.35")),
        ("-0.005", Decimal("-0.01")),
        ("0" * 50 + "7", 7),
        ("0.004" + "9" * 50, 0),
        ("9999999999999999.994", Decimal("9999999999999999.99")),
    ]
    invalid_inputs = [
        "",
        "1e3",
        "+5",
        ".5",
        "5.",
        "1,000",
        "7\n",
        "\t7",
        "١",
        "9999999999999999.995",
    ]
    check(
        text.read_amount,
        ["string"],
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_date_parsing(check):
    valid_cases = [
        (" 2024-02-29 ", date(2024, 2, 29)),
        ("0001-01-01", date.min),
        ("9999-12-31", date.max),
    ]
    invalid_inputs = [
        "",
        "2023-02-29",
        "2024-7-1",
        "0000-01-01",
        "2024-07-01\n",
        "2024-07-01 00:00",
    ]
    check(
        text.read_date,
        ["string"],
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_text_keys_preserve_leading_spaces_and_accents(check):
    check(
        text.text_key,
        ["string"],
        [("ÉVA  ", "éva"), (" Eva", " eva"), ("Eva\t", "eva\t")],
    )


def test_tenure_counts_calendar_boundaries(check):
    new_year = date(2024, 1, 1)
    cases = [(date(2023, 12, 31), 1), (new_year, 0)]
    check(
        lambda hire_date: dates.tenure_years(hire_date, new_year),
        ["date"],
        [*cases, (date(2025, 1, 1), -1)],
    )
    cases.append((date(2024, 2, 1), -1))
    check(lambda hire_date: dates.tenure_months(hire_date, new_year), ["date"], cases)


def test_month_count_rejects_reversed_range():
    assert dates.month_count(date(2023, 12, 31), date(2024, 1, 1)) == 2
    with pytest.raises(ValueError):
        dates.month_count(date(2024, 1, 1), date(2023, 12, 31))


def test_mean_is_truncated_toward_zero(check):
    cases = [
        (2, 3, Decimal("0.666666")),
        (-2, 3, Decimal("-0.666666")),
        ("9" * 25, 10**12, Decimal("9999999999999.999999")),
    ]
    check(money.truncated_mean, ["decimal(28,2)", "bigint"], cases)


def test_state_round_trips_through_audit_text(check):
    def round_trips(salary, department_id):
        state = audit_text.format_state(salary, department_id)
        return (
            audit_text.is_well_formed(state)
            & audit_text.extract_salary(state).eqNullSafe(salary)
            & audit_text.extract_department_id(state).eqNullSafe(department_id)
        )

    salaries = (None, 0, "-0.5", "9" * 16)
    department_ids = (None, 0, -7, 10**17)
    cases = [(salary, key, True) for salary in salaries for key in department_ids]
    check(round_trips, [MONEY, "bigint"], cases)


def test_budget_thresholds_are_not_rounded(check):
    within_budget = "Within"
    caution = "Caution:"
    warning = "Warning:"
    cases = [
        (800, 1000, within_budget),
        ("800.01", 1000, caution),
        (900, 1000, caution),
        ("900.01", 1000, warning),
        ("900.01", "1000.01", warning),
        ("800.01", "1000.01", caution),
        (None, 1000, within_budget),
    ]

    def get_status_prefix(total_salary, budget):
        return substring_index(policy.budget_status(total_salary, budget), " ", 1)

    check(get_status_prefix, ["decimal(38,2)", MONEY], cases)


def test_raised_salary_rounds_half_away_from_zero(check):
    def make_raise_fn(pct):
        return lambda salary: policy.raised_salary(
            salary, lit(0), RaiseTerms(pct).as_struct()
        )

    check(
        make_raise_fn(5),
        [MONEY],
        [("100.10", Decimal("105.11")), ("-100.10", Decimal("-105.11"))],
    )
    check(make_raise_fn(-5), [MONEY], [("100.10", Decimal("95.10"))])
    check(make_raise_fn(5), [MONEY], [("9" * 16, None)])


def test_capped_bonus_is_reported_as_maximum_only_without_rounding(check):
    def get_bonus_status(salary):
        return policy.bonus_status(
            policy.bonus(salary, lit(6), lit(5), lit(15)), salary
        )

    cases = [
        ("68000.00", "Maximum Bonus Reached"),
        ("68000.01", "Standard Bonus Calculation"),
    ]
    check(get_bonus_status, [MONEY], cases)


def test_bonus_multipliers(check):
    cases = [
        (1, 50),
        (2, Decimal("52.5")),
        (4, Decimal("52.5")),
        (5, 55),
        (9, 55),
        (10, 60),
    ]
    check(lambda years: policy.bonus(lit(1000), years, lit(3), lit(5)), ["int"], cases)


def test_headcount_bands(check):
    headcount_by_score = {
        49: 8,
        50: 9,
        79: 9,
        80: 10,
        120: 10,
        121: 11,
        150: 11,
        151: 12,
    }
    cases = [
        (10, score, 99, headcount) for score, headcount in headcount_by_score.items()
    ]
    cases += [(1, 0, 99, 1), (10, 200, 4, 4), (10, 200, None, None), (10, 60, None, 9)]
    check(policy.recommended_headcount, ["bigint"] * 3, cases)


def test_transition_period_bounds_are_inclusive(check):
    cases = [
        (months, months in (12, 24, 36, 48))
        for months in (11, 12, 24, 25, 35, 36, 48, 49)
    ]
    check(policy.in_transition, ["int"], cases)


def test_risk_levels(check):
    cases = [
        (0.29, True, "High Risk"),
        (0.3, True, "Medium Risk"),
        (0.5, True, "Low Risk"),
        (0.29, False, "Potential Risk"),
        (0.3, False, "Low Risk"),
    ]
    check(policy.retention_risk, ["double", "boolean"], cases)


def test_scan_left_matches_accumulate_across_array_lengths(check):
    def step(acc, x):
        return (acc * 31 + x) % 1009

    arrays = [list(range(length)) for length in (0, 1, 127, 128, 129, 256, 700)]
    cases = [(items, list(accumulate(items, step, initial=7))) for items in arrays]
    check(lambda items: scan_left(items, lit(7), step), ["array<int>"], cases)
