"""Tests for the ordering operators against a Python reference, with and without skew handling."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from staffledger.operators import ordering
from tests.support import collect_by_key, make_dataframe

pytestmark = pytest.mark.usefixtures("heavy_keys")
parametrize_heavy = pytest.mark.parametrize("heavy", [False, True])

_random = random.Random(3)
ROWS = [
    (
        row_id,
        _random.choice([1, 1, 1, 2, 3, None]),
        _random.choice([None, -2, 0, 0, 5, 9]),
    )
    for row_id in _random.sample(range(-(10**12), 10**12), 300)
]


@pytest.fixture
def rows(spark):
    return make_dataframe(spark, "id bigint, team bigint, amount bigint", ROWS)


def get_team_amounts_up_to(team, last_id):
    return [
        amount
        for row_id, row_team, amount in sorted(ROWS)
        if row_team == team and row_id <= last_id
    ]


def test_ids_are_consecutive_across_partitions(rows):
    numbered = ordering.with_consecutive_ids(rows, "number", [desc("id")], after=-5)
    assert numbered.select(spark_partition_id()).distinct().count() > 1
    sorted_ids = sorted((row[0] for row in ROWS), reverse=True)
    assert collect_by_key(numbered, "number", "id") == dict(
        enumerate(sorted_ids, start=-4)
    )


@pytest.mark.parametrize("count", [0, 1])
def test_consecutive_ids_handle_empty_and_single_row_input(spark, count):
    numbered = ordering.with_consecutive_ids(
        spark.range(count), "number", ["id"], after=7
    )
    assert collect_by_key(numbered, "id", "number") == {
        row_id: 8 for row_id in range(count)
    }


@parametrize_heavy
def test_running_totals(rows, heavy):
    def compute_running_total(team, last_id):
        amounts = [
            amount
            for amount in get_team_amounts_up_to(team, last_id)
            if amount is not None
        ]
        return sum(amounts) if amounts else None

    result = ordering.with_running_totals(rows, ["team"], ["id"], ["amount"], heavy)
    assert collect_by_key(result, "id", "amount") == {
        key: compute_running_total(team, key) for key, team, _ in ROWS
    }


@parametrize_heavy
def test_with_previous_does_not_skip_nulls(rows, heavy):
    result = ordering.with_previous(
        rows, ["team"], ["id"], "before", col("amount"), heavy
    )
    expected = {
        key: [None, *get_team_amounts_up_to(team, key)][-2] for key, team, _ in ROWS
    }
    assert collect_by_key(result, "id", "before") == expected


@parametrize_heavy
def test_ties_share_a_rank(spark, heavy):
    rows_with_amount = [row for row in ROWS if row[2] is not None] + [(0, 99, 1)]

    def percent_rank(team, value):
        amounts = [
            amount for _, row_team, amount in rows_with_amount if row_team == team
        ]
        return sum(amount < value for amount in amounts) / max(len(amounts) - 1, 1)

    df = make_dataframe(
        spark, "id bigint, team bigint, amount bigint", rows_with_amount
    )
    result = ordering.with_percent_ranks(df, "team", heavy, rank="amount")
    assert collect_by_key(result, "id", "rank") == {
        key: percent_rank(*rest) for key, *rest in rows_with_amount
    }


@parametrize_heavy
def test_as_of_join_matches_same_day_version(spark, heavy):
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(6)]
    events = [(event_id, 1, day) for event_id, day in enumerate(days)]
    events += [(6, 2, days[0]), (7, None, days[1])]
    versions = [
        (1, days[1], "a"),
        (1, days[3], None),
        (1, days[5], "c"),
        (3, days[0], "x"),
    ]
    result = ordering.as_of_join(
        make_dataframe(spark, "id bigint, team bigint, day date", events),
        make_dataframe(spark, "team bigint, day date, state string", versions),
        "team",
        "day",
        heavy,
    )
    expected = [None, "a", "a", None, None, "c", None, None]
    assert collect_by_key(result, "id", "state") == dict(enumerate(expected))
