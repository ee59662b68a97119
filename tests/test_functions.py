"""Edge-case tests for money, date and label expressions."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costweave.functions.dates import as_utc, usage_date, weekend_days
from costweave.functions.labels import resolve_environment, resolve_managed_by
from costweave.functions.money import credit_total, divide, to_money, sum_money
from costweave.functions.spikes import SpikeRule
from tests.support import billing, make_credits, line, on, round_half_up, make_tags

AMOUNTS = st.decimals(min_value=-(10**9), max_value=10**9, places=6)


def evaluate_expression(spark, lines, expression) -> list:
    return [row[0] for row in billing(spark, lines).select(expression).collect()]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(AMOUNTS, min_size=50, max_size=200))
def test_to_money_recovers_six_decimal_places_from_doubles(spark, amounts):
    assert (
        evaluate_expression(
            spark, [line(cost=float(a)) for a in amounts], to_money("cost")
        )
        == amounts
    )


def test_division_is_rounded_once(spark):
    pairs = [
        (1, 8),
        (-1, 8),
        (1, -8),
        (2, 3),
        (0, 5),
        (49999999999, 10**13),
        (2 * 10**24, 3),
    ]
    pairs.append((10**20, 3 * 10**19))
    decimals = [(Decimal(a), Decimal(b)) for a, b in [*pairs, (1, 0)]]
    df = spark.createDataFrame(decimals, "a decimal(38,6), b decimal(38,6)")
    *actual, zero_division_result = [
        row[0] for row in df.select(divide("a", "b", 2)).collect()
    ]
    assert actual == [round_half_up(Fraction(a, b), 2) for a, b in pairs]
    assert zero_division_result is None


def test_division_rounds_exactly_at_and_near_ties(spark):
    pairs = [
        (sign * ((2 * cents + 1) * unit + offset), 200 * unit)
        for cents in (0, 1, 28, 100, 10**9 + 7, 10**14 + 3)
        for unit in (1, 3, 10**6 + 1, 10**13 + 1)
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    ]
    decimals = [(Decimal(a), Decimal(b)) for a, b in pairs]
    df = spark.createDataFrame(decimals, "a decimal(30,0), b decimal(30,0)")
    actual = [row[0] for row in df.select(divide("a", "b", 2)).collect()]
    assert actual == [round_half_up(Fraction(a, b), 2) for a, b in pairs]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(AMOUNTS, min_size=1),
    st.lists(st.floats(1e9, 1e20) | st.floats(-1e20, -1e9)),
)
def test_small_and_large_amounts_sum_exactly(spark, small_amounts, large_amounts):
    df = billing(
        spark,
        [
            line(cost=cost)
            for cost in (*map(float, small_amounts), *large_amounts, None)
        ],
    )
    actual, expected = df.agg(sum_money("cost"), F.sum(to_money("cost"))).first()
    assert actual == expected


def test_sum_of_all_null_amounts_is_null(spark):
    assert evaluate_expression(spark, [line(cost=None)], sum_money("cost")) == [None]


def test_credit_total_skips_nulls(spark):
    credit_lists = [
        None,
        [],
        [None],
        make_credits(None),
        make_credits(-1.0, None, -2.000001),
    ]
    totals = evaluate_expression(
        spark, [line(credits=c) for c in credit_lists], credit_total("credits")
    )
    assert totals == [0, 0, 0, 0, Decimal("-3.000001")]


def test_usage_date_uses_utc(spark):
    expected_dates = {
        "2024-01-01T23:30:00-03:00": date(2024, 1, 2),
        "2024-01-01T23:59:59.999999Z": date(2024, 1, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    lines = [
        line(usage_start_time=datetime.fromisoformat(text)) for text in expected_dates
    ]
    assert evaluate_expression(spark, lines, usage_date("usage_start_time")) == list(
        expected_dates.values()
    )


def test_weekend_days_match_brute_force_count(spark):
    day_ranges = [(start, start + length) for start in range(7) for length in range(16)]
    df = spark.createDataFrame(
        [(on(a), on(b)) for a, b in day_ranges], "first date, last date"
    )
    actual = [
        row[0] for row in df.select(weekend_days("first", F.col("last"))).collect()
    ]
    assert actual == [
        sum(on(day).weekday() >= 5 for day in range(a, b + 1)) for a, b in day_ranges
    ]


def test_naive_datetimes_and_dates_are_treated_as_utc():
    assert as_utc(datetime(2024, 1, 1, 8)) == datetime(2024, 1, 1, 8, tzinfo=UTC)
    assert as_utc(date(2024, 1, 1)) == datetime(2024, 1, 1, tzinfo=UTC)


def test_first_matching_label_takes_precedence(spark):
    cases = [
        (None, "unallocated"),
        ([], "unallocated"),
        (make_tags(("Env", "prod")), "unallocated"),
        (make_tags(("env", "")), ""),
        (make_tags(("environment", "shared"), ("env", "prod")), "shared"),
        (make_tags(("env", None), ("environment", "prod")), "unallocated"),
        ([None, *make_tags((None, "x"), ("env", "prod"))], "prod"),
    ]
    lines = [line(labels=labels) for labels, _ in cases]
    assert evaluate_expression(spark, lines, resolve_environment()) == [
        value for _, value in cases
    ]
    assert set(evaluate_expression(spark, lines, resolve_managed_by())) == {"manual"}


@pytest.mark.parametrize(
    "setting", [{"lookback": 0}, {"min_ratio": 0}, {"min_increase": -1}]
)
def test_spike_rule_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        SpikeRule(**setting)
