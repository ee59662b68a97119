"""Tests for the daily cost, allocation and anomaly views, using hand-written billing lines."""

import random

import pytest

from costweave.functions.spikes import RED, YELLOW, SpikeRule
from costweave.operators.anomalies import (
    SCORE_COLUMNS,
    cost_anomalies,
    flagged_anomalies,
)
from costweave.operators.costs import cost_by_project_and_env, daily_cost_by_service
from costweave.operators.dashboard import cost_kpis, filter_costs
from tests.support import (
    billing,
    make_credits,
    line,
    on,
    rows,
    make_daily_lines,
    make_tags,
)

# Daily costs, then the expected baseline, difference, percent change and flag for the last day.
SCORING_CASES = {
    "no history": ([500], None, None, None, False),
    "on both thresholds": ([20, 40], 20, 20, 100, True),
    "ratio just short": ([20.0001, 40.0001], 20.0001, 20, 100, False),
    "amount just short": ([5, 24.9999], 5, 19.9999, 400, False),
    "zero baseline": ([0, 500], 0, 500, None, False),
    "negative baseline": ([-10, 50], -10, 60, -600, False),
    "drop": ([100, 10], 100, -90, -90, False),
    "eighth row back is ignored": ([1000, *[10] * 7, 30], 10, 20, 200, True),
    "one spike hides the next": ([*[10] * 7, 150, 50], 30, 20, 66.67, False),
    "null in the history": ([10, None, 40], 10, 30, 300, True),
    "null today": ([10, None], 10, None, None, False),
    "difference uses the unrounded mean": ([10, 10.0001, 40], 10.0001, 30, 300, True),
}


def score_cost_anomalies(spark, lines, **options):
    return cost_anomalies(daily_cost_by_service(billing(spark, lines)), **options)


@pytest.fixture(scope="module")
def last_scores(spark):
    lines = [
        x
        for name, (costs, *_) in SCORING_CASES.items()
        for x in make_daily_lines(*costs, project_id=name)
    ]
    scored_rows = rows(
        score_cost_anomalies(spark, lines),
        "usage_date",
        "project_id",
        *SCORE_COLUMNS[1:]
    )
    return {name: tuple(scores) for _, name, *scores in scored_rows}


@pytest.mark.parametrize("case", SCORING_CASES)
def test_anomaly_scoring(last_scores, case):
    assert last_scores[case] == SCORING_CASES[case][1:]


def test_cost_views_handle_credits_nulls_and_rounding(spark):
    lines = [
        line(
            0,
            10,
            credits=make_credits(-1, None, -2),
            labels=make_tags(("a", "1"), ("b", "2")),
        ),
        line(1, None, credits=make_credits(-1)),
        line(1, 10),
        line(2, None, credits=make_credits(-1)),
        line(3, 0.00014, credits=make_credits(-0.00006)),
        line(4, -0.00005),
    ]
    expected = [(10, -3, 7), (10, -1, 9), (None, -1, None), (0.0001, -0.0001, 0.0001)]
    expected.append((-0.0001, 0, -0.0001))
    for view in (daily_cost_by_service, cost_by_project_and_env):
        assert [row[-3:] for row in rows(view(billing(spark, lines)))] == expected


def test_totals_beyond_long_range_do_not_overflow(spark):
    lines = [line(day, 9e12) for day in range(3) for _ in range(4)]
    assert rows(
        cost_kpis(daily_cost_by_service(billing(spark, lines))), "net_cost"
    ) == [(1.08e14,)]


def test_currencies_are_combined_unless_grouped_by_currency(spark):
    lines = [line(0, 10, currency="EUR"), line(0, 50, currency="USD")]
    df = billing(spark, lines)
    assert rows(cost_by_project_and_env(df), "net_cost") == [(60,)]
    assert rows(cost_by_project_and_env(df, by_currency=True), "net_cost") == [
        (10,),
        (50,),
    ]
    assert rows(score_cost_anomalies(spark, lines), "is_anomaly") == [(False,), (True,)]
    assert rows(score_cost_anomalies(spark, lines, by_currency=True), "is_anomaly") == [
        (False,),
        (False,),
    ]


def test_baseline_is_unaffected_by_date_gaps_and_filters(spark):
    filtered_df = filter_costs(
        score_cost_anomalies(spark, [line(0, 10), line(60, 40)]), on(30), project_id="p"
    )
    assert rows(filtered_df, "avg_cost_past_7_days", "is_anomaly") == [(10, True)]


def test_applies_custom_spike_rule(spark):
    scores_df = score_cost_anomalies(
        spark,
        make_daily_lines(100, 2, 3),
        rule=SpikeRule(1, min_ratio=0.5, min_increase=1),
    )
    assert rows(scores_df.filter("is_anomaly"), "usage_date") == [(on(2),)]


def test_severity_is_red_above_200_percent(spark):
    lines = [
        *make_daily_lines(10, 30, project_id="a"),
        *make_daily_lines(10, 30.001, project_id="b"),
    ]
    actual = rows(
        flagged_anomalies(score_cost_anomalies(spark, lines)),
        "project_id",
        "severity",
        "color",
    )
    assert actual == [("a", "yellow", YELLOW), ("b", "red", RED)]


def test_scores_are_independent_of_row_order_and_future_data(spark):
    rng = random.Random(3)
    lines = [line(rng.randrange(30), round(rng.uniform(0, 99), 6)) for _ in range(200)]
    original_scores = rows(score_cost_anomalies(spark, lines))
    rng.shuffle(lines)
    extended_df = billing(spark, [line(31, 1e6), *lines]).repartition(7)
    assert (
        rows(cost_anomalies(daily_cost_by_service(extended_df)))[:-1] == original_scores
    )
