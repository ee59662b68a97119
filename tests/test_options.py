"""Tests for operator options that the built-in reports do not use."""

import pytest

from costweave.functions.spikes import SpikeRule
from costweave.operators import (
    allocation,
    budgets,
    dashboard,
    detectors,
    quality,
    waste,
)
from costweave.operators.anomalies import cost_anomalies, latest_anomalies
from costweave.operators.costs import cost_by_project_and_env, daily_cost_by_service
from costweave.operators.finance import month_close_restatement
from costweave.streaming.totals import stream_sliding_spend
from tests.support import (
    at,
    billing,
    line,
    on,
    rows,
    make_daily_lines,
    table,
    make_tags,
)

SHORT_LOOKBACK_RULE = SpikeRule(lookback=2, min_ratio=0.5, min_increase=5)


@pytest.fixture(scope="module")
def two_teams(spark):
    managed_labels = make_tags(("cc", "blue"), ("env", "prod"), ("managed_by", "robot"))
    return billing(spark, [line(6, 30, labels=managed_labels), line(7, 10, "q")])


def test_allocation_supports_custom_grouping_columns(two_teams):
    costs_df = cost_by_project_and_env(two_teams)
    by_tool_df = dashboard.cost_showback(costs_df, by=["managed_by"])
    assert rows(by_tool_df) == [("manual", 10, 25), ("robot", 30, 75)]
    by_service_df = allocation.untagged_spend(costs_df, by=["service_description"])
    assert rows(by_service_df, "untagged_pct") == [(25,)]
    assert rows(dashboard.cost_report(costs_df), "position", "project_id") == [
        (1, "q"),
        (2, "p"),
    ]


def test_cost_cube_supports_single_dimension(two_teams):
    assert rows(dashboard.cost_cube(two_teams, ["cost_center"])) == [
        ("USD", 0, "blue", 1, 1, 30),
        ("USD", 0, "unallocated", 1, 1, 10),
        ("USD", 1, None, 2, 2, 40),
    ]


def test_cost_trend_supports_single_grain(two_teams):
    daily_df = daily_cost_by_service(two_teams)
    weekly_df = dashboard.service_cost_trend(daily_df, ["week"])
    assert rows(weekly_df, "period_start", "net_cost") == [(on(0), 30), (on(7), 10)]
    with pytest.raises(ValueError):
        dashboard.service_cost_trend(daily_df, ["fortnight"])


def test_capped_baseline_uses_custom_spike_rule(spark):
    daily_df = daily_cost_by_service(billing(spark, make_daily_lines(10, 15, 22.5, 37)))
    capped_df = detectors.capped_baseline_anomalies(daily_df, SHORT_LOOKBACK_RULE)
    assert rows(capped_df, "net_cost", "avg_cost_past_7_days", "is_anomaly") == [
        (10, None, False),
        (15, 10, True),
        (22.5, 15, True),
        (37, 25, False),
    ]


def test_projection_ignores_data_after_as_of_date(spark):
    lines_df = billing(spark, make_daily_lines(*[7] * 40))
    projection_df = budgets.month_end_projection(
        lines_df, table(spark, "budgets", []), today=on(32)
    )
    assert rows(projection_df) == [("p", "USD", 14, 49, 29 * 7, None, False)]


def test_restatement_supports_custom_closing_day(spark):
    lines_df = billing(
        spark, [line(0, 1, export_time=at(34.9)), line(0, 2, export_time=at(35))]
    )
    restated_df = month_close_restatement(lines_df, closing_day=5)
    assert rows(restated_df, "closed_net", "late_net") == [(1, 2)]


def test_custom_export_lag_percentiles_are_exact(spark):
    lags = [i * 1_000 - 5_000 for i in range(40)]
    lines_df = billing(
        spark, [line(export_time=at(0, hours=1, seconds=lag)) for lag in lags]
    )
    profile_df = quality.export_lag_profile(
        lines_df, percentiles=(1, 25, 26, 100), late_after=30_000
    )
    assert rows(profile_df) == [
        ("s", 40, lags[0], lags[9], lags[10], lags[39], lags[39], 4)
    ]


def test_larger_gap_threshold_merges_sessions(spark):
    lines_df = billing(spark, make_daily_lines(1, 2, 3))
    assert waste.usage_sessions(lines_df, gap_seconds=23 * 3600 - 1).count() == 3
    assert rows(waste.usage_sessions(lines_df, gap_seconds=23 * 3600), "net_cost") == [
        (6,)
    ]


def test_window_duration_must_be_multiple_of_slide_duration(two_teams, tmp_path):
    with pytest.raises(ValueError):
        stream_sliding_spend(two_teams, str(tmp_path), window_hours=24, slide_hours=7)
