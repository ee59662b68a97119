"""Tests for the sequential detectors, with exact-arithmetic reference implementations."""

import subprocess
import sys
from fractions import Fraction
from statistics import mean

import pytest
from pyspark import cloudpickle

from costweave.functions.whole_numbers import to_decimals, to_integers
from costweave.operators.costs import daily_cost_by_service
from costweave.operators.detectors import capped_baseline_anomalies
from costweave.operators.trends import cost_growth_fit, cost_level_shifts
from costweave.operators.tuning import morning_run_replay
from costweave.queries.specification import load_specification_sql
from tests.support import (
    at,
    billing,
    line,
    on,
    round_half_up,
    rows,
    run_sql,
    make_daily_lines,
)


def query_daily_costs(folder: str) -> list[tuple]:
    sql = load_specification_sql("costweave.queries.costs", "daily_cost_by_service")
    return [
        (*keys, None if net_cost is None else Fraction(str(net_cost)))
        for *keys, _, _, net_cost in rows(run_sql(folder, sql))
    ]


def score(cost, history):
    non_null_costs = [value for value in history[-7:] if value is not None]
    if not non_null_costs:
        return None, None, None, False
    baseline = round_half_up(mean(non_null_costs), 4)
    if cost is None:
        return baseline, None, None, False
    increase = round_half_up(cost - mean(non_null_costs), 4)
    if baseline == 0:
        return baseline, increase, None, False
    return (
        baseline,
        increase,
        round_half_up(100 * increase / baseline, 2),
        increase / baseline >= 1 and increase >= 20,
    )


def plain(values):
    return tuple(
        float(value) if isinstance(value, Fraction) else value for value in values
    )


def test_capped_baseline_preserves_state_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    lines_df = billing(session, make_daily_lines(*[10] * 7, *[100_000] * 30))
    flags = rows(
        capped_baseline_anomalies(daily_cost_by_service(lines_df)), "is_anomaly"
    )
    assert flags == [(False,)] * 7 + [(True,)] * 30


def segments(points):
    costs = [cost for _, cost in points]

    def sum_squared_errors(segment):
        return sum(cost * cost for cost in segment) - Fraction(
            sum(segment) ** 2, len(segment)
        )

    candidate_splits = range(7, len(costs) - 6)
    if candidate_splits:
        split = min(
            candidate_splits,
            key=lambda k: sum_squared_errors(costs[:k]) + sum_squared_errors(costs[k:]),
        )
        left_mean, right_mean = (
            Fraction(sum(segment), len(segment))
            for segment in (costs[:split], costs[split:])
        )
        if abs(left_mean - right_mean) >= max(
            200_000, min(abs(left_mean), abs(right_mean)) / 2
        ):
            return segments(points[:split]) + segments(points[split:])
    mean_cost = round_half_up(Fraction(sum(costs), len(costs) * 10_000), 4)
    return [(points[0][0], points[-1][0], len(points), float(mean_cost))]


def test_level_shifts_break_ties_by_earliest_split(spark):
    lines_df = billing(spark, make_daily_lines(*[0] * 7, 50, *[100] * 7))
    levels_df = cost_level_shifts(daily_cost_by_service(lines_df))
    assert rows(levels_df, "start_date", "day_count") == [(on(0), 7), (on(7), 8)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_detectors_stay_exact_when_scaled_costs_exceed_int64(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    step_df = daily_cost_by_service(
        billing(session, make_daily_lines(*[7e15] * 7, *[7e17] * 7))
    )
    levels = rows(cost_level_shifts(step_df), "start_date", "mean_cost")
    assert levels == [(on(0), 7e15), (on(7), 7e17)]
    capped_baselines = rows(
        capped_baseline_anomalies(step_df), "usage_date", "avg_cost_past_7_days"
    )
    assert capped_baselines[7:9] == [(on(7), 7e15), (on(8), 8e15)]

    lines = make_daily_lines(*(day * 1e16 for day in range(14))) + make_daily_lines(
        *[3e17] * 14, project_id="flat"
    )
    fits_df = cost_growth_fit(daily_cost_by_service(billing(session, lines)))
    metric_columns = ("slope_per_day", "fitted_last", "r_squared")
    assert rows(fits_df, *metric_columns) == [(0, 3e17, None), (1e16, 13e16, 1)]


def test_pickled_task_helpers_run_without_package_installed():
    script = (
        "import pickle, sys, numpy; sys.modules['costweave'] = None\n"
        "there, back = pickle.load(sys.stdin.buffer)\n"
        "print(*back(there(numpy.array([-1, 2**70], object))))"
    )
    pickled_helpers = cloudpickle.dumps((to_decimals, to_integers))
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_helpers
    )
    assert list(map(int, stdout.split())) == [-1, 2**70]


def test_replay_uses_only_lines_exported_by_morning_cutoff(spark):
    day_1_cutoff = at(2, hours=11)
    lines = [
        line(0, 10, "confirmed"),
        line(1, 50, "confirmed", export_time=day_1_cutoff),
        line(0, 10, "missed"),
        line(1, 50, "missed", export_time=at(2, hours=11, microseconds=1)),
        *make_daily_lines(10, 50, project_id="cleared"),
        line(0, 40, "cleared", export_time=at(9)),
    ]
    assert [
        row[1:2] + row[3:] for row in rows(morning_run_replay(billing(spark, lines)))
    ] == [
        ("cleared", "cleared", 400, None),
        ("confirmed", "confirmed", 400, 400),
        ("missed", "missed", None, 400),
    ]
