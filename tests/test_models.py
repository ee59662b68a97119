"""Tests for the model-based reports, evaluated on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from costweave.operators import learning
from costweave.operators.anomalies import cost_anomalies
from costweave.operators.costs import daily_cost_by_service
from costweave.operators.trends import cost_forecast
from costweave.queries import allocation, anomalies, trends
from tests.support import (
    billing,
    make_credits,
    line,
    on,
    rows,
    run_sql,
    make_daily_lines,
    make_tags,
)

PROJECT_LINES = """
    SELECT make_timestamp(epoch_us(usage_start_time))::DATE AS day, project.id, service.description,
        nullif([l.value FOR l IN labels IF l.key IN ('cost_center', 'cc')][1], 'unallocated') AS cc,
        cost, currency
    FROM billing_export WHERE day IS NOT NULL AND project.id IS NOT NULL"""


def test_forecast_outperforms_previous_week_mean(spark, sample_folder):
    errors = defaultdict(lambda: np.zeros(2))
    for _, *key, actual, naive, forecast in rows(
        trends.cost_forecast(spark, sample_folder)
    ):
        errors[tuple(key)] += abs(forecast - actual), abs(naive - actual)
    model, naive = np.array(list(errors.values())).T
    assert len(model) >= 50
    assert (model < naive).sum() > (model > naive).sum()
    assert (model < 0.9 * naive).mean() >= 0.25


def test_forecast_tracks_seasonality_and_level_shifts_but_ignores_spikes_and_future_data(
    spark,
):
    costs = [(10 if day % 7 < 5 else 4) * (3 if day >= 58 else 1) for day in range(84)]
    lines = make_daily_lines(*costs[:66], 5000, *costs[67:70], *[777] * 14)
    forecast_df = cost_forecast(daily_cost_by_service(billing(spark, lines)), on(70))
    assert [
        row[1] for row in rows(forecast_df, "usage_date", "forecast")
    ] == pytest.approx(costs[70:])


def test_suggestions_are_evaluated_on_holdout_tags(spark, folder):
    lines = rows(run_sql(folder, PROJECT_LINES))
    holdout_start = lines[-1][0] - timedelta(days=13)
    train_counts = defaultdict(Counter)
    holdout_counts = defaultdict(Counter)
    for day, project, service, cost_center, *_ in lines:
        if day >= holdout_start:
            holdout_counts[project, service][cost_center] += 1
        elif cost_center is not None:
            train_counts[project][cost_center] += 1
    mode_by_project = {
        p: min(counts, key=lambda c: (-counts[c], c))
        for p, counts in train_counts.items()
    }

    results = rows(allocation.suggest_cost_centers(spark, folder))
    assert len(results) == len(holdout_counts)
    for project, service, tagged, untagged, suggestion, confidence, correct in results:
        tag_counts = holdout_counts[project, service]
        assert (tagged + untagged, untagged) == (tag_counts.total(), tag_counts[None])
        assert correct == tag_counts[suggestion]
        assert 0 <= confidence <= 1 and any(
            suggestion in counts for counts in train_counts.values()
        )
    if sum(row[2] for row in results) >= 1000:
        baseline_correct = sum(
            tag_counts[mode_by_project[p]]
            for (p, _), tag_counts in holdout_counts.items()
            if p in mode_by_project
        )
        assert sum(row[-1] for row in results) >= baseline_correct


def test_suggestions_fall_back_without_leaking_holdout_tags(spark):
    def make_tagged_lines(day, project, service, cost_center, count=1):
        return [
            line(day, 1, project, service, labels=make_tags(("cc", cost_center)))
        ] * count

    train_lines = [
        *make_tagged_lines(0, "p", "a", "x"),
        *make_tagged_lines(0, "p", "b", "y", 3),
        *make_tagged_lines(0, "q", "a", "z", 9),
    ]
    holdout_lines = [
        x for key in ("pa", "pc", "ra") for x in make_tagged_lines(20, *key, "leak", 50)
    ]
    suggestions_df = learning.suggest_cost_centers(
        billing(spark, [*train_lines, *holdout_lines]), on(10)
    )
    assert [row[4] for row in rows(suggestions_df)] == ["x", "y", "z"]
    untrained_df = learning.suggest_cost_centers(billing(spark, holdout_lines), on(10))
    assert (
        rows(untrained_df, "suggestion", "confidence", "correct_lines")
        == [(None, 0, 0)] * 3
    )


def test_weekday_shares(spark, folder):
    weekday_spend = defaultdict(lambda: np.zeros(7))
    for day, project, _, _, cost, _ in rows(
        run_sql(folder, f"{PROJECT_LINES} AND cost > 0")
    ):
        weekday_spend[project][day.weekday()] += cost
    results = rows(trends.project_spend_clusters(spark, folder))
    assert [row[0] for row in results] == sorted(weekday_spend)
    for project, *shares, cluster in results:
        assert (
            shares
            == pytest.approx(weekday_spend[project] / weekday_spend[project].sum())
            and 0 <= cluster < 5
        )


def test_clustering_converges_with_low_within_cluster_variance(spark, sample_folder):
    results = np.array(
        [row[1:] for row in rows(trends.project_spend_clusters(spark, sample_folder))]
    )
    points, (cluster_ids, assignments) = results[:, :7], np.unique(
        results[:, 7], return_inverse=True
    )
    centroids = np.array(
        [points[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("projects", [0, 1, 3])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, projects):
    lines_df = billing(spark, [line(project_id=str(i)) for i in range(projects)])
    assert learning.project_spend_clusters(lines_df).count() == projects


def generate_anomalous_project_lines(name: str, rng: random.Random) -> list[dict]:
    """Generate 60 days of noisy lines for two services, injecting anomaly `name` on day 37."""
    lines = []
    for day in range(60):
        anomaly = name if day == 37 else None
        amounts = {"compute": 100, "storage": 50}
        amounts |= {"log_usage": {"compute": 60, "storage": 30}}.get(anomaly, {})
        amounts |= {"cost_share": {"compute": 90, "mining": 60}}.get(anomaly, {})
        for service, amount in amounts.items():
            usage_amount = amount * rng.uniform(0.9, 1.1) * (0.5 if day % 7 >= 5 else 1)
            cost = round(usage_amount * (1.4 if anomaly == "log_unit_price" else 1), 6)
            credits = make_credits(
                0 if anomaly == "credit_rate" else round(-0.3 * cost, 6)
            )
            usage = {"amount": usage_amount}
            lines.append(
                line(day, cost, name, service, service, usage=usage, credits=credits)
            )
    return lines


def test_anomalies_missed_by_spike_rule_rank_first_with_correct_signal(spark):
    signals = ["cost_share", "credit_rate", "log_unit_price", "log_usage"]
    rng = random.Random(2)
    lines_df = billing(
        spark,
        [x for name in signals for x in generate_anomalous_project_lines(name, rng)],
    )
    scores_df = learning.learned_anomaly_scores(
        lines_df, cost_anomalies(daily_cost_by_service(lines_df))
    )
    top_ranked = rows(
        scores_df.filter("position = 1"),
        "project_id",
        "usage_date",
        "signal",
        "rule_flagged",
    )
    assert top_ranked == [(name, on(37), name, False) for name in signals]


def test_credit_only_and_refund_only_days_rank_first(spark):
    anomalous_lines = [
        line(
            60,
            None,
            "credited",
            "compute",
            "compute",
            credits=make_credits(-40),
            usage=None,
        ),
        line(60, -40, "refunded", "compute", "compute", usage=None),
    ]
    rng = random.Random(3)
    baseline_lines = generate_anomalous_project_lines(
        "credited", rng
    ) + generate_anomalous_project_lines("refunded", rng)
    lines_df = billing(spark, baseline_lines + anomalous_lines)
    scores_df = learning.learned_anomaly_scores(
        lines_df, cost_anomalies(daily_cost_by_service(lines_df))
    )
    top_ranked = rows(scores_df.filter("position = 1"), "project_id", "usage_date")
    assert top_ranked == [("credited", on(60)), ("refunded", on(60))]


def test_model_scores_every_billed_project_day(spark, folder):
    billed_days = rows(run_sql(folder, PROJECT_LINES), "id", "currency", "day")
    results = rows(anomalies.learned_anomaly_scores(spark, folder))
    assert [row[:3] for row in results] == list(dict.fromkeys(billed_days))
    for _, _, _, score, rule_flagged, position, *_ in results:
        assert math.isfinite(score) and (position is None) == rule_flagged
