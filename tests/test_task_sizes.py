"""Jobs that sort repeatedly scale their partition count with row count to bound task size."""

import pytest

from costweave.operators import partitioning
from costweave.operators.anomalies import score_series
from costweave.operators.tuning import morning_run_replay
from costweave.plans.anomaly_scores import latest_score_changes, upsert_anomaly_scores
from tests.support import billing, on, rows, make_daily_lines

PROJECTS = [f"p{i:02d}" for i in range(24)]


@pytest.fixture
def spiking(spark, monkeypatch):
    """Return 72 billing lines with one cost spike per project, and set MAX_TASK_ROWS to 6."""
    monkeypatch.setattr(partitioning, "MAX_TASK_ROWS", 6)
    return billing(
        spark,
        [
            line
            for project in PROJECTS
            for line in make_daily_lines(10, 10, 90, project_id=project)
        ],
    )


def test_replay_partition_count_scales_with_row_count(spiking):
    replay_df = morning_run_replay(spiking)
    assert replay_df.rdd.getNumPartitions() == 12
    assert rows(replay_df) == [
        (on(2), project, "s", "confirmed", 800, 800) for project in PROJECTS
    ]


def test_rescoring_partition_count_scales_with_stored_and_new_rows(
    spark, spiking, tmp_path, monkeypatch
):
    partition_counts = []

    def spy_score_series(totals_df, rule):
        partition_counts.append(totals_df.rdd.getNumPartitions())
        return score_series(totals_df, rule)

    monkeypatch.setattr("costweave.plans.anomaly_scores.score_series", spy_score_series)
    for batch_id in ("first", "second"):
        upsert_anomaly_scores(spiking, str(tmp_path), batch_id)
    assert partition_counts == [12, 24]
    changes = rows(
        latest_score_changes(spark, str(tmp_path)), "net_cost", "is_anomaly", "change"
    )
    assert changes == [(20, False, "updated")] * 48 + [(180, True, "updated")] * 24
