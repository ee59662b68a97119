"""Tests for batch job output, idempotency and failure recovery."""

import re
from decimal import Decimal

import pytest
from pyspark import TaskContext

from costweave.functions.spikes import SpikeRule
from costweave.operators.anomalies import SCORE_COLUMNS, score_series
from costweave.operators.costs import daily_cost_by_service
from costweave.plans import anomaly_scores, daily_costs, views
from costweave.plans.consolidation import consolidate_exports
from costweave.plans.dashboard_refresh import PANELS, refresh_dashboard, read_panel
from costweave.plans.files_to_alerts import files_to_alerts
from costweave.queries.specification import load_specification_sql
from costweave.schema import BILLING_COLUMNS, DAILY_KEYS
from costweave.sources.billing_table import write_billing_partitioned
from costweave.sources.jsonl import read_export_text
from costweave.sources.tables import read_billing, scan_billing_exports
from tests.support import (
    at,
    billing,
    line,
    on,
    get_physical_plan,
    rows,
    run_sql,
    make_daily_lines,
    write_jsonl,
    write_table,
)


def stop(*_):
    raise OSError("stopped by the test")


@pytest.mark.parametrize("rule", [SpikeRule(), SpikeRule(3, 0.5, 2.5)])
def test_catalog_views_match_session_views(spark, awkward_folder, rule):
    prefix = f"{awkward_folder}/billing_export"
    catalog_views = views.register_cost_views(spark, prefix, "compared", rule)
    views.register_session_views(scan_billing_exports(spark, prefix), "session_", rule)
    for view, name in catalog_views.items():
        catalog_df = spark.table(name)
        session_df = spark.sql(f"SELECT * FROM session_{view}")
        assert catalog_df.dtypes == session_df.dtypes
        assert rows(catalog_df) == rows(session_df)


def test_views_pick_up_new_data_new_tables_and_partial_schemas(spark, tmp_path):
    def read_net_costs():
        return [
            cost
            for (cost,) in rows(spark.table(f"live.{views.DAILY_VIEW}"), "net_cost")
        ]

    write_billing_partitioned(billing(spark, [line(0, 1)]), str(tmp_path / "export, ä"))
    (tmp_path / "export, empty").mkdir()
    views.register_cost_views(spark, str(tmp_path / "export,"), "live")
    assert read_net_costs() == [1]

    write_billing_partitioned(billing(spark, [line(1, 2)]), str(tmp_path / "export, ä"))
    write_billing_partitioned(
        billing(spark, [line(2, 3)]), str(tmp_path / "export, empty")
    )
    write_table(tmp_path, "export, new", [line(3, 4)])
    spark.sql("SELECT double(5) AS cost").write.parquet(
        str(tmp_path / "export, a narrow one")
    )
    write_table(tmp_path, "export", [line(4, 99)])
    assert read_net_costs() == [1, 2, 3, 4, 5]

    lines_df = spark.table(f"live.{views.LINES_VIEW}")
    assert lines_df.columns == [*BILLING_COLUMNS, "usage_date"]
    assert rows(lines_df.filter("credits IS NULL"), "cost") == [(5,)]
    single_day_df = spark.table(f"live.{views.DAILY_VIEW}").filter(
        "usage_date = '2024-01-02'"
    )
    assert re.search(
        r"PartitionFilters: .*usage_date#\d+ = 2024-01-02",
        get_physical_plan(single_day_df),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_pipeline_preserves_precision_of_large_amounts(spark, tmp_path, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    costs = [Decimal("987654321098.77"), Decimal("1e13"), Decimal("9e17")]
    write_jsonl(tmp_path / "inbox", "large.jsonl", make_daily_lines(*map(float, costs)))
    run = files_to_alerts(
        session, str(tmp_path / "inbox"), str(tmp_path / "to"), at(3), "large"
    )
    for view in views.VIEW_NAMES:
        assert (
            sorted(row.net_cost for row in session.table(f"large.{view}").collect())
            == costs
        )
    latest, earlier = run.messages.orderBy("position").collect()
    assert [earlier.avg_cost_past_7_days, earlier.net_cost, latest.net_cost] == costs
    assert "$987654321098.77 USD" in earlier.payload


def test_dashboard_panels_match_sql_spec(spark, awkward_folder, tmp_path):
    refresh_dashboard(spark, f"{awkward_folder}/billing_export.parquet", str(tmp_path))
    for panel in PANELS:
        expected = run_sql(
            awkward_folder, load_specification_sql("costweave.queries.dashboard", panel)
        )
        assert rows(read_panel(spark, str(tmp_path), panel)) == rows(expected)


def test_failed_refresh_preserves_previous_panels(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "panels")
    old_export, new_export = (
        write_table(tmp_path, f"export_{cost}", make_daily_lines(cost))
        for cost in (1, 2)
    )
    refresh_dashboard(spark, old_export, target)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("costweave.operators.dashboard.with_position", stop)
        refresh_dashboard(spark, new_export, target)
    assert rows(read_panel(spark, target, "cost_kpis"), "net_cost") == [(1,)]
    for _ in range(2):
        refresh_dashboard(spark, new_export, target)
    assert rows(read_panel(spark, target, "cost_kpis"), "net_cost") == [(2,)]
    for panel in PANELS:
        assert rows(spark.table(f"costweave.{panel}")) == rows(
            read_panel(spark, target, panel)
        )
    assert len(list((tmp_path / "panels").glob("batch=*"))) == 2


def test_pipeline_resumes_after_failure(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "inbox"
    target = str(tmp_path / "target")
    write_jsonl(inbox, "first.jsonl", make_daily_lines(10, 50))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("costweave.plans.alert_run.write_alert_outbox", stop)
        files_to_alerts(spark, str(inbox), target, at(2))
    for _ in range(2):
        run = files_to_alerts(spark, str(inbox), target, at(2))
    assert rows(run.summary(), "status") == [("alert_triggered",)]
    assert rows(spark.read.parquet(f"{target}/outbox"), "net_cost") == [(50,)]
    assert rows(spark.table(f"costweave.{views.DAILY_VIEW}"), "net_cost") == [
        (10,),
        (50,),
    ]


def test_pipeline_handles_no_valid_lines_and_ingests_repaired_file(spark, tmp_path):
    # Simulate a malformed file.
    write_jsonl(tmp_path / "inbox", "damaged.jsonl", ["{"])
    run = files_to_alerts(
        spark, str(tmp_path / "inbox"), str(tmp_path / "target"), at(2)
    )
    assert rows(run.summary()) == [("ok", 0, "[]")]

    write_jsonl(tmp_path / "inbox", "damaged.jsonl", make_daily_lines(10, 50))
    run = files_to_alerts(
        spark, str(tmp_path / "inbox"), str(tmp_path / "target"), at(3)
    )
    assert rows(run.messages, "net_cost") == [(50,)]


def test_daily_cost_merge_is_idempotent_and_rounds_after_summing(spark, tmp_path):
    path = str(tmp_path / "daily")
    inbox = tmp_path / "inbox"
    daily_costs.upsert_daily_costs(
        billing(spark, [line(0, 1), line(None, 0.00003)]), path, "start"
    )
    write_jsonl(inbox, "sound.jsonl", [line(None, 0.00003), line(2, 5)])
    # Simulate a malformed file.
    write_jsonl(inbox, "damaged.jsonl", [line(0, 99), "{"])
    for _ in range(2):
        rejected_df = daily_costs.merge_daily_costs(
            read_export_text(spark, str(inbox)), path, "new"
        )
        assert rows(rejected_df, "file_name") == [("damaged.jsonl",)]
        merged_df = daily_costs.daily_costs_with_changes(spark, path)
        assert rows(merged_df, "usage_date", "net_cost", "change") == [
            (None, 0.0001, "updated"),
            (on(0), 1, "kept"),
            (on(2), 5, "inserted"),
        ]


def test_task_retries_do_not_duplicate_or_drop_lines(spark, tmp_path):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    lines_df = billing(spark, make_daily_lines(*range(20)) * 2).repartition(3)
    flaky_df = lines_df.mapInArrow(fail_at_end_of_first_attempt, lines_df.schema)
    for batch_key in ("first", "second"):
        daily_costs.upsert_daily_costs(flaky_df, str(tmp_path), batch_key)
    expected_df = daily_cost_by_service(lines_df.union(lines_df))
    assert rows(daily_costs.read_daily_costs(spark, str(tmp_path))) == rows(expected_df)


def test_late_arriving_lines_update_stored_scores(spark, tmp_path):
    path = str(tmp_path)
    batches = {
        "start": [line(day * 10, 10) for day in range(11)] + [line(0, 5, "untouched")],
        "too small to show": [line(10, 0.00003)],
        "enough together": [line(10, 0.00003)],
        "spike": [line(10, 90)],
    }
    changes_by_batch = {}
    for batch_key, lines in [*batches.items(), ("spike", batches["spike"])]:
        anomaly_scores.upsert_anomaly_scores(billing(spark, lines), path, batch_key)
        changes_df = anomaly_scores.latest_score_changes(spark, path)
        changes_by_batch[batch_key] = rows(
            changes_df, "usage_date", "change", "was_anomaly", "is_anomaly"
        )

    assert changes_by_batch["too small to show"] == []
    assert changes_by_batch["enough together"][0] == (on(10), "updated", False, False)
    assert changes_by_batch["spike"] == [
        (on(d), "updated", False, d == 10) for d in range(10, 90, 10)
    ]
    all_lines_df = billing(spark, [x for lines in batches.values() for x in lines])
    expected = rows(
        score_series(daily_cost_by_service(all_lines_df)), *DAILY_KEYS, *SCORE_COLUMNS
    )
    assert rows(anomaly_scores.read_anomaly_scores(spark, path)) == expected


def test_consolidation_deduplicates_by_earliest_export_time(spark, tmp_path):
    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    duplicates = [line(export_time=time) for time in (None, at(5), at(3))]
    lines_df = billing(spark, [*duplicates, line(labels=None, export_time=None)])
    assert rows(
        consolidate_exports(lines_df, first_path), "kept_lines", "dropped_lines"
    ) == [(2, 2)]
    assert rows(read_billing(spark, first_path), "export_time") == [(None,), (at(3),)]
    assert rows(
        consolidate_exports(read_billing(spark, first_path), second_path),
        "dropped_lines",
    ) == [(0,)]
    with pytest.raises(FileExistsError):
        consolidate_exports(lines_df, first_path)
