"""Tests for the CLI commands run by a scheduler."""

import json

import pytest

from costweave.cli import main
from costweave.plans.anomaly_scores import read_anomaly_scores
from costweave.plans.daily_costs import read_daily_costs
from costweave.plans.dashboard_refresh import read_panel
from costweave.streaming.budgets import read_budget_status
from costweave.streaming.totals import read_showback
from tests.support import at, line, on, rows, make_daily_lines, write_jsonl, write_table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that returns parsed JSON output. `@name` expands to `tmp_path/name`."""

    def run_command(command: str) -> dict:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_pipeline_from_files_to_alerts_and_dashboard(spark, tmp_path, run):
    write_jsonl(tmp_path / "inbox", "sound.jsonl", [line(0, 10)])
    # Simulate a corrupt file.
    write_jsonl(tmp_path / "inbox", "damaged.jsonl", [line(1, 50), "{"])
    assert run("load @inbox @export_a") == {"status": "ok", "rejected_files": 1}
    assert run("alert-run @export_ @outbox 2024-01-03T11:00Z")["status"] == "ok"

    run("salvage @inbox @export_a @aside monday")
    run("ingest @inbox @export_a")
    result = run("alert-run @export_ @outbox 2024-01-04T11:00Z")
    assert (result["status"], result["details"][0]["net_cost"]) == (
        "alert_triggered",
        50,
    )

    assert len(run("publish-views @export_ --namespace by_command")["views"]) == 3
    run("dashboard @export_a @panels --namespace by_command")
    assert rows(read_panel(spark, f"{tmp_path}/panels", "cost_kpis"), "net_cost") == [
        (60,)
    ]
    assert rows(spark.table("by_command.cost_kpis"), "net_cost") == [(60,)]


def test_format_conversion_and_incremental_update_commands(spark, tmp_path, run):
    write_table(tmp_path, "lines", make_daily_lines(10, 50) * 2)
    write_table(tmp_path, "flat_costs", [{"usage_start_time": at(5), "cost": 7}])
    run("partition @lines.parquet @export_a")
    run("nest @flat_costs.parquet @export_a")
    assert run("consolidate @export_ @clean") == {
        "status": "ok",
        "kept_lines": 3,
        "dropped_lines": 2,
    }
    run("export @clean @files")
    assert run("files-to-alerts @files @target 2024-01-09")["anomalies_count"] == 1

    run("add-daily-costs @clean @daily start")
    run("merge-daily-costs @files @daily again")
    assert rows(read_daily_costs(spark, f"{tmp_path}/daily"), "net_cost") == [
        (14,),
        (20,),
        (100,),
    ]
    run("upsert-scores @clean @scores start")
    assert (
        read_anomaly_scores(spark, f"{tmp_path}/scores").filter("is_anomaly").count()
        == 1
    )


def test_plan_command_generates_billing_table(spark, tmp_path, run):
    write_table(tmp_path, "projects", [{"project_id": "p", "environment": "staging"}])
    write_table(tmp_path, "sku_rates", [{"sku_id": "k", "base_cost": 10}])
    run("plan @ 2024-01-05 2024-01-06 @planned")
    planned_df = spark.read.parquet(f"{tmp_path}/planned")
    assert rows(planned_df, "usage_date", "cost") == [(on(4), 4), (on(5), 2)]


def test_stream_and_report_commands(spark, tmp_path, run):
    write_table(tmp_path / "data", "billing_export", make_daily_lines(10, 50))
    budget = {
        "project_id": "p",
        "budget_month": on(0),
        "currency": "USD",
        "amount": 120,
    }
    write_table(tmp_path, "budgets", [budget])
    run("stream showback @data @showback")
    run("stream-budgets @data @budgets.parquet @status")
    run("report cost_kpis @data @kpis")
    assert rows(read_showback(spark, f"{tmp_path}/showback"), "net_cost") == [(60,)]
    assert rows(read_budget_status(spark, f"{tmp_path}/status"), "used_pct") == [(50,)]
    assert rows(spark.read.parquet(f"{tmp_path}/kpis")) == [("USD", 60, 0, 60)]
    with pytest.raises(SystemExit, match="cost_anomalies"):
        run("report no_such_report @data @nothing")


def test_parses_report_parameters_from_strings(spark, tmp_path, run):
    write_table(
        tmp_path,
        "billing_export",
        [*make_daily_lines(10, 50, 60), line(1, service_name="other")],
    )
    run('report filter_costs @ @slice start=2024-01-02 end=2024-01-02 services=["s"]')
    assert rows(spark.read.parquet(f"{tmp_path}/slice"), "net_cost", "is_anomaly") == [
        (50, True)
    ]
    run('report dashboard_requests @ @answers requests={"mine":{"services":["other"]}}')
    assert rows(spark.read.parquet(f"{tmp_path}/answers"), "net_cost") == [(10,)] * 3
    with pytest.raises(SystemExit, match="services"):
        run("report filter_costs @ @nothing service=s")


def test_rejection_reporting_and_table_maintenance_commands(spark, tmp_path, run):
    # Simulate a corrupt file.
    write_jsonl(tmp_path / "inbox", "a.jsonl", ["{"])
    write_jsonl(tmp_path / "inbox", "b.jsonl", make_daily_lines(10, 50))
    assert run("ingest @inbox @lines")["rejected_files"] == 1
    write_jsonl(tmp_path / "inbox", "a.jsonl", make_daily_lines(10, 50))
    assert run("ingest @inbox @lines")["rejected_files"] == 0

    assert run("compact @lines --size 1000000")["rewritten_days"] == 2
    run("upsert-scores @lines @scores start")
    view = run("publish-table @scores scores --namespace by_command")["view"]
    assert run("retract @inbox @lines @scores")["retracted_files"] == 1
    assert rows(spark.table(view), "net_cost") == [(10,), (50,)]
    assert run("alert-from-scores @scores @outbox 2024-01-03")["anomalies_count"] == 1

    alert_key = {"usage_date": on(1), "project_id": "p", "service_description": "s"}
    write_table(
        tmp_path, "alert_log", [alert_key | {"run_ts": at(2), "http_status": 500}]
    )
    for _ in range(2):
        assert (
            run("retry-alerts @lines @alert_log.parquet @outbox 2024-01-04")["queued"]
            == 1
        )
    assert rows(spark.read.parquet(f"{tmp_path}/outbox"), "run_ts") == [
        (at(2),),
        (at(3),),
    ]
