"""Tests for alert payloads, run summaries and the daily alert run."""

import json

import pytest
from py4j.protocol import Py4JJavaError

from costweave.operators import alerts
from costweave.operators.anomalies import (
    ALERT_COLUMNS,
    cost_anomalies,
    flagged_anomalies,
)
from costweave.operators.costs import daily_cost_by_service
from costweave.plans.alert_run import run_daily_alerts
from costweave.queries import alerts as reports
from costweave.queries.specification import load_specification_sql
from costweave.sources.outbox import outbox_table
from tests.support import (
    at,
    billing,
    line,
    on,
    records,
    rows,
    run_sql,
    make_daily_lines,
    write_table,
)


def expected(folder: str, name: str, source: str = "billing_export"):
    sql = load_specification_sql(reports.__name__, name)
    return run_sql(folder, sql.replace("FROM billing_export", f"FROM {source}"))


def flagged(spark, lines):
    return flagged_anomalies(
        cost_anomalies(daily_cost_by_service(billing(spark, lines)))
    )


def test_formats_display_values(spark):
    undated_lines = [
        line(None, 1, None, None, currency="A"),
        line(None, 12345678.125, None, None),
    ]
    fields_df = alerts.alert_fields(
        flagged(spark, [*make_daily_lines(10.2857, 144), *undated_lines])
    )
    assert rows(fields_df, *alerts.DISPLAY_COLUMNS) == [
        ("2024-01-02", "`p`", "s", "**$144.00 USD**", "$10.29 USD", "**+1300.0%**"),
        (
            "None",
            "`None`",
            None,
            "**$12345678.13 USD**",
            "$1.00 USD",
            "**+1234567712.5%**",
        ),
    ]


def test_payloads_contain_display_values(spark, folder):
    columns = (*alerts.DISPLAY_COLUMNS, "color")
    messages = reports.alert_payloads(spark, folder).toArrow()
    assert rows(messages, *columns) == rows(expected(folder, "alert_fields"), *columns)
    for *values, color, payload in rows(messages):
        body = json.loads(payload)
        (embed,) = body["embeds"]
        assert list(body) == ["username", "avatar_url", "embeds"]
        assert list(embed) == [
            "title",
            "description",
            "color",
            "fields",
            "footer",
            "timestamp",
        ]
        assert [(f["value"], f["inline"]) for f in embed["fields"]] == [
            (v, True) for v in values
        ]
        assert (embed["color"], embed["timestamp"]) == (color, "2024-03-21T11:00:00Z")


def test_payload_uses_custom_template(spark):
    template = alerts.MessageTemplate(title='Kosten "über" Plan')
    (message,) = records(
        alerts.alert_payloads(flagged(spark, make_daily_lines(10, 50)), at(2), template)
    )
    assert json.loads(message["payload"])["embeds"][0]["title"] == template.title


def test_summary_lists_latest_anomalies_in_order(spark, folder):
    ((status, count, details),) = rows(reports.alert_run_summary(spark, folder))
    latest = expected(folder, "latest_anomalies").to_pylist()
    assert (status, count) == ("alert_triggered", 5)
    assert json.loads(details) == json.loads(json.dumps(latest, default=str))


def test_daily_alert_run_covers_all_exports(spark, folder):
    union_sql = "(FROM billing_export UNION ALL FROM billing_export_b)"
    latest = expected(folder, "latest_anomalies", union_sql).to_pylist()
    actual = rows(reports.daily_alert_run(spark, folder), "position", *ALERT_COLUMNS)
    assert actual == [
        (position, *row.values()) for position, row in enumerate(latest, 1)
    ]


def test_backlog_outbox_contains_all_unreported_anomalies(spark, folder):
    unreported = expected(folder, "new_alerts")
    outbox_df = reports.write_alert_outbox(spark, folder)
    assert rows(outbox_df, *unreported.column_names) == rows(unreported)


def test_rerun_is_idempotent_and_later_run_alerts_again(spark, tmp_path):
    write_table(tmp_path, "export_a", make_daily_lines(10, 50))
    prefix = str(tmp_path / "export_")
    outbox_path = str(tmp_path / "outbox")
    for run_ts in (at(2), at(2), at(3)):
        run = run_daily_alerts(spark, prefix, outbox_path, run_ts)
        assert rows(run.summary(), "status", "anomalies_count") == [
            ("alert_triggered", 1)
        ]
    outbox_df = outbox_table(spark, outbox_path).read()
    assert rows(outbox_df, "usage_date", "run_ts") == [(on(1), at(2)), (on(1), at(3))]


def test_run_without_anomalies_writes_nothing(spark, tmp_path):
    write_table(tmp_path, "export_a", make_daily_lines(10, 11))
    run = run_daily_alerts(
        spark, str(tmp_path / "export_"), str(tmp_path / "outbox"), at(2)
    )
    assert rows(run.summary()) == [("ok", 0, "[]")]
    assert not (tmp_path / "outbox").exists()


def test_missing_or_corrupt_export_raises(spark, tmp_path):
    args = (spark, str(tmp_path / "export_"), str(tmp_path / "outbox"), at(2))
    with pytest.raises(FileNotFoundError):
        run_daily_alerts(*args)
    # Simulate a corrupt table.
    (tmp_path / "export_a.parquet").write_text("this is not a Parquet file")
    with pytest.raises(Py4JJavaError):
        run_daily_alerts(*args)
