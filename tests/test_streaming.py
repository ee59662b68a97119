"""Streaming results match batch results despite late data, restarts and replayed micro-batches."""

import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from costweave.operators.anomalies import cost_anomalies
from costweave.operators.costs import daily_cost_by_service
from costweave.operators.waste import usage_sessions
from costweave.plans.anomaly_scores import read_anomaly_scores
from costweave.plans.daily_costs import daily_cost_table, read_daily_costs
from costweave.plans.loading import billing_table, read_load_history
from costweave.sources import batch_tables
from costweave.streaming import alerts, budgets, ingest, sessions, totals
from costweave.streaming.runner import run_available_now, read_billing_stream
from tests.support import (
    at,
    billing,
    line,
    on,
    rows,
    make_daily_lines,
    table,
    make_tags,
    write_jsonl,
    write_table,
)


class Feed:
    """Writes billing lines to a source directory and restarts the job after each delivery."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark, self.monkeypatch = spark, monkeypatch
        self.inbox = folder / "inbox"
        self.target = str(folder / "target")
        self.lines = []

    def run(self, job):
        run_available_now(
            job(read_billing_stream(self.spark, str(self.inbox)), self.target)
        )

    def deliver(self, job, lines, stop_after_commit=False):
        write_table(self.inbox, f"from-{len(self.lines)}", lines)
        self.lines += lines
        if stop_after_commit:
            self._run_until_first_commit(job)
        self.run(job)

    def _run_until_first_commit(self, job):
        """Fail between the table commit and the checkpoint commit, so Spark replays the batch."""
        original_rename = batch_tables.rename

        def rename_and_fail(*args):
            original_rename(*args)
            raise OSError("stopped by the test")

        with self.monkeypatch.context() as patch:
            patch.setattr(batch_tables, "rename", rename_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                self.run(job)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    return Feed(spark, tmp_path, monkeypatch)


def test_ingest_loads_each_file_once_regardless_of_age(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    write_jsonl(source_dir, "a.jsonl", [line(0)])
    # Synthetic file containing malformed JSON.
    write_jsonl(source_dir, "damaged.jsonl", [line(0), "{"])
    run_available_now(ingest.stream_ingest_billing(spark, str(source_dir), table_path))
    write_jsonl(source_dir, "a-again.jsonl", [line(0)])
    os.utime(source_dir / "a-again.jsonl", (at(0).timestamp(),) * 2)
    for _ in range(2):
        run_available_now(
            ingest.stream_ingest_billing(spark, str(source_dir), table_path)
        )

    target_table = billing_table(spark, table_path)
    assert len(target_table.batches()) == 2
    assert rows(target_table.read(), "file_name") == [("a-again.jsonl",), ("a.jsonl",)]
    assert rows(
        read_load_history(spark, table_path).filter("NOT loaded"), "file_name"
    ) == [("damaged.jsonl",)]


@pytest.mark.parametrize("limit", ["maxFilesPerTrigger", "maxBytesPerTrigger"])
def test_trigger_limit_splits_backlog_into_batches_of_whole_files(
    spark, tmp_path, limit
):
    source_dir = tmp_path / "inbox"
    table_path = str(tmp_path / "table")
    for file_name in "ab":
        write_jsonl(source_dir, file_name, make_daily_lines(1, 2))
    run_available_now(
        ingest.stream_ingest_billing(spark, str(source_dir), table_path, **{limit: "1"})
    )
    target_table = billing_table(spark, table_path)
    assert (len(target_table.batches()), target_table.read().count()) == (2, 4)


def test_ingested_table_is_a_valid_streaming_source(spark, feed, tmp_path):
    for day in (0, 1):
        write_jsonl(tmp_path / "files", f"{day}.jsonl", [line(0, 1), line(day, 2)])
        run_available_now(
            ingest.stream_ingest_billing(
                spark, str(tmp_path / "files"), str(feed.inbox)
            )
        )
        feed.run(totals.refresh_daily_costs)
    daily_costs_df = read_daily_costs(spark, feed.target)
    assert rows(daily_costs_df, "usage_date", "net_cost") == [(on(0), 4), (on(1), 2)]


def test_daily_costs_rewrite_only_affected_dates(spark, feed):
    feed.deliver(
        totals.refresh_daily_costs, [*make_daily_lines(0.00003, 2, 3), line(None)]
    )
    late_lines = [line(0, 0.00003), line(None)]
    feed.deliver(totals.refresh_daily_costs, late_lines, stop_after_commit=True)

    expected_df = daily_cost_by_service(billing(spark, feed.lines))
    assert rows(read_daily_costs(spark, feed.target)) == rows(expected_df)
    rewritten_df = daily_cost_table(spark, feed.target).read_batch("stream-1")
    assert rows(rewritten_df, "usage_date") == [(None,), (on(0),)]


def test_each_anomaly_is_reported_once_and_never_retracted(spark, feed):
    job = partial(alerts.incremental_alerts, clock=lambda: at(9))
    feed.deliver(
        job,
        [
            *make_daily_lines(10, 50, project_id="cleared"),
            *make_daily_lines(10, 50, project_id=None),
        ],
    )
    feed.deliver(job, [line(1, 50, "late"), line(1, 900, None, currency="ZAR")])
    feed.deliver(
        job, [line(0, 10, "late"), line(0, 40, "cleared")], stop_after_commit=True
    )
    feed.run(job)

    sent_alerts = rows(
        alerts.read_sent_alerts(spark, feed.target), "project_id", "severity", "run_ts"
    )
    assert sent_alerts == [
        (project, "red", at(9)) for project in (None, "cleared", "late")
    ]
    current_anomalies_df = alerts.read_current_anomalies(spark, feed.target)
    assert rows(current_anomalies_df, "project_id") == [(None,), (None,), ("late",)]


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of every subsequent BatchTable.read call."""
    input_files = set()
    original_read = batch_tables.BatchTable.read

    def spy_read(*args):
        df = original_read(*args)
        input_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(batch_tables.BatchTable, "read", spy_read)
    return input_files


@pytest.mark.parametrize("days", [40, 400])
def test_batch_reads_only_neighbouring_dates_regardless_of_history_length(
    spark, feed, files_read, days
):
    sparse_lines = [line(day, 10, "sparse") for day in (1, days // 2)]
    feed.deliver(
        alerts.incremental_alerts, [*make_daily_lines(*[10] * days), *sparse_lines]
    )
    feed.deliver(alerts.incremental_alerts, [line(days, 50), line(None, -5, "sparse")])
    assert len(files_read) == 7 + len(sparse_lines)

    expected_df = cost_anomalies(daily_cost_by_service(billing(spark, feed.lines)))
    scores_df = read_anomaly_scores(spark, f"{feed.target}/scores")
    assert rows(scores_df, *expected_df.columns) == rows(expected_df)


def test_late_line_rewrites_only_its_session_partition(spark, feed, tmp_path):
    feed.deliver(sessions.stream_usage_sessions, make_daily_lines(*[1] * 10))
    feed.deliver(sessions.stream_usage_sessions, [line(2.05)])
    (rewritten_partition,) = tmp_path.glob(
        "target/_versions/batch=000000001_*/end_day=*"
    )
    assert rewritten_partition.name == f"end_day={on(2)}"
    sessions_df = sessions.read_usage_sessions(spark, feed.target)
    assert rows(sessions_df) == rows(usage_sessions(billing(spark, feed.lines)))


def test_showback_is_idempotent_on_batch_replay(spark, feed):
    team_labels = make_tags(("cc", "blue"))
    feed.deliver(
        totals.stream_showback, [line(0, 1, labels=team_labels), line(40, None)]
    )
    feed.deliver(
        totals.stream_showback, [line(1, 2, labels=team_labels)], stop_after_commit=True
    )
    assert rows(totals.read_showback(spark, feed.target)) == [
        (on(0), "USD", "blue", "unallocated", 2, 3, 0, 3, at(1, hours=2)),
        (
            on(31),
            "USD",
            "unallocated",
            "unallocated",
            1,
            None,
            0,
            None,
            at(40, hours=2),
        ),
    ]


def test_sliding_windows_are_start_inclusive_and_end_exclusive(spark, feed):
    feed.deliver(totals.stream_sliding_spend, [line(0.25, 1), line(None)])
    feed.deliver(totals.stream_sliding_spend, [line(0.2499, 2)], stop_after_commit=True)
    assert rows(
        totals.read_sliding_spend(spark, feed.target), "window_start", "net_cost"
    ) == [
        (at(-0.75), 2),
        (at(-0.5), 3),
        (at(-0.25), 3),
        (at(0), 3),
        (at(0.25), 1),
    ]


def test_deduplicates_lines_across_restarts(spark, feed):
    distinct_lines = [
        line(cost=0.0),
        line(None),
        line(labels=None),
        line(labels=[]),
        line(labels=[None]),
        line(labels=make_tags((None, None))),
        line(labels=make_tags(("a", "1"), ("b", "2"))),
        line(labels=make_tags(("b", "2"), ("a", "1"))),
        line(usage=None),
        line(usage={}),
        line(usage_start_time=at(0, microseconds=1)),
    ]
    reexported_lines = [record | {"export_time": at(70)} for record in distinct_lines]
    feed.deliver(ingest.stream_dedup_lines, distinct_lines[:5] * 2)
    feed.deliver(
        ingest.stream_dedup_lines,
        [*reexported_lines, line(cost=-0.0)],
        stop_after_commit=True,
    )
    assert ingest.distinct_lines_table(spark, feed.target).read().count() == len(
        distinct_lines
    )


def test_budget_status_reflects_refunds_and_revisions(spark, feed):
    budget_records = []

    def set_budget(project, amount, day=0):
        keys = {"project_id": project, "budget_month": on(day), "currency": "USD"}
        budget_records.append(
            keys | {"budget_id": len(budget_records), "amount": amount, "set_at": at(0)}
        )

    def read_status_rows():
        status_df = budgets.read_budget_status(spark, feed.target)
        return rows(status_df, "project_id", "spent", "used_pct", "over_budget")

    read_budgets = partial(table, name="budgets", records=budget_records)
    job = partial(budgets.stream_budget_status, read_budgets=read_budgets)
    set_budget("p", 100)
    set_budget("idle", 5, day=60)
    feed.deliver(job, [line(0, 120), line(31, 30, "later")])
    assert read_status_rows() == [("idle", 0, 0, False), ("p", 120, 120, True)]

    set_budget("later", 40, day=31)
    set_budget("idle", None, day=60)
    feed.deliver(job, [line(3, -20)], stop_after_commit=True)
    assert read_status_rows() == [("later", 30, 75, False), ("p", 100, 100, False)]


def test_late_line_merges_sessions_across_month_boundary(spark, feed):
    def make_line_at_hour(hour_offset):
        return line(31 + hour_offset / 24)

    job = sessions.stream_usage_sessions
    feed.deliver(
        job,
        [
            line(-40),
            make_line_at_hour(-2),
            make_line_at_hour(2),
            make_line_at_hour(4.001),
        ],
    )
    assert sessions.read_usage_sessions(spark, feed.target).count() == 4
    feed.deliver(job, [line(None)])
    feed.deliver(job, [make_line_at_hour(0)], stop_after_commit=True)

    sessions_df = sessions.read_usage_sessions(spark, feed.target)
    assert rows(sessions_df) == rows(usage_sessions(billing(spark, feed.lines)))
    merged_df = sessions_df.filter(F.col("line_count") > 1)
    assert [row[3:] for row in rows(merged_df)] == [
        (at(31, hours=-2), at(31, hours=3), 3, 30)
    ]
