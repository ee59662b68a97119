"""The scheduled morning alert job."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from costweave.functions.dates import as_utc
from costweave.functions.spikes import DEFAULT_RULE, SpikeRule
from costweave.operators.alerts import (
    DEFAULT_TEMPLATE,
    DISPLAY_COLUMNS,
    MessageTemplate,
    alert_payloads,
    alert_run_summary,
    get_due_retries,
)
from costweave.operators.anomalies import (
    ALERTS_PER_RUN,
    cost_anomalies,
    ranked_anomalies,
    with_severity,
)
from costweave.operators.costs import daily_cost_by_service
from costweave.plans.anomaly_scores import read_anomaly_scores
from costweave.sources.outbox import outbox_table, write_alert_outbox
from costweave.sources.tables import scan_billing_exports


@dataclass(frozen=True)
class AlertRun:
    """The messages a successful run wrote to the outbox. A failed run raises instead."""

    messages: DataFrame

    def summary(self) -> DataFrame:
        """Return a status row for the scheduler: `ok` or `alert_triggered`, count and details."""
        return alert_run_summary(self.messages)


def _run_key(job: str, run_ts: datetime) -> str:
    return f"{job}-{as_utc(run_ts):%Y%m%dT%H%M%S.%f}"


def send_latest_alerts(
    scored: DataFrame,
    outbox_path: str,
    run_ts: datetime,
    limit: int = ALERTS_PER_RUN,
    template: MessageTemplate = DEFAULT_TEMPLATE,
) -> AlertRun:
    """Write a message to the outbox for each of the latest anomalies.

    Idempotent per `run_ts`: a restart adds no duplicates, but a later run reports the same
    anomalies again if they are still the latest.
    """
    run_key = _run_key("run", run_ts)
    messages = alert_payloads(
        with_severity(ranked_anomalies(scored, limit)), run_ts, template
    )
    write_alert_outbox(messages, outbox_path, run_key)
    return AlertRun(outbox_table(scored.sparkSession, outbox_path).read_batch(run_key))


def run_daily_alerts(
    spark: SparkSession,
    export_prefix: str,
    outbox_path: str,
    run_ts: datetime,
    rule: SpikeRule = DEFAULT_RULE,
) -> AlertRun:
    """Score all export tables matching `export_prefix` and report the latest anomalies."""
    daily = daily_cost_by_service(scan_billing_exports(spark, export_prefix))
    return send_latest_alerts(cost_anomalies(daily, rule), outbox_path, run_ts)


def run_alerts_from_stored_scores(
    spark: SparkSession, scores_path: str, outbox_path: str, run_ts: datetime
) -> AlertRun:
    """Report the latest anomalies from a stored score table, without reading billing lines."""
    return send_latest_alerts(
        read_anomaly_scores(spark, scores_path), outbox_path, run_ts
    )


def queue_alert_retries(
    billing: DataFrame,
    alert_log: DataFrame,
    outbox_path: str,
    run_ts: datetime,
    rule: SpikeRule = DEFAULT_RULE,
    template: MessageTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Write failed alerts that are due for retry to the outbox, and return the queued messages.

    Idempotent per `run_ts`: a restart adds no duplicates.
    """
    retries = get_due_retries(
        alert_log, cost_anomalies(daily_cost_by_service(billing), rule), run_ts
    )
    messages = alert_payloads(retries, run_ts, template)
    write_alert_outbox(messages, outbox_path, _run_key("retry", run_ts))
    return messages.drop(*DISPLAY_COLUMNS, "run_ts")
