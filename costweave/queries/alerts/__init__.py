"""Reports on alert selection, message payloads and delivery."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.operators import alerts, anomalies
from costweave.plans import alert_run
from costweave.queries.common import (
    read_main_export,
    export_prefix,
    report,
    read_anomaly_view,
)
from costweave.sources import outbox
from costweave.sources.tables import read_table
from costweave.sources.workspace import new_workspace

# A fixed run timestamp keeps the reports deterministic. Schedulers pass their own.
DEFAULT_RUN_TS = datetime(2024, 3, 21, 11, tzinfo=UTC)


def _read_flagged_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.flagged_anomalies(read_anomaly_view(spark, folder))


@report
def flagged_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return every anomaly with its severity and colour."""
    return _read_flagged_anomalies(spark, folder)


@report
def latest_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most recent anomalies."""
    return anomalies.latest_anomalies(read_anomaly_view(spark, folder))


@report
def alerts_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Count alerts by usage date and severity (red or yellow)."""
    by_severity = _read_flagged_anomalies(spark, folder).groupBy(
        "usage_date", "severity", "color"
    )
    return by_severity.agg(F.count("*").alias("alert_count"))


@report
def alert_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return every anomaly with the six fields displayed in its alert message."""
    return alerts.alert_fields(_read_flagged_anomalies(spark, folder))


@report
def alert_payloads(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Build one JSON chat payload per anomaly."""
    messages = alerts.alert_payloads(_read_flagged_anomalies(spark, folder), run_ts)
    return messages.select(*alerts.DISPLAY_COLUMNS, "color", "payload")


@report
def alert_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status, count and details that a daily alert run reports to its scheduler."""
    return alerts.alert_run_summary(
        anomalies.ranked_anomalies(read_anomaly_view(spark, folder))
    )


@report
def daily_alert_run(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Run the daily alert job over all exports and return the messages written to a new outbox."""
    outbox_path = new_workspace(spark, "outbox")
    return alert_run.run_daily_alerts(
        spark, export_prefix(folder), outbox_path, run_ts
    ).messages


def _read_unreported_alerts(spark: SparkSession, folder: str) -> DataFrame:
    delivered = alerts.filter_delivered(read_table(spark, folder, "alert_log"))
    return alerts.new_alerts(_read_flagged_anomalies(spark, folder), delivered)


@report
def new_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return anomalies with no successful delivery in the alert log."""
    return _read_unreported_alerts(spark, folder)


@report
def write_alert_outbox(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Queue a message for each unreported anomaly in a new outbox and return its contents."""
    outbox_path = new_workspace(spark, "outbox")
    messages = alerts.alert_payloads(_read_unreported_alerts(spark, folder), run_ts)
    outbox.write_alert_outbox(messages, outbox_path, "backlog")
    return outbox.outbox_table(spark, outbox_path).read().drop("position")


@report
def alert_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit past alerts for failures, duplicates, latency and whether they are still anomalous."""
    alert_log = read_table(spark, folder, "alert_log")
    return alerts.alert_delivery_audit(alert_log, read_anomaly_view(spark, folder))


@report
def alert_retry_queue(
    spark: SparkSession, folder: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Queue failed alerts that are still valid and due for retry in a new outbox; return them."""
    billing = read_main_export(spark, folder)
    alert_log = read_table(spark, folder, "alert_log")
    return alert_run.queue_alert_retries(
        billing, alert_log, new_workspace(spark, "outbox"), run_ts
    )
