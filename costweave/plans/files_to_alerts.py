"""End-to-end pipeline from export files to the billing table, cost views and alert messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from costweave.operators.anomalies import cost_anomalies
from costweave.operators.costs import daily_cost_by_service
from costweave.plans.alert_run import AlertRun, send_latest_alerts
from costweave.plans.loading import billing_table, load_billing_jsonl
from costweave.plans.views import LINES_VIEW, publish_cost_views
from costweave.sources.catalog import DEFAULT_NAMESPACE


def score_loaded_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    """Compute anomaly scores over all billing lines loaded so far.

    Reads the table directly because another job may replace the view at any time.
    """
    return cost_anomalies(
        daily_cost_by_service(billing_table(spark, f"{target_dir}/billing").read())
    )


def files_to_alerts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    run_ts: datetime,
    namespace: str = DEFAULT_NAMESPACE,
) -> AlertRun:
    """Load new files into `target_dir/billing`, publish views, and alert to `target_dir/outbox`.

    Each step is idempotent, so an interrupted job can be rerun. Rejected files are retried in
    case they have been fixed.
    """
    table_path = f"{target_dir}/billing"
    load_billing_jsonl(spark, source_dir, table_path)
    lines_view = billing_table(spark, table_path).publish(namespace, LINES_VIEW)
    publish_cost_views(spark, lines_view, namespace)
    return send_latest_alerts(
        score_loaded_lines(spark, target_dir), f"{target_dir}/outbox", run_ts
    )
