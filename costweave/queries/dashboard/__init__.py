"""Reports for the dashboard panels."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.operators import dashboard
from costweave.operators.anomalies import cost_anomalies
from costweave.operators.requests import compute_request_panels, parse_requests
from costweave.plans import dashboard_refresh as refresh
from costweave.queries.common import (
    read_allocation_view,
    read_main_export,
    read_daily_view,
    export_prefix,
    report,
    read_anomaly_view,
)
from costweave.sources.workspace import new_workspace

DEFAULT_REQUESTS = """{
    "all": {},
    "europe": {"currencies": ["EUR", "GBP"], "first_date": "2024-01-01"},
    "network": {"services": ["Network Transit", "Edge Cache – Süd"],
                "first_date": "2023-12-15", "last_date": "2024-02-15"}
}"""


@report
def cost_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return total gross cost, credits and net cost per currency."""
    return dashboard.cost_kpis(read_daily_view(spark, folder))


@report
def project_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's net cost and share of the total."""
    return dashboard.project_cost_share(read_daily_view(spark, folder))


@report
def cost_showback(spark: SparkSession, folder: str) -> DataFrame:
    """Return net cost and share of the total per cost centre and environment."""
    return dashboard.cost_showback(read_allocation_view(spark, folder))


@report
def service_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service's net cost by day, week and month."""
    return dashboard.service_cost_trend(read_daily_view(spark, folder))


@report
def filter_costs(
    spark: SparkSession,
    folder: str,
    start: date = date(2024, 2, 1),
    end: date = date(2024, 2, 29),
    services: Sequence[str] = ("Compute Pool", "Object Vault", "Query Lakehouse"),
) -> DataFrame:
    """Return anomaly scores for the given services and date range."""
    # Dates after `end` cannot affect the baselines. Keep null dates, which sort first in a series.
    is_after_end = F.coalesce(F.col("usage_date") > end, F.lit(False))
    scored = cost_anomalies(read_daily_view(spark, folder).filter(~is_after_end))
    return dashboard.filter_costs(scored, start, end, service_description=services)


@report
def cost_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return all daily costs with row numbers, by descending date and cost."""
    return dashboard.cost_report(read_daily_view(spark, folder))


@report
def anomaly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return all anomaly scores with row numbers, by descending date and increase."""
    return dashboard.anomaly_report(read_anomaly_view(spark, folder))


@report
def cost_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return subtotals for every combination of month, environment and service."""
    return dashboard.cost_cube(read_main_export(spark, folder))


@report
def dashboard_refresh(
    spark: SparkSession, folder: str, namespace: str = "panels"
) -> DataFrame:
    """Write all panel tables to a new directory and return a control total for each."""
    target_dir = new_workspace(spark, "dashboard")
    refresh.refresh_dashboard(
        spark, f"{export_prefix(folder)}.parquet", target_dir, namespace
    )
    return refresh.panel_control_totals(spark, target_dir)


@report
def dashboard_requests(
    spark: SparkSession, folder: str, requests: str = DEFAULT_REQUESTS
) -> DataFrame:
    """Compute scorecards, project shares, service trends and anomaly counts for JSON requests."""
    return compute_request_panels(
        read_daily_view(spark, folder), parse_requests(requests)
    )
