"""Reports on cost growth, seasonality and wasted spend."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from costweave.operators import learning, sketches, trends, waste
from costweave.queries.common import (
    read_allocation_view,
    read_main_export,
    read_daily_view,
    report,
    get_as_of_date,
)


@report
def cost_growth_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily cost growth per project and service with least-squares linear regression."""
    return trends.cost_growth_fit(read_daily_view(spark, folder))


@report
def cost_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Split each cost series into stable segments at its level shifts."""
    return trends.cost_level_shifts(read_daily_view(spark, folder))


@report
def cost_forecast(spark: SparkSession, folder: str, horizon: int = 14) -> DataFrame:
    """Backtest the forecast against actual costs, holding out the export's last `horizon` days."""
    forecast_start = get_as_of_date(spark, folder) - timedelta(days=horizon - 1)
    return trends.cost_forecast(read_daily_view(spark, folder), forecast_start, horizon)


@report
def project_spend_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group projects into five clusters by weekly spend pattern."""
    return learning.project_spend_clusters(read_main_export(spark, folder))


@report
def approx_active_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each service's distinct billed resource count per day and over a 30-day window."""
    return sketches.approx_active_resources(read_main_export(spark, folder))


@report
def weekend_waste(spark: SparkSession, folder: str) -> DataFrame:
    """Find development and staging services that do not scale down on weekends."""
    return waste.weekend_waste(read_allocation_view(spark, folder))


@report
def idle_spend_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find development and staging SKUs whose daily cost stays flat for weeks."""
    return waste.idle_spend_streaks(read_main_export(spark, folder))


@report
def usage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return session duration and cost per project and SKU, splitting on gaps over one hour."""
    return waste.usage_sessions(read_main_export(spark, folder))
