"""Reports on the cost views and their underlying line-level calculations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions.money import credit_total, net_cost
from costweave.operators import costs, lines
from costweave.plans import views
from costweave.queries.common import (
    read_allocation_view,
    read_main_export,
    read_daily_view,
    export_prefix,
    report,
)
from costweave.sources import tables


@report
def daily_cost_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross cost, credits and net cost per day, service, project and currency."""
    return read_daily_view(spark, folder)


@report
def cost_by_project_and_env(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily cost allocated by environment, cost centre and managing tool."""
    return read_allocation_view(spark, folder)


@report
def flatten_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each billing line and sum its credits."""
    return lines.flatten_billing(read_main_export(spark, folder))


@report
def scan_billing_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily cost per account across all export tables."""
    return costs.daily_cost_by_account(
        tables.scan_billing_exports(spark, export_prefix(folder))
    )


@report
def register_cost_views(
    spark: SparkSession, folder: str, namespace: str = "exports"
) -> DataFrame:
    """Publish the three views over all export tables and return their daily control totals."""
    qualified_names = views.register_cost_views(spark, export_prefix(folder), namespace)
    return views.view_control_totals(spark, qualified_names)


@report
def anomaly_line_items(
    spark: SparkSession, folder: str, namespace: str = "drill"
) -> DataFrame:
    """Return each anomaly's billing lines across all export tables, using the catalog views."""
    anomaly_lines = views.anomaly_line_items(spark, export_prefix(folder), namespace)
    return lines.flatten_billing(
        lines.with_dimensions(anomaly_lines, "environment", "cost_center"),
        "billing_account_id",
        "usage_start_time",
        "export_time",
        "cost_type",
        F.col("usage.amount").alias("usage_amount"),
        "environment",
        "cost_center",
        "percentage_increase",
    )


@report
def lines_by_usage_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line count and start time range per UTC date, to detect gaps in the feed."""
    return (
        lines.with_dimensions(read_main_export(spark, folder), "usage_date")
        .groupBy("usage_date")
        .agg(
            F.count("*").alias("line_count"),
            F.min("usage_start_time").alias("first_start"),
            F.max("usage_start_time").alias("last_start"),
        )
    )


@report
def credits_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count, discounted line count and total credits per SKU and currency."""
    return (
        lines.with_dimensions(read_main_export(spark, folder), "sku_id")
        .withColumn("credited", credit_total("credits"))
        .groupBy("sku_id", "currency")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("credited") < 0).alias("discounted_lines"),
            F.sum("credited").alias("total_credits"),
        )
    )


@report
def net_cost_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly net cost by cost type: regular usage, tax and adjustments."""
    group_keys = ("usage_month", "cost_type", "currency")
    totals = lines.line_totals(read_main_export(spark, folder), *group_keys)
    return totals.select(
        *group_keys, net_cost("exact_gross", "exact_credits").alias("net_cost")
    )
