"""Reports on labels and cost allocation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from costweave.functions.labels import UNALLOCATED, label_value
from costweave.operators import allocation, hierarchy, learning, sketches
from costweave.operators.lines import net_totals
from costweave.queries.common import (
    read_allocation_view,
    read_main_export,
    report,
    get_as_of_date,
)
from costweave.sources.tables import read_table


@report
def cost_by_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count and net cost by raw environment label."""
    return net_totals(read_main_export(spark, folder), "environment", "currency")


@report
def cost_by_cost_center(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count and net cost by raw cost centre label."""
    return net_totals(read_main_export(spark, folder), "cost_center", "currency")


@report
def cost_by_managing_tool(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count and net cost by managing tool, including manually created resources."""
    return net_totals(read_main_export(spark, folder), "managed_by", "currency")


@report
def cost_by_application(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count and net cost by `app` label. Each line counts once, even if untagged."""
    app_label = label_value("labels", ["app"], UNALLOCATED)
    return net_totals(
        read_main_export(spark, folder).withColumn("app", app_label), "app", "currency"
    )


@report
def untagged_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's spend that is missing any of the three allocation labels."""
    return allocation.untagged_spend(read_allocation_view(spark, folder))


@report
def cost_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate spend by label key and value."""
    return allocation.cost_by_label(read_main_export(spark, folder))


@report
def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines with ambiguous environment or cost centre labels per project."""
    return allocation.label_conflicts(read_main_export(spark, folder))


@report
def allocation_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly cost per cost centre, falling back to project labels and the registry."""
    projects = read_table(spark, folder, "projects")
    return allocation.allocation_with_fallback(
        read_main_export(spark, folder), projects
    )


@report
def chargeback_unallocated(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cost centre's monthly charge in cents, with its share of unallocated spend."""
    return allocation.chargeback_unallocated(read_main_export(spark, folder))


@report
def cost_center_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cost centre's direct spend and the spend rolled up from its descendants."""
    cost_centers = read_table(spark, folder, "cost_centers")
    return hierarchy.cost_center_rollup(read_main_export(spark, folder), cost_centers)


@report
def approx_label_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct values and projects per label key."""
    return sketches.approx_label_cardinality(read_main_export(spark, folder))


@report
def suggest_cost_centers(
    spark: SparkSession, folder: str, recent_days: int = 14
) -> DataFrame:
    """Predict the cost centre of recent spend per project and service from historical labels."""
    start_date = get_as_of_date(spark, folder) - timedelta(days=recent_days - 1)
    return learning.suggest_cost_centers(read_main_export(spark, folder), start_date)
