"""Reports for monthly accounting and budgets."""

from pyspark.sql import DataFrame, SparkSession

from costweave.operators import budgets, commitments, finance
from costweave.queries.common import (
    read_main_export,
    read_daily_view,
    report,
    get_as_of_date,
)
from costweave.sources.tables import read_table


@report
def credit_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return savings by credit type, service and month."""
    return finance.credit_breakdown(read_main_export(spark, folder))


@report
def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's bill at month close and the amount added by late-arriving lines."""
    return finance.month_close_restatement(read_main_export(spark, folder))


@report
def top_skus_per_project(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three SKUs by cost per project and month."""
    return finance.top_skus_per_project(read_main_export(spark, folder))


@report
def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month-over-month change in spend per project and service."""
    return finance.month_over_month_change(read_main_export(spark, folder))


@report
def price_volume_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Split each SKU's monthly cost change into volume and price variance."""
    return finance.price_volume_variance(read_main_export(spark, folder))


@report
def prorated_daily_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily cost with monthly fees and overnight lines prorated over the days they cover."""
    return finance.prorated_daily_cost(read_main_export(spark, folder))


@report
def daily_cost_in_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Convert daily net cost to USD at the exchange rate effective on the usage date."""
    rates = read_table(spark, folder, "exchange_rates")
    return finance.daily_cost_in_usd(read_daily_view(spark, folder), rates)


@report
def budget_threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dates on which each project reached 50%, 90% and 100% of its monthly budget."""
    project_budgets = read_table(spark, folder, "budgets")
    return budgets.budget_threshold_alerts(
        read_main_export(spark, folder), project_budgets
    )


@report
def month_end_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each project's cost for the latest month and flag budget overruns."""
    project_budgets = read_table(spark, folder, "budgets")
    as_of_date = get_as_of_date(spark, folder)
    return budgets.month_end_projection(
        read_main_export(spark, folder), project_budgets, as_of_date
    )


@report
def commitment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's commitment coverage of steady usage and potential extra savings."""
    account_commitments = read_table(spark, folder, "commitments")
    return commitments.commitment_coverage(
        read_main_export(spark, folder), account_commitments
    )
