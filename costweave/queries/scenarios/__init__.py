"""Rate card cost plans and what-if scenarios on historical billing data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from costweave.functions.labels import resolve_environment
from costweave.functions.money import Number
from costweave.operators import planning, scenarios
from costweave.queries.common import read_main_export, report, get_as_of_date
from costweave.sources.tables import read_table

PLAN_START = date(2024, 1, 1)
PLAN_END = date(2024, 3, 31)


def _read_projects_and_rates(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "projects"), read_table(spark, folder, "sku_rates")


@report
def expand_rate_card(
    spark: SparkSession, folder: str, start: date = PLAN_START, end: date = PLAN_END
) -> DataFrame:
    """Return the expected daily cost per project and SKU over a date range."""
    return planning.expand_rate_card(
        *_read_projects_and_rates(spark, folder), start, end
    )


@report
def plan_vs_actual(
    spark: SparkSession, folder: str, start: date = PLAN_START, end: date = PLAN_END
) -> DataFrame:
    """Compare planned and actual costs by month, project and service."""
    projects, skus = _read_projects_and_rates(spark, folder)
    return planning.plan_vs_actual(
        read_main_export(spark, folder), projects, skus, start, end
    )


@report
def apply_credit_rule(
    spark: SparkSession,
    folder: str,
    environment: str = "production",
    rate: Number = 0.1,
) -> DataFrame:
    """Simulate daily costs with a discount on one environment's higher-cost line items."""
    condition = resolve_environment() == environment
    return scenarios.credit_rule_impact(
        read_main_export(spark, folder), condition, rate
    )


@report
def scale_costs(
    spark: SparkSession,
    folder: str,
    service: str = "Compute Pool",
    days_ago: int = 5,
    factor: Number = 12,
) -> DataFrame:
    """Simulate anomaly scores with one service's cost scaled by `factor` on a recent day."""
    condition = scenarios.matches_service_day(
        service, get_as_of_date(spark, folder) - timedelta(days=days_ago)
    )
    return scenarios.scaling_impact(read_main_export(spark, folder), condition, factor)
