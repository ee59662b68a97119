"""Compute planned costs from a rate card and compare them with actual costs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.functions.columns import coalesce_zero
from costweave.functions.dates import is_weekend, utc_day_start, month_start
from costweave.functions.money import (
    MONEY_TYPE,
    DECIMAL_PLACES,
    decimal_literal,
    to_money,
    sum_money,
)
from costweave.operators.finance import USD
from costweave.operators.joins import join_lookup
from costweave.operators.lines import filter_by_usage_date, with_dimensions
from costweave.operators.nesting import nest_billing

# Expected weekday spend per environment, as a fraction of a SKU's base cost. Outside production,
# weekend spend is further scaled by WEEKEND_FACTOR.
ENVIRONMENT_FACTORS = {"production": 1.0, "staging": 0.4, "other": 0.2}
WEEKEND_FACTOR = 0.5


def _with_tier(projects: DataFrame) -> DataFrame:
    environment = F.col("environment")
    tier = F.when(environment.isin(*ENVIRONMENT_FACTORS), environment).otherwise(
        "other"
    )
    return projects.withColumn("tier", tier)


def _tier_rates(skus: DataFrame) -> DataFrame:
    """Return each SKU's daily weekday and weekend cost for every environment tier."""

    def build_tier_rate(tier: str, factor: float) -> Column:
        cost = to_money("base_cost") * decimal_literal(factor)
        weekend_cost = (
            cost if tier == "production" else cost * decimal_literal(WEEKEND_FACTOR)
        )
        return F.struct(
            F.lit(tier).alias("tier"),
            F.round(cost, DECIMAL_PLACES).alias("weekday_cost"),
            F.round(weekend_cost, DECIMAL_PLACES).alias("weekend_cost"),
        )

    rates = [
        build_tier_rate(tier, factor) for tier, factor in ENVIRONMENT_FACTORS.items()
    ]
    return skus.select("*", F.inline(F.array(*rates)))


def _expand_to_daily_costs(rates: DataFrame, start: date, end: date) -> DataFrame:
    if end < start:
        raise ValueError(f"The plan ends on {end}, before it starts on {start}")
    cost = F.when(is_weekend("usage_date"), F.col("weekend_cost")).otherwise(
        F.col("weekday_cost")
    )
    days = F.explode(F.sequence(F.lit(start), F.lit(end)))
    return rates.withColumn("usage_date", days).withColumn("cost", cost)


def expand_rate_card(
    projects: DataFrame, skus: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the planned daily cost of every project and SKU from `start` to `end`, inclusive."""
    # Each project fans out to thousands of rows, so repartition across all cores first.
    parallelism = projects.sparkSession.sparkContext.defaultParallelism
    repartitioned = _with_tier(projects).repartition(parallelism, "project_id")
    project_rates = join_lookup(repartitioned, _tier_rates(skus), ["tier"], "inner")
    return _expand_to_daily_costs(project_rates, start, end).select(
        "usage_date",
        "project_id",
        "sku_id",
        "project_name",
        "environment",
        "cost_center",
        "service_id",
        "service_description",
        "sku_description",
        "unit",
        "cost",
    )


def planned_billing(
    projects: DataFrame, skus: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the plan as USD billing lines, to test views and alerts before real data exists."""
    plan = expand_rate_card(projects, skus, start, end)
    return nest_billing(
        plan.withColumns(
            {"usage_start_time": utc_day_start("usage_date"), "currency": F.lit(USD)}
        )
    )


def plan_vs_actual(
    billing: DataFrame, projects: DataFrame, skus: DataFrame, start: date, end: date
) -> DataFrame:
    """Compare planned and actual USD cost, before credits, by month, project and service.

    Projects in a tier share a plan, so it is aggregated per tier to avoid daily rows per project.
    """
    keys = ("usage_month", "project_id", "service_id")
    tier_plans = (
        _expand_to_daily_costs(_tier_rates(skus), start, end)
        .groupBy("tier", month_start("usage_date").alias("usage_month"), "service_id")
        .agg(coalesce_zero(F.sum("cost")).alias("planned"))
    )
    plans = join_lookup(_with_tier(projects), tier_plans, ["tier"], "inner")
    usd_lines = filter_by_usage_date(billing, start, end).filter(
        F.col("currency") == USD
    )

    planned = F.col("planned")
    actual = F.col("actual")
    status = (
        F.when(planned.isNull(), "unplanned")
        .when(actual.isNull(), "unused")
        .when(actual > planned, "over")
        .otherwise("within")
    )
    return (
        with_dimensions(usd_lines, *keys)
        .select(*keys, coalesce_zero("cost").alias("cost"))
        .unionByName(plans.select(*keys, "planned"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("planned").cast(MONEY_TYPE).alias("planned"),
            sum_money("cost").alias("actual"),
        )
        .select(
            *keys,
            coalesce_zero(planned).alias("planned_cost"),
            coalesce_zero(actual).alias("actual_cost"),
            (coalesce_zero(actual) - coalesce_zero(planned)).alias("variance"),
            status.alias("status"),
        )
    )
