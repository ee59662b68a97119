"""Track spend against monthly project budgets."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions.columns import sum_where
from costweave.functions.dates import month_start
from costweave.functions.money import divide, to_money, percentage
from costweave.operators.lines import (
    filter_dated_lines,
    net_totals,
    filter_by_usage_date,
)

BUDGET_KEYS = ("project_id", "budget_month", "currency")


def get_active_budgets(budgets: DataFrame) -> DataFrame:
    """Return the latest `budget` per project, month and currency, unless withdrawn (null, <= 0)."""
    latest_amount = F.max(F.struct("set_at", "budget_id", "amount"))["amount"]
    return (
        budgets.groupBy(*BUDGET_KEYS)
        .agg(to_money(latest_amount).alias("budget"))
        .filter(F.col("budget") > 0)
    )


def budget_status(spend: DataFrame, active_budgets: DataFrame) -> DataFrame:
    """Compare monthly `spent` totals with budgets. Budget metrics are null if no budget is set."""
    monthly_spend = spend.groupBy(*BUDGET_KEYS).agg(F.sum("spent").alias("spent"))
    return monthly_spend.join(active_budgets, list(BUDGET_KEYS), "left").select(
        *BUDGET_KEYS,
        "budget",
        "spent",
        percentage("spent", "budget").alias("used_pct"),
        (F.col("spent") > F.col("budget")).alias("over_budget"),
    )


def budget_threshold_alerts(
    billing: DataFrame,
    budgets: DataFrame,
    threshold_pcts: Sequence[int] = (50, 90, 100),
) -> DataFrame:
    """Return the first date each project's month-to-date spend reached each budget threshold."""
    usage_date = F.col("usage_date")
    return (
        net_totals(filter_dated_lines(billing), "project_id", "currency", "usage_date")
        .withColumn("budget_month", month_start(usage_date))
        .withColumn(
            "spent",
            F.sum("net_cost").over(
                Window.partitionBy(*BUDGET_KEYS).orderBy(usage_date)
            ),
        )
        .join(get_active_budgets(budgets), list(BUDGET_KEYS))
        .withColumn("threshold_pct", F.explode(F.lit(list(threshold_pcts))))
        .filter(F.col("spent") * 100 >= F.col("budget") * F.col("threshold_pct"))
        .groupBy(*BUDGET_KEYS, "threshold_pct", "budget")
        .agg(
            F.min(usage_date).alias("crossed_on"),
            F.min_by("spent", usage_date).alias("spent"),
        )
    )


def month_end_projection(
    billing: DataFrame, budgets: DataFrame, today: date
) -> DataFrame:
    """Forecast each project's month-end spend from its trailing seven-day run rate.

    Only line items from the month to date and the trailing seven days are read.
    """
    first_of_month = today.replace(day=1)
    week_start = today - timedelta(days=6)
    days_left = monthrange(today.year, today.month)[1] - today.day

    usage_date = F.col("usage_date")
    recent_billing = filter_by_usage_date(
        billing, min(first_of_month, week_start), today
    )
    spend = (
        net_totals(recent_billing, "project_id", "currency", "usage_date")
        .groupBy("project_id", "currency")
        .agg(
            F.sum(F.when(usage_date >= first_of_month, F.col("net_cost"))).alias(
                "month_to_date"
            ),
            sum_where(usage_date >= week_start, "net_cost").alias("last_week_net"),
        )
        .filter(F.col("month_to_date").isNotNull())
    )
    projection_numerator = (
        F.col("month_to_date") * 7 + F.col("last_week_net") * days_left
    )
    active_budgets = get_active_budgets(
        budgets.filter(F.col("budget_month") == first_of_month)
    )
    return (
        spend.withColumn("projected", divide(projection_numerator, F.lit(7), 2))
        .join(active_budgets.drop("budget_month"), ["project_id", "currency"], "left")
        .withColumn(
            "overrun", F.coalesce(F.col("projected") > F.col("budget"), F.lit(False))
        )
    )
