"""Aggregations, filters and reports for the dashboard panels."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.functions.money import percentage
from costweave.operators.anomalies import anomaly_sort_order
from costweave.operators.joins import join_null_safe
from costweave.operators.lines import net_totals
from costweave.operators.ranking import with_position

GRAINS = ("day", "week", "month")
CUBE_DIMENSIONS = ("usage_month", "environment", "service_description")


def _sum_column(name: str = "net_cost") -> Column:
    return F.sum(name).alias(name)


def cost_kpis(daily: DataFrame) -> DataFrame:
    """Return total gross cost, credits and net cost per currency for the scorecards."""
    return daily.groupBy("currency").agg(
        _sum_column("total_gross_cost"),
        _sum_column("total_credits"),
        _sum_column("net_cost"),
    )


def project_cost_share(daily: DataFrame) -> DataFrame:
    """Return each project's net cost and its percentage of the total in that currency."""
    project_totals = daily.groupBy("currency", "project_id").agg(_sum_column())
    # Aggregate and join, as a window partitioned by currency would send most projects to one task.
    currency_totals = project_totals.groupBy("currency").agg(
        F.sum("net_cost").alias("bill")
    )
    return join_null_safe(project_totals, currency_totals, ["currency"]).select(
        *project_totals.columns, percentage("net_cost", "bill").alias("share_pct")
    )


def cost_showback(
    allocation: DataFrame, by: Sequence[str] = ("cost_center", "environment")
) -> DataFrame:
    """Return net cost and percentage of the grand total, grouped by the `by` columns."""
    group_totals = allocation.groupBy(*by).agg(_sum_column())
    grand_total = group_totals.agg(F.sum("net_cost")).scalar()
    return group_totals.withColumn("bill", grand_total).select(
        *group_totals.columns, percentage("net_cost", "bill").alias("share_pct")
    )


def service_cost_trend(daily: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Aggregate each service's net cost by day, week (starting Monday) or month."""
    if not grains or not set(grains) <= set(GRAINS):
        raise ValueError(f"Grains must be among {GRAINS}, not {grains!r}")
    day = F.col("usage_date")
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            (day if grain == "day" else F.trunc(day, grain)).alias("period_start"),
        )
        for grain in grains
    ]
    return (
        daily.groupBy("usage_date", "service_description", "currency")
        .agg(_sum_column())
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "service_description", "currency")
        .agg(_sum_column())
    )


def matches_filters(
    start: date | None = None, end: date | None = None, **filters: str | Collection[str]
) -> Column:
    """Build a predicate from an inclusive date range and the allowed values for each column."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col("usage_date") >= start
    if end is not None:
        condition &= F.col("usage_date") <= end
    for name, values in filters.items():
        condition &= F.col(name).isin(
            [values] if isinstance(values, str) else list(values)
        )
    return condition


def filter_costs(
    view: DataFrame,
    start: date | None = None,
    end: date | None = None,
    **filters: str | Collection[str],
) -> DataFrame:
    """Filter a view by an inclusive date range and by column values.

    Filter after anomaly scoring, otherwise the first days of the range lose their history.
    """
    return view.filter(matches_filters(start, end, **filters))


def cost_report(view: DataFrame) -> DataFrame:
    """Rank rows of either cost view by date and net cost descending, then by its other keys."""
    tiebreakers = [
        F.asc(name) for name, data_type in view.dtypes if data_type == "string"
    ]
    return with_position(view, [F.desc("usage_date"), F.desc("net_cost"), *tiebreakers])


def anomaly_report(scored: DataFrame) -> DataFrame:
    """Rank all scored rows by date, then by increase over the baseline, both descending."""
    return with_position(scored, anomaly_sort_order())


def cost_cube(
    billing: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute subtotals for every combination of dimensions within each currency.

    `rolled_up` is a bitmask of the omitted dimensions, with the first as the most significant bit.
    """
    keys = ("currency", *dimensions)
    grouping_sets = [["currency"]]
    for name in dimensions:
        grouping_sets += [[*grouping_set, name] for grouping_set in grouping_sets]
    # Pre-aggregate by project so that only those totals are replicated across the grouping sets.
    return (
        net_totals(billing, *keys, "project_id")
        .groupingSets(grouping_sets, *keys)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            _sum_column("line_count"),
            F.count_distinct("project_id").alias("project_count"),
            _sum_column(),
        )
        .select(
            "currency",
            "rolled_up",
            *dimensions,
            "line_count",
            "project_count",
            "net_cost",
        )
    )
