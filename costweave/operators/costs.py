"""Daily cost and allocation views used by reports and anomaly detectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.functions.columns import entry_count
from costweave.operators.lines import (
    line_totals,
    merge_totals,
    once_per_line,
    rounded_cost_columns,
)
from costweave.schema import DAILY_KEYS, POOLED_SERIES_KEYS

ALLOCATION_KEYS = (
    "usage_date",
    "project_id",
    "project_name",
    "service_description",
    "environment",
    "cost_center",
    "managed_by",
)
# Type of a series' daily cost. Fits any total and leaves four more decimal places for its mean.
SERIES_COST = "decimal(27,4)"


def daily_view(totals: DataFrame) -> DataFrame:
    """Select the daily cost view's columns from exact totals grouped by `DAILY_KEYS`."""
    return totals.select(*DAILY_KEYS, *rounded_cost_columns())


def allocation_view(
    totals: DataFrame, keys: tuple[str, ...] = ALLOCATION_KEYS
) -> DataFrame:
    """Select the allocation view's columns from exact totals grouped by `keys`."""
    return totals.select(*keys, *rounded_cost_columns("gross_cost"))


def daily_cost_by_service(billing: DataFrame) -> DataFrame:
    """Aggregate gross cost, credits and net cost per day, service, project and currency."""
    return daily_view(line_totals(billing, *DAILY_KEYS))


def cost_by_project_and_env(billing: DataFrame, by_currency: bool = False) -> DataFrame:
    """Allocate daily cost to environment, cost centre and managing tool by resource label.

    Amounts are summed across currencies without conversion unless `by_currency` is set.
    """
    keys = (*ALLOCATION_KEYS, "currency") if by_currency else ALLOCATION_KEYS
    return allocation_view(line_totals(billing, *keys), keys)


def daily_cost_by_account(exports: DataFrame) -> DataFrame:
    """Aggregate daily cost per account across export tables, with a count of source tables."""
    keys = ("billing_account_id", "usage_date")
    table_totals = line_totals(exports, *keys, "export_table")
    return merge_totals(table_totals, *keys, table_count=F.count("*")).select(
        *keys, "line_count", "table_count", *rounded_cost_columns()
    )


def day_summaries(billing: DataFrame) -> DataFrame:
    """Return line, label and credit counts, start time range and net cost per usage date."""
    with_counts = billing.withColumns(
        {
            "label_count": entry_count("labels.key"),
            "credit_count": entry_count("credits.amount"),
        }
    )
    measures = {
        "label_count": F.sum(once_per_line("label_count")),
        "credit_count": F.sum(once_per_line("credit_count")),
        "first_start": F.min("usage_start_time"),
        "last_start": F.max("usage_start_time"),
    }
    *_, net_cost = rounded_cost_columns()
    daily_totals = line_totals(with_counts, "usage_date", **measures)
    return daily_totals.select("usage_date", "line_count", *measures, net_cost)


def pooled_series(daily: DataFrame) -> DataFrame:
    """Sum `net_cost` per project, service, currency and date; null if the day has no amount.

    Each series has at most one row per date. The output is partitioned by series, so windows and
    aggregations over a series need no further shuffle.
    """
    return (
        daily.filter(F.col("usage_date").isNotNull())
        .repartition(*POOLED_SERIES_KEYS)
        .groupBy(*POOLED_SERIES_KEYS, "usage_date")
        .agg(F.sum("net_cost").cast(SERIES_COST).alias("net_cost"))
    )
