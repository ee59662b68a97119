"""Flatten nested billing lines and aggregate them into exact totals.

Nearly every job starts with `line_totals`. It uses map-side aggregation, so it shuffles only one
row per group and task, even when the data is skewed towards one project or account.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.functions.columns import ColumnOrName, coalesce_zero, to_column
from costweave.functions.dates import as_utc, month_start, usage_date
from costweave.functions.labels import (
    resolve_cost_center,
    resolve_environment,
    resolve_managed_by,
)
from costweave.functions.money import DECIMAL_PLACES, credit_total, net_cost, sum_money

_NESTED_FIELDS = {
    "service_id": "service.id",
    "service_description": "service.description",
    "sku_id": "sku.id",
    "sku_description": "sku.description",
    "project_id": "project.id",
    "project_name": "project.name",
}
_RESOLVED_LABELS = {
    "environment": resolve_environment,
    "cost_center": resolve_cost_center,
    "managed_by": resolve_managed_by,
}
_CREDIT_NO = "_credit_no"
_CREDIT_AMOUNT = "_credit_amount"


def dimension(billing: DataFrame, name: str) -> Column:
    """Resolve a flat dimension name, such as `project_id` or `environment`, to a column.

    An existing column takes precedence. For `usage_date` on a stored table this is the partition
    column, so date filters on a view benefit from partition pruning.
    """
    if name in billing.columns:
        return F.col(name)
    if name in _NESTED_FIELDS:
        return F.col(_NESTED_FIELDS[name])
    if name in _RESOLVED_LABELS:
        return _RESOLVED_LABELS[name]()
    if name == "usage_date":
        return usage_date("usage_start_time")
    if name == "usage_month":
        return month_start(dimension(billing, "usage_date"))
    raise ValueError(f"Billing lines have no dimension {name!r}")


def with_dimensions(billing: DataFrame, *names: str) -> DataFrame:
    """Add the named dimensions as columns if they are not already present."""
    missing = {
        name: dimension(billing, name) for name in names if name not in billing.columns
    }
    return billing.withColumns(missing) if missing else billing


def select_dimensions_and_amounts(billing: DataFrame, *names: str) -> DataFrame:
    """Select only the named dimensions and the amounts that `line_totals` needs.

    Spark prunes columns automatically, except across a cache or into a stream's `foreachBatch`.
    """
    amounts = F.struct(F.col("credits.amount").alias("amount")).alias("credits")
    return with_dimensions(billing, *names).select(*names, "cost", amounts)


def filter_dated_lines(billing: DataFrame) -> DataFrame:
    """Return the lines with a non-null `usage_start_time`."""
    return billing.filter(F.col("usage_start_time").isNotNull())


def filter_by_usage_date(billing: DataFrame, start: date, end: date) -> DataFrame:
    """Filter to an inclusive date range, allowing predicate pushdown and partition pruning."""
    usage_start = F.col("usage_start_time")
    in_range = billing.filter(
        (usage_start >= as_utc(start)) & (usage_start < as_utc(end + timedelta(days=1)))
    )
    return in_range.filter(dimension(billing, "usage_date").between(start, end))


def latest_usage_date(billing: DataFrame) -> date | None:
    """Return the latest usage date, or None if no line has one. Scans a single column."""
    return billing.agg(usage_date(F.max("usage_start_time"))).first()[0]


def flatten_billing(billing: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Return one flat row per line with its credits summed, followed by any extra columns."""
    return billing.select(
        *[
            dimension(billing, name).alias(name)
            for name in ("usage_date", *_NESTED_FIELDS)
        ],
        "currency",
        F.col("cost").alias("gross_cost"),
        credit_total("credits").alias("total_credits"),
        *extra_columns,
    )


def once_per_line(value: ColumnOrName) -> Column:
    """Wrap a value in a `line_totals` measure so that exploded credits do not double-count it."""
    return F.when(coalesce_zero(_CREDIT_NO) == 0, to_column(value))


def sum_line_money(name: str) -> Column:
    """Build a `line_totals` measure for the exact sum of a line-level amount column."""
    return sum_money(f"if({_CREDIT_NO} > 0, NULL, {name})")


def line_totals(billing: DataFrame, *keys: str, **measures: Column) -> DataFrame:
    """Aggregate lines by `keys` into `line_count` and unrounded `exact_gross` and `exact_credits`.

    Gross is null when no line has a cost; credits are never null. Pass additional aggregates as
    keyword arguments. They run over one row per credit, so line-level sums need `once_per_line`.
    """
    # Exploding the amounts keeps the scan and partial aggregation in whole-stage codegen. A
    # higher-order function would be interpreted, at about half the speed.
    exploded = with_dimensions(billing, *keys).select(
        "*", F.posexplode_outer("credits.amount").alias(_CREDIT_NO, _CREDIT_AMOUNT)
    )
    return exploded.groupBy(*keys).agg(
        F.count(once_per_line(F.lit(1))).alias("line_count"),
        sum_line_money("cost").alias("exact_gross"),
        coalesce_zero(sum_money(_CREDIT_AMOUNT)).alias("exact_credits"),
        *[measure.alias(name) for name, measure in measures.items()],
    )


def merge_totals(totals: DataFrame, *keys: str, **measures: Column) -> DataFrame:
    """Re-aggregate `line_totals` rows from multiple batches or from a finer grain."""
    return totals.groupBy(*keys).agg(
        *[
            F.sum(name).alias(name)
            for name in ("line_count", "exact_gross", "exact_credits")
        ],
        *[measure.alias(name) for name, measure in measures.items()],
    )


def exact_net() -> Column:
    """Return the unrounded net cost of a `line_totals` row, treating a null gross as 0."""
    return coalesce_zero("exact_gross") + F.col("exact_credits")


def net_totals(billing: DataFrame, *keys: str, **measures: Column) -> DataFrame:
    """Aggregate lines by `keys` into `line_count` and an unrounded, non-null `net_cost`."""
    return line_totals(billing, *keys, **measures).select(
        *keys, "line_count", exact_net().alias("net_cost"), *measures
    )


def rounded_cost_columns(gross_name: str = "total_gross_cost") -> list[Column]:
    """Return gross, credit and net columns for a `line_totals` row, each rounded once."""
    return [
        F.round("exact_gross", DECIMAL_PLACES).alias(gross_name),
        F.round("exact_credits", DECIMAL_PLACES).alias("total_credits"),
        net_cost("exact_gross", "exact_credits").alias("net_cost"),
    ]
